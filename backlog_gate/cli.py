"""Command-line interface with subcommands for each stage, full runs, queries and streams.

A table is read as CSV with a header if its name ends in ``.csv``, and as Parquet otherwise. The
exit status is 2 if the input is rejected.
"""

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from backlog_gate.errors import DataCheckError
from backlog_gate.execution import session_builder
from backlog_gate.operators.columns import number_in
from backlog_gate.operators.ordering import normalize_ks, prefilter_top_n
from backlog_gate.operators.signals import as_signal, merge_signals
from backlog_gate.plans.baseline import construct_text, freeze_sets, rank_backlog
from backlog_gate.plans.end_to_end import export_to_report
from backlog_gate.plans.exports import ingest_exports, profile_export
from backlog_gate.plans.gate import gate_stored_baseline
from backlog_gate.plans.scoring import audit_scores, score_selection, write_scorer_input
from backlog_gate.plans.selections import annotate_selections
from backlog_gate.plans.strict_runs import run_exports_strictly
from backlog_gate.plans.system_scoring import score_by_system
from backlog_gate.queries import all_queries
from backlog_gate.runs import JOB_FOLDER_SETTING, raise_if_failed
from backlog_gate.schemas import (
    DEFAULT_DEPTH,
    DEFAULT_KS,
    MIN_TEXT_LEN,
    PRIORITIES,
    RANK,
    SCORE_FILE_COLUMNS,
    SIGNALS,
)
from backlog_gate.scoring.inputs import DEFAULT_SOURCE, DEFAULT_SYSTEM, preflight
from backlog_gate.sources.exports import read_export_files
from backlog_gate.sources.inputs import read_issues, read_scores, read_selections
from backlog_gate.sources.policies import load_gate_policy
from backlog_gate.sources.tables import (
    is_csv,
    read_score_table,
    read_table,
    write_csv_per_k,
    write_stage_table,
    write_table,
)
from backlog_gate.sources.tracker import Tracker
from backlog_gate.storage import remove_scratch
from backlog_gate.streaming.site import STREAMS, run_site_stream

Command = Callable[[SparkSession, Namespace], None]


def _k_list(text: str) -> list[int]:
    return normalize_ks(int(k) for k in text.replace(",", " ").split())


_OPTIONS = {
    "export": {
        "help": "a headerless CSV export, a folder of them, or a .parquet table of files"
    },
    "table": {"help": "the table that the previous stage wrote"},
    "scores": {"help": "a table with issue_key, C, S and V"},
    "policy": {"help": "the gate policy, a JSON file"},
    "out": {"help": "where the output goes"},
    "data-dir": {"help": "the folder with the tracker's Parquet tables"},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
    "job": {"choices": list(STREAMS), "help": "the streaming job"},
    "every": {
        "default": None,
        "help": "poll this often, e.g. '1 minute', instead of stopping",
    },
    **{
        signal.name: {"help": f"the {signal.name} scorer's output"}
        for signal in SIGNALS
    },
    "min-len": {
        "type": int,
        "default": MIN_TEXT_LEN,
        "help": "the shortest text that is kept",
    },
    "ks": {
        "type": _k_list,
        "default": DEFAULT_KS,
        "help": "set sizes, separated by commas",
    },
    "priorities": {
        "nargs": "+",
        "default": PRIORITIES,
        "help": "the most urgent first",
    },
    "depth": {"type": int, "default": DEFAULT_DEPTH, "help": "how many ranks to score"},
    "order-by": {
        "default": RANK,
        "help": "the column that orders the rows; row_no for file order",
    },
    "system": {"default": DEFAULT_SYSTEM, "help": "the name of the system under study"},
    "source": {"default": DEFAULT_SOURCE, "help": "the name of the issues' source"},
    "strict": {
        "action": "store_true",
        "default": False,
        "help": "stop instead of quarantining",
    },
    "csv": {
        "action": "store_true",
        "default": False,
        "help": "also write the result as CSV",
    },
    "by-system": {
        "action": "store_true",
        "default": False,
        "help": "score each project on its own, by embeddings instead of by exact words",
    },
}

_COMMANDS: dict[Command, Sequence[str]] = {}


def _command(*options: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[command] = options
        return command

    return register


def _load_exported_issues(spark: SparkSession, args: Namespace) -> DataFrame:
    return ingest_exports(read_export_files(spark, args.export), args.out, args.strict)


def _write(result: DataFrame, path: str) -> None:
    (write_stage_table if is_csv(path) else write_table)(result, path)


def _sort_by_rank(table: DataFrame) -> DataFrame:
    return table.orderBy(number_in(table, RANK)) if RANK in table.columns else table


def _copy_as_csv(
    table: DataFrame, args: Namespace, name: str, per_k: bool = False
) -> None:
    if args.csv and per_k:
        write_csv_per_k(
            table, f"{args.out}/{name}.csv", number_in(table, args.order_by)
        )
    elif args.csv:
        write_stage_table(_sort_by_rank(table), f"{args.out}/{name}.csv")


@_command("export", "out", "strict")
def profile(spark: SparkSession, args: Namespace) -> None:
    """Load an export, and write its profile and a preview."""
    profile_export(_load_exported_issues(spark, args), args.out).filter(
        "section = 'total'"
    ).show()


@_command("export", "out", "min-len", "strict", "csv")
def text(spark: SparkSession, args: Namespace) -> None:
    """Load an export, clean its texts and drop those that are too short."""
    processed = construct_text(
        _load_exported_issues(spark, args), args.out, args.min_len
    )
    _copy_as_csv(processed, args, "processed")
    print(f"Kept {processed.count()} issues.")


@_command("table", "out", "priorities", "strict", "csv")
def rank(spark: SparkSession, args: Namespace) -> None:
    """Rank processed issues by priority, then age, then key."""
    issues = read_issues(spark, args.table)
    # The text stage has already applied the minimum length filter.
    baseline = rank_backlog(
        issues, args.out, min_len=0, priorities=args.priorities, strict=args.strict
    )
    _copy_as_csv(baseline, args, "baseline")
    print(f"Ranked {baseline.count()} issues.")


@_command("table", "out", "ks", "csv")
def freeze(spark: SparkSession, args: Namespace) -> None:
    """Snapshot the top-K sets of a baseline."""
    sets = freeze_sets(spark, args.table, args.out, args.ks, strict=True)
    _copy_as_csv(sets, args, "sets", per_k=True)


@_command("table", "scores", "policy", "out", "strict")
def annotate(spark: SparkSession, args: Namespace) -> None:
    """Join scores one-to-one to a selection, and label its issues."""
    selections = read_selections(spark, args.table)
    scores = read_scores(spark, args.scores)
    policy = load_gate_policy(spark, args.policy)
    annotate_selections(selections, scores, args.out, policy, args.strict)


@_command("table", "out", "system", "source", "csv")
def prepare(spark: SparkSession, args: Namespace) -> None:
    """Add the columns that scorers need."""
    prepared = write_scorer_input(
        read_table(spark, args.table), args.out, args.system, args.source
    )
    _copy_as_csv(prepared, args, "scorer_input")


@_command("table")
def check(spark: SparkSession, args: Namespace) -> None:
    """Check that a scorer input has all required columns."""
    scorer_input = read_table(spark, args.table)
    preflight(scorer_input)
    print(f"All scorers can take these {scorer_input.count()} rows.")


@_command("table", "out", "depth", "by-system")
def score(spark: SparkSession, args: Namespace) -> None:
    """Score the text of a baseline's top-ranked issues, reusing completed signals."""
    selection = prefilter_top_n(read_table(spark, args.table), RANK, args.depth)
    result = (score_by_system if args.by_system else score_selection)(
        selection, args.out, args.depth
    )
    print(
        f"Ran {result.ran}, skipped {result.skipped}; {result.scores.count()} rows of scores."
    )


@_command(*(signal.name for signal in SIGNALS), "out")
def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the outputs of three external scorers into a scores table."""
    paths = [getattr(args, signal.name) for signal in SIGNALS]
    outputs = [
        (read_score_table if is_csv(path) else read_table)(spark, path)
        for path in paths
    ]
    merged = merge_signals(
        [as_signal(output, s) for output, s in zip(outputs, SIGNALS)]
    )
    _write(merged.toDF(*SCORE_FILE_COLUMNS), args.out)


@_command("scores", "out")
def audit(spark: SparkSession, args: Namespace) -> None:
    """Report a scores table's missing values and ranges, and scores correlated with row order."""
    audit_scores(read_scores(spark, args.scores), args.out).show()


@_command("table", "scores", "policy", "out", "ks", "order-by", "csv")
def gate(spark: SparkSession, args: Namespace) -> None:
    """Gate the top-K sets of a baseline, and write the ready issues and the reports."""
    paths = (args.table, args.scores, args.policy, args.out)
    result = gate_stored_baseline(spark, *paths, args.ks, args.order_by)
    _copy_as_csv(result.gated, args, "gated", per_k=True)
    result.summary.orderBy("k").show()


@_command(
    "export",
    "policy",
    "out",
    "min-len",
    "ks",
    "priorities",
    "strict",
    "by-system",
    "csv",
)
def run(spark: SparkSession, args: Namespace) -> None:
    """Run every stage from export to gate report. Rerun to resume."""
    settings = (
        args.min_len,
        args.ks,
        args.priorities,
        args.strict,
        args.by_system,
        args.csv,
    )
    export_to_report(spark, args.export, args.policy, args.out, *settings).orderBy(
        "k"
    ).show()


@_command("export", "policy", "out", "min-len", "ks", "priorities")
def runs(spark: SparkSession, args: Namespace) -> None:
    """Process each export file separately into gated CSV sets. A bad record fails its file."""
    files = read_export_files(spark, args.export)
    run_exports_strictly(
        files, args.policy, args.out, args.priorities, args.ks, args.min_len
    )
    raise_if_failed(spark, args.out)


@_command("table", "out")
def convert(spark: SparkSession, args: Namespace) -> None:
    """Convert a table between Parquet and CSV. Ranked tables are written in rank order."""
    _write(_sort_by_rank(read_table(spark, args.table)), args.out)


@_command("name", "data-dir", "out")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query and store its result. Its job writes to a new folder in OUT-jobs."""
    folder = f"{args.out.rstrip('/')}-jobs/{datetime.now(UTC):%Y%m%d-%H%M%S-%f}"
    spark.conf.set(JOB_FOLDER_SETTING, folder)
    try:
        _write(all_queries()[args.name](spark, args.data_dir), args.out)
    finally:
        spark.conf.unset(JOB_FOLDER_SETTING)
    raise_if_failed(spark, folder)


@_command("job", "data-dir", "out", "every")
def stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job on the files that arrive in the tracker's tables."""
    run_site_stream(Tracker(spark, args.data_dir), args.job, args.out, args.every)


def parse_arguments(argv: Sequence[str] | None) -> Namespace:
    """Parse command-line arguments. Options without a default are required."""
    parser = ArgumentParser(prog="backlog-gate", description=__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in _COMMANDS.items():
        subparser = subcommands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command, order_by=RANK)
        for option in options:
            settings = _OPTIONS[option]
            subparser.add_argument(
                f"--{option}", required="default" not in settings, **settings
            )
    return parser.parse_args(argv)


def execute(spark: SparkSession, args: Namespace) -> int:
    """Run a parsed command in the given session, and return its exit status."""
    try:
        args.command(spark, args)
    except (DataCheckError, FileExistsError) as error:
        print(error, file=sys.stderr)
        return 2
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments and run the command in its own Spark session."""
    args = parse_arguments(argv)
    with session_builder().getOrCreate() as spark:
        try:
            return execute(spark, args)
        finally:
            remove_scratch(spark)
