"""Jobs that build a ranked baseline from raw issues and freeze its top-k sets."""

import logging
from collections.abc import Sequence
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backlog_gate.errors import DataCheckError
from backlog_gate.execution import Defer, run_concurrently
from backlog_gate.operators.columns import require_columns
from backlog_gate.operators.ordering import normalize_ks, prefilter_top_n
from backlog_gate.operators.ranking import (
    baseline_report,
    build_baseline,
    freeze_top_k,
    ranking_rejects,
    rejected_rows,
)
from backlog_gate.operators.selections import validate_rankings
from backlog_gate.operators.text import text_report, with_text
from backlog_gate.runs import record_status
from backlog_gate.schemas import DEFAULT_KS, MIN_TEXT_LEN, PRIORITIES, RANK
from backlog_gate.sources.tables import (
    read_table,
    write_per_k,
    write_report,
    write_table,
)
from backlog_gate.storage import exists

log = logging.getLogger(__name__)

PROCESSED = "texts/part=processed"


def construct_text(
    issues: DataFrame, out_dir: str, min_len: int = MIN_TEXT_LEN, defer: Defer = call
) -> DataFrame:
    """Write the issues whose text meets ``min_len`` to ``texts/part=processed``, and return them.

    The same pass writes the remaining issues to ``texts/part=too_short``. ``text_report.json`` is
    computed from the stored table, so each text is read and cleaned only once.
    """
    spark = issues.sparkSession
    cleaned = with_text(issues)
    partition = F.when(F.col("text_len") >= min_len, "processed").otherwise("too_short")
    texts = write_table(
        cleaned.withColumn("part", partition), f"{out_dir}/texts", ["part"]
    )
    defer(
        lambda: write_report(text_report(texts, min_len), f"{out_dir}/text_report.json")
    )
    if exists(spark, path := f"{out_dir}/{PROCESSED}"):
        return spark.read.schema(cleaned.schema).parquet(path)
    return write_table(cleaned.limit(0), path)


def rank_backlog(
    issues: DataFrame,
    out_dir: str,
    min_len: int = MIN_TEXT_LEN,
    priorities: Sequence[str] = PRIORITIES,
    strict: bool = False,
    defer: Defer = call,
) -> DataFrame:
    """Rank raw or processed issues, write the ``baseline`` and its report, and return the baseline.

    Rows with an unknown priority or an unparseable creation time are written to ``rejected`` with
    a reason. With ``strict``, any such row fails the job before it writes output.
    """
    options = {"min_len": min_len, "priorities": priorities}
    if strict and (
        top_rejects := ranking_rejects(issues, **options)
        .orderBy(F.desc("n_rows"))
        .take(20)
    ):
        counts = {(row.check_name, row.bad_value): row.n_rows for row in top_rejects}
        raise DataCheckError(f"Some issues can't be ranked, most often for: {counts}")

    baseline, _ = run_concurrently(
        issues.sparkSession,
        lambda: write_table(build_baseline(issues, **options), f"{out_dir}/baseline"),
        lambda: write_table(rejected_rows(issues, **options), f"{out_dir}/rejected"),
    )
    report_path = f"{out_dir}/baseline_report.json"
    defer(lambda: write_report(baseline_report(baseline, priorities), report_path))
    return baseline


def freeze_sets(
    spark: SparkSession,
    baseline_path: str,
    out_dir: str,
    ks: Sequence[int] = DEFAULT_KS,
    strict: bool = False,
) -> DataFrame:
    """Write the top k rows of a stored baseline to ``sets/k=K`` for each k, and return them.

    Every set has exactly k rows. If the baseline has fewer rows than the largest k, no sets are
    written and the job returns an empty DataFrame or, with ``strict``, raises. Non-numeric ranks
    always raise. ``status.json`` records whether the sets in ``out_dir`` are from the latest run.
    """
    baseline = read_table(spark, baseline_path)
    require_columns(baseline, [RANK], "baseline")
    max_k = normalize_ks(ks)[-1]
    top_rows, check = run_concurrently(
        spark,
        lambda: prefilter_top_n(baseline, RANK, max_k),
        lambda: validate_rankings(baseline, [max_k], rank=RANK, by=()).first(),
    )
    sets = freeze_top_k(top_rows, ks)
    if not (check.bad_ranks or check.shortfall):
        frozen = write_per_k(sets, f"{out_dir}/sets")
        record_status(spark, out_dir, None)
        return frozen

    reason = f"a top {check.k} needs more than {check.n_rows} ranked rows"
    if check.bad_ranks:
        reason = f"{check.bad_ranks} ranks in {baseline_path} are not numbers"
    error_message = (
        f"No set is frozen: {reason}. Any sets in {out_dir} are from an earlier run."
    )
    record_status(spark, out_dir, error_message)
    if strict or check.bad_ranks:
        raise DataCheckError(error_message)
    log.warning(error_message)
    return sets.limit(0)
