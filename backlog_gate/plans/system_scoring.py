"""Jobs that run the per-system scorers individually or together, and gate the results."""

from collections.abc import Sequence
from functools import cache, partial
from operator import call
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backlog_gate.execution import Defer, run_concurrently
from backlog_gate.functions.values import fill_default
from backlog_gate.operators.gate import apply_gate
from backlog_gate.plans.gate import gate_top_sets
from backlog_gate.plans.scoring import (
    ScoringRun,
    score_selection,
    signal_path,
    write_signal,
)
from backlog_gate.schemas import (
    CRITICALITY,
    DEFAULT_KS,
    SCORE_COLUMNS,
    SIGNALS,
    SPECIFICITY,
    VOLATILITY,
    Signal,
)
from backlog_gate.scoring import embedding
from backlog_gate.scoring.inputs import Scorer, complete_scoring_input, preflight
from backlog_gate.scoring.lexical import MIN_CONCRETE_LENGTH
from backlog_gate.scoring.specificity import VAGUE_WORDS, score_system_specificity
from backlog_gate.scoring.word_vectors import DIMENSIONS, HASH_BUCKETS, WordVectors
from backlog_gate.sources.tables import write_stage_table

_EMBEDDING_SETTINGS = {"hash_buckets": HASH_BUCKETS, "dimensions": DIMENSIONS}

# Maps each signal to the column summarized in its metadata and to its scorer's settings.
# Specificity uses the raw value, because scaling hides the original distribution.
_METADATA = {
    CRITICALITY: ("criticality", _EMBEDDING_SETTINGS),
    SPECIFICITY: (
        "s_raw",
        {
            "scaling": "percent rank within the system",
            "concrete_length": MIN_CONCRETE_LENGTH,
            "vague_words": " ".join(VAGUE_WORDS),
        },
    ),
    VOLATILITY: (
        "v_final",
        _EMBEDDING_SETTINGS
        | {"neighbourhood_components": len(embedding.NEIGHBOURHOOD_COMPONENTS)},
    ),
}


def system_scorers(
    out_dir: str, model_path: str | None = None, row_id: str = "req_id"
) -> dict[str, Scorer]:
    """Return the three scorers, keyed by signal name.

    Criticality uses the embedding model at ``model_path``. Without a path, a model is trained on
    the input and saved as ``embedding_model``; pass it to later runs to keep their scores
    comparable. Volatility always uses embeddings trained during the run. When both train on the
    same input, the embeddings are computed once and shared.
    """
    embed_once = cache(partial(embedding.embed_issues, row_id=row_id))
    lock = Lock()

    def fit_embeddings(scorer_input: DataFrame) -> tuple[DataFrame, WordVectors]:
        with lock:
            return embed_once(scorer_input)

    def score_criticality(scorer_input: DataFrame) -> DataFrame:
        spark = scorer_input.sparkSession
        if model_path:
            pretrained_model = WordVectors.load(spark, model_path)
            embeddings, model = embedding.embed_issues(
                scorer_input, pretrained_model, row_id
            )
        else:
            embeddings, model = fit_embeddings(scorer_input)
            model.save(spark, f"{out_dir}/embedding_model")
        return embedding.embedding_criticality(embeddings, model)

    return {
        CRITICALITY.name: score_criticality,
        SPECIFICITY.name: partial(score_system_specificity, row_id=row_id),
        VOLATILITY.name: lambda df: embedding.embedding_volatility(*fit_embeddings(df)),
    }


def run_system_scorer(
    signal: Signal,
    scorer_input: DataFrame,
    out_dir: str,
    model_path: str | None = None,
    row_id: str = "req_id",
) -> DataFrame:
    """Run one of the `system_scorers`, write its signal and metadata, and return the signal."""
    preflight(scorer_input)
    scorer = system_scorers(out_dir, model_path, row_id)[signal.name]
    output = write_signal(scorer(scorer_input), signal, out_dir)
    _write_metadata(output, signal, out_dir)
    return output


def score_by_system(
    baseline: DataFrame,
    out_dir: str,
    depth: int | None = None,
    model_path: str | None = None,
    defer: Defer = call,
) -> ScoringRun:
    """Run `score_selection` with the `system_scorers`, and write each signal's metadata.

    Each project is treated as a system, unless the baseline already specifies systems.
    """
    spark = baseline.sparkSession
    scorers = system_scorers(out_dir, model_path)
    run = score_selection(
        _project_scoring_input(baseline), out_dir, depth, scorers, defer
    )

    def write_signal_metadata(signal: Signal) -> None:
        _write_metadata(
            spark.read.parquet(signal_path(out_dir, signal)), signal, out_dir
        )

    defer(
        lambda: run_concurrently(
            spark, *(partial(write_signal_metadata, s) for s in SIGNALS)
        )
    )
    return run


def score_and_gate(
    baseline: DataFrame, policy_path: str, out_dir: str, ks: Sequence[int] = DEFAULT_KS
) -> DataFrame:
    """Score a full stored baseline and gate its top-K sets, writing to ``scoring`` and ``gate``.

    Returns every row with its verdict and the thresholds ``s_q`` and ``v_q``. A restart reuses
    completed signals.
    """
    scores = score_by_system(baseline, f"{out_dir}/scoring").scores
    scores = scores.select("row_no", "issue_key", *SCORE_COLUMNS)
    gate = gate_top_sets(baseline, scores, policy_path, f"{out_dir}/gate", ks).gate
    verdicts = apply_gate(_project_scoring_input(baseline), scores, gate)
    return verdicts.withColumns({"s_q": gate.limit("s"), "v_q": gate.limit("v")})


def _project_scoring_input(baseline: DataFrame) -> DataFrame:
    return complete_scoring_input(baseline, fill_default("project"))


def _write_metadata(output: DataFrame, signal: Signal, out_dir: str) -> None:
    """Write one CSV row per system with row and class counts, summary statistics and settings."""
    value_col, settings = _METADATA[signal]
    aggregations = {"min": F.min, "mean": F.avg, "std": F.stddev_samp, "max": F.max}
    system_stats = output.groupBy("system").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("class").alias("n_classes"),
        *(
            agg_fn(value_col).alias(f"{value_col}_{name}")
            for name, agg_fn in aggregations.items()
        ),
        *(F.lit(setting).alias(name) for name, setting in settings.items()),
    )
    write_stage_table(system_stats, f"{out_dir}/{signal.name}_meta.csv")
