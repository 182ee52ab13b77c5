"""Training corpus pipeline: language ID, quality filtering, dedup, decontamination and packing.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` contains the ``documents`` and ``labels`` tables used to train the models, and the
``benchmark`` table. The four filter stages preserve the input columns. Null and duplicate IDs are
allowed, and every stage accepts empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from backlog_gate.llm.decontamination import drop_contaminated
from backlog_gate.llm.language import fit_language_model, filter_by_language_confidence
from backlog_gate.llm.quality import fit_quality_model, filter_by_quality
from backlog_gate.llm.queries import packing_manifest, read_documents, read_table
from backlog_gate.llm.simhash import drop_near_duplicates
from backlog_gate.storage import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, or don't confidently match a labelled language."""
    return filter_by_language_confidence(
        docs, fit_language_model(read_documents(spark, sf_dir))
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null and blank texts and, if there are labels, texts with mostly low-quality lines."""
    training_tables = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return filter_by_quality(docs, fit_quality_model(*training_tables))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster. Exact duplicates share a cluster, as do all empty texts."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a training sequence. Null text is treated as empty."""
    return packing_manifest(docs)


STAGES = [
    ("language_id", identify_languages),
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
