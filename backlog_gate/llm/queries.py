"""Corpus operators with production settings, exposed as functions of ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents`` (doc_id, text, lang), ``labels`` (doc_id,
quality), ``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id,
url, html). Operators that fit a model exclude one fold of ids from training and flag it as
``held_out``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backlog_gate.execution import repartition_small_scan
from backlog_gate.llm.decontamination import contamination_report
from backlog_gate.llm.embeddings import near_duplicate_vectors
from backlog_gate.llm.extraction import extract_main_text
from backlog_gate.llm.fitting import in_fold
from backlog_gate.llm.language import fit_language_model
from backlog_gate.llm.licenses import scan_licenses
from backlog_gate.llm.lm_scoring import fit_recurrent_model
from backlog_gate.llm.packing import place_pieces
from backlog_gate.llm.quality import MIN_QUALITY, fit_quality_model
from backlog_gate.llm.simhash import near_duplicate_groups
from backlog_gate.llm.tokens import tokenize_and_chunk

TOKENIZER_NAME = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning if it has too few files to use all cores."""
    return repartition_small_scan(read_table(spark, data_dir, "documents"), "doc_id")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses named in each document's license notices."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a calibrated probability."""
    docs = read_documents(spark, data_dir)
    held_out = _held_out(folds=4, fold=2)
    prediction = (
        fit_language_model(docs.filter(~held_out)).predict(F.col("text")).alias("found")
    )
    return docs.select("doc_id", held_out, prediction).select(
        "doc_id", "held_out", "found.*"
    )


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under the recurrent and unigram models."""
    docs = read_documents(spark, data_dir)
    held_out = _held_out(folds=7, fold=2)
    model = fit_recurrent_model(docs.filter(~held_out))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its group, and whether to keep it."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each piece of each document."""
    return packing_manifest(read_documents(spark, data_dir))


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents, replacing token ids with a checksum to avoid shuffling them.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    pieces = tokenize_and_chunk(docs, tokenizer_file)
    return place_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and its length in code points."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it is predicted to be good."""
    docs = read_documents(spark, data_dir)
    held_out = _held_out(folds=5, fold=0)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = docs.select("doc_id", held_out, model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination for each document, including the matching items."""
    docs = read_documents(spark, data_dir)
    return contamination_report(docs, read_table(spark, data_dir, "benchmark"))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _held_out(folds: int, fold: int) -> Column:
    return in_fold(F.col("doc_id"), folds, fold).alias("held_out")
