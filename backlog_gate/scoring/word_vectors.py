"""A text embedding model trained on the issue corpus.

Texts are encoded as sparse TF-IDF vectors over hashed tokens. A fixed sparse random projection
approximately preserves cosine similarity, regardless of token rarity or text length. The result
is rotated onto the principal axes of the corpus, so the leading dimensions capture the main topics.

Spark's built-in functions are slow at matrix multiplication, so that step runs in NumPy on Arrow
batches. The functions involved are self-contained, so executors need not import this package.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backlog_gate.sources.tables import write_table

HASH_BUCKETS = 1 << 18
DIMENSIONS = 256

# Number of equal-sized dimension blocks. A token's projection has one signed component per block.
_STRETCHES = 8

# Rows per slice, sized so that their vectors fit in a core's CPU cache.
SLICE_ROWS = 256


def word_buckets(tokens_col: str = "tokens") -> Column:
    """Map each token to its hash bucket."""
    return F.transform(tokens_col, lambda token: F.pmod(F.hash(token), HASH_BUCKETS))


@dataclass(frozen=True)
class WordVectors:
    """IDF weights per hash bucket, and principal axes as columns in descending eigenvalue order."""

    idf: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(cls, corpus_df: DataFrame) -> Self:
        """Fit the model on the `word_buckets` output in the ``buckets`` column, in two scans."""
        idf = _compute_idf(corpus_df)
        return cls(
            idf, np.fliplr(np.linalg.eigh(_gram_matrix(corpus_df, idf)).eigenvectors)
        )

    def embed(self, buckets_col: str = "buckets") -> Column:
        """Return each text's embedding as an L2-normalized array."""
        encode = self.encoder()

        @F.arrow_udf("array<float>")
        def embeddings(docs: pa.Array) -> pa.Array:
            vectors = encode(docs)
            offsets = np.arange(0, vectors.size + 1, DIMENSIONS, dtype=np.int32)
            return pa.ListArray.from_arrays(offsets, vectors.ravel())

        return embeddings(buckets_col)

    def encoder(self) -> Callable[[pa.Array], np.ndarray]:
        """Return an executor-side `embed` that maps bucket arrays to a matrix, one row per text."""
        axes = np.ascontiguousarray(self.axes)
        project_slices = _make_projector(self.idf)

        def encode(docs: pa.Array) -> np.ndarray:
            vectors = np.empty((len(docs), DIMENSIONS), np.float32)
            for row_slice, projected in project_slices(docs):
                vectors[row_slice] = projected @ axes
            return vectors

        return encode

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single-row table."""
        table = pa.table({"idf": [self.idf], "axes": [self.axes.ravel()]})
        write_table(spark.createDataFrame(table), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`."""
        idf, axes = (
            column[0].values.to_numpy() for column in spark.read.parquet(path).toArrow()
        )
        return cls(idf, axes.reshape(DIMENSIONS, DIMENSIONS))


def _make_projector(
    idf: np.ndarray,
) -> Callable[[pa.Array], Iterator[tuple[slice, np.ndarray]]]:
    """Build a function that yields L2-normalized random projections of texts, slice by slice."""
    # Each random draw encodes both a component within the block and its sign.
    n_choices = 2 * DIMENSIONS // _STRETCHES
    draws = (
        np.random.RandomState(0)
        .randint(0, n_choices, (_STRETCHES, HASH_BUCKETS), "u1")
        .T.copy()
    )

    def project(docs: pa.Array) -> np.ndarray:
        row_offsets = np.arange(len(docs), dtype=np.int32) * HASH_BUCKETS
        keys = (
            np.repeat(row_offsets, np.diff(docs.offsets.to_numpy()))
            + docs.flatten().to_numpy()
        )
        unique_keys, counts = np.unique(keys, return_counts=True)
        doc_ids = unique_keys // HASH_BUCKETS
        buckets = unique_keys - doc_ids * HASH_BUCKETS
        weights = np.tile(np.log1p(counts) * idf.take(buckets), _STRETCHES)

        indices = np.add.outer(
            np.arange(_STRETCHES) * n_choices, doc_ids * np.intp(2 * DIMENSIONS)
        )
        indices += draws.take(buckets, axis=0).T
        sums = np.bincount(indices.ravel(), weights, 2 * DIMENSIONS * len(docs))
        vectors = (sums[::2] - sums[1::2]).reshape(len(docs), DIMENSIONS)
        return vectors / np.sqrt(np.vecdot(vectors, vectors)).clip(min=1e-12)[:, None]

    def project_slices(docs: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
        for start in range(0, len(docs), SLICE_ROWS):
            row_slice = slice(start, start + SLICE_ROWS)
            yield row_slice, project(docs[row_slice])

    return project_slices


def _compute_idf(corpus_df: DataFrame) -> np.ndarray:
    """Compute each bucket's smoothed inverse document frequency, which is always at least 1."""
    doc_buckets_df = corpus_df.select(
        F.explode(F.array_distinct("buckets")).alias("bucket")
    )
    buckets, counts = doc_buckets_df.groupBy("bucket").count().toArrow()
    doc_freq = np.bincount(buckets.to_numpy(), counts.to_numpy(), HASH_BUCKETS)
    return (1 + np.log((corpus_df.count() + 1) / (doc_freq + 1))).astype(np.float32)


def _gram_matrix(corpus_df: DataFrame, idf: np.ndarray) -> np.ndarray:
    """Compute the Gram matrix as the sum of the outer products of all projected text vectors.

    Each task computes a partial sum for its partition, and Spark then aggregates them row by row.
    """
    project_slices = _make_projector(idf)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((DIMENSIONS, DIMENSIONS))
        for batch in batches:
            for _, vectors in project_slices(batch["buckets"]):
                total += vectors.T @ vectors
        yield pa.record_batch({"row": range(DIMENSIONS), "sums": list(total)})

    partial_sums_df = corpus_df.select("buckets").mapInArrow(
        sum_partition, "row long, sums array<double>"
    )
    gram = np.zeros((DIMENSIONS, DIMENSIONS))
    row_sum = Summarizer.sum(array_to_vector(F.col("sums")))
    for row_index, sums in partial_sums_df.groupBy("row").agg(row_sum).collect():
        gram[row_index] = sums.toArray()
    return gram
