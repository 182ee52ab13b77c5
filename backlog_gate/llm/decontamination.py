"""Detect benchmark contamination in documents using SimHash fingerprints of word shingles.

Each sliding window of a document is fingerprinted and looked up among the benchmark fingerprints.
Identical shingles have identical fingerprints, so the weight of an item's matched windows is an
upper bound on its similarity. Candidates that reach the threshold are verified using the exact
weighted fraction of the item's shingles in the document's best-matching passage. Candidate
filtering produces no false negatives, regardless of how the item was edited.

A passage can be up to 1.5 times the item's length to allow for inserted words. Case, punctuation
and whitespace are ignored. Null or empty documents never match, nor do items that are null or
shorter than one shingle. Duplicate items are reported under each of their IDs.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backlog_gate.llm.batches import (
    Words,
    sizes_to_offsets,
    expand_runs,
    map_text_slices,
    split_words,
    text_or_empty,
    utf8_bytes,
)
from backlog_gate.llm.hamming import BITS, HammingIndex
from backlog_gate.storage import materialize

_LEAKS_TYPE = "array<struct<item_id: long, similarity: double>>"
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), "similarity": pa.float64()})
)
# Words are weighted by length up to this cap, so short stop words contribute little.
_MAX_WEIGHT = 8
# Floating-point tolerance for summed weights. Borderline candidates get the exact similarity check.
_MARGIN = 1e-9
# Windows per batch, sized so that their SimHash votes fit in the CPU cache.
_WINDOW_BATCH_SIZE = 1 << 11
# Lookup table that maps non-alphanumeric ASCII bytes to spaces.
_WORD_BYTES = np.array(
    [b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)], np.uint8
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Leak matching criteria and the size limit for benchmark text sent to each task.

    Benchmarks larger than ``index_characters`` use a distributed join, with the same result.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    index_characters: int = 1 << 20


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Report ``contaminated``, maximum ``similarity`` (or 0) and sorted ``leaks`` per ``doc_id``.

    ``benchmark`` needs an integer ``item_id`` and a ``text`` column. Rows with the same ID, or a
    null ID, are grouped together. Empty ``docs`` yields no rows; an empty benchmark, no leaks.
    """
    df, leaks = _find_leaks(docs.select("doc_id", "text"), benchmark, config)
    return (
        df.select("doc_id", F.explode_outer(leaks).alias("leak"))
        .groupBy("doc_id")
        .agg(
            (F.count("leak") > 0).alias("contaminated"),
            F.coalesce(F.max("leak.similarity"), F.lit(0.0)).alias("similarity"),
            F.sort_array(F.collect_set("leak")).alias("leaks"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop rows whose ``text`` contains a benchmark item, checking each row independently."""
    df, leaks = _find_leaks(docs, benchmark, config)
    return df.filter(F.size(leaks) == 0).drop("_leak_content", "_leak_items")


def normalized_words(texts: pa.StringArray) -> Words:
    """Tokenize texts into lowercase runs of Unicode letters, marks and digits."""
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    data, bounds = utf8_bytes(pc.utf8_lower(cleaned))
    buffers = pa.py_buffer(bounds), pa.py_buffer(_WORD_BYTES.take(data))
    return split_words(pa.StringArray.from_buffers(len(texts), *buffers))


def window_fingerprints(
    words: pa.StringArray, sizes: list[int]
) -> dict[int, np.ndarray]:
    """Compute the weighted SimHash of every sliding window, keyed by window size.

    A window's votes are the difference of two prefix sums, so the cost is independent of its size.
    """
    encoded = words.dictionary_encode()
    codes = encoded.indices.to_numpy()
    vocab = encoded.dictionary.cast(pa.binary())
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, vocab.to_numpy(zero_copy_only=False)), "<u8"
    )
    weights = np.minimum(pc.utf8_length(encoded.dictionary), _MAX_WEIGHT).astype(
        np.uint16
    )[:, None]
    # Offset the votes to be non-negative so that four 16-bit sums can be added as one uint64.
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS)
    votes = (bits * (2 * weights) + (_MAX_WEIGHT - weights)).view(np.uint64)

    fingerprints = {
        size: np.empty(max(len(codes) - size + 1, 0), np.uint64) for size in sizes
    }
    for start in range(0, len(codes), _WINDOW_BATCH_SIZE):
        batch = codes[start : start + _WINDOW_BATCH_SIZE + max(sizes, default=0)]
        prefix_sums = np.zeros((len(batch) + 1, votes.shape[1]), np.uint64)
        np.cumsum(votes.take(batch, axis=0), axis=0, out=prefix_sums[1:])
        for size, size_fingerprints in fingerprints.items():
            out = size_fingerprints[start : start + _WINDOW_BATCH_SIZE]
            sums = prefix_sums[size : size + len(out)] - prefix_sums[: len(out)]
            out[:] = np.packbits(sums.view(np.uint16) > _MAX_WEIGHT * size).view(
                np.uint64
            )
    return fingerprints


def weighted_shingles(words: list[str], size: int) -> Counter[tuple[str, ...]]:
    """Map each shingle to its total word weight, summed over all occurrences."""
    weights = [min(len(word), _MAX_WEIGHT) for word in words]
    shingles: Counter[tuple[str, ...]] = Counter()
    for start in range(len(words) - size + 1):
        shingles[tuple(words[start : start + size])] += sum(
            weights[start : start + size]
        )
    return shingles


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig
) -> tuple[DataFrame, Column]:
    """Return ``docs``, possibly with helper columns, and an expression for each row's leaks."""
    text = text_or_empty(F.col("text"))
    items = benchmark.select(F.col("item_id").cast("long"), text.alias("text"))
    if (
        items.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    ) <= config.index_characters:
        index = _ItemIndex([tuple(item) for item in items.collect()], config)
        return docs, map_text_slices(text, index.find, _LEAKS_TYPE)

    @F.arrow_udf(_LEAKS_TYPE)
    def verify_candidates(texts: pa.Array, candidates: pa.Array) -> pa.Array:
        leaks: list[list[dict]] = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(candidates.is_valid()):
            row_items = [
                (item["item_id"], item["text"]) for item in candidates[row].as_py()
            ]
            matches = _ItemIndex(row_items, config).find(
                texts[row : row + 1].cast(pa.string())
            )
            leaks[row] = matches[0].as_py()
        return pa.array(leaks, _LEAKS_ARROW_TYPE)

    candidates_df = materialize(
        _joined_candidates(docs.select(text.alias("text")), items, config)
    )
    joined_df = docs.join(
        candidates_df, F.xxhash64(text) == F.col("_leak_content"), "left"
    )
    return joined_df, verify_candidates(text, "_leak_items")


def _joined_candidates(
    texts: DataFrame, items: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Return the candidate items (``_leak_items``) for each text hash (``_leak_content``).

    Uses prefix filtering: a leak can miss only a bounded fraction of an item's weight, and that
    bound also holds for any subset of its windows. Only the rarest windows therefore need to be
    joined, which keeps phrases common to many items out of the join.
    """
    window_fn = partial(_window_lists, config.shingle_words)
    windows = map_text_slices(
        F.col("text"), window_fn, "array<struct<key: long, share: double>>"
    )
    items = materialize(items.withColumn("item", F.monotonically_increasing_id()))
    key_weights = materialize(
        items.select("item", F.inline_outer(windows))
        .filter(F.col("key").isNotNull())
        .groupBy("item", "key")
        .agg(F.sum("share").alias("share"))
    )
    max_missing = 1 - config.min_similarity + _MARGIN
    by_item = Window.partitionBy("item")
    rarest_keys = materialize(
        key_weights.join(materialize(key_weights.groupBy("key").count()), "key")
        .withColumn(
            "rarer",
            F.sum("share").over(by_item.orderBy("count", "key")) - F.col("share"),
        )
        .filter(F.col("rarer") <= 2 * max_missing)
        .select(
            "item",
            "key",
            "share",
            (F.sum("share").over(by_item) - max_missing).alias("needed"),
        )
    )
    join_keys = F.explode_outer(F.array_distinct(windows["key"])).alias("key")
    return (
        texts.select(F.xxhash64("text").alias("_leak_content"), join_keys)
        .join(rarest_keys, "key")
        .distinct()
        .groupBy("_leak_content", "item", "needed")
        .agg(F.sum("share").alias("share"))
        .filter(F.col("share") >= F.col("needed"))
        .join(items, "item")
        .groupBy("_leak_content")
        .agg(F.collect_set(F.struct("item_id", "text")).alias("_leak_items"))
    )


def _window_lists(size: int, texts: pa.StringArray) -> pa.Array:
    """List each text's windows as a fingerprint (``key``) and normalized weight (``share``)."""
    fingerprints, rows, weights = _compute_windows(normalized_words(texts), size)
    windows = pa.StructArray.from_arrays(
        [fingerprints.view(np.int64), weights], ["key", "share"]
    )
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(rows, minlength=len(texts))), windows
    )


def _compute_windows(
    words: Words, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each shingle's fingerprint, text index and fraction of that text's total weight."""
    texts, offsets = expand_runs(np.maximum(words.counts - size + 1, 0))
    starts = words.bounds[texts] + offsets
    prefix_sums = sizes_to_offsets(
        np.minimum(pc.utf8_length(words.values), _MAX_WEIGHT)
    )
    weights = prefix_sums[starts + size] - prefix_sums[starts]
    fingerprints = window_fingerprints(words.values, [size])[size][starts]
    return fingerprints, texts, weights / np.bincount(texts, weights)[texts]


@dataclass(frozen=True)
class _ItemIndex:
    """An inverted index of benchmark items, built lazily in each task."""

    items: list[tuple[int, str]]
    search: LeakSearchConfig

    @cached_property
    def _words(self) -> Words:
        return normalized_words(pa.array([text for _, text in self.items], pa.string()))

    @cached_property
    def _table(self) -> tuple[HammingIndex, np.ndarray, np.ndarray, np.ndarray]:
        """The fingerprint index, posting list offsets, and each posting's item and weight."""
        fingerprints, items, weights = _compute_windows(
            self._words, self.search.shingle_words
        )
        distinct, counts = np.unique(fingerprints, return_counts=True)
        order = np.argsort(fingerprints)
        return (
            HammingIndex(distinct, 0),
            sizes_to_offsets(counts),
            items[order],
            weights[order],
        )

    def find(self, texts: pa.StringArray) -> pa.Array:
        """Return the leaked items in each text, with each item's highest similarity."""
        words = normalized_words(texts)
        leaks: list[list[tuple[int, float]]] = [[] for _ in range(len(texts))]
        for row, item, starts in self._candidates(words):
            similarity = self._similarity(item, words.values, starts)
            if similarity >= self.search.min_similarity:
                leaks[row].append((self.items[item][0], similarity))
        return pa.array(leaks, _LEAKS_ARROW_TYPE)

    def _candidates(self, words: Words) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield the text index, item index and matching window offsets of each candidate leak."""
        index, bounds, items, weights = self._table
        size = self.search.shingle_words
        fingerprints = window_fingerprints(words.values, [size])[size]
        keys = np.full(len(fingerprints), -1)
        for query_idx, match_idx in index.search(fingerprints):
            keys[query_idx] = match_idx
        hits = np.flatnonzero(keys >= 0)
        hit_starts = np.searchsorted(hits, words.bounds[:-1])
        hit_stops = np.searchsorted(hits, words.bounds[1:] - size, "right")

        for row in np.flatnonzero(hit_starts < hit_stops):
            starts = hits[hit_starts[row] : hit_stops[row]]
            hit_keys = np.unique(keys[starts])
            key_idx, positions = expand_runs(bounds[hit_keys + 1] - bounds[hit_keys])
            postings = bounds[hit_keys[key_idx]] + positions
            hit_items = items[postings]
            upper_bounds = np.bincount(hit_items, weights[postings])
            for item in np.flatnonzero(
                upper_bounds > max(self.search.min_similarity - _MARGIN, 0)
            ):
                yield row, item, starts[
                    np.isin(keys[starts], hit_keys[key_idx[hit_items == item]])
                ]

    def _similarity(
        self, item: int, words: pa.StringArray, starts: np.ndarray
    ) -> float:
        """Return the item's highest weighted coverage by shingles at ``starts`` in one passage."""
        size = self.search.shingle_words
        item_words = self._words.values[
            slice(*self._words.bounds[item : item + 2])
        ].to_pylist()
        max_span = len(item_words) + 2 * (len(item_words) // 4) - size
        unmatched = weighted_shingles(item_words, size)
        total_weight = unmatched.total()
        window_words = words.take(
            (starts[:, None] + np.arange(size)).ravel()
        ).to_pylist()
        shingles = list(batched(window_words, size))
        weights = [
            sum(min(len(word), _MAX_WEIGHT) for word in shingle) for shingle in shingles
        ]

        max_overlap = overlap = left = 0
        for start, shingle, weight in zip(starts, shingles, weights):
            while starts[left] < start - max_span:
                unmatched[shingles[left]] += weights[left]
                overlap -= weights[left] * (unmatched[shingles[left]] > 0)
                left += 1
            overlap += weight * (unmatched[shingle] > 0)
            unmatched[shingle] -= weight
            max_overlap = max(max_overlap, overlap)
        return max_overlap / total_weight
