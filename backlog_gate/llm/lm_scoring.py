"""Full-document likelihood scoring with a gated recurrent (GRU) language model.

Text is split on ASCII whitespace, with A-Z lowercased and an end token appended. The network reads
and predicts symbols. Frequent words have dedicated symbols; the rest are hashed into shared symbols
and split a symbol's probability by their add-one smoothed corpus counts. This gives every word a
probability without a softmax over an unbounded vocabulary.

Counting and training use all documents. Each round randomly partitions a subset of the corpus into
shards, trains one replica of the network per shard, and averages the parameters before the next
round. The model is therefore independent of the corpus's row order and file layout.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from math import ceil, log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backlog_gate.llm.batches import (
    Words,
    pack_numbers,
    map_text_slices,
    lookup_word_indices,
    iter_slices,
    split_words,
    text_or_empty,
    utf8_bytes,
)
from backlog_gate.llm.fitting import sum_over_tasks
from backlog_gate.llm.gru import END_SYMBOL, Network
from backlog_gate.storage import materialize

# Larger slices batch more texts per step, which amortises the cost of a very long text.
_SLICE_BYTES = 6 << 20
_MAX_COMMON_BYTES = 64
# Corpus split boundaries for training rounds. Early rounds are small to limit replica divergence.
_SHARED_SYMBOL_BOUNDS = (0, 1, 3, 8)
# Target shard size. Shards grow beyond it once their number reaches the per-stage limit.
_SHARD_TOKENS = 1 << 21
_MAX_SHARDS = 50_000
# 2^32 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LmTrainingConfig:
    """Model size and training hyperparameters.

    ``common_words`` caps the number of word counts sent to every task (words of at most 64 bytes).
    Counts for other words are looked up with a join, so it affects performance but not results.
    """

    width: int = 16
    own_symbols: int = 2047
    shared_symbols: int = 1024
    classes: int = 48
    window: int = 16
    learning_rate: float = 0.01
    epochs: int = 1
    common_words: int = 1 << 18

    def __post_init__(self) -> None:
        if self.shared_symbols < 1 or self.own_symbols + self.shared_symbols >= 1 << 16:
            raise ValueError(
                "There must be a shared symbol, and all symbols must fit 16 bits."
            )


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent ``words`` and their ``counts``. The top ``own`` have dedicated symbols."""

    words: pa.StringArray
    counts: np.ndarray
    own: int
    shared: int

    @property
    def symbols(self) -> int:
        return 1 + self.own + self.shared

    def own_words_only(self) -> "Vocabulary":
        """Return a copy limited to words with dedicated symbols, preserving the symbol mapping."""
        indices = np.arange(self.own)
        return replace(
            self, words=self.words.take(indices), counts=self.counts[indices]
        )

    def look_up(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return ranks (-1 if absent) and symbols. Shared symbols hash two bytes from each end."""
        encoded = words.dictionary_encode()
        ranks = lookup_word_indices(encoded.dictionary, self.words)
        data, offsets = utf8_bytes(encoded.dictionary)
        first, last = offsets[:-1], offsets[1:] - 1
        hashes = np.zeros(len(ranks), np.uint32)
        for positions in (
            first,
            np.minimum(first + 1, last),
            np.maximum(last - 1, first),
            last,
        ):
            hashes = (hashes + data.take(positions)) * _HASH_MULTIPLIER
        buckets = self.own + ((hashes >> 12) % self.shared).astype(np.int32)
        symbols = 1 + np.where((ranks >= 0) & (ranks < self.own), ranks, buckets)
        codes = encoded.indices.to_numpy()
        return ranks[codes], symbols[codes]


@dataclass(frozen=True)
class RecurrentModel:
    """A trained model. ``counts`` contains every training ``word`` and its ``count``.

    ``masses`` holds the sum of add-one smoothed word counts for each symbol. Shared symbols have
    one extra pseudocount for unseen words.
    """

    counts: DataFrame
    vocabulary: Vocabulary
    masses: np.ndarray
    network: Network
    tokens: int
    distinct_tokens: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and the log10 probability of its full ``text`` as ``score``.

        ``perplexity`` is per token, and ``base_score`` is the add-one smoothed unigram baseline.
        ``n_known`` is how many of the ``n_tokens`` were seen in training. Null or empty text is
        scored as just the end token. Rows are scored independently, regardless of id. Empty input
        produces empty output.
        """
        texts_df = docs.select("doc_id", text_or_empty(F.col("text")).alias("text"))
        schema = f"""doc_id {texts_df.dtypes[0][1]}, n_tokens long, n_known long, log_counts double,
                     log_context double, rare array<string>"""
        score_fn = partial(_score_batches, self.vocabulary, self.masses, self.network)
        scored_df = materialize(
            texts_df.mapInArrow(score_fn, schema).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        rare_stats_df = (
            scored_df.select("row", F.explode("rare").alias("word"))
            .join(self.counts, "word")
            .groupBy("row")
            .agg(
                F.count("*").alias("known"),
                F.sum(F.log10(F.col("count") + 1)).alias("logs"),
            )
        )
        log_counts = F.col("log_counts") + F.coalesce("logs", F.lit(0.0))
        base_score = log_counts - F.col("n_tokens") * log10(
            self.tokens + self.distinct_tokens + 1
        )
        score = log_counts + F.col("log_context")
        return scored_df.join(rare_stats_df, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
            base_score.alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
        )


def fit_recurrent_model(
    docs: DataFrame, config: LmTrainingConfig = LmTrainingConfig()
) -> RecurrentModel:
    """Train on the full ``text`` of every row, including duplicates. Nulls are treated as empty.

    ``doc_id`` is only used to spread duplicate texts across shards. Empty input gives a uniform
    distribution over symbols.
    """
    texts_df = docs.select(text_or_empty(F.col("text")).alias("text"))
    partial_counts_df = texts_df.mapInArrow(_count_words, "word string, count long")
    counts_df = materialize(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    )
    num_words, num_distinct = counts_df.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    num_docs = texts_df.count()

    vocabulary = _build_vocabulary(counts_df, config)
    symbol_vocab = vocabulary.own_words_only()
    masses = sum_over_tasks(
        counts_df, partial(_symbol_masses, symbol_vocab), vocabulary.symbols
    )
    masses[END_SYMBOL] = num_docs + 1
    masses[-vocabulary.shared :] += 1

    text = text_or_empty(F.col("text"))
    encoded_df = docs.select(
        F.xxhash64("doc_id", text).alias("draw"),
        map_text_slices(text, partial(_encode_texts, symbol_vocab), "binary").alias(
            "symbols"
        ),
    )
    initial_network = Network.from_counts(masses, config.width, config.classes)
    network = _train(initial_network, encoded_df, num_words + num_docs, config)
    return RecurrentModel(
        counts_df,
        vocabulary,
        masses,
        network,
        num_words + num_docs,
        num_distinct + (num_docs > 0),
    )


def _train(
    network: Network, encoded_df: DataFrame, num_tokens: int, config: LmTrainingConfig
) -> Network:
    """Train on ``symbols`` in parameter-averaging rounds, split and sorted by the ``draw`` hash."""
    num_buckets = _SHARED_SYMBOL_BOUNDS[-1]
    for round_idx, (start, stop) in enumerate(
        [*pairwise(_SHARED_SYMBOL_BOUNDS)] * config.epochs
    ):
        num_shards = min(
            max(ceil(num_tokens * (stop - start) / num_buckets / _SHARD_TOKENS), 1),
            _MAX_SHARDS,
        )
        round_df = (
            encoded_df.filter(
                F.pmod("draw", F.lit(num_buckets)).between(start, stop - 1)
            )
            .repartitionById(num_shards, F.hash("draw"))
            .sortWithinPartitions("draw")
        )
        learning_rate = config.learning_rate / (1 + round_idx)
        train_fn = partial(_train_shard, network, config.window, learning_rate)
        totals = sum_over_tasks(round_df, train_fn, len(network.vector) + 1)
        if totals[-1]:
            network = network.with_vector((totals[:-1] / totals[-1]).astype(np.float32))
    return network


def _build_vocabulary(counts_df: DataFrame, config: LmTrainingConfig) -> Vocabulary:
    """Select the most frequent short words, using a count histogram to prefilter candidates."""
    max_words = max(config.common_words, config.own_symbols)
    short_df = counts_df.filter(F.octet_length("word") <= _MAX_COMMON_BYTES)
    count_bin = F.floor(F.log2("count"))
    min_bin = 0
    num_candidates = 0
    for min_bin, words in sorted(
        short_df.groupBy(count_bin).count().collect(), reverse=True
    ):
        if (num_candidates := num_candidates + words) >= max_words:
            break
    top_k = (
        short_df.filter(count_bin >= min_bin)
        .orderBy(F.desc("count"), "word")
        .limit(max_words)
        .toArrow()
    )
    words = top_k["word"].combine_chunks().cast(pa.string())
    max_dedicated = config.own_symbols
    return Vocabulary(
        words,
        top_k["count"].to_numpy(),
        min(max_dedicated, len(top_k)),
        config.shared_symbols,
    )


def _words_by_slice(batch: pa.RecordBatch) -> Iterator[tuple[slice, Words]]:
    for row_slice, texts in iter_slices(batch["text"], _SLICE_BYTES):
        yield row_slice, split_words(pc.ascii_lower(texts))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, words in _words_by_slice(batch):
            yield pa.record_batch(
                words.values.value_counts().flatten(), ["word", "count"]
            )


def _symbol_masses(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    masses = np.zeros(vocabulary.symbols)
    for batch in batches:
        _, symbols = vocabulary.look_up(batch["word"].cast(pa.string()))
        masses += np.bincount(symbols, batch["count"].to_numpy() + 1, len(masses))
    return masses


def _encode_texts(vocabulary: Vocabulary, texts: pa.StringArray) -> pa.Array:
    """Encode each text as a packed sequence of 16-bit symbols."""
    words = split_words(pc.ascii_lower(texts))
    symbols = np.insert(
        vocabulary.look_up(words.values)[1], words.bounds[1:], END_SYMBOL
    )
    return pack_numbers(symbols.astype("<u2"), words.counts + 1)


def _train_shard(
    network: Network, window: int, rate: float, batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    """Train on one shard. Return the weights scaled by its token count, followed by that count."""
    streams = (
        np.frombuffer(b"".join(batch["symbols"].to_pylist()), "<u2").astype(np.int32)
        for batch in batches
    )
    replica = network.with_vector(network.vector.copy())
    num_tokens = replica.train(streams, window, rate)
    return np.append(replica.vector.astype(float), 1) * num_tokens


def _score_batches(
    vocabulary: Vocabulary,
    masses: np.ndarray,
    network: Network,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Score each text with the network and sum the smoothed log counts of its common words."""
    log_counts = np.append(np.log10(vocabulary.counts + 1), 0)
    log_masses = np.log10(masses)

    def score_slice(doc_ids: pa.Array, words: Words) -> pa.RecordBatch:
        ranks, symbols = vocabulary.look_up(words.values)
        ends, lengths = words.bounds[1:], words.counts + 1
        starts = np.cumsum(lengths) - lengths
        symbols = np.insert(symbols, ends, END_SYMBOL)
        log_context = (
            network.log_probabilities(symbols, lengths) / log(10) - log_masses[symbols]
        )
        token_log_counts = np.insert(log_counts[ranks], ends, log_masses[END_SYMBOL])
        rare_indices = np.flatnonzero(ranks < 0)
        rare_offsets = np.searchsorted(rare_indices, words.bounds)
        return pa.record_batch(
            {
                "doc_id": doc_ids,
                "n_tokens": lengths,
                "n_known": words.counts
                - np.diff(rare_offsets)
                + (masses[END_SYMBOL] > 1),
                "log_counts": np.add.reduceat(token_log_counts, starts),
                "log_context": np.add.reduceat(log_context, starts),
                "rare": pa.ListArray.from_arrays(
                    rare_offsets, words.values.take(rare_indices)
                ),
            }
        )

    for batch in batches:
        for row_slice, words in _words_by_slice(batch):
            yield score_slice(batch["doc_id"][row_slice], words)
