"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import string
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from backlog_gate.llm.batches import (
    expand_runs,
    pack_numbers,
    lookup_word_indices,
    iter_slices,
    split_words,
    text_or_empty,
    utf8_bytes,
)

SEQUENCE_TOKENS = 2048

_SLICE_BYTES = 1 << 22
_WORDS_PER_CALL = 256
_WORD_CACHE_SIZE = 750_000
_SPACING_PROBE = " It's a\ttest,\n\nof 12  3\x0bspaces!?\x0c.\r\n"

_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id`` and split it every ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). A null or empty text produces only ``end_id``. Each row is
    chunked independently, regardless of its id. Executors don't need access to ``tokenizer_file``.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    # Workers keep their copy of a broadcast between tasks, so it can hold a cache of encoded words.
    cache = docs.sparkSession.sparkContext.broadcast({})
    texts = docs.select("doc_id", text_or_empty(F.col("text")).alias("text"))
    schema = (
        f"doc_id {texts.dtypes[0][1]}, piece int, start long, length long, ids binary"
    )
    return texts.mapInArrow(
        partial(_chunk_batches, definition, cache, capacity, end_id), schema
    )


def _chunk_batches(
    definition: str,
    memory: Broadcast,
    capacity: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if not memory.value:
        memory.value["encoder"] = _Encoder(definition)
    encoder = memory.value["encoder"]
    for batch in batches:
        for rows, texts in iter_slices(batch["text"], _SLICE_BYTES):
            ids, offsets = encoder.encode(texts)
            ids = np.insert(ids, offsets[1:], end_id)
            token_counts = np.diff(offsets) + 1
            row_ids, piece_indices = expand_runs(-(-token_counts // capacity))
            starts = piece_indices * capacity
            lengths = np.minimum(token_counts[row_ids] - starts, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows].take(row_ids),
                    "piece": piece_indices.astype(np.int32),
                    "start": starts,
                    "length": lengths,
                    "ids": pack_numbers(ids.astype("<u4", copy=False), lengths),
                }
            )


class _Encoder:
    """Wraps a tokenizer, caching ids per word if it marks word ends and ignores whitespace."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._known = pa.array([], pa.string())
        self._known_ids = self._one_by_one(self._known)
        self._by_word = False
        if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
            tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
            self._ends_word = np.fromiter(
                (token.endswith(suffix) for token in tokens), bool
            )
            probe = pa.array([_SPACING_PROBE])
            self._by_word = self._word_by_word(probe) == self._one_by_one(probe)

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets that delimit each text."""
        ids = self._word_by_word(texts) if self._by_word else self._one_by_one(texts)
        return ids.values.to_numpy(), ids.offsets.to_numpy()

    def _one_by_one(self, texts: pa.StringArray) -> pa.ListArray:
        return pa.array(map(self._ids, texts.to_pylist()), pa.list_(pa.uint32()))

    def _word_by_word(self, texts: pa.StringArray) -> pa.ListArray:
        words = split_words(_separate_punctuation(texts))
        encoded = words.values.dictionary_encode()
        ids = self._recall(encoded.dictionary).take(encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(words.bounds), ids.values)

    def _recall(self, words: pa.StringArray) -> pa.ListArray:
        """Return token ids for distinct words, encoding any cache misses.

        The cache keeps the first words seen, which tend to be the most frequent.
        """
        indices = lookup_word_indices(words, self._known)
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        alpha, other = (
            np.flatnonzero((indices < 0) & mask) for mask in (is_alpha, ~is_alpha)
        )
        misses = np.append(alpha, other)
        indices[misses] = len(self._known) + np.arange(len(misses))

        batches = np.array_split(alpha, 1 + len(alpha) // _WORDS_PER_CALL)
        alpha_ids = [self._together(words.take(batch)) for batch in batches]
        ids = pa.concat_arrays(
            [self._known_ids, *alpha_ids, self._one_by_one(words.take(other))]
        )
        if len(self._known) < _WORD_CACHE_SIZE:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, words.take(misses)]),
                ids,
            )
        return ids.take(indices)

    def _together(self, words: pa.StringArray) -> pa.ListArray:
        """Encode alphabetic words in a single tokenizer call.

        Each word produces at least one end-of-word token, and almost always exactly one.
        """
        ids = np.array(
            self._ids(" ".join(words.to_numpy(zero_copy_only=False))), np.uint32
        )
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(word_ends) != len(words):
            return self._one_by_one(words)
        return pa.ListArray.from_arrays(np.append(0, word_ends), ids)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _separate_punctuation(texts: pa.StringArray) -> pa.StringArray:
    """Insert a space between a letter and trailing punctuation to reduce word cardinality."""
    data, offsets = utf8_bytes(texts)
    punct_positions = np.flatnonzero(_IS_PUNCTUATION[data])
    insert_positions = punct_positions[_IS_LETTER[data[punct_positions - 1]]]
    offsets = (offsets + np.searchsorted(insert_positions, offsets)).astype(np.int32)
    buffers = pa.py_buffer(offsets), pa.py_buffer(
        np.insert(data, insert_positions, ord(" "))
    )
    return pa.StringArray.from_buffers(len(texts), *buffers)
