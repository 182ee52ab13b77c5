"""Helpers for vectorized text processing within a task, using slices of bounded size."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 13

_WORKING_BYTES = 1 << 24


class Words(NamedTuple):
    """Flattened words for a batch of texts. Text ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.StringArray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def text_or_empty(text: Column) -> Column:
    """Cast to string, replacing nulls with an empty string."""
    return F.coalesce(text.cast("string"), F.lit(""))


def map_text_slices(
    text: Column,
    func: Callable[[pa.StringArray], pa.Array],
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of a text column in an Arrow UDF.

    ``func`` must return one value per text. Nulls are passed as empty strings.
    """

    @F.arrow_udf(return_type)
    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for _, chunk in iter_slices(texts, max_bytes)]
        )

    return apply_to_slices(text_or_empty(text))


def iter_slices(
    texts: pa.Array, max_bytes: int
) -> Iterator[tuple[slice, pa.StringArray]]:
    """Split non-null texts into slices of at most ``max_bytes``. A longer text gets its own slice.

    Arrow's memory pool retains freed memory, so it is explicitly released after a large slice.
    """
    _raise_malloc_trim_threshold()
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        rows = slice(start, min(max(max_stop, start + 1), start + SLICE_ROWS))
        yield rows, texts[rows].cast(pa.string())
        if offsets[rows.stop] - offsets[start] > SLICE_BYTES:
            pa.default_memory_pool().release_unused()
        start = rows.stop


def _raise_malloc_trim_threshold() -> None:
    """Raise glibc's trim threshold so NumPy reuses pages across slices without new page faults.

    glibc retains freed memory up to twice the size of the largest block freed so far. This block is
    never accessed, so it costs nothing, and other allocators are unaffected.
    """
    np.empty(_WORKING_BYTES, np.uint8)


def split_words(texts: pa.StringArray) -> Words:
    """Split texts on ASCII whitespace, dropping empty words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    bounds = word_lists.offsets.to_numpy()
    nonempty = pc.binary_length(words).to_numpy() > 0
    return Words(
        words.filter(nonempty),
        bounds - np.searchsorted(np.flatnonzero(~nonempty), bounds),
    )


def lookup_word_indices(
    unique_words: pa.StringArray, vocabulary: pa.StringArray
) -> np.ndarray:
    """Return each word's index in ``vocabulary``, or -1 if it is not found.

    The hash table is built on ``unique_words``, the smaller input, to limit its size.
    """
    word_indices = pc.index_in(vocabulary, unique_words).fill_null(-1).to_numpy()
    indices = np.full(len(unique_words), -1, np.int32)
    matches = np.flatnonzero(word_indices >= 0)
    indices[word_indices[matches]] = matches
    return indices


def utf8_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' UTF-8 bytes and each text's offsets into it."""
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int32)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def code_points(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts and the text index of each code point."""
    joined = utf8_bytes(texts)[0].tobytes().decode()
    text_idx = np.repeat(
        np.arange(len(texts), dtype=np.uint32), pc.utf8_length(texts).to_numpy()
    )
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), text_idx


def pack_numbers(numbers: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Pack consecutive runs of numbers into one binary value per run."""
    byte_offsets = (sizes_to_offsets(sizes) * numbers.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(numbers)]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        run_indices,
        np.arange(len(run_indices)) - sizes_to_offsets(sizes)[run_indices],
    )


def time_major_order(sizes: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Return indices that put concatenated sequences in time-major order, and each step's offsets.

    Step ``t`` holds element ``t`` of every sequence that has one. Longer sequences come first, so
    the sequences active at each step are a prefix of those active at the previous step.
    """
    starts = sizes_to_offsets(sizes)[np.argsort(-sizes, kind="stable")]
    active_counts = len(sizes) - np.cumsum(np.bincount(sizes))[:-1]
    steps, sequence_indices = expand_runs(active_counts)
    return starts[sequence_indices] + steps, sizes_to_offsets(active_counts).tolist()
