"""Count hashed character n-grams for a batch of texts as a sparse matrix."""

from typing import NamedTuple

import numpy as np

# The row index and bucket share a 32-bit sort key. This leaves enough bits for a slice's rows.
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS

# 2^32 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Sentinel key for an n-gram that extends past the end of its text. It sorts last.
_NO_NGRAM = np.uint32(0xFFFFFFFF)


class SparseRows(NamedTuple):
    """A sparse matrix with ``height`` rows, in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one weight per column."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def transposed_times(self, weights: np.ndarray, num_columns: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector with one weight per row."""
        return np.bincount(self.columns, self.values * weights[self.rows], num_columns)

    def normalized(self) -> "SparseRows":
        """Return the matrix with each non-empty row scaled to unit L2 norm."""
        norms = np.sqrt(np.bincount(self.rows, np.square(self.values), self.height))
        return self._replace(values=(self.values / norms[self.rows]).astype(np.float32))


def count_ngrams(
    codepoints: np.ndarray, row_ids: np.ndarray, num_rows: int, sizes: range
) -> SparseRows:
    """Count each text's n-grams by hash bucket, given the ``code_points`` output for one slice."""
    keys = np.full((len(sizes), len(codepoints) + 1), _NO_NGRAM)
    hashes = np.ones(len(codepoints) + 1, np.uint32)
    row_bits = row_ids << BUCKET_BITS
    text_ends = np.append(
        np.flatnonzero(row_ids[1:] != row_ids[:-1]) + 1, len(codepoints)
    )
    for size in range(1, sizes.stop):
        hashes = hashes[:-1]
        hashes ^= hashes >> 15
        hashes += codepoints[size - 1 :]
        hashes *= _HASH_MULTIPLIER
        if size in sizes:
            ngram_keys = keys[sizes.index(size)]
            buckets = hashes >> (32 - BUCKET_BITS)
            np.bitwise_or(
                row_bits[: len(hashes)], buckets, out=ngram_keys[: len(hashes)]
            )
            ngram_keys[np.subtract.outer(text_ends, np.arange(1, size)).clip(min=0)] = (
                _NO_NGRAM
            )

    keys = keys.ravel()
    keys.sort()
    run_ends = np.flatnonzero(keys[1:] != keys[:-1])
    unique_keys = keys.take(run_ends)
    counts = np.diff(run_ends, prepend=-1)
    rows = unique_keys >> BUCKET_BITS
    columns = unique_keys & (BUCKETS - 1)
    return SparseRows(
        rows.astype(np.intp), columns.astype(np.intp), counts.astype("f4"), num_rows
    )
