"""Multi-index hashing of 64-bit fingerprints (Norouzi, Punjani and Fleet, 2012)."""

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np

from backlog_gate.llm.batches import sizes_to_offsets, expand_runs

BITS = 64

_CANDIDATE_BATCH_SIZE = 1 << 18


class Segment(NamedTuple):
    """A range of ``width`` bits starting at bit ``shift``, searched within a Hamming ``radius``."""

    shift: int
    width: int
    radius: int

    @property
    def mask(self) -> int:
        return (1 << self.width) - 1

    def values(self, fingerprints: np.ndarray) -> np.ndarray:
        """Extract this segment from each unsigned fingerprint."""
        return ((fingerprints >> self.shift) & self.mask).view(np.int64)

    def ball(self) -> list[int]:
        """Enumerate the Hamming ball as XOR masks that flip at most ``radius`` bits."""
        return [
            sum(1 << bit for bit in bits)
            for num_flips in range(self.radius + 1)
            for bits in combinations(range(self.width), num_flips)
        ]


def plan_segments(max_distance: int, num_segments: int) -> list[Segment]:
    """Plan segments so that any pair within ``max_distance`` is within some segment's radius.

    The sum of ``radius + 1`` over all segments is ``max_distance + 1``. By the pigeonhole
    principle, a pair outside every radius differs in more than ``max_distance`` bits.
    """
    if max_distance < 0 or not 2 <= num_segments <= BITS:
        raise ValueError(f"Need a distance of 0 or more, and 2 to {BITS} segments.")
    segments, shift = [], 0
    for index in range(num_segments):
        width = len(range(index, BITS, num_segments))
        radius = len(range(index, max_distance + 1, num_segments)) - 1
        if radius >= 0:
            segments.append(Segment(shift, width, radius))
        shift += width
    return segments


class HammingIndex:
    """In-memory index over a bounded set of fingerprints, for exact radius searches inside a task.

    Each 16-bit segment indexes a direct-address table. Hamming balls are enumerated at build time,
    so a query costs one lookup per segment.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._prints = fingerprints
        self._radius = radius
        self._tables = []
        for segment in plan_segments(radius, BITS // 16):
            keys = segment.values(fingerprints)[:, None] ^ np.array(segment.ball())
            entries = (np.argsort(keys, axis=None) // keys.shape[1]).astype(np.int32)
            bucket_sizes = np.bincount(keys.ravel(), minlength=segment.mask + 1).astype(
                np.int32
            )
            self._tables.append(
                (
                    segment,
                    bucket_sizes,
                    sizes_to_offsets(bucket_sizes).astype(np.int32),
                    entries,
                )
            )

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield query and fingerprint indices for pairs within the radius. Pairs may repeat."""
        for segment, bucket_sizes, offsets, entries in self._tables:
            keys = segment.values(queries)
            hits = np.flatnonzero(bucket_sizes.take(keys) > 0)
            num_batches = 1 + bucket_sizes[keys[hits]].sum() // _CANDIDATE_BATCH_SIZE
            for batch in np.array_split(hits, num_batches):
                hit_idx, bucket_pos = expand_runs(bucket_sizes[keys[batch]])
                query_idx = batch[hit_idx]
                candidate_idx = entries[offsets[keys[query_idx]] + bucket_pos]
                is_match = (
                    np.bitwise_count(queries[query_idx] ^ self._prints[candidate_idx])
                    <= self._radius
                )
                if is_match.any():
                    yield query_idx[is_match], candidate_idx[is_match]
