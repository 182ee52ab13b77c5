"""Vectorised XXH64 over many short spans of a buffer, avoiding a Python call per span."""

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

_PRIME_1 = 0x9E3779B185EBCA87
_PRIME_2 = 0xC2B2AE3D27D4EB4F
_PRIME_3 = 0x165667B19E3779F9
_PRIME_4 = 0x85EBCA77C2B2AE63
_PRIME_5 = 0x27D4EB2F165667C5
_STRIPE_BYTES = 32

# Vectorising a group of equal-length spans pays off at this many spans per byte of span length.
_SPANS_PER_BYTE = 8


def hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int
) -> np.ndarray:
    """Return the unsigned XXH64 hash of ``data[start : start + length]`` for each span."""
    hashes = np.empty(len(starts), "<u8")
    length_keys = np.where(lengths < 256, lengths, 0).astype(np.uint8)
    groups = np.split(
        np.argsort(length_keys, kind="stable"), np.cumsum(np.bincount(length_keys))[:-1]
    )
    fallback_groups = [groups[0]]
    for length, indices in enumerate(groups[1:], start=1):
        if len(indices) < _SPANS_PER_BYTE * length:
            fallback_groups.append(indices)
        else:
            hashes[indices] = _hash_rows(
                sliding_window_view(data, length)[starts[indices]], seed
            )

    indices = np.concatenate(fallback_groups)
    buffer = data.tobytes()
    bounds = zip(
        starts[indices].tolist(), (starts[indices] + lengths[indices]).tolist()
    )
    hashes[indices] = [
        xxhash.xxh64_intdigest(buffer[start:stop], seed) for start, stop in bounds
    ]
    return hashes


def _hash_rows(rows: np.ndarray, seed: int) -> np.ndarray:
    """Return the XXH64 hash of each row of a byte matrix."""
    num_rows, length = rows.shape
    words = rows[:, : length // 8 * 8].view("<u8").T.copy()
    num_stripe_words = length // _STRIPE_BYTES * 4
    if num_stripe_words:
        offsets = _PRIME_1 + _PRIME_2, _PRIME_2, 0, -_PRIME_1
        lanes = np.array([[(seed + offset) % 2**64] for offset in offsets], np.uint64)
        for stripe in words[:num_stripe_words].reshape(-1, 4, num_rows):
            lanes = _mix(lanes, stripe)
        hashes = sum(map(_rotate_left, lanes, (1, 7, 12, 18)))
        for lane in _mix(0, lanes):
            hashes = (hashes ^ lane) * _PRIME_1 + _PRIME_4
    else:
        hashes = np.full(num_rows, (seed + _PRIME_5) % 2**64, np.uint64)
    hashes += length

    for word in _mix(0, words[num_stripe_words:]):
        hashes = _rotate_left(hashes ^ word, 27) * _PRIME_1 + _PRIME_4
    for word32 in rows[:, length // 8 * 8 : length // 4 * 4].view("<u4").T:
        hashes = (
            _rotate_left(hashes ^ word32.astype(np.uint64) * _PRIME_1, 23) * _PRIME_2
            + _PRIME_3
        )
    for byte in rows[:, length // 4 * 4 :].T:
        hashes = _rotate_left(hashes ^ byte.astype(np.uint64) * _PRIME_5, 11) * _PRIME_1

    hashes = (hashes ^ hashes >> 33) * _PRIME_2
    hashes = (hashes ^ hashes >> 29) * _PRIME_3
    return hashes ^ hashes >> 32


def _mix(lanes: np.ndarray | int, words: np.ndarray) -> np.ndarray:
    return _rotate_left(lanes + words * _PRIME_2, 31) * _PRIME_1


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)
