"""Binary codes for vectors using iterative quantisation (Gong and Lazebnik, 2011).

Vectors are projected onto their principal components and rotated to minimise the sign quantisation
error, which also balances the bits. Rotations with different initialisations provide more bits, and
consecutive groups of bits form the Hamming table keys. No component is dropped: in high dimensions,
each rotation is learned on its own random linear combinations of all components.
"""

from dataclasses import dataclass

import numpy as np

MAX_TABLES = 1024
SKETCH_WORDS = 2

_BITS_PER_ROTATION = 256
_ITERATIONS = 20
_PROBES = 4096
_TABLE_BATCH_SIZE = 8
# Centring widens angles between vectors. With this cap on its norm, small angles at most double.
_MAX_CENTRE = 0.5


@dataclass(frozen=True)
class Quantiser:
    """Encodes one bit per column of ``planes``. Each table uses the next ``key_bits`` bits."""

    centre: np.ndarray
    planes: np.ndarray
    key_bits: int
    tables: int

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table. Keys never collide across tables."""
        bits = self._bits(unit_vectors, self.planes[:, : self.tables * self.key_bits])
        bits = bits.reshape(len(unit_vectors), self.tables, self.key_bits)
        keys = np.arange(self.tables)
        for bit in range(self.key_bits):
            keys = keys << 1 | bits[:, :, bit]
        return keys

    def sketches(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the trailing bits of each code, packed into ``SKETCH_WORDS`` longs."""
        bits = self._bits(unit_vectors, self.planes[:, -64 * SKETCH_WORDS :])
        return np.packbits(bits, axis=1).view(np.int64)

    def _bits(self, unit_vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
        return (unit_vectors - self.centre).astype(np.float32) @ planes > 0


@dataclass(frozen=True)
class Calibration:
    """Recall and maximum sketch Hamming distance, measured on pairs at the similarity threshold."""

    recall: float
    sketch_distance: int


def fit_quantiser(
    sample: np.ndarray, key_bits: int, threshold: float, recall: float
) -> tuple[Quantiser, Calibration]:
    """Fit on half of the unit vectors, adding tables until the held-out half reaches ``recall``.

    Recall is measured against synthetic neighbours exactly at the cosine ``threshold``, the hardest
    pairs to find. The target must be met both for random perturbations and for perturbations along
    differences between sampled vectors. Raises ``ValueError`` if ``MAX_TABLES`` is not enough.
    """
    rng = np.random.default_rng(0)
    train_set, probes = sample[::2], sample[1::2] if len(sample) > 1 else sample
    probes = np.resize(probes, (_PROBES, sample.shape[1]))
    noise = rng.standard_normal(probes.shape)
    # A small noise term keeps the direction defined when the two sampled vectors are equal.
    sample_deltas = (
        rng.choice(train_set, _PROBES) - rng.choice(train_set, _PROBES) + 1e-8 * noise
    )
    neighbours = np.vstack(
        [
            _vectors_at_cosine(probes, deltas, threshold)
            for deltas in (noise, sample_deltas)
        ]
    )
    probes = np.vstack([probes, probes])

    mean = train_set.mean(axis=0)
    centre = mean * _MAX_CENTRE / max(np.linalg.norm(mean), _MAX_CENTRE)
    centred = train_set - centre
    components = np.linalg.eigh(centred.T @ centred).eigenvectors

    planes = np.empty((sample.shape[1], 0), np.float32)
    collided = np.zeros(len(probes), bool)
    iterations = _ITERATIONS
    for num_tables in range(_TABLE_BATCH_SIZE, MAX_TABLES + 1, _TABLE_BATCH_SIZE):
        while planes.shape[1] < num_tables * key_bits + 64 * SKETCH_WORDS:
            basis = _random_orthonormal_axes(components, rng)
            projected = (centred @ basis).astype(np.float32)
            rotated_basis = basis @ learn_rotation(projected, rng, iterations)
            planes = np.hstack([planes, rotated_basis], dtype=np.float32)
        batch_planes = planes[:, (num_tables - _TABLE_BATCH_SIZE) * key_bits :]
        quantiser = Quantiser(centre, batch_planes, key_bits, _TABLE_BATCH_SIZE)
        new_collisions = ~collided & (
            quantiser.keys(probes) == quantiser.keys(neighbours)
        ).any(axis=1)
        if not new_collisions.any():
            # In low dimensions all initialisations converge to one rotation without early stopping.
            iterations //= 2
        collided |= new_collisions
        measured_recall = collided.reshape(-1, _PROBES).mean(axis=1).min()
        if measured_recall >= recall:
            diff_bits = (
                quantiser.sketches(probes) ^ quantiser.sketches(neighbours)
            ).view(np.uint64)
            max_distance = int(np.bitwise_count(diff_bits).sum(axis=1).max())
            return Quantiser(centre, planes, key_bits, num_tables), Calibration(
                measured_recall, max_distance
            )
    raise ValueError(
        f"{MAX_TABLES} tables reach a recall of only {measured_recall:.3f}."
    )


def learn_rotation(
    projected: np.ndarray, rng: np.random.Generator, iterations: int = _ITERATIONS
) -> np.ndarray:
    """Learn a rotation by alternating sign quantisation and orthogonal Procrustes updates."""
    dim = projected.shape[1]
    rotation = np.linalg.qr(rng.standard_normal((dim, dim), np.float32)).Q
    for _ in range(iterations):
        # Regularise towards the previous rotation to stabilise directions the sample doesn't span.
        target = projected.T @ np.sign(projected @ rotation) + 1e-2 * rotation
        u, _, vt = np.linalg.svd(target)
        rotation = u @ vt
    return rotation


def _random_orthonormal_axes(
    components: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return orthonormal axes for one rotation, weighting all components equally in expectation."""
    if len(components) <= _BITS_PER_ROTATION:
        return components
    return (
        components
        @ np.linalg.qr(rng.standard_normal((len(components), _BITS_PER_ROTATION))).Q
    )


def _vectors_at_cosine(
    unit_vectors: np.ndarray, directions: np.ndarray, cosine: float
) -> np.ndarray:
    """Rotate each unit vector towards its row of ``directions`` to the given cosine similarity."""
    directions = (
        directions - unit_vectors * np.vecdot(directions, unit_vectors)[:, None]
    )
    directions /= np.maximum(np.linalg.norm(directions, axis=1, keepdims=True), 1e-12)
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * directions
