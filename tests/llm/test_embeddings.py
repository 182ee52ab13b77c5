"""Tests for near-duplicate vector detection against brute-force pairwise cosine similarity."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from backlog_gate.llm import embeddings
from backlog_gate.llm.embeddings import near_duplicate_vectors
from backlog_gate.llm.itq import fit_quantiser, learn_rotation
from tests.helpers import rows, table
from tests.llm.corpora import with_conflicting_columns
from tests.llm.graphs import find_connected_components


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, vectors: np.ndarray, cosine: float) -> np.ndarray:
    """Generate a random vector with the given cosine similarity to each input unit vector."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - vectors * np.vecdot(orthogonal, vectors)[:, None]
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def make_embeddings_df(spark, records):
    return with_conflicting_columns(
        table(spark, "vec_id long, embedding array<double>", list(records))
    )


def deduplicate_brute_force(vectors: np.ndarray) -> list[tuple]:
    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    ) & ~np.eye(len(vectors), dtype=bool)
    components = find_connected_components(
        range(len(vectors)), zip(*np.nonzero(adjacency))
    )
    return [
        (i, adjacency[i].sum(), component_id, component_id == i)
        for i, component_id in components.items()
    ]


@pytest.fixture
def pair_counts(monkeypatch) -> list[int]:
    """Record the number of cell pairs generated by each search."""
    original_link, counts = embeddings._link, []

    def link_spy(members_df, pairs_df, *args):
        counts.append(pairs_df.count())
        return original_link(members_df, pairs_df, *args)

    monkeypatch.setattr(embeddings, "_link", link_spy)
    return counts


def test_high_recall_at_threshold_with_no_false_positives(spark):
    rng = np.random.default_rng(0)
    anchors = normalize_vectors(rng.normal(size=(600, 48)) + 0.4)
    positives = make_vectors_at_cosine(rng, anchors[:400], 0.9001)
    negatives = make_vectors_at_cosine(rng, anchors[400:], 0.8999)
    vectors = np.vstack([anchors, 3 * positives, negatives])
    actual = rows(
        near_duplicate_vectors(make_embeddings_df(spark, enumerate(vectors.tolist())))
    )
    match_counts, expected_counts = np.array(
        [actual, deduplicate_brute_force(vectors)]
    )[:, :, 1]
    assert expected_counts.sum() == 800
    assert (match_counts <= expected_counts).all()
    assert match_counts.sum() >= 0.96 * expected_counts.sum()


def test_dense_clusters_are_counted_exactly_without_pair_explosion(spark, pair_counts):
    rng = np.random.default_rng(1)
    centres = normalize_vectors(rng.normal(size=(200, 32)))
    sizes_and_cosines = [(500, 1.0), (500, 0.999), (120, 0.96)]
    clusters = [
        make_vectors_at_cosine(rng, np.tile(centre, (size, 1)), cosine)
        for centre, (size, cosine) in zip(centres, sizes_and_cosines)
    ]
    vectors = rng.permutation(
        np.vstack(
            [centres, *clusters, make_vectors_at_cosine(rng, centres[[1] * 3], 0.905)]
        )
    )

    df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    assert rows(
        near_duplicate_vectors(df, recall=1.0, block_size=64)
    ) == deduplicate_brute_force(vectors)
    assert pair_counts[0] < 10_000


def test_clusters_in_same_bucket_avoid_pair_explosion(spark, monkeypatch, pair_counts):
    rng = np.random.default_rng(4)
    centres = normalize_vectors(rng.normal(size=(60, 32)))
    vectors = np.vstack(
        [centres, make_vectors_at_cosine(rng, centres[:4].repeat(200, axis=0), 0.9999)]
    )
    original_bucket = embeddings._bucket
    monkeypatch.setattr(
        embeddings, "_bucket", lambda q, n: original_bucket(q, n) if n else F.lit(0)
    )

    df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    assert rows(near_duplicate_vectors(df)) == deduplicate_brute_force(vectors)
    assert pair_counts[0] < 100


def test_invalid_vectors_never_match_and_duplicate_rows_match_each_other(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, -float("inf")],
    ]
    valid_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300]),
        (None, [1e-320]),
        (22, [-1.0]),
    ]
    df = make_embeddings_df(spark, [*enumerate(invalid_vectors * 2), *valid_rows])
    assert rows(near_duplicate_vectors(df)) == [
        (None, 3, 20, False),
        *((i, 0, i, True) for i in range(12)),
        *[(20, 3, 20, True)] * 2,
        (21, 3, 20, False),
        (22, 0, 22, True),
    ]


def test_learned_rotation_has_lower_quantisation_loss_than_random_rotation():
    rng = np.random.default_rng(2)
    corners = rng.choice([-1.0, 1.0], (500, 4)) + rng.normal(0, 0.1, (500, 4))
    points = corners @ np.linalg.qr(rng.normal(size=(4, 4))).Q
    rotation = learn_rotation(points, rng)

    def compute_loss(rotated):
        return np.square(np.sign(rotated) - rotated).mean()

    assert rotation @ rotation.T == pytest.approx(np.eye(4), abs=1e-5)
    assert compute_loss(points @ rotation) < 0.8 * compute_loss(points)


def test_sketch_bits_are_balanced_for_vectors_with_nonzero_mean():
    sample = normalize_vectors(np.random.default_rng(3).normal(0.5, 1, (4000, 32)))
    quantiser, calibration = fit_quantiser(
        sample, key_bits=12, threshold=0.9, recall=0.99
    )
    bit_means = np.unpackbits(quantiser.sketches(sample).view(np.uint8), axis=1).mean(
        axis=0
    )
    assert np.abs(bit_means - 0.5).max() < 0.06
    assert calibration.recall >= 0.99


def test_high_dimensional_recall_is_robust_to_perturbation_direction():
    rng = np.random.default_rng(5)
    ranks = np.arange(1, 769)
    sample, anchors = np.split(
        normalize_vectors(rng.normal(size=(5000, 768)) * ranks**-0.5), [4000]
    )
    quantiser, calibration = fit_quantiser(
        sample, key_bits=20, threshold=0.9, recall=0.99
    )

    recalls = []
    for noise_scale in (ranks**-0.5, ranks <= 16, ranks > 256):
        orthogonal = rng.normal(size=anchors.shape) * noise_scale
        orthogonal = normalize_vectors(
            orthogonal - anchors * np.vecdot(orthogonal, anchors)[:, None]
        )
        positives = 0.9001 * anchors + np.sqrt(1 - 0.9001**2) * orthogonal
        left, right = np.nonzero(anchors @ positives.T >= 0.9)
        shares_key = (
            quantiser.keys(anchors)[left] == quantiser.keys(positives)[right]
        ).any(axis=1)
        differing_bits = (
            quantiser.sketches(anchors)[left] ^ quantiser.sketches(positives)[right]
        )
        distances = np.bitwise_count(differing_bits.view(np.uint64)).sum(axis=1)
        recalls.append((shares_key & (distances <= calibration.sketch_distance)).mean())
    assert min(recalls) >= 0.97, recalls
