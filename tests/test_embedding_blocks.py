"""Test that embedding scorers shuffle words, not vectors, and that block size does not affect scores."""

import random
from pathlib import Path

import numpy as np
import pytest

from backlog_gate.scoring import embedding
from backlog_gate.scoring.word_vectors import DIMENSIONS
from tests.helpers import rows, table

INPUT_SCHEMA = "req_id string, system string, class string, text string"


def backlog(spark, size: int):
    rng = random.Random(12)
    words = [f"w{i}" for i in range(300)]
    groups = [("P", rng.choice("aaab")) for _ in range(size)]
    groups += [("P", "peerless"), ("Q", "alone"), ("R", "a"), ("R", "b"), ("R", "b")]
    issues = [
        (str(i), *group, " ".join(rng.sample(words, 9)))
        for i, group in enumerate(groups)
    ]
    return table(spark, INPUT_SCHEMA, issues)


def test_scoring_materializes_less_than_one_vector_per_issue(spark, monkeypatch):
    materialize, dfs = embedding.materialize, []
    monkeypatch.setattr(
        embedding, "materialize", lambda df: dfs.append(materialize(df)) or dfs[-1]
    )
    assert (
        len(embedding.score_embedding_volatility(backlog(spark, 3000)).collect())
        == 3005
    )
    files = [Path(uri.removeprefix("file:")) for df in dfs for uri in df.inputFiles()]
    total_bytes = sum(path.stat().st_size for path in files)
    assert 0 < total_bytes < 3000 * DIMENSIONS / 2


@pytest.mark.parametrize("block_size", [20 * DIMENSIONS, embedding.BLOCK_SIZE])
def test_scores_match_brute_force_for_any_block_size(spark, block_size):
    embedded_df, model = embedding.embed_issues(backlog(spark, 200))
    vectors = {row[:3]: np.array(row.embedding) for row in embedded_df.collect()}
    components = list(embedding.NEIGHBOURHOOD_COMPONENTS)
    buckets = {
        key: (*key[1:], tuple(vectors[key][components] > embedding.NOISE_TOLERANCE))
        for key in vectors
    }

    def centroid_similarity(key: tuple, member_keys: list) -> float:
        total = sum(vectors[member_key] for member_key in member_keys)
        return max(
            vectors[key] @ total / np.linalg.norm(vectors[key]) / np.linalg.norm(total),
            0,
        )

    expected_criticality, expected_volatility = [], []
    for key in sorted(vectors):
        neighbours, class_peers, system_peers = (
            [k for k in vectors if k != key and buckets[k][:n] == buckets[key][:n]]
            for n in (3, 2, 1)
        )
        distance = (
            1 - centroid_similarity(key, neighbours or class_peers or system_peers)
            if system_peers
            else 1
        )
        expected_volatility.append(
            (key[0], len(neighbours), pytest.approx(distance, abs=1e-8))
        )
        expected_criticality.append(
            (
                key[0],
                pytest.approx(centroid_similarity(key, [key, *class_peers]), abs=1e-8),
            )
        )

    scored_df = embedding.embedding_volatility(embedded_df, model, block_size)
    assert rows(scored_df, "req_id", "n_neighbours", "v_final") == expected_volatility
    scored_df = embedding.embedding_criticality(embedded_df, model, block_size)
    assert rows(scored_df, "req_id", "criticality") == expected_criticality
