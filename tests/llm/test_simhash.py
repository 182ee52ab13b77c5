"""Test SimHash fingerprints and near-duplicate groups against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from backlog_gate.llm.hashing import hash_spans
from backlog_gate.llm.simhash import (
    drop_near_duplicates,
    hamming_links,
    near_duplicate_groups,
)
from backlog_gate.storage import materialize
from tests.helpers import configured, rows, get_shuffle_row_counts, table
from tests.llm.corpora import EDGE_CASE_TEXTS, tokenize_ascii, documents, prose
from tests.llm.graphs import find_connected_components


def fingerprint(text: str | None) -> int:
    words = tokenize_ascii(text)
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def test_fingerprints_and_groups_match_brute_force(spark):
    rng = random.Random(0)
    originals = [prose(rng, size) for size in (3, 4, 5, 6, 40, 400, 900, 20_000)]
    edited = [f"{text} {prose(rng, 4)}" for text in originals[4:7] for _ in range(8)]
    texts = [
        *EDGE_CASE_TEXTS,
        *originals,
        *edited,
        originals[5].upper(),
        "a b c d " * 50,
    ]
    fingerprints = list(map(fingerprint, texts))
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (i, j)
        for i, j in pairs
        if hamming_distance(fingerprints[i], fingerprints[j]) <= 4
    ]
    assert any(fingerprints[i] != fingerprints[j] for i, j in edges)

    components = find_connected_components(range(len(texts)), edges)
    actual = rows(near_duplicate_groups(documents(spark, texts)))
    assert [
        (i, value % 2**64, component_id) for i, value, component_id in actual
    ] == [(i, fingerprints[i], components[i]) for i in range(len(texts))]


@pytest.mark.parametrize(("max_distance", "segments"), [(4, 3), (4, 2), (1, 3), (7, 5)])
def test_hamming_search_is_exact_for_any_segmentation(spark, max_distance, segments):
    rng = random.Random(max_distance)

    def flip_bits(value: int, bits: range, count: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(bits, count))

    originals = [rng.getrandbits(64) for _ in range(300)]
    variants = [
        flip_bits(value, range(64), max_distance + rng.randrange(2))
        for value in originals
    ]
    cluster = [flip_bits(originals[0], range(40, 64), 5) for _ in range(200)]
    nodes = sorted(
        {value - 2**64 * (value >> 63) for value in originals + variants + cluster}
    )
    df = table(spark, "node long", [(node,) for node in nodes])

    actual = rows(hamming_links(df, max_distance, segments, block_size=32))
    expected = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if hamming_distance(a, b) <= max_distance
    ]
    assert find_connected_components(nodes, actual) == find_connected_components(
        nodes, expected
    )


def test_dense_cluster_avoids_quadratic_edge_count(spark):
    cluster_df = spark.range(4096).selectExpr("id AS node")
    assert hamming_links(cluster_df, 4).count() < 20 * 4096


def test_handles_duplicate_and_null_ids(spark):
    texts = [
        "first text",
        "first text",
        "First  text",
        "second text",
        "third",
        "third",
        None,
        "",
    ]
    docs = documents(spark, texts, [5, 5, None, 5, None, None, 9, 8])
    assert rows(near_duplicate_groups(docs), "doc_id", "component_id") == [
        *[(None, None)] * 2,
        (None, 5),
        *[(5, 5)] * 3,
        (8, 8),
        (9, 8),
    ]
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert rows(deduped_df, "doc_id", "text") == [
        (None, "third"),
        (5, "first text"),
        (5, "second text"),
        (8, ""),
    ]


def test_deduplication_shuffles_texts_once(spark, sites, capsys):
    docs = spark.read.parquet(f"{sites['tiny']}/documents.parquet")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        drop_near_duplicates(docs).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert (
        sum(bool(re.search(r"\b(row|first)#", columns)) for columns in exchange_inputs)
        == 1
    )


def test_broadcast_deduplication_shuffles_only_duplicate_rows_and_matches_fallback(
    spark,
):
    rng = random.Random(1)
    texts = [prose(rng, 30) for _ in range(40)]
    docs = documents(
        spark, [*texts, *texts[:3], texts[2]], [*range(40), 0, None, 77, 77]
    )
    deduped_df = drop_near_duplicates(materialize(docs))
    assert 0 < sum(get_shuffle_row_counts(deduped_df)) <= 2
    assert rows(deduped_df, "doc_id", "text") == list(enumerate(texts))
    assert rows(drop_near_duplicates(docs, broadcast_duplicates=0)) == rows(deduped_df)


@pytest.mark.parametrize("seed", [0, 42, 2**64 - 1])
def test_hash_spans_uses_scalar_fallback_only_for_rare_lengths(monkeypatch, seed):
    rng = np.random.default_rng(0)
    digest = xxhash.xxh64_intdigest
    calls = []
    data = rng.integers(0, 256, 5000, np.uint8)
    lengths = rng.permutation(
        np.append(np.repeat(np.arange(1, 101), 800), [0, 255, 256, 4000])
    )
    starts = rng.integers(0, len(data) - lengths + 1)
    expected = [
        digest(data[i : i + n].tobytes(), seed) for i, n in zip(starts, lengths)
    ]

    monkeypatch.setattr(
        xxhash, "xxh64_intdigest", lambda *a: calls.append(a) or digest(*a)
    )
    assert hash_spans(data, starts, lengths, seed).tolist() == expected
    assert len(calls) == 4
    assert hash_spans(data[:0], starts[:0], lengths[:0], seed).tolist() == []
