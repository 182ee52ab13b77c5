"""Tests for batch slicing, sampling, aggregation, salted joins and connected components."""

import random
import zlib
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from backlog_gate.llm.batches import (
    code_points,
    time_major_order,
    lookup_word_indices,
    iter_slices,
    split_words,
)
from backlog_gate.llm.components import LINK_SCHEMA, label_components
from backlog_gate.llm.fitting import bounded_sample, in_fold, minimize, sum_over_tasks
from backlog_gate.llm.groups import block_pairs, salted_left_join, matching_pairs
from backlog_gate.llm.hamming import HammingIndex
from backlog_gate.llm.ngrams import BUCKET_BITS, count_ngrams
from tests.helpers import configured, evaluate_column_function, rows, table
from tests.llm.graphs import find_connected_components

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@settings(max_examples=200)
@given(
    st.lists(st.text(" \t\n\x0b\x0c\r\x1f\xa0aé", max_size=9), max_size=9),
    st.integers(1, 20),
)
def test_slices_respect_byte_limit_and_preserve_all_words(texts, max_bytes):
    actual = []
    for _, chunk in iter_slices(pa.array(texts, pa.large_string()), max_bytes):
        assert (
            len(chunk) == 1
            or sum(len(text.encode()) for text in chunk.to_pylist()) <= max_bytes
        )
        values, bounds = split_words(chunk)
        actual += [
            values[start:end].to_pylist() for start, end in zip(bounds, bounds[1:])
        ]
    assert actual == [
        [word.decode() for word in text.encode().split()] for text in texts
    ]


@settings(max_examples=100)
@given(*[st.lists(st.text("aé", max_size=3), unique=True)] * 2)
def test_word_lookup_returns_vocabulary_indices(words, vocabulary):
    actual = lookup_word_indices(
        pa.array(words, pa.string()), pa.array(vocabulary, pa.string())
    )
    assert actual.tolist() == [
        vocabulary.index(word) if word in vocabulary else -1 for word in words
    ]


def test_time_major_order_puts_longer_sequences_first():
    order, steps = time_major_order(np.array([1, 0, 3, 2]))
    assert (order.tolist(), steps) == ([1, 4, 0, 2, 5, 3], [0, 3, 5, 6])


def test_folds_are_assigned_by_crc32_of_id(spark):
    ids = [-7, 0, 1, 2, 3, 4, 2**62]
    expected = [zlib.crc32(str(i).encode()) % 4 == 2 for i in ids]
    actual = evaluate_column_function(
        spark, lambda x: in_fold(F.col(x), 4, 2), [*ids, None], "long"
    )
    assert actual == [*expected, False]


def test_bounded_sample_respects_limits_and_retains_rare_labels(spark):
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 0, id) AS x", "if(id < 3, 'rare', 'usual') y"
    )
    sample = bounded_sample(df, F.lit(1), 200, 150, balance="y")
    assert (
        len({tuple(row.values()) for row in sample.to_pylist()}) == len(sample) == 150
    )
    assert sample["y"].to_pylist().count("rare") == 3
    assert bounded_sample(df.repartition(3), F.lit(1), 150, 200, balance="y") == sample


def test_sums_vectors_across_tasks(spark):
    def compute_histogram(batches):
        return sum(
            np.bincount(batch["id"].to_numpy() % 600, minlength=600)
            for batch in batches
        )

    assert (
        sum_over_tasks(spark.range(0, 1800, 1, 3), compute_histogram, 600).tolist()
        == [3] * 600
    )


def test_minimize_solves_least_squares():
    rng = np.random.default_rng(0)
    a = rng.normal(size=(30, 6)) * np.arange(1, 7)
    b = rng.normal(size=30)
    solution = minimize(lambda x: (np.sum((a @ x - b) ** 2), 2 * a.T @ (a @ x - b)), 6)
    assert solution == pytest.approx(np.linalg.lstsq(a, b)[0], abs=1e-3)


def test_salted_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(9000).selectExpr("id", "if(id % 10 > 0, 0, id) AS key")
    lookup_df = spark.range(5000).selectExpr("id AS key", "-id AS value")
    with configured(spark, NO_AQE_OR_BROADCAST_CONF):
        joined_df = salted_left_join(skewed_df, lookup_df, "key", "id").withColumn(
            "task", F.spark_partition_id()
        )
        actual = joined_df.collect()
    assert sorted(row.id for row in actual) == list(range(9000))
    assert all(row.value == (-row.key if row.key < 5000 else None) for row in actual)
    assert max(Counter(row.task for row in actual).values()) < 4500


def test_hot_key_pairs_are_unique_and_distributed_across_partitions(spark):
    skewed_df = spark.range(400).selectExpr("id", "if(id < 300, 0, id div 10) AS key")
    is_match = (F.col("left_id") + F.col("right_id")) % 7 == 0
    with configured(spark, NO_AQE_OR_BROADCAST_CONF):
        pairs_df = matching_pairs(skewed_df, "key", "id", is_match, block_size=32)
        actual = pairs_df.select(
            "left_id", "right_id", F.spark_partition_id().alias("task")
        ).collect()
    groups = [range(300), *(range(start, start + 10) for start in range(300, 400, 10))]
    expected = [
        pair for ids in groups for pair in combinations(ids, 2) if sum(pair) % 7 == 0
    ]
    assert sorted(row[:2] for row in actual) == expected
    assert max(Counter(row.task for row in actual).values()) < len(actual) / 3


def test_block_pairs_cover_each_member_pair_exactly_once(spark):
    groups = {1: range(23), 2: range(100, 111), 3: range(200, 203)}
    members = [
        (group, len(ids), member) for group, ids in groups.items() for member in ids
    ]
    group_pairs = [(1, 1, 23, 23), (1, 2, 23, 11)]
    blocks = block_pairs(
        table(spark, "group long, size long, member long", members),
        table(
            spark, "left long, right long, left_size long, right_size long", group_pairs
        ),
        block_size=4,
    ).collect()
    member_pairs = [
        tuple(sorted(pair))
        for left, right, is_same_block in blocks
        for pair in (combinations(left, 2) if is_same_block else product(left, right))
    ]
    assert sorted(member_pairs) == sorted(
        [*combinations(groups[1], 2), *product(groups[1], groups[2])]
    )
    assert max(len(row.left_members) for row in blocks) < 12


def test_labels_components_of_chain_star_and_random_graphs(spark, many_partitions):
    rng = random.Random(1)
    ids = rng.sample(range(-(2**62), 2**62, 3), 400)
    edges = [
        *zip(ids[:99], ids[1:]),
        *((max(ids[100:200]), node) for node in ids[100:200]),
    ]
    edges += [tuple(rng.choices(ids[200:], k=2)) for _ in range(90)]
    nodes_df = table(spark, "node long, label long", [(i, i) for i in ids])
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        actual = rows(label_components(nodes_df, table(spark, LINK_SCHEMA, edges)))
    assert dict(actual) == find_connected_components(ids, edges)


@pytest.mark.parametrize("radius", [0, 2, 7, 9])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(50)]
    queries = [
        rng.choice(fingerprints)
        ^ sum(1 << bit for bit in rng.sample(range(64), radius + i % 2))
        for i in range(3000)
    ]
    index = HammingIndex(np.array(fingerprints, np.uint64), radius)
    actual = {
        pair
        for hits in index.search(np.array(queries, np.uint64))
        for pair in zip(*hits)
    }
    pairs = product(enumerate(queries), enumerate(fingerprints))
    assert actual == {
        (i, j) for (i, a), (j, b) in pairs if (a ^ b).bit_count() <= radius
    }


@settings(max_examples=300)
@given(
    st.lists(st.text("ab é🔥", max_size=7), max_size=5),
    st.integers(1, 3),
    st.integers(1, 3),
)
def test_ngrams_are_counted_within_each_text(texts, min_size, n_sizes):
    sizes = range(min_size, min_size + n_sizes)
    expected = Counter()
    for (row, text), size in product(enumerate(texts), sizes):
        for start in range(len(text) - size + 1):
            ngram_hash = 1
            for character in text[start : start + size]:
                ngram_hash = (
                    ((ngram_hash ^ ngram_hash >> 15) + ord(character))
                    * 0x9E3779B1
                    % 2**32
                )
            expected[row, ngram_hash >> (32 - BUCKET_BITS)] += 1
    actual = count_ngrams(*code_points(pa.array(texts, pa.string())), len(texts), sizes)
    assert list(zip(zip(actual.rows, actual.columns), actual.values)) == sorted(
        expected.items()
    )
