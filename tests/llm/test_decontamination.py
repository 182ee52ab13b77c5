"""Tests that decontamination detects injected benchmark items and preserves clean documents."""

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from backlog_gate.llm.decontamination import (
    LeakSearchConfig,
    contamination_report,
    drop_contaminated,
    normalized_words,
    weighted_shingles,
    window_fingerprints,
)
from tests.helpers import rows, table, values
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose

BENCHMARK_ITEMS = [
    prose(random.Random(size), size) for size in (5, 6, 9, 14, 23, 40, 59, 130, 400)
]


def benchmark(spark, texts):
    return table(
        spark, "item_id long, text string", list(enumerate(texts))
    ).repartition(1)


def leaks(report_df) -> dict:
    return {
        row.doc_id: dict(row.leaks) for row in report_df.collect() if row.contaminated
    }


def test_normalization_ignores_case_punctuation_and_whitespace():
    words = normalized_words(pa.array(["“ÉCOLE”—it's\xa02nd,\tok", "", "?"]))
    assert words.values.to_pylist() == ["école", "it", "s", "2nd", "ok"]
    assert words.bounds.tolist() == [0, 5, 5, 5]


def test_window_fingerprints_match_naive_simhash():
    words = prose(random.Random(0), 9000).encode().split()
    hashes = np.array([xxhash.xxh64_intdigest(word) for word in words], "<u8")
    signs = 2 * np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).astype(int) - 1
    weighted_signs = signs * np.array([[min(len(word), 8)] for word in words])
    for size, actual in window_fingerprints(
        pa.array(words, pa.string()), [1, 13, 2362]
    ).items():
        assert len(actual) == len(words) - size + 1
        for start in [*range(0, len(actual), 89), 2047, 2048, len(actual) - 1]:
            assert actual[start] == np.packbits(
                weighted_signs[start : start + size].sum(0) > 0
            ).view("<u8")


def test_shingles_are_weighted_by_word_length_and_frequency():
    weights = weighted_shingles("a bb a bb extraordinary".split(), 2)
    assert weights == {("a", "bb"): 6, ("bb", "a"): 3, ("bb", "extraordinary"): 10}


@pytest.mark.parametrize("index_characters", [1 << 20, 1500])
def test_detects_items_of_any_length_at_any_position(spark, index_characters):
    rng = random.Random(1)
    texts = list(EDGE_CASE_TEXTS)
    expected = {}
    for item_id, item in enumerate(BENCHMARK_ITEMS):
        reformatted = item.upper().replace(" ", " \n").replace(".", "!")
        for text in (
            item,
            f"{prose(rng, 30)} {reformatted}",
            f"{item}\n{prose(rng, 30)}",
        ):
            expected[len(texts)] = {item_id: 1}
            texts += [
                text,
                prose(rng, 100),
                item[: len(item) // 2],
                item[len(item) // 2 :],
            ]
    expected[len(texts)] = {3: 1, 5: 1}
    texts.append(
        " ".join([prose(rng, 200_000), *[BENCHMARK_ITEMS[3]] * 50, BENCHMARK_ITEMS[5]])
    )

    items_df = benchmark(spark, [*BENCHMARK_ITEMS, None, "", "One", "Two words"])
    config = LeakSearchConfig(index_characters=index_characters)
    report_df = contamination_report(documents(spark, texts), items_df, config).cache()
    assert values(report_df, "doc_id") == list(range(len(texts)))
    assert leaks(report_df) == expected
    report_df.unpersist()


def test_reports_exact_similarity_for_edited_items(spark):
    rng, texts, expected = random.Random(2), [], {}
    items = [
        normalized_words(pa.array([item])).values.to_pylist()
        for item in BENCHMARK_ITEMS
    ]
    for doc_id in range(300):
        item_id = rng.randrange(3, len(items))
        words = list(items[item_id])
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = ["other"] * rng.randrange(2)
        item_shingles = weighted_shingles(items[item_id], 5)
        if (
            overlap := (item_shingles & weighted_shingles(words, 5)).total()
            / item_shingles.total()
        ) >= 0.8:
            expected[doc_id] = {item_id: overlap}
        texts.append(" ".join([prose(rng, 20, "bb"), *words, prose(rng, 20, "bb")]))

    actual = leaks(
        contamination_report(documents(spark, texts), benchmark(spark, BENCHMARK_ITEMS))
    )
    assert all(expected.get(doc_id) == actual[doc_id] for doc_id in actual)
    assert 0.97 * len(expected) <= len(actual) < 280


def compute_max_passage_overlap(item: list[str], words: list[str]) -> float:
    item_shingles = weighted_shingles(item, 5)
    window_size = len(item) + 2 * (len(item) // 4)
    passages = (
        weighted_shingles(words[start : start + window_size], 5)
        for start in range(len(words))
    )
    return (
        max((item_shingles & passage).total() for passage in passages)
        / item_shingles.total()
    )


@pytest.mark.parametrize("index_characters", [1 << 20, 5000])
def test_items_with_an_inserted_phrase_match_brute_force(spark, index_characters):
    rng, texts, expected = random.Random(3), [], {}

    def make_phrase(size: int, lang: str) -> list[str]:
        return normalized_words(pa.array([prose(rng, size, lang)])).values.to_pylist()

    items = [make_phrase(size, "aa") for size in range(24, 60, 2)] + [
        make_phrase(7, "aa") * 5
    ]
    for doc_id in range(300):
        item_id = rng.randrange(len(items))
        item = items[item_id]
        pos = rng.choice([len(item) // 2, rng.randrange(len(item))])
        inserted = make_phrase(rng.choice([5, rng.randint(1, 30)]), "bb")
        words = [
            *make_phrase(9, "bb"),
            *item[:pos],
            *inserted,
            *item[pos:],
            *make_phrase(9, "bb"),
        ]
        if (overlap := compute_max_passage_overlap(item, words)) >= 0.8:
            expected[doc_id] = {item_id: overlap}
        texts.append(" ".join(words))

    input_dfs = documents(spark, texts), benchmark(
        spark, [" ".join(item) for item in items]
    )
    config = LeakSearchConfig(index_characters=index_characters)
    actual = leaks(contamination_report(*input_dfs, config))
    assert 200 < len(expected) < 290
    assert len(actual) == len(expected)
    assert actual == expected
    clean_ids = values(drop_contaminated(*input_dfs, config), "doc_id")
    assert clean_ids == [doc_id for doc_id in range(300) if doc_id not in expected]


def test_large_benchmark_is_not_collected_and_corpus_is_scanned_twice(
    spark, monkeypatch
):
    rng = random.Random(4)
    rows_read = spark.sparkContext.accumulator(0)
    prefix = prose(rng, 12)
    items = [f"{prefix} {prose(rng, 20)}" for _ in range(30)]

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    docs_df = documents(spark, [*items[:9], prefix])
    docs_df = docs_df.mapInArrow(count_rows, docs_df.schema)
    config = LeakSearchConfig(index_characters=1000)
    with monkeypatch.context() as patch:
        for method in ("toLocalIterator", "toArrow", "toPandas"):
            patch.setattr(
                type(docs_df), method, lambda *_: pytest.fail("Items were collected.")
            )
        report_df = contamination_report(docs_df, benchmark(spark, items), config)
    assert leaks(report_df) == {item_id: {item_id: 1} for item_id in range(9)}
    assert rows_read.value == 2 * 10


def test_handles_duplicate_rows_null_ids_and_empty_benchmark(spark):
    docs_df = documents(
        spark,
        [BENCHMARK_ITEMS[2], BENCHMARK_ITEMS[2], "clean", BENCHMARK_ITEMS[3], None],
        [1, 1, 1, None, 2],
    )
    items_df = benchmark(
        spark, [BENCHMARK_ITEMS[2], BENCHMARK_ITEMS[2], BENCHMARK_ITEMS[3]]
    )
    assert leaks(contamination_report(docs_df, items_df.union(items_df))) == {
        1: {0: 1, 1: 1},
        None: {2: 1},
    }
    clean_df = drop_contaminated(
        docs_df, items_df, LeakSearchConfig(index_characters=150)
    )
    assert (clean_df.columns, rows(clean_df, "doc_id", "text")) == (
        docs_df.columns,
        [(1, "clean"), (2, None)],
    )
    assert rows(drop_contaminated(docs_df, benchmark(spark, []))) == rows(docs_df)
