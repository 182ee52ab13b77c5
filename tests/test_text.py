"""Tests for text cleaning, text metrics, and the text construction job."""

import random
from collections import Counter

import pytest

from backlog_gate.functions.text import (
    clean_text,
    has_min_length,
    squared_count_sum,
    text_length,
    tokens,
)
from backlog_gate.plans.baseline import construct_text
from tests.helpers import (
    evaluate_column_function,
    issue,
    make_issues_df,
    read_json_documents,
    rows,
    values,
)


def generate_random_texts(n: int) -> list[str]:
    rng = random.Random(1)
    return [
        "".join(rng.choices("ab🔥  \n\x1f\xa0", k=rng.randrange(16))) for _ in range(n)
    ]


def test_clean_text_whitespace_matches_python_split(spark):
    text = "x".join(
        chr(code) for code in range(0x10000) if not 0xD800 <= code <= 0xDFFF
    )
    assert evaluate_column_function(spark, clean_text, [text]) == [
        " ".join(text.split())
    ]


def test_clean_text_collapses_whitespace_and_is_idempotent(spark):
    texts = generate_random_texts(2000)
    cleaned = evaluate_column_function(spark, clean_text, texts)
    assert cleaned == [" ".join(text.split()) for text in texts]
    assert evaluate_column_function(spark, clean_text, cleaned) == cleaned


def test_clean_text_converts_null_to_nan_string(spark):
    assert evaluate_column_function(spark, clean_text, [None, "   "]) == ["nan", ""]


def test_text_length_counts_code_points(spark):
    assert evaluate_column_function(
        spark, text_length, ["🔥" * 15, "e\N{COMBINING ACUTE ACCENT}"]
    ) == [15, 2]


@pytest.mark.parametrize("min_len", [0, 1, 3, 4, 7, 100_001])
def test_has_min_length_matches_cleaned_length(spark, min_len):
    texts = [
        *generate_random_texts(2000),
        None,
        "a \n" * 50_000,
        "a \n" * 50_001,
        " " * 200_000 + "abc",
    ]
    expected = [
        len(" ".join(("nan" if t is None else t).split())) >= min_len for t in texts
    ]
    assert (
        evaluate_column_function(
            spark, lambda text: has_min_length(text, min_len), texts
        )
        == expected
    )


def test_tokens_are_alphanumeric_sequences(spark):
    actual = evaluate_column_function(
        spark, tokens, ["Über_v2.0, ТЕСТ 砂梯🔥x", "🔥 --"]
    )
    assert actual == [["über", "v2", "0", "тест", "砂梯", "x"], []]


def test_squared_count_sum(spark):
    token_lists = [list(text) for text in generate_random_texts(300)] + [["a"] * 70_000]
    expected = [sum(n * n for n in Counter(items).values()) for items in token_lists]
    assert (
        evaluate_column_function(spark, squared_count_sum, token_lists, "array<string>")
        == expected
    )


def test_construct_text_keeps_rows_at_min_length_and_reports_on_all_rows(spark, out):
    issues_df = make_issues_df(
        spark,
        issue(
            "A",
            summary="x" * 29,
            description="a long description that does not count at all",
        ),
        issue("B", summary=" " + "x" * 30),
        issue("C", summary=None),
        issue("D", summary="y" * 40),
    )
    construct_text(issues_df, out, min_len=1)
    processed_df = construct_text(issues_df, out)

    assert processed_df.columns == [*issues_df.columns, "text", "text_len"]
    assert rows(processed_df, "issue_key", "text_len") == [("B", 30), ("D", 40)]
    assert values(spark.read.parquet(f"{out}/texts/part=too_short"), "issue_key") == [
        "A",
        "C",
    ]
    (report,) = read_json_documents(f"{out}/text_report.json")
    examples = report.pop("removed_examples_shortest5")
    assert [example["issue_key"] for example in examples] == ["C", "A", "B", "D"]
    assert examples[0]["status"] is None
    assert report == {
        "rows_before": 4,
        "rows_after": 2,
        "removed_short_text": 2,
        "min_len": 30,
        "text_len_describe": {
            "count": 4,
            "mean": 25.5,
            "std": pytest.approx(15.800844),
            "min": 3,
            "25%": 22.5,
            "50%": 29.5,
            "75%": 32.5,
            "max": 40,
        },
    }
