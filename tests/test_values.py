"""Tests for parsing and normalizing scalar values."""

from datetime import UTC, date, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from backlog_gate.functions.dates import utc_day, utc_week_start
from backlog_gate.functions.issues import issue_class, priority_ordinal
from backlog_gate.functions.values import (
    MISSING_MARKERS,
    finite,
    folder_name,
    null_if_missing,
    safe_rate,
    source_stem,
    to_number_lenient,
    to_number_strict,
)
from tests.helpers import configured, evaluate_column_function


def test_null_if_missing_requires_exact_marker_match(spark):
    non_markers = [" ", "NA ", "none", "Null", "N/a", "0"]
    assert (
        evaluate_column_function(spark, null_if_missing, [*MISSING_MARKERS, None])
        == [None] * 20
    )
    assert evaluate_column_function(spark, null_if_missing, non_markers) == non_markers
    assert evaluate_column_function(
        spark, lambda x: null_if_missing(x, ["-"]), ["-", "NA"]
    ) == [None, "NA"]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_number_lenient_parses_numbers_and_returns_null_for_invalid_input(
    spark, ansi
):
    valid_cases = {
        "7": 7,
        "007": 7,
        "7.": 7,
        ".5": 0.5,
        "+1e3": 1000,
        "2E-1": 0.2,
        "  -3 ": -3,
    }
    invalid_cases = [
        "",
        ".",
        "-",
        "1e",
        "1d",
        "0.5f",
        "0x1p-1",
        "inf",
        "NaN",
        "1e999",
        "0,5",
        "1 2",
    ]
    invalid_cases += ["\t1", "1\n", "１", "2020-01-01", None, "1" * 50_000 + "x"]
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate_column_function(spark, to_number_lenient, valid_cases) == list(
            valid_cases.values()
        )
        assert set(
            evaluate_column_function(spark, to_number_lenient, invalid_cases)
        ) == {None}


def test_to_number_strict_preserves_nulls_and_rejects_non_numeric_text(spark):
    assert evaluate_column_function(spark, to_number_strict, ["2.5", None]) == [
        2.5,
        None,
    ]
    with pytest.raises(SparkRuntimeException, match="Not a number: first"):
        evaluate_column_function(spark, to_number_strict, ["first"])


def test_non_finite_doubles_become_null(spark):
    doubles = [1.5, float("nan"), float("inf"), -float("inf"), None]
    assert evaluate_column_function(spark, finite, doubles, "double") == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_safe_rate_returns_zero_for_zero_denominator(spark):
    assert evaluate_column_function(
        spark, lambda total: safe_rate(F.lit(1), total), [4, 0], "long"
    ) == [0.25, 0]


def test_source_stem(spark):
    stems = {
        "a.d/top.v2.csv": "top.v2",
        "a.d/picks": "picks",
        "x/.hidden": "",
        "b.": "b",
        "a/": "",
    }
    assert evaluate_column_function(spark, source_stem, stems) == list(stems.values())


def test_folder_names_are_safe_and_distinct(spark):
    safe_name, *digests = evaluate_column_function(
        spark, folder_name, ["WEB_2", "a/b", "..", "", "砂" * 300]
    )
    assert safe_name == "WEB_2"
    assert len(set(digests)) == 4
    assert all(len(digest) == 64 and digest.isalnum() for digest in digests)


def test_priority_ordinal_requires_exact_match(spark):
    priorities = [
        "Blocker",
        "Critical",
        "Major",
        "Minor",
        "Trivial",
        "major",
        "Major ",
        "High",
        None,
    ]
    assert evaluate_column_function(spark, priority_ordinal, priorities) == [
        1,
        2,
        3,
        4,
        5,
        None,
        None,
        None,
        None,
    ]
    assert evaluate_column_function(
        spark, lambda x: priority_ordinal(x, ["P0", "P1"]), ["P1"]
    ) == [2]


def test_issue_class_defaults_to_unknown(spark):
    assert evaluate_column_function(spark, issue_class, ["bug", None]) == [
        "bug",
        "Unknown",
    ]


def test_day_and_week_boundaries_use_utc(spark):
    days = evaluate_column_function(spark, utc_day, [0.0, 86_399.9, 86_400.0], "double")
    assert days == [date(1970, 1, 1), date(1970, 1, 1), date(1970, 1, 2)]
    timestamps = [
        datetime(2025, 6, 29, 23, 59, 59, 999_999, UTC),
        datetime(2025, 6, 30, tzinfo=UTC),
    ]
    week_starts = evaluate_column_function(
        spark, utc_week_start, timestamps, "timestamp"
    )
    assert week_starts == [date(2025, 6, 23), date(2025, 6, 30)]
