"""Test URL parsing, rule matching and the classifier. All URLs are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from backlog_gate.llm.urls import ALLOW, BLOCK, Rule, fit_url_model, classify_urls
from tests.helpers import evaluate_column_function, rows, table
from tests.llm.corpora import prose, with_conflicting_columns

LABELLED_URLS_SCHEMA = "url string, blocked boolean"
RULES = [
    Rule(ALLOW, "test", "/"),
    Rule(BLOCK, "shop.test", "/en/"),
    Rule(ALLOW, "www.shop.test", "/en/"),
    Rule(BLOCK, "www.shop.test", "/en/"),
]


def generate_labelled_urls(seed: int) -> list[tuple[str, bool]]:
    """Generate URLs, labelled blocked only if the host has ``casino`` or the path has ``pills``."""
    rng = random.Random(seed)
    templates = [("casino", "news", True), ("news", "pills", True)]
    templates += [
        ("news", "casino", False),
        ("pills", "news", False),
        ("news", "news", False),
    ]
    return [
        (f"https://{host}-{prose(rng, 1)}example/{path}/{rng.randrange(999)}", blocked)
        for host, path, blocked in templates * 40
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [(None, True), ("", False), ("http://a.example/", None)]
    return fit_url_model(
        with_conflicting_columns(
            table(
                spark, LABELLED_URLS_SCHEMA, generate_labelled_urls(0) * 2 + edge_cases
            )
        )
    )


def get_url_verdicts(spark, model, urls, *columns):
    pages = with_conflicting_columns(
        table(spark, "page_id long, url string", list(enumerate(urls)))
    )
    return [
        row[1:] for row in rows(classify_urls(pages, model, RULES), "page_id", *columns)
    ]


def test_parses_host_and_path(spark, model):
    cases = {
        None: ("", ""),
        "": ("", ""),
        "shop.test/en/": ("", ""),
        "://": ("", ""),
        "HTTP://WWW.É.Test/A/b?q=/c#d": ("www.É.test", "/A/b"),
        "a://me@Shop.test:80#/x": ("me@shop.test:80", ""),
        "a://b?c://d/e": ("b", ""),
        "a://b\n/c://d\n": ("b\n", "/c://d\n"),
        f"a://b/{'c' * 400_000}": ("b", f"/{'c' * 400_000}"),
    }
    assert get_url_verdicts(spark, model, cases, "host", "path") == list(cases.values())


def test_applies_longest_matching_rule_and_falls_back_to_model(spark, model):
    cases = {
        "http://casino.test/pills/": ("test/", ALLOW),
        "http://shop.test/en/1": ("shop.test/en/", BLOCK),
        "http://a.b.SHOP.test/en/": ("shop.test/en/", BLOCK),
        "http://workshop.test/en/1": ("test/", ALLOW),
        "http://shop.test/EN/1": ("test/", ALLOW),
        "http://www.shop.test/en/1": ("www.shop.test/en/", ALLOW),
        "http://casino.test?/": (None, BLOCK),
        "http://news.latest/news/1": (None, ALLOW),
    }
    assert get_url_verdicts(spark, model, cases, "rule", "verdict") == list(
        cases.values()
    )


def test_classifies_unseen_urls_with_separate_host_and_path_features(spark, model):
    urls, blocked = zip(*generate_labelled_urls(1))
    actual = evaluate_column_function(
        spark, lambda x: model.block_probability(F.col(x)), urls
    )
    assert tuple(probability > 0.5 for probability in actual) == blocked


def test_untrained_model_allows_all_urls(spark):
    untrained = fit_url_model(table(spark, LABELLED_URLS_SCHEMA, []))
    actual = get_url_verdicts(
        spark, untrained, ["http://casino.example/"] * 2, "block_probability", "verdict"
    )
    assert actual == [(0.5, ALLOW)] * 2
    assert classify_urls(table(spark, "url string", []), untrained).collect() == []
