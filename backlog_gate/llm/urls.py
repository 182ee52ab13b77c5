"""URL filtering: explicit rules first, then logistic regression on hashed character n-grams."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backlog_gate.llm.batches import (
    code_points,
    map_text_slices,
    iter_slices,
    text_or_empty,
)
from backlog_gate.llm.fitting import bounded_sample, minimize, sigmoid
from backlog_gate.llm.ngrams import BUCKETS, SparseRows, count_ngrams

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_NGRAM_SIZES = range(3, 6)
_SLICE_BYTES = 1 << 18


class Rule(NamedTuple):
    """An allow/block rule matching a lowercase host (including subdomains) and a path prefix."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """A sparse logistic regression model with ``weights`` for the feature indices in ``used``.

    Features are ordered as host buckets, path buckets, then the bias term.
    """

    used: np.ndarray
    weights: np.ndarray

    def block_probability(self, url: Column) -> Column:
        """Predict the probability that a URL should be blocked, using only its host and path."""
        return map_text_slices(
            _normalize_address(url), self._probabilities, "double", _SLICE_BYTES
        )

    def _probabilities(self, addresses: pa.StringArray) -> pa.Array:
        weights = np.zeros(2 * BUCKETS + 1)
        weights[self.used] = self.weights
        return pa.array(sigmoid(_extract_features(addresses).times(weights)))


def url_host(url: Column) -> Column:
    """Extract the host with ASCII letters lowercased, or an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    host = F.regexp_extract(text_or_empty(url), _HOST_AND_PATH, 1)
    return F.translate(host, _UPPER_CASE, _UPPER_CASE.lower())


def url_path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return F.regexp_extract(text_or_empty(url), _HOST_AND_PATH, 2)


def fit_url_model(
    labelled_df: DataFrame,
    max_urls: int = 50_000,
    max_bytes: int = 2 << 20,
    l2: float = 0.1,
) -> UrlModel:
    """Fit a model that predicts the boolean ``blocked`` label from ``url``.

    Training uses a sample bounded by ``max_urls`` and ``max_bytes``. Rows with nulls and duplicate
    rows are dropped. With no training data, the model predicts 0.5 for every URL.
    """
    examples = labelled_df.select("url", F.col("blocked").cast("boolean")).dropna()
    examples = examples.select(
        _normalize_address(F.col("url")).alias("address"), "blocked"
    )
    sample = bounded_sample(examples, F.octet_length("address"), max_urls, max_bytes)
    targets = sample["blocked"].to_numpy()
    addresses = sample["address"].combine_chunks()
    batches = [
        (_extract_features(batch), targets[rows])
        for rows, batch in iter_slices(addresses, _SLICE_BYTES)
    ]
    active_indices = np.unique(
        np.concatenate([[2 * BUCKETS], *(x.columns for x, _ in batches)])
    )
    batches = [
        (x._replace(columns=np.searchsorted(active_indices, x.columns)), y)
        for x, y in batches
    ]

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss = l2 / 2 * (weights @ weights)
        gradient = l2 * weights
        for features, blocked in batches:
            logits = features.times(weights)
            loss += np.logaddexp(0, logits).sum() - logits[blocked].sum()
            gradient += features.transposed_times(
                sigmoid(logits) - blocked, len(weights)
            )
        return loss, gradient

    return UrlModel(active_indices, minimize(objective, len(active_indices)))


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` for each ``url``.

    ``rules`` should be a short, manually curated list. The longest matching rule takes precedence,
    with ties broken by list order. If none matches, ``rule`` is null and the URL is blocked when
    its probability exceeds 0.5. A null URL has an empty host and path. Rows are classified
    independently, and existing columns with the output names are overwritten.
    """
    host, path = F.col("host"), F.col("path")
    matched_rule = F.coalesce(
        *(
            F.when(
                ((host == rule.host) | host.endswith(f".{rule.host}"))
                & path.startswith(rule.path),
                F.lit([rule.host + rule.path, rule.verdict]),
            )
            for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
        ),
        F.lit(None).cast("array<string>"),
    )
    url = F.col("url")
    prediction = F.when(F.col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
    return (
        pages.withColumns({"host": url_host(url), "path": url_path(url)})
        .withColumn("block_probability", model.block_probability(url))
        .withColumns(
            {
                "rule": matched_rule[0],
                "verdict": F.coalesce(matched_rule[1], prediction),
            }
        )
    )


def _normalize_address(url: Column) -> Column:
    """Join host and path with ``#``, which neither can contain; mark word boundaries with dots."""
    address = F.concat(
        F.lit("."), url_host(url), F.lit(".#"), F.lower(url_path(url)), F.lit(".")
    )
    return F.translate(address, "-_/", "...")


def _extract_features(addresses: pa.StringArray) -> SparseRows:
    """Build binary n-gram features for the host and the path, plus a bias term.

    Rows are not normalized, so a long URL does not dilute a predictive token.
    """
    n_rows, address_parts = len(addresses), pc.split_pattern(addresses, "#")
    host, path = (
        count_ngrams(
            *code_points(pc.list_element(address_parts, i)), n_rows, _NGRAM_SIZES
        )
        for i in range(2)
    )
    rows = np.concatenate([host.rows, path.rows, np.arange(n_rows)])
    columns = np.concatenate(
        [host.columns, path.columns + BUCKETS, np.full(n_rows, 2 * BUCKETS)]
    )
    return SparseRows(rows, columns, np.ones(len(rows), np.float32), n_rows)
