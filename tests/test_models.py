"""Tests for the advisory models: held-out accuracy, and clustering against a reference k-means."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from backlog_gate.models.clusters import INITIAL_CENTRES
from backlog_gate.models.examples import score_examples
from backlog_gate.plans.models import (
    cluster_readiness,
    estimate_missing_scores,
    predict_issue_types,
    suggest_priorities,
)
from backlog_gate.schemas import PRIORITIES
from backlog_gate.sources.tracker import Tracker
from tests.helpers import (
    issue,
    make_issues_df,
    read_json_documents,
    rows,
    make_scores_df,
    values,
)


@pytest.fixture
def tracker(spark, sites):
    return Tracker(spark, sites["small"])


def assert_beats_majority_baseline(
    result, label_col, prediction_col, margin, output_dir
):
    train, test = (result[result.split == split] for split in ("train", "test"))
    accuracy = (test[label_col] == test[prediction_col]).mean()
    majority_accuracy = (test[label_col] == train[label_col].mode()[0]).mean()
    assert len(test) >= 1000
    assert accuracy >= majority_accuracy + margin
    assert set(result[prediction_col]) <= set(train[label_col])
    (report,) = read_json_documents(f"{output_dir}/evaluation.json")
    reported_metrics = (report["accuracy"], report["commonest_label_accuracy"])
    assert reported_metrics == pytest.approx((accuracy, majority_accuracy))


def test_issue_type_classifier_beats_majority_baseline(tracker, out):
    result = predict_issue_types(tracker.issues(), out).toPandas()
    assert_beats_majority_baseline(result, "issue_type", "predicted_type", 0.15, out)


def test_issue_type_classifier_handles_high_cardinality_labels(spark, out):
    issues = [
        issue(
            None,
            issue_type=f"Type {n}",
            summary=" ".join(f"word{n}x{i}" for i in range(6)),
        )
        for n in range(300)
        for _ in range(5)
    ]
    result = predict_issue_types(make_issues_df(spark, *issues), out).toPandas()
    assert result.predicted_type.nunique() == 300
    assert result.predicted_type.equals(result.issue_type)


def test_priority_classifier_beats_majority_baseline_and_writes_review_list(
    spark, tracker, out
):
    result = suggest_priorities(tracker.issues(), out).toPandas()
    assert_beats_majority_baseline(result, "priority", "suggested_priority", 0.05, out)
    assert result.confidence.between(0.2, 1).all()
    held_out = result[result.split == "test"]
    is_correct = held_out.priority == held_out.suggested_priority
    assert held_out.confidence.mean() == pytest.approx(is_correct.mean(), abs=0.05)
    unknown_priority_rows = sorted(result.row_no[~result.priority.isin(PRIORITIES)])
    assert (
        values(spark.read.parquet(f"{out}/review_list"), "row_no")
        == unknown_priority_rows
    )


def test_score_estimates_beat_mean_baseline(tracker, out):
    result = estimate_missing_scores(tracker.issues(), tracker.scores(), out).toPandas()
    train, test = (result[result.split == split] for split in ("train", "test"))
    (report,) = read_json_documents(f"{out}/evaluation.json")
    for signal in "sv":
        mse = ((test[signal] - test[f"estimated_{signal}"]) ** 2).mean()
        baseline_mse = ((test[signal] - train[signal].mean()) ** 2).mean()
        assert mse <= 0.95 * baseline_mse
        assert result[f"estimated_{signal}"].between(0, 1).all()
        reported_metrics = (report[f"mse_{signal}"], report[f"train_mean_mse_{signal}"])
        assert reported_metrics == pytest.approx((mse, baseline_mse))


def test_held_out_rows_do_not_leak_into_training(spark, out):
    train = [
        issue("A", issue_type="Bug"),
        issue("A", issue_type="Bug", summary="🔥" * 30),
    ]
    held_out = issue(
        "B", issue_type="Wish", summary="Quite other words than in any other issue"
    )
    issues_df = make_issues_df(
        spark, *train, issue(None), issue("A", summary="short"), held_out
    )

    predictions_df = predict_issue_types(issues_df, f"{out}/types")
    assert rows(predictions_df, "row_no", "split", "predicted_type") == [
        (1, "train", "Bug"),
        (2, "train", "Bug"),
        (3, "unlabelled", "Bug"),
        (5, "test", "Bug"),
    ]
    scores_df = make_scores_df(spark, ("A", None, 0.25, 0.0), ("B", None, 1.0, 1.0))
    estimates_df = estimate_missing_scores(issues_df, scores_df, f"{out}/scores")
    assert rows(estimates_df, "estimated_s", "estimated_v") == [(0.25, 0.0)] * 4


@pytest.mark.parametrize("priorities", [["Major"], ["Major", "Minor", "Major"]])
def test_priority_classifier_handles_minimal_training_data(spark, out, priorities):
    issues_df = make_issues_df(
        spark, *(issue("A", priority=p) for p in [*priorities, "High"])
    )
    suggestions_df = suggest_priorities(issues_df, out)
    assert set(values(suggestions_df, "suggested_priority")) == {"Major"}
    assert all(
        0.5 < confidence <= 1 for confidence in values(suggestions_df, "confidence")
    )


def test_predictions_are_null_without_training_data(spark, out):
    issues_df = make_issues_df(spark, issue("A")).withColumn("row_no", F.lit(5))
    suggestions_df = suggest_priorities(issues_df, f"{out}/priorities")
    assert rows(suggestions_df, "split", "suggested_priority", "confidence") == [
        ("test", None, None)
    ]
    estimates_df = estimate_missing_scores(
        issues_df, make_scores_df(spark), f"{out}/scores"
    )
    assert rows(estimates_df, "split", "estimated_s", "estimated_v") == [
        ("unlabelled", None, None)
    ]


def test_score_labels_use_last_in_range_row(spark):
    scores = [
        ("A", 0, 0.1, 0.1),
        ("A", None, 0, 1),
        ("A", 0, 0.5, 1.5),
        ("B", 0, 0.5, None),
    ]
    issues_df = make_issues_df(spark, issue("A"), issue("B"))
    examples_df = score_examples(issues_df, make_scores_df(spark, *scores))
    assert rows(examples_df, "split", "s", "v") == [
        ("train", 0.0, 1.0),
        ("unlabelled", None, None),
    ]


@pytest.mark.parametrize(
    ("site", "iterations"),
    [("small", 10), ("awkward", 1), ("awkward", 10), ("empty", 10)],
)
def test_clusters_match_reference_k_means(spark, sites, out, site, iterations):
    scores_df = Tracker(spark, sites[site]).scores()
    points = np.array(rows(scores_df.select("c", "s", "v").dropna())).reshape(-1, 3)
    centres = np.array(INITIAL_CENTRES)
    for _ in range(iterations):
        assignments = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        for cluster in set(assignments):
            centres[cluster] = points[assignments == cluster].mean(axis=0)
    expected = np.column_stack(
        [range(8), np.bincount(assignments, minlength=8), centres]
    )

    assert np.array(
        rows(cluster_readiness(scores_df, out, iterations))
    ) == pytest.approx(expected)
    assert values(spark.read.parquet(f"{out}/clustered"), "cluster_no") == sorted(
        assignments
    )
