"""Jobs that train, save, apply and evaluate the advisory models.

Model outputs are stored separately and never modify the baseline or the actual scores.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from backlog_gate.execution import cached
from backlog_gate.models.classifier import (
    accuracy_report,
    classify,
    train_classifier,
    count_training_labels,
)
from backlog_gate.models.clusters import (
    INITIAL_CENTRES,
    assign_clusters,
    describe_clusters,
    fit_centres,
)
from backlog_gate.models.estimator import (
    error_report,
    estimate_scores,
    train_estimators,
)
from backlog_gate.models.examples import (
    priority_examples,
    score_examples,
    type_examples,
)
from backlog_gate.operators.signals import is_complete
from backlog_gate.sources.tables import write_report, write_table
from backlog_gate.storage import materialize


def predict_issue_types(issues: DataFrame, out_dir: str) -> DataFrame:
    """Predict issue types from text, so that untyped issues can be scored in a known class."""
    predictions = _train_and_predict(type_examples(issues), "issue_type", out_dir)
    return predictions.withColumnRenamed("predicted", "predicted_type")


def suggest_priorities(issues: DataFrame, out_dir: str) -> DataFrame:
    """Predict priorities from text and type, and write unlabelled issues to ``review_list``."""
    examples = priority_examples(issues)
    predictions = _train_and_predict(examples, "priority", out_dir, calibrated=True)
    suggestions = predictions.withColumnRenamed("predicted", "suggested_priority")
    write_table(
        suggestions.filter("split = 'unlabelled'").drop("split"),
        f"{out_dir}/review_list",
    )
    return suggestions


def _train_and_predict(
    examples: DataFrame, label_col: str, out_dir: str, calibrated: bool = False
) -> DataFrame:
    """Train a classifier; write ``model``, ``predictions`` for all rows and ``evaluation.json``."""
    examples = materialize(examples)
    label_counts = count_training_labels(examples, label_col)
    model = None
    if label_counts:
        model = _save_and_reload(
            train_classifier(examples, label_col, label_counts, calibrated), out_dir
        )
    predictions = write_table(classify(examples, model), f"{out_dir}/predictions")
    report = accuracy_report(
        predictions, label_col, commonest=next(iter(label_counts), None)
    )
    write_report(report, f"{out_dir}/evaluation.json")
    return predictions


def estimate_missing_scores(
    issues: DataFrame, scores: DataFrame, out_dir: str
) -> DataFrame:
    """Predict specificity and volatility from text, and write ``estimates`` for every issue."""
    examples = materialize(score_examples(issues, scores))
    trained_model = train_estimators(examples)
    model = _save_and_reload(trained_model, out_dir) if trained_model else None
    estimates = write_table(estimate_scores(examples, model), f"{out_dir}/estimates")
    write_report(error_report(estimates), f"{out_dir}/evaluation.json")
    return estimates


def _save_and_reload(model: PipelineModel, out_dir: str) -> PipelineModel:
    """Save and reload the model to ensure that reported results come from the persisted version."""
    model.write().overwrite().save(f"{out_dir}/model")
    return PipelineModel.load(f"{out_dir}/model")


def cluster_readiness(
    scores: DataFrame, out_dir: str, iterations: int = 10
) -> DataFrame:
    """Cluster the complete score rows, write them to ``clustered`` and return a cluster summary."""
    if iterations < 1:
        raise ValueError("Clustering takes at least one iteration.")
    with cached(scores.filter(is_complete())) as points:
        # The assignment that is written and summarized below counts as the final iteration.
        centroids = fit_centres(points, INITIAL_CENTRES, iterations - 1)
        assignments = write_table(
            assign_clusters(points, centroids), f"{out_dir}/clustered"
        )
    return describe_clusters(assignments, centroids)
