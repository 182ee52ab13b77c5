"""Text classifiers whose model size and scan count are independent of the number of issues."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backlog_gate.execution import limit_fan_in
from backlog_gate.models.examples import PENALTY_ROWS

LOGISTIC_ITERATIONS = 10


def count_training_labels(examples: DataFrame, label_col: str) -> dict[str, int]:
    """Count the training rows per label, in descending order of frequency."""
    counts = examples.filter("split = 'train'").groupBy(label_col).count()
    return dict(counts.orderBy(F.desc("count"), label_col).collect())


def train_classifier(
    examples: DataFrame, label_col: str, label_counts: dict[str, int], calibrated: bool
) -> PipelineModel:
    """Fit a classifier on the training ``features``, with labels from `count_training_labels`.

    Naive Bayes needs only one scan but is overconfident. Set ``calibrated`` when probabilities are
    shown to users: it uses logistic regression instead, at the cost of a few more scans.
    """
    classifier = NaiveBayes()
    if calibrated and len(label_counts) > 1:
        classifier = LogisticRegression(
            maxIter=LOGISTIC_ITERATIONS,
            regParam=PENALTY_ROWS / sum(label_counts.values()),
            standardization=False,
        )
    labels = list(label_counts)
    label_index = F.array_position(F.lit(labels), F.col(label_col)) - 1
    train_df = examples.filter("split = 'train'").select(
        "features", label_index.alias("label")
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=labels
    )
    return Pipeline(stages=[classifier, label_decoder]).fit(limit_fan_in(train_df))


def classify(examples: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Replace ``features`` with the predicted label and its probability (null without a model)."""
    columns = examples.drop("features").columns
    if model is None:
        return examples.selectExpr(
            *columns, "string(NULL) AS predicted", "double(NULL) AS confidence"
        )
    confidence = F.array_max(vector_to_array(F.col("probability")))
    return model.transform(examples).select(
        *columns, "predicted", confidence.alias("confidence")
    )


def accuracy_report(
    predictions: DataFrame, label_col: str, commonest: str | None
) -> DataFrame:
    """Report test accuracy for the model and for the majority-class baseline, ``commonest``."""
    return predictions.filter("split = 'test'").agg(
        F.count("*").alias("test_rows"),
        F.avg((F.col(label_col) == F.col("predicted")).cast("int")).alias("accuracy"),
        F.lit(commonest).cast("string").alias("commonest_label"),
        F.avg((F.col(label_col) == commonest).cast("int")).alias(
            "commonest_label_accuracy"
        ),
    )
