"""Ridge regression models that estimate specificity and volatility from text.

The normal equations are aggregated in one scan per score, so training is not iterative.
"""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backlog_gate.execution import run_concurrently
from backlog_gate.models.examples import PENALTY_ROWS

ESTIMATED_SCORES = ("s", "v")


def train_estimators(examples: DataFrame) -> PipelineModel | None:
    """Fit one regression per score on the training ``features``; return None if there are none."""
    train_df = examples.filter("split = 'train'")
    n_rows = train_df.count()
    if n_rows == 0:
        return None
    regressions = [
        LinearRegression(
            labelCol=score,
            predictionCol=f"raw_{score}",
            solver="normal",
            regParam=PENALTY_ROWS / n_rows,
            standardization=False,
        )
        for score in ESTIMATED_SCORES
    ]
    fit_tasks = [partial(regression.fit, train_df) for regression in regressions]
    return PipelineModel(run_concurrently(examples.sparkSession, *fit_tasks))


def estimate_scores(examples: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Replace ``features`` with both estimates, clipped to [0, 1] (null without a model)."""
    columns = examples.drop("features").columns
    if model is None:
        null_estimates = (f"double(NULL) AS estimated_{x}" for x in ESTIMATED_SCORES)
        return examples.selectExpr(*columns, *null_estimates)
    estimates = (
        f"least(greatest(raw_{x}, 0d), 1d) AS estimated_{x}" for x in ESTIMATED_SCORES
    )
    return model.transform(examples).selectExpr(*columns, *estimates)


def error_report(estimates: DataFrame) -> DataFrame:
    """Report test MSE for the model and for a baseline that predicts the training mean."""
    train_means = (
        estimates.filter("split = 'train'").agg(*map(F.avg, ESTIMATED_SCORES)).first()
    )
    errors = {}
    for x, mean in zip(ESTIMATED_SCORES, train_means):
        errors[f"mse_{x}"] = F.col(x) - F.col(f"estimated_{x}")
        errors[f"train_mean_mse_{x}"] = F.col(x) - F.lit(mean).cast("double")
    return estimates.filter("split = 'test'").agg(
        F.count("*").alias("test_rows"),
        *(F.avg(error * error).alias(name) for name, error in errors.items()),
    )
