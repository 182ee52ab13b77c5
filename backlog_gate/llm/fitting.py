"""Shared model-fitting utilities: folds, bounded sampling, distributed sums and an optimiser."""

from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SUM_CHUNK = 256


def in_fold(row_id: Column, num_folds: int, fold: int) -> Column:
    """Check if the id string's CRC-32 modulo ``num_folds`` is ``fold``. Null ids are in no fold."""
    return (F.crc32(row_id.cast("string")) % num_folds).eqNullSafe(fold)


def bounded_sample(
    df: DataFrame,
    size: Column,
    max_rows: int,
    max_size: int,
    balance: str | None = None,
) -> pa.Table:
    """Collect up to ``max_rows`` distinct, untruncated rows with total ``size`` within ``max_size``.

    Rows are sampled by content hash, so the sample is independent of partitioning and duplicates
    can't dominate it. With ``balance``, the sample is stratified: each value of that label column
    gets an equal share until its rows are exhausted.
    """
    hashed = df.withColumn("_draw", F.xxhash64(*df.columns))
    sort_key = F.abs(F.col("_draw").cast("double"))
    if balance:
        label_counts = df.groupBy(balance).count().collect()
        if label_counts:
            count_by_label = F.create_map(
                *(F.lit(value) for row in label_counts for value in row)
            )
            sort_key *= count_by_label[F.col(balance)]
    candidates = hashed.select(
        sort_key.alias("turn"), "_draw", size.alias("size")
    ).distinct()

    selected_hashes, remaining_size = [], max_size
    for _, row_hash, row_size in (
        candidates.orderBy("turn", "_draw").limit(max_rows).collect()
    ):
        if row_size <= remaining_size:
            selected_hashes.append(row_hash)
            remaining_size -= row_size
    sample_keys = df.sparkSession.createDataFrame(
        pa.table({"_draw": pa.array(selected_hashes, pa.int64())})
    )
    sample = hashed.join(F.broadcast(sample_keys), "_draw", "semi").distinct().toArrow()
    return sample.sort_by("_draw").drop_columns("_draw")


def sum_over_tasks(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    length: int,
) -> np.ndarray:
    """Sum the vectors that ``partition_fn`` returns for each partition.

    The vectors are chunked and summed through a shuffle, so only the total reaches the driver.
    """

    def compute_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = partition_fn(batches).astype(np.float64)
        if vector.any():
            offsets = np.append(np.arange(0, length, _SUM_CHUNK), length).astype(
                np.int32
            )
            values = pa.ListArray.from_arrays(offsets, vector)
            yield pa.record_batch({"start": offsets[:-1], "values": values})

    sums = (
        df.mapInArrow(compute_chunks, "start int, values array<double>")
        .repartition("start")
        .select("start", F.posexplode("values"))
        .groupBy("start", "pos")
        .agg(F.sum("col").alias("total"))
        .toArrow()
    )
    total = np.zeros(length)
    total[sums["start"].to_numpy() + sums["pos"].to_numpy()] = sums["total"].to_numpy()
    return total


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_params: int,
    max_iter: int = 100,
) -> np.ndarray:
    """Minimise a smooth convex function with L-BFGS, starting from the origin.

    ``objective`` returns the loss and its gradient.
    """
    params = np.zeros(num_params)
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(max_iter):
        step = -_inverse_hessian_product(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        improvement = loss - trial[0]
        grad_delta = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if improvement <= 1e-7 * abs(loss) or step @ grad_delta <= 0:
            break
        history.append((step, grad_delta))
    return params


def _inverse_hessian_product(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion over recent steps and their gradient differences."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
