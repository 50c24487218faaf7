"""Logistic regression baseline and the weighted training examples used by all models."""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, when

from holdfast.schema import LABEL
from holdfast.session import materialize
from holdfast.workers import ship_package

MAX_ITERATIONS = 5000
TOLERANCE = 1e-9
# The per-row cost of a Newton step is quadratic in the feature count. Wider models fall back to Spark ML's L-BFGS.
MAX_NEWTON_FEATURES = 256
MAX_NEWTON_PASSES = 100


class LinearFit(NamedTuple):
    intercept: float
    weights: list[float]
    objective: float | None


def build_weighted_examples(
    rows: DataFrame, vector: Column, class_sizes: Sequence[int], balanced: bool
) -> DataFrame:
    """Select ``features, label, weight`` for Spark ML. If ``balanced``, each class's weights sum to half the row count."""
    retained_weight, churned_weight = (
        int(sum(class_sizes)) / (2 * int(size)) if balanced else 1.0
        for size in class_sizes
    )
    # Declaring the number of classes in the metadata saves Spark ML a scan to infer it.
    label = (
        col(LABEL)
        .cast("double")
        .alias("label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}})
    )
    weight = when(col(LABEL) == 1, churned_weight).otherwise(retained_weight)
    return rows.select(vector.alias("features"), label, weight.alias("weight"))


def fit_logistic(
    rows: DataFrame,
    features: Sequence[Column],
    class_sizes: Sequence[int],
    balanced: bool = True,
    packed: DataFrame | None = None,
) -> LinearFit:
    """Fit a logistic regression, minimising the weighted sum of log losses plus an L2 penalty.

    The penalty is half the sum of the squared, unstandardised coefficients. If either class is missing, no minimum
    exists and an intercept-only model is returned with ``objective=None``.
    To reuse packed data across fits, pass the :func:`pack_examples` output for ``rows`` as ``packed``.
    """
    num_retained, num_churned = map(int, class_sizes)
    if not num_retained or not num_churned:
        return LinearFit(
            math.log((num_churned + 0.5) / (num_retained + 0.5)),
            [0.0] * len(features),
            None,
        )

    num_rows = num_retained + num_churned
    packed = pack_examples(rows, features, lit(0)) if packed is None else packed
    if packed is not None:
        class_weights = [
            num_rows / (2 * size) if balanced else 1.0
            for size in (num_retained, num_churned)
        ]
        if fit := _fit_newton(packed, len(features) + 1, np.array(class_weights)):
            return fit
    # Spark ML minimises the mean loss, so the penalty is divided by the total weight as well.
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=1 / num_rows,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    model = estimator.fit(
        build_weighted_examples(
            rows, array_to_vector(array(*features)), class_sizes, balanced
        )
    )
    objective = model.summary.objectiveHistory[-1] * num_rows
    return LinearFit(model.intercept, model.coefficients.toArray().tolist(), objective)


def pack_examples(
    rows: DataFrame, features: Sequence[Column], cell: Column
) -> DataFrame | None:
    """Materialize the rows as compressed matrix blocks, each holding a single ``cell`` value.

    Returns None if there are too many features for Newton's method.
    """
    if len(features) > MAX_NEWTON_FEATURES:
        return None
    ship_package(rows.sparkSession)
    indexed_cols = enumerate([cell, col(LABEL), lit(1), *features])
    numeric_df = rows.select(
        *(column.cast("double").alias(f"_{i}") for i, column in indexed_cols)
    )
    return materialize(
        numeric_df.mapInArrow(_pack_blocks, "cell long, rows long, block binary")
    )


def _fit_newton(
    packed: DataFrame, size: int, class_weights: np.ndarray
) -> LinearFit | None:
    """Fit with Newton's method, which needs few passes regardless of feature scale. Return None if it fails to converge.

    In each pass, every task sums the loss, gradient and Hessian over its partition. Only these partial sums are
    collected to the driver.
    """
    penalty_mask = np.arange(size) > 0
    point = np.zeros(size)
    best_point = np.zeros(size)
    best_objective = math.inf
    for _ in range(MAX_NEWTON_PASSES):
        partial_sums_df = packed.mapInArrow(
            partial(_compute_derivatives, point, class_weights), "sums array<double>"
        )
        sums = np.sum([row.sums for row in partial_sums_df.collect()], axis=0)
        if not np.isfinite(sums).all():
            break
        objective = float(sums[0] + point[1:] @ point[1:] / 2)
        if objective > best_objective:
            point = (point + best_point) / 2
            continue
        gradient = sums[1 : size + 1] + penalty_mask * point
        hessian = sums[size + 1 :].reshape(size, size) + np.diag(penalty_mask + 1e-12)
        scale = np.sqrt(hessian.diagonal())
        step = (
            np.linalg.lstsq(hessian / np.outer(scale, scale), gradient / scale)[0]
            / scale
        )
        best_point = point
        best_objective = objective
        point = point - step
        predicted_decrease = float(gradient @ step / 2)
        if predicted_decrease < TOLERANCE * objective:
            return LinearFit(
                float(point[0]), point[1:].tolist(), objective - predicted_decrease
            )
    return None


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        cells, *columns = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        matrix, (unique_cells, counts) = np.stack(columns), np.unique(
            cells.astype(np.int64), return_counts=True
        )
        blocks = [
            pa.compress(
                matrix.compress(cells == cell, 1).tobytes(), "lz4", asbytes=True
            )
            for cell in unique_cells
        ]
        yield pa.record_batch({"cell": unique_cells, "rows": counts, "block": blocks})


def _compute_derivatives(
    point: np.ndarray, class_weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row with the weighted log loss, gradient and Hessian at ``point``, summed over all blocks."""
    size = len(point)
    loss = 0.0
    gradient = np.zeros(size)
    hessian = np.zeros((size, size))
    for batch in batches:
        for num_rows, block in zip(batch["rows"].to_pylist(), batch["block"]):
            buffer = pa.decompress(block.as_buffer(), 8 * (size + 1) * num_rows, "lz4")
            matrix = np.frombuffer(buffer).reshape(size + 1, num_rows)
            labels, x = matrix[0], matrix[1:]
            weight = class_weights[labels.astype(np.intp)]
            margin = point @ x
            softplus = np.logaddexp(0, margin)
            loss += weight @ (softplus - labels * margin)
            gradient += x @ (weight * (np.exp(margin - softplus) - labels))
            weighted_x = x * np.sqrt(weight * np.exp(margin - 2 * softplus))
            hessian += weighted_x @ weighted_x.T
    yield pa.record_batch(
        {"sums": [np.concatenate([[loss], gradient, hessian.ravel()])]}
    )
