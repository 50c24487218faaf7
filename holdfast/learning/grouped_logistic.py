"""Fit a small logistic regression per group, sharing each pass over the data across any number of groups.

Class weights are balanced. The objective is the weighted sum of log losses plus half the sum of squared coefficients
(L2 penalty); the intercept is not penalised. Each Newton step is a single grouped aggregation of the gradient and
Hessian, so large groups are spread across many tasks and the model state stays in a DataFrame throughout.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, exp, greatest, lit, log, when

from holdfast.operators.skew import join_group_values
from holdfast.session import materialize
from holdfast.workers import ship_package

MAX_ITERATIONS = 100
# A fit has converged when the next step's predicted relative decrease in the objective is below this value.
TOLERANCE = 1e-8


def fit_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    feature_cols: Sequence[str],
    churned: Column,
) -> DataFrame:
    """Fit a logistic regression for each group that contains both classes.

    Returns the group columns with ``n``, ``intercept``, ``weights`` (one per feature) and ``objective``.
    """
    ship_package(df.sparkSession)
    group_cols = list(group_cols)
    size = len(feature_cols) + 1
    # ``trial_*`` holds the coefficients to evaluate next, ``best_*`` those with the lowest ``objective`` so far.
    trial_cols = _make_indexed_names("trial", size)
    best_cols = _make_indexed_names("best", size)
    initial_state = dict.fromkeys(trial_cols + best_cols, lit(0.0)) | {
        "objective": lit(float("inf")),
        "active": lit(True),
    }
    row_exprs, agg_exprs = _build_derivative_exprs(feature_cols)

    train_df = df.select(
        *group_cols, *feature_cols, churned.alias("_churned")
    ).persist()
    try:
        counts_df = train_df.groupBy(*group_cols).agg(
            F.count("*").alias("n"), count_if("_churned").alias("n_churned")
        )
        state_df = materialize(
            counts_df.where("n_churned BETWEEN 1 AND n - 1").withColumns(initial_state)
        )
        for _ in range(MAX_ITERATIONS):
            active_df = state_df.where("active").select(
                *group_cols, "n", "n_churned", *trial_cols
            )
            if not (num_active := active_df.count()):
                weights = array(*best_cols[1:]).alias("weights")
                return state_df.select(
                    *group_cols,
                    "n",
                    col(best_cols[0]).alias("intercept"),
                    weights,
                    "objective",
                )
            trial_df = join_group_values(
                train_df, active_df, group_cols, "n", num_active
            )
            for columns in row_exprs:
                trial_df = trial_df.withColumns(columns)
            evaluated_df = state_df.join(
                trial_df.groupBy(*group_cols).agg(*agg_exprs), group_cols, "left"
            )
            state_df = materialize(
                evaluated_df.mapInPandas(
                    partial(_apply_newton_step, size, state_df.columns), state_df.schema
                )
            )
    finally:
        train_df.unpersist()
    raise RuntimeError(
        f"{num_active} logistic fit(s) did not converge in {MAX_ITERATIONS} steps"
    )


def _build_derivative_exprs(
    feature_cols: Sequence[str],
) -> tuple[list[dict[str, Column]], list[Column]]:
    """Build the per-row columns, to be added in order, and the aggregates for the loss, gradient and Hessian."""
    x = [lit(1.0), *map(col, feature_cols)]
    churned, margin, weight, probability = map(
        col, ("_churned", "_margin", "_weight", "_fitted")
    )
    class_size = when(churned, col("n_churned")).otherwise(col("n") - col("n_churned"))
    row_exprs = [
        {"_margin": sum(col(f"trial_{i}") * value for i, value in enumerate(x))},
        {"_fitted": 1 / (1 + exp(-margin)), "_weight": col("n") / (2 * class_size)},
        {
            "_slope": weight * (probability - churned.cast("double")),
            "_bend": weight * probability * (1 - probability),
        },
    ]
    # Numerically stable log loss: stays finite even for a large margin with the wrong sign.
    loss = greatest(when(churned, -margin).otherwise(margin), lit(0.0)) - log(
        greatest(probability, 1 - probability)
    )
    pairs = combinations_with_replacement(x, 2)
    return row_exprs, [
        F.sum(weight * loss).alias("loss"),
        *(F.sum(col("_slope") * a).alias(f"gradient_{i}") for i, a in enumerate(x)),
        *(
            F.sum(col("_bend") * a * b).alias(f"hessian_{i}")
            for i, (a, b) in enumerate(pairs)
        ),
    ]


def _apply_newton_step(
    size: int, columns: list[str], frames: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Take a Newton step where the trial point improved the objective; otherwise backtrack by halving the step."""
    trial_cols = _make_indexed_names("trial", size)
    best_cols = _make_indexed_names("best", size)
    penalty_mask = np.arange(size) > 0
    triu_idx = np.triu_indices(size)
    for pdf in frames:
        point = pdf[trial_cols].to_numpy()
        best_point = pdf[best_cols].to_numpy()
        trial_objective = (
            pdf["loss"].to_numpy() + (penalty_mask * point**2).sum(axis=1) / 2
        )
        improved = trial_objective <= pdf["objective"].to_numpy()

        gradient = (
            pdf[_make_indexed_names("gradient", size)].fillna(0).to_numpy()
            + penalty_mask * point
        )
        hessian = np.zeros((len(pdf), size, size))
        hessian[:, *triu_idx] = hessian[:, *triu_idx[::-1]] = pdf[
            _make_indexed_names("hessian", len(triu_idx[0]))
        ].fillna(0)
        # A tiny ridge term on the intercept keeps the system non-singular when the curvature is zero.
        step = np.linalg.solve(
            hessian + np.diag(penalty_mask + 1e-12), gradient[..., None]
        )[..., 0]
        converged = improved & (
            (gradient * step).sum(axis=1) / 2 < TOLERANCE * trial_objective
        )

        pdf[trial_cols + best_cols] = np.where(
            improved[:, None],
            np.hstack([point - step, point]),
            np.hstack([(point + best_point) / 2, best_point]),
        )
        yield pdf.assign(
            objective=np.fmin(trial_objective, pdf["objective"]),
            active=pdf["active"] & ~converged,
        )[columns]


def _make_indexed_names(prefix: str, count: int) -> list[str]:
    return [f"{prefix}_{i}" for i in range(count)]
