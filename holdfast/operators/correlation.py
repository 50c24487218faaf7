"""Pairwise-complete Pearson correlations: each pair uses the rows where both columns are non-null."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations, combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    greatest,
    inline,
    least,
    sqrt,
    struct,
    try_divide,
    when,
)

from holdfast.functions.values import number
from holdfast.operators.columns import create_small_df
from holdfast.operators.ranking import top

REDUNDANCY_THRESHOLD = 0.85
CENTRING_SAMPLE_ROWS = 1000


def compute_correlations(df: DataFrame, pairs: Iterable[tuple[str, str]]) -> DataFrame:
    """Return ``variable_a, variable_b, n, correlation`` per column pair. The correlation is null if either is constant.

    A single scan covers all pairs: each batch takes a few matrix products, and each task emits one row of moments per
    pair. Values are centred on the medians of the first rows. The result is mathematically independent of the centre,
    but a typical value minimises floating-point error.
    """
    pairs = list(pairs)
    names = list(dict.fromkeys(name for pair in pairs for name in pair))
    x, y = ([names.index(name) for name in side] for side in zip(*pairs))
    numeric_df = df.select(*(number(name).alias(name) for name in names))
    sample_columns = (
        column.drop_null()
        for column in numeric_df.limit(CENTRING_SAMPLE_ROWS).toArrow().columns
    )
    centres = np.array(
        [[np.median(column) if len(column) else 0.0] for column in sample_columns]
    )

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Entry [a, b] of each matrix is a statistic of column a over the rows where column b is also non-null.
        sums, (mins, maxs) = np.zeros((4, len(names), len(names))), np.full(
            (2, len(names), len(names)), np.nan
        )
        for batch in batches:
            raw = np.stack(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            not_null = (~np.isnan(raw)).astype(float)
            centred = np.nan_to_num(raw - centres)
            sums += [
                not_null @ not_null.T,
                centred @ not_null.T,
                centred**2 @ not_null.T,
                centred @ centred.T,
            ]
            # Min and max detect constant columns exactly, and need no further updates once they differ.
            for b in np.flatnonzero(~(mins < maxs).all(0)):
                candidates = np.column_stack(
                    [raw[:, not_null[b] > 0], mins[:, b], maxs[:, b]]
                )
                mins[:, b], maxs[:, b] = np.fmin.reduce(candidates, 1), np.fmax.reduce(
                    candidates, 1
                )
        n, total, sum_squares, sum_products = sums
        moments = {
            "pair": np.arange(len(pairs)),
            "n": n[x, y],
            "xy": sum_products[x, y],
        }
        for side, indices in (("x", (x, y)), ("y", (y, x))):
            moments |= {side: total[indices], side * 2: sum_squares[indices]}
            moments |= {f"{side}_low": mins[indices], f"{side}_high": maxs[indices]}
        yield pa.record_batch(
            {
                name: pa.array(column, from_pandas=True)
                for name, column in moments.items()
            }
        )

    fields = [
        "n",
        "xy",
        *(
            name
            for side in "xy"
            for name in (side, side * 2, f"{side}_low", f"{side}_high")
        ),
    ]
    per_task = numeric_df.mapInArrow(
        compute_moments,
        ", ".join(["pair bigint", *(f"{name} double" for name in fields)]),
    )
    xy, xx, yy = (
        F.sum(a + b) - try_divide(F.sum(a) * F.sum(b), F.sum("n"))
        for a, b in ("xy", "xx", "yy")
    )
    has_variance = (F.min("x_low") < F.max("x_high")) & (
        F.min("y_low") < F.max("y_high")
    )
    unclamped = when(has_variance, try_divide(xy, sqrt(xx * yy)))
    correlation = (
        when(unclamped > 1, 1.0)
        .when(unclamped < -1, -1.0)
        .otherwise(unclamped)
        .alias("correlation")
    )
    correlations = per_task.groupBy("pair").agg(
        F.sum("n").cast("bigint").alias("n"), correlation
    )
    pair_rows = [
        {"pair": pair_id, "variable_a": a, "variable_b": b}
        for pair_id, (a, b) in enumerate(pairs)
    ]
    pairs_df = create_small_df(
        df.sparkSession, pair_rows, "pair bigint, variable_a string, variable_b string"
    )
    return pairs_df.join(correlations, "pair", "left").fillna({"n": 0}).drop("pair")


def compute_correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the correlation of every ordered pair of ``columns`` by computing the upper triangle and mirroring it."""
    upper_triangle = compute_correlations(df, combinations_with_replacement(columns, 2))
    mirrored = struct(
        col("variable_b").alias("variable_a"), col("variable_a").alias("variable_b")
    )
    ordered_pairs = array_distinct(array(struct("variable_a", "variable_b"), mirrored))
    return upper_triangle.select(inline(ordered_pairs), "n", "correlation")


def get_top_correlations(correlations: DataFrame, target: str, count: int) -> DataFrame:
    """Return the ``count`` measures in ``correlations`` with the highest absolute correlation with ``target``."""
    measures = correlations.where(
        (col("variable_b") == target) & (col("variable_a") != target)
    )
    non_null = measures.dropna(subset="correlation").withColumnRenamed(
        "variable_a", "measure"
    )
    return top(non_null, count, F.abs("correlation").desc(), "measure").select(
        "rank", "measure", "correlation"
    )


def find_redundant_pairs(
    df: DataFrame, measures: Sequence[str], threshold: float = REDUNDANCY_THRESHOLD
) -> DataFrame:
    """Return highly correlated pairs. ``drop_measure`` is whichever of the two comes later in ``measures``."""
    redundant = compute_correlations(df, combinations(measures, 2)).where(
        F.abs("correlation") > threshold
    )
    return redundant.select(
        least("variable_a", "variable_b").alias("measure_a"),
        greatest("variable_a", "variable_b").alias("measure_b"),
        "correlation",
        col("variable_b").alias("drop_measure"),
    )
