"""Compute quartiles, box plot statistics and outliers using the interquartile range (IQR) rule.

Spark's exact ``percentile`` collects all distinct values of a group in one task. This module instead derives exact
quartiles from cumulative value counts, which stay distributed at any cardinality.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    posexplode,
    when,
)

from holdfast.functions.values import typed_literal, collect_matching_names, number
from holdfast.operators.columns import unpivot_measures
from holdfast.operators.ranking import single_partition_rank, with_running_totals
from holdfast.operators.skew import join_group_values
from holdfast.session import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5

# A KLL sketch of size k has a rank error below 3 / k with 99% confidence. This factor gives a 5x safety margin.
SKETCH_SIZE_TIMES_ERROR = 16
MIN_RANK_ERROR = 0.00025


def value_counts(
    df: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count occurrences (``times``) of each ``value`` per ``measure``. Materialized, as every later step reads it."""
    values_df = df.select(
        *by, posexplode(array(*map(number, measures))).alias("at", "value")
    ).dropna()
    counts_df = values_df.groupBy(*by, "at", "value").agg(count("*").alias("times"))
    return materialize(
        counts_df.withColumn(
            "measure", typed_literal(list(measures), "array<string>")[col("at")]
        ).drop("at")
    )


def compute_quartiles(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, linearly interpolated quartiles and IQR bounds per measure and group of :func:`value_counts`."""
    group_cols = ["measure", *by]
    cumulative_count = col("times_through")
    value = col("value")

    def value_at(position: Column) -> Column:
        return F.min(when(cumulative_count > position, value))

    def quantile(fraction: float) -> Column:
        position = fraction * (col("times_total") - 1)
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    quartiles_df = (
        with_running_totals(counts_df, ["value"], ["times"], group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("times").alias("n"),
            *(quantile(fraction).alias(name) for name, fraction in QUARTILES.items()),
        )
    )
    return quartiles_df.withColumns(_iqr_bound_columns())


def compute_box_plot_stats(
    df: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute quartiles, IQR bounds, whiskers, outlier count, min, max and mean per measure and non-null group."""
    counts_df = value_counts(df, measures, by)
    quartiles_df = materialize(compute_quartiles(counts_df, by))
    value, frequency = col("value"), col("times")
    in_bounds = value.between(col("lower_bound"), col("upper_bound"))
    return (
        join_group_values(
            counts_df, quartiles_df, ["measure", *by], "n", quartiles_df.count()
        )
        .groupBy(*quartiles_df.columns)
        .agg(
            least(F.min(when(in_bounds, value)), col("q1")).alias("whisker_low"),
            greatest(F.max(when(in_bounds, value)), col("q3")).alias("whisker_high"),
            F.sum(when(in_bounds, 0).otherwise(frequency)).alias("outliers"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            (F.sum(value * frequency) / col("n")).alias("mean_value"),
        )
    )


def box_plot(df: DataFrame, measures: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Return the statistics needed to draw a box plot for each measure and group."""
    stats_df = compute_box_plot_stats(df, measures, by)
    return stats_df.select(
        "measure", *by, "n", *QUARTILES, "whisker_low", "whisker_high", "outliers"
    )


def summarize_outliers(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return each measure's exact quartiles and outlier count, ranked by outlier percentage."""
    bound_cols = ["lower_bound", "upper_bound"]
    stat_cols = ["min_value", "max_value", "mean_value"]
    stats_df = compute_box_plot_stats(df, measures)
    summary_df = stats_df.select(
        "measure",
        "n",
        *QUARTILES,
        *bound_cols,
        "outliers",
        _outlier_percent(),
        *stat_cols,
    )
    return summary_df.withColumn(
        "rank", single_partition_rank(desc("outlier_percent"), "measure")
    )


def summarize_outliers_approx(
    df: DataFrame, measures: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Count outliers exactly against approximate KLL quartiles, in two scans and without shuffling the values."""
    if not MIN_RANK_ERROR <= rank_error < 1:
        raise ValueError(
            f"the rank error must lie from {MIN_RANK_ERROR} to below 1, not {rank_error}"
        )
    sketch = kll_sketch_agg_double("value", round(SKETCH_SIZE_TIMES_ERROR / rank_error))
    quartiles_df = (
        unpivot_measures(df, measures)
        .groupBy("measure")
        .agg(
            count("*").alias("n"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            *(
                kll_sketch_get_quantile_double(sketch, lit(fraction)).alias(name)
                for name, fraction in QUARTILES.items()
            ),
        )
    )
    bounds_df = materialize(quartiles_df.withColumns(_iqr_bound_columns()))
    counts_df = df.agg(
        *(
            count_if(condition).alias(name)
            for name, condition in _build_outlier_conditions(
                measures, bounds_df
            ).items()
        )
    )
    outlier_counts_df = counts_df.unpivot([], list(measures), "measure", "outliers")
    return bounds_df.join(outlier_counts_df, "measure").select("*", _outlier_percent())


def with_outlier_flags(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add ``outlier_measures``, the sorted names of the row's outlying measures, and ``outlier_count``."""
    conditions = _build_outlier_conditions(
        sorted(measures), compute_quartiles(value_counts(df, measures))
    )
    # Compute the count independently of the array, so a filter on the count builds arrays only for matching rows.
    outlier_count = sum(
        condition.eqNullSafe(True).cast("int") for condition in conditions.values()
    )
    return df.withColumns(
        {
            "outlier_measures": collect_matching_names(conditions),
            "outlier_count": outlier_count,
        }
    )


def _iqr_bound_columns() -> dict[str, Column]:
    margin = IQR_MULTIPLIER * (col("q3") - col("q1"))
    return {"lower_bound": col("q1") - margin, "upper_bound": col("q3") + margin}


def _outlier_percent() -> Column:
    return (100 * col("outliers") / col("n")).alias("outlier_percent")


def _build_outlier_conditions(
    measures: Sequence[str], bounds_df: DataFrame
) -> dict[str, Column]:
    """Build an outlier condition for each measure from a DataFrame with one row of IQR bounds per measure."""
    bounds = {
        row.measure: (row.lower_bound, row.upper_bound) for row in bounds_df.collect()
    }
    return {
        name: ~number(name).between(*bounds[name]) if name in bounds else lit(False)
        for name in measures
    }
