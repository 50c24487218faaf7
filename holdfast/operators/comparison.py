"""Comparisons of churned and retained customers: churn rates by segment, t-tests and distributions."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    explode,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

from holdfast.functions.moments import mean, sample_deviation
from holdfast.functions.quality import (
    SIGNIFICANCE_LEVEL,
    significance_stars,
    two_sided_p_value,
)
from holdfast.functions.values import clamp_near_zero
from holdfast.operators.columns import unpivot_measures
from holdfast.operators.ranking import single_partition_rank, with_rank_by_score
from holdfast.schema import LABEL
from holdfast.session import materialize

DENSITY_GRID_POINTS = 200


def compute_churn_rates(
    df: DataFrame, label: Column, variables: Sequence[str]
) -> DataFrame:
    """Compute and rank the churn rate for each level of each variable, with the overall rate, in a single scan."""
    levels = df.select(
        label.alias(LABEL),
        *(col(name).cast("string").alias(name) for name in variables),
    )
    counts = materialize(
        levels.unpivot([LABEL], list(variables), "variable", "level")
        .groupBy("variable", "level")
        .agg(count(LABEL).alias("customers"), F.sum(LABEL).alias("churned"))
    )
    # The counts still include null levels, so each variable counts every customer exactly once.
    overall_rate = counts.agg(try_divide(F.sum("churned"), F.sum("customers"))).scalar()
    rates = counts.filter(col("level").isNotNull()).withColumn(
        "churn_rate", try_divide("churned", "customers")
    )
    return with_rank_by_score(
        rates, col("churn_rate"), "level", within=["variable"]
    ).select(
        "variable",
        "level",
        "customers",
        "churn_rate",
        overall_rate.alias("overall_rate"),
        "rank",
    )


def run_t_tests(df: DataFrame, label: Column, measures: Sequence[str]) -> DataFrame:
    """Run a pooled-variance t-test and compute Cohen's d for each measure, comparing label 1 with label 0."""
    values = unpivot_measures(df.withColumn(LABEL, label), measures, keep=[LABEL])
    groups = {
        name: when(col(LABEL) == flag, col("value"))
        for name, flag in (("churned", 1), ("retained", 0))
    }
    moments = values.groupBy("measure").agg(
        *(
            aggregate(value).alias(f"{group}_{name}")
            for name, aggregate in (
                ("n", count),
                ("mean", mean),
                ("std", sample_deviation),
            )
            for group, value in groups.items()
        )
    )

    n1 = col("churned_n")
    n0 = col("retained_n")
    t = col("t_statistic")
    p = col("p_value")
    degrees_of_freedom = n1 + n0 - 2
    sum_of_squares = (n1 - 1) * col("churned_std") ** 2 + (n0 - 1) * col(
        "retained_std"
    ) ** 2
    effect_size = try_divide(
        col("difference"), sqrt(try_divide(sum_of_squares, degrees_of_freedom))
    )
    return (
        moments.filter((n1 > 0) & (n0 > 0))
        .withColumn("difference", col("churned_mean") - col("retained_mean"))
        .withColumn("t_statistic", effect_size / sqrt(1 / n1 + 1 / n0))
        .withColumn("p_value", two_sided_p_value(t, degrees_of_freedom))
        .withColumns(
            {
                "cohens_d": coalesce(effect_size, lit(0.0)),
                "significant": (p < SIGNIFICANCE_LEVEL).eqNullSafe(True),
                "stars": significance_stars(p),
                "rank": single_partition_rank(
                    p.asc_nulls_last(), F.abs(t).desc(), "measure"
                ),
            }
        )
    )


def compute_histogram(df: DataFrame, group: str, column: str) -> DataFrame:
    """Return the count and within-group share of each integer value of ``column``. ``group`` must be low-cardinality."""
    counts = _count_values_by_group(df, group, column)
    group_sizes = counts.groupBy(group).agg(F.sum("customers").alias("size"))
    density = (col("customers") / col("size")).alias("density")
    return counts.join(group_sizes, group).select(group, column, "customers", density)


def estimate_kernel_density(
    df: DataFrame, group: str, column: str, num_points: int = DENSITY_GRID_POINTS
) -> DataFrame:
    """Compute a Gaussian kernel density estimate per group, using Scott's rule for the bandwidth.

    All groups share one evenly spaced grid spanning all values. Kernels are summed over the distinct values,
    weighted by their counts, rather than over individual rows.
    """
    counts = materialize(_count_values_by_group(df, group, column))
    value = col(column).cast("double")
    weight = col("customers")
    n = col("n")
    low, high = (
        lit(bound).cast("double")
        for bound in counts.agg(F.min(value), F.max(value)).first()
    )

    group_stats = counts.groupBy(group).agg(
        F.sum(weight).alias("n"),
        (F.sum(weight * value) / F.sum(weight)).alias("mean"),
        count("*").alias("distinct"),
    )
    stddev = sqrt(F.sum(weight * (value - col("mean")) ** 2) / (n - 1))
    bandwidths = (
        counts.join(group_stats.filter(col("distinct") > 1), group)
        .groupBy(group, "n")
        .agg((stddev * n**-0.2).alias("bandwidth"))
    )

    bandwidth = col("bandwidth")
    kernel = exp(-0.5 * ((col("point") - value) / bandwidth) ** 2) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    return (
        counts.join(bandwidths, group)
        .withColumn("grid_no", explode(sequence(lit(0), lit(num_points - 1))))
        .withColumn("point", low + col("grid_no") * (high - low) / (num_points - 1))
        .groupBy(group, "grid_no", "point", "bandwidth")
        .agg(clamp_near_zero(F.sum(weight * kernel / n), 1e-12).alias("density"))
    )


def _count_values_by_group(df: DataFrame, group: str, column: str) -> DataFrame:
    return (
        df.dropna(subset=[group, column])
        .groupBy(group, column)
        .agg(count("*").alias("customers"))
    )
