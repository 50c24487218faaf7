"""Data drift between a model's training data and incoming records, measured by the population stability index (PSI)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    greatest,
    isnull,
    lit,
    log,
    try_divide,
    when,
)

from holdfast.functions.values import number
from holdfast.operators.columns import explode_named_rows
from holdfast.operators.outliers import value_counts
from holdfast.operators.preparation import count_levels
from holdfast.operators.ranking import with_running_totals

NUM_BINS = 10
# Lower bound on bin shares, so an empty bin makes a large but finite contribution to the PSI.
MIN_BIN_SHARE = 0.0001


def compute_population_stability(
    baseline: DataFrame,
    incoming: DataFrame,
    measures: Sequence[str],
    categories: Sequence[str],
) -> DataFrame:
    """Compute the PSI of each attribute. The result is empty if either input is empty.

    The output columns are ``attribute, stability_index, baseline_missing, incoming_missing, unseen_rows``.

    Measures are binned at the baseline's exact deciles. Categories get one bin per baseline level, plus one for all
    unseen levels. Missing values get their own bin. Levels are never collected to the driver, so any cardinality works.
    """
    row_counts = {"baseline": baseline.count(), "incoming": incoming.count()}
    sides = {"baseline": baseline, "incoming": incoming}
    tagged_dfs = (
        df.select(lit(side).alias("side"), *measures, *categories)
        for side, df in sides.items()
    )
    combined = DataFrame.union(*tagged_dfs)
    side_counts = [
        F.sum(when(col("side") == side, col("times")).otherwise(0)).alias(side)
        for side in sides
    ]

    edges = compute_decile_edges(baseline, measures)
    bins = {name: {"level": _bin_index(name, edges.get(name, []))} for name in measures}
    binned = combined.select(
        "side", lit(1).alias("times"), explode_named_rows("attribute", bins)
    )
    measure_bins = (
        binned.groupBy("attribute", "level")
        .agg(*side_counts)
        .withColumn("unseen", lit(False))
    )

    level_counts = (
        count_levels(combined, categories, by=["side"])
        .groupBy("attribute", "level")
        .agg(*side_counts)
    )
    is_unseen = col("level").isNotNull() & (col("baseline") == 0)
    bin_key = when(is_unseen, "").otherwise(col("level")).alias("level")
    grouped_levels = level_counts.groupBy(
        "attribute", bin_key, is_unseen.alias("unseen")
    )
    level_bins = grouped_levels.agg(*(F.sum(side).alias(side) for side in sides))

    shares = {side: try_divide(side, lit(count)) for side, count in row_counts.items()}
    expected, actual = (
        greatest(share, lit(MIN_BIN_SHARE)) for share in shares.values()
    )
    return (
        level_bins.unionByName(
            measure_bins.withColumn("level", col("level").cast("string"))
        )
        .filter(lit(all(row_counts.values())))
        .groupBy("attribute")
        .agg(
            F.sum((actual - expected) * log(actual / expected)).alias(
                "stability_index"
            ),
            *(
                F.sum(share * isnull("level").cast("int")).alias(f"{side}_missing")
                for side, share in shares.items()
            ),
            F.sum(when(col("unseen"), col("incoming")).otherwise(0)).alias(
                "unseen_rows"
            ),
        )
    )


def compute_decile_edges(
    df: DataFrame, measures: Sequence[str]
) -> dict[str, list[float]]:
    """Return the nine exact (nearest-rank) decile edges of each measure that has non-null values."""
    totals = with_running_totals(
        value_counts(df, measures), ["value"], ["times"], ["measure"]
    )
    edges = (
        F.min(expr(f"if(times_through * {NUM_BINS} >= times_total * {k}, value, NULL)"))
        for k in range(1, NUM_BINS)
    )
    return dict(totals.groupBy("measure").agg(array(*edges)).collect())


def _bin_index(measure: str, edges: Sequence[float]) -> Column:
    """Return the measure's bin index, or null if its value is missing."""
    index_sql = " + ".join(f"int(`{measure}` > {edge!r}D)" for edge in edges) or "0"
    return when(number(measure).isNotNull(), expr(index_sql))
