"""Feature selection by variance and by correlation with the churn label."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, sqrt, try_divide

from holdfast.functions.moments import pearson_correlation, sample_variance
from holdfast.operators.columns import unpivot_measures, create_small_df
from holdfast.operators.preparation import get_one_hot_names
from holdfast.schema import LABEL

VARIANCE_THRESHOLD = 1e-4
CORRELATION_THRESHOLD = 0.01


def build_feature_report(
    imputed_df: DataFrame,
    numeric_cols: Sequence[str],
    encoded_levels: dict[str, list[str]],
) -> DataFrame:
    """Return each feature's sample variance, its correlation with the label, and whether it is selected (``kept``)."""
    value = col("value")
    stats_df = (
        unpivot_measures(imputed_df, numeric_cols, keep=[LABEL])
        .groupBy(col("measure").alias("feature"))
        .agg(
            sample_variance(value).alias("variance"),
            pearson_correlation(value, col(LABEL)).alias("correlation"),
        )
    )
    if encoded_levels:
        stats_df = stats_df.unionByName(
            _compute_one_hot_stats(imputed_df, list(encoded_levels))
        )

    feature_rows = [
        {"feature": name}
        for name in (*numeric_cols, *get_one_hot_names(encoded_levels))
    ]
    report_df = (
        create_small_df(imputed_df.sparkSession, feature_rows, "feature string")
        .join(stats_df, "feature", "left")
        .withColumns(
            {
                "low_variance": (col("variance") <= VARIANCE_THRESHOLD).eqNullSafe(
                    True
                ),
                "low_correlation": (
                    F.abs("correlation") < CORRELATION_THRESHOLD
                ).eqNullSafe(True),
            }
        )
    )
    return report_df.withColumn("kept", ~col("low_variance") & ~col("low_correlation"))


def get_selected_features(
    report_df: DataFrame,
    numeric_cols: Sequence[str],
    encoded_levels: dict[str, list[str]],
) -> tuple[list[str], dict[str, list[str]]]:
    """Filter ``numeric_cols`` and ``encoded_levels`` to the features selected by :func:`build_feature_report`."""
    selected = {row.feature for row in report_df.filter("kept").collect()}
    selected_levels = {
        name: [level for level in levels if f"{name}_{level}" in selected]
        for name, levels in encoded_levels.items()
    }
    return [name for name in numeric_cols if name in selected], selected_levels


def _compute_one_hot_stats(
    imputed_df: DataFrame, categorical_cols: list[str]
) -> DataFrame:
    """Compute each one-hot feature's variance and label correlation from level counts, without encoding the data."""
    category_window = Window.partitionBy("category")
    counts_df = (
        imputed_df.unpivot([LABEL], categorical_cols, "category", "level")
        .groupBy("category", "level")
        .agg(
            count("*").cast("double").alias("ones"),
            F.sum(LABEL).cast("double").alias("both"),
        )
        .withColumns(
            {
                "n": F.sum("ones").over(category_window),
                "churned": F.sum("both").over(category_window),
            }
        )
    )
    n_level, n_level_churned, n, n_churned = map(col, ("ones", "both", "n", "churned"))
    denominator = sqrt(n_level * (n - n_level) * n_churned * (n - n_churned))
    return counts_df.select(
        concat("category", lit("_"), "level").alias("feature"),
        try_divide(n_level * (n - n_level), n * (n - 1)).alias("variance"),
        try_divide(n * n_level_churned - n_level * n_churned, denominator).alias(
            "correlation"
        ),
    )
