"""Impute missing values and encode categories using parameters that are fitted once and then reused.

For measures, zero, null and NaN all count as missing and are imputed with the mean of the remaining values. For
categories, only null counts as missing and is imputed with the mode. One-hot encoding drops each category's first
level. Levels are compared without normalization and sorted by code point.
"""

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    min_by,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from holdfast.functions.values import (
    typed_literal,
    collect_matching_names,
    drop_null_names,
)
from holdfast.operators.columns import aggregate_per_measure, create_small_df
from holdfast.schema import CATEGORIES, CUSTOMER_ID, LABEL, MEASURES
from holdfast.session import run_concurrently

# Levels become model features, so they are stored with the model. A cardinality above this default limit is
# assumed to mean that a categorical column contains free text.
MAX_LEVELS = 10_000


@dataclass(frozen=True)
class Fills:
    """The imputation value for each column; None if the column had no values to fit on."""

    numbers: dict[str, float | None]
    texts: dict[str, str | None]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        measures: Sequence[str] = MEASURES,
        categories: Sequence[str] = CATEGORIES,
    ) -> Self:
        """Fit only the fill values. Supports any number of levels."""
        modes = (
            count_levels(df, categories)
            .dropna()
            .groupBy("attribute")
            .agg(_most_frequent_level())
        )
        measure_stats, modes = run_concurrently(
            df.sparkSession,
            [partial(_compute_measure_means, df, measures), modes.collect],
        )
        return cls(
            numbers={name: stats["mean"] for name, stats in measure_stats.items()},
            texts=dict.fromkeys(categories)
            | {row.attribute: row.fill_text for row in modes},
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Impute missing values. Measures are cast to double; categories remain strings."""
        imputed_cols = {
            name: coalesce(name, lit(fill_value))
            for name, fill_value in (self.numbers | self.texts).items()
        }
        return _normalize_measures(df, self.numbers).withColumns(imputed_cols)


@dataclass(frozen=True)
class Preparation:
    """Parameters shared by training and scoring: fill values, sorted category levels and missing value counts."""

    fills: Fills
    levels: dict[str, list[str]]
    gaps: dict[str, int]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        measures: Sequence[str] = MEASURES,
        categories: Sequence[str] = CATEGORIES,
        max_levels: int = MAX_LEVELS,
    ) -> Self:
        """Fit the parameters on ``df``, scanning each column once.

        Raises ``ValueError`` if the categories have more than ``max_levels`` levels in total; levels are never
        truncated. Use :class:`Fills` to fit only the fill values, for any number of levels.
        """
        limited_counts_df = count_levels(df, categories).limit(max_levels + 1)
        measure_stats, level_rows = run_concurrently(
            df.sparkSession,
            [partial(_compute_measure_means, df, measures), limited_counts_df.collect],
        )
        if len(level_rows) > max_levels:
            raise ValueError(
                f"the categories have more than {max_levels} levels; clean them, or raise max_levels"
            )

        means = {name: stats["mean"] for name, stats in measure_stats.items()}
        missing_counts = {name: stats["gaps"] for name, stats in measure_stats.items()}
        levels, modes = {}, {}
        for name in categories:
            level_counts = {
                row.level: row.times for row in level_rows if row.attribute == name
            }
            missing_counts[name] = level_counts.pop(None, 0)
            levels[name] = sorted(level_counts)
            modes[name] = max(levels[name], key=level_counts.get, default=None)
        return cls(Fills(means, modes), levels, missing_counts)

    def to_document(self) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def from_document(cls, document: dict[str, Any]) -> Self:
        return cls(Fills(**document["fills"]), document["levels"], document["gaps"])

    @property
    def encoded_levels(self) -> dict[str, list[str]]:
        """The levels that have a one-hot indicator. The first level is the baseline, encoded as all zeros."""
        return {name: levels[1:] for name, levels in self.levels.items()}

    def active_indicators(self) -> Column:
        """Return the sorted names of the one-hot indicators that are 1 for an imputed row."""
        names = (
            when(col(name).isin(levels), concat(lit(f"{name}_"), name))
            for name, levels in self.encoded_levels.items()
        )
        return sort_array(drop_null_names(names))

    def unseen_categories(self) -> Column:
        """Return the categories in which an imputed row has a level not seen during training."""
        return collect_matching_names(
            {
                name: isnotnull(name) & ~col(name).isin(known_levels)
                for name, known_levels in self.levels.items()
            }
        )

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return the fitted parameters as a DataFrame with one row per attribute."""
        rows = [
            {
                "attribute": name,
                "fill_number": self.fills.numbers.get(name),
                "fill_text": self.fills.texts.get(name),
                "replaced": missing_count,
                "base_level": next(iter(self.levels.get(name, ())), None),
                "encoded_levels": self.encoded_levels.get(name),
            }
            for name, missing_count in self.gaps.items()
        ]
        schema = (
            "attribute string, fill_number double, fill_text string, replaced bigint, "
            "base_level string, encoded_levels array<string>"
        )
        return create_small_df(spark, rows, schema)


def encode_ordinal(category: str, levels: Sequence[str]) -> Column:
    """Return the 1-based index of the row's level in ``levels``, or 0 if it is not found."""
    return coalesce(
        array_position(typed_literal(list(levels), "array<string>"), col(category)),
        lit(0),
    ).cast("int")


def get_one_hot_names(encoded_levels: dict[str, list[str]]) -> list[str]:
    return [
        f"{name}_{level}" for name, levels in encoded_levels.items() for level in levels
    ]


def encode_one_hot(encoded_levels: dict[str, list[str]]) -> Column:
    """Return an array of 0/1 indicators in the order of :func:`get_one_hot_names`."""
    segments = []
    for name, levels in encoded_levels.items():
        position = encode_ordinal(name, levels)
        run_lengths = (
            (0, position - 1),
            (1, (position > 0).cast("int")),
            (0, len(levels) - position),
        )
        segments += [array_repeat(lit(value), length) for value, length in run_lengths]
    return concat(*segments)


def build_feature_table(
    imputed_df: DataFrame,
    numeric_cols: Sequence[str],
    encoded_levels: dict[str, list[str]],
) -> DataFrame:
    """Select the customer id, the label and one column per feature.

    Column names are case-insensitive, so on a collision 'card_category_GOLD' is followed by 'card_category_Gold_'.
    """
    used_names, indicators = set(), []
    for category, levels in encoded_levels.items():
        for level in levels:
            name = f"{category}_{level}"
            while name.lower() in used_names:
                name += "_"
            used_names.add(name.lower())
            indicators.append(col(category).eqNullSafe(level).cast("int").alias(name))
    return imputed_df.select(CUSTOMER_ID, LABEL, *numeric_cols, *indicators)


def compute_out_of_fold_fill_values(
    df: DataFrame,
    num_folds: int,
    measures: Sequence[str] = MEASURES,
    categories: Sequence[str] = CATEGORIES,
) -> DataFrame:
    """Compute the fill value for each ``fold`` and attribute from the rows of all other folds.

    Rows are aggregated by fold first, so only those partial aggregates are replicated to the other folds.
    """
    all_folds = sequence(lit(1), lit(num_folds))
    measure_aggs = (
        struct(
            lit(name).alias("attribute"),
            count(name).alias("times"),
            F.sum(name).alias("total"),
        )
        for name in measures
    )
    fold_totals_df = (
        _normalize_measures(df, measures)
        .groupBy("fold")
        .agg(array(*measure_aggs).alias("sums"))
        .select("fold", inline("sums"))
    )
    out_of_fold_df = (
        fold_totals_df.unionByName(
            count_levels(df, categories, by=["fold"]).dropna(), allowMissingColumns=True
        )
        .withColumn("fold", explode(array_remove(all_folds, col("fold"))))
        .groupBy("fold", "attribute", "level")
        .agg(F.sum("times").alias("times"), F.sum("total").alias("total"))
    )
    # Add a zero-count row for every fold and attribute so that those with no values still appear in the result.
    placeholder_rows = [
        {"attribute": name, "times": 0} for name in (*measures, *categories)
    ]
    placeholder_df = create_small_df(
        df.sparkSession, placeholder_rows, "attribute string, times bigint"
    )
    return (
        out_of_fold_df.unionByName(
            placeholder_df.withColumn("fold", explode(all_folds)),
            allowMissingColumns=True,
        )
        .groupBy("fold", "attribute")
        .agg(
            try_divide(F.sum("total"), F.sum("times")).alias("fill_number"),
            _most_frequent_level(),
            F.sum("times").alias("values_used"),
        )
    )


def _normalize_measures(df: DataFrame, measures: Iterable[str]) -> DataFrame:
    """Cast the measures to double and replace zero and NaN with null."""
    return df.withColumns(
        {name: expr(f"nullif(nanvl(double(`{name}`), 0), 0)") for name in measures}
    )


def _compute_measure_means(
    df: DataFrame, measures: Sequence[str]
) -> dict[str, dict[str, Any]]:
    # Clamp to [min, max]: rounding error can shift a constant column's mean, and imputing it would add variance.
    mean_template = "least(greatest(avg({}), min({})), max({}))"
    return aggregate_per_measure(
        _normalize_measures(df, measures),
        measures,
        mean=mean_template,
        gaps="count(*) - count({})",
    )


def count_levels(
    df: DataFrame, categories: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count each ``level`` of each ``attribute``. Aggregating before the unpivot needs only one lookup per row."""
    combinations_df = df.groupBy(*by, *categories).count()
    levels_df = combinations_df.unpivot(
        [*by, "count"], list(categories), "attribute", "level"
    )
    return levels_df.groupBy(*by, "attribute", "level").agg(
        F.sum("count").alias("times")
    )


def _most_frequent_level() -> Column:
    return min_by("level", struct(-col("times"), "level")).alias("fill_text")
