"""Data quality checks: missing values, 'Unknown' entries and duplicate records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, lower, xxhash64

from holdfast.functions.values import number
from holdfast.operators.columns import (
    get_numeric_columns,
    explode_named_rows,
    get_string_columns,
)
from holdfast.operators.ranking import single_partition_rank
from holdfast.operators.skew import join_group_values
from holdfast.session import materialize


def build_column_profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its ordinal position, kind (text or numeric) and missing value count."""
    string_cols = get_string_columns(df)
    counts_df = df.agg(
        count("*").alias("_rows"),
        *(
            count(value).alias(name)
            for name, value in _columns_with_nan_as_null(df).items()
        ),
    )
    profiles = {
        name: {
            "ordinal": lit(ordinal),
            "kind": lit("text" if name in string_cols else "numeric"),
            "columns_of_kind": lit(
                len(string_cols)
                if name in string_cols
                else len(df.columns) - len(string_cols)
            ),
            "row_count": col("_rows"),
            "missing_count": col("_rows") - col(name),
        }
        for ordinal, name in enumerate(df.columns, 1)
    }
    return counts_df.select(explode_named_rows("column_name", profiles))


def count_unknown_values(df: DataFrame, analysed_columns: int) -> DataFrame:
    """Count 'Unknown' placeholders for missing data (case-insensitive) in each string column that has any.

    ``total_percent`` is their total as a percentage of the cells in a table with ``analysed_columns`` columns.
    """
    string_cols = get_string_columns(df)
    row_count = col("_rows")
    unknown_count = col("unknown_count")
    counts_df = df.agg(
        count("*").alias("_rows"),
        *(count_if(lower(name) == "unknown").alias(name) for name in string_cols),
    )
    return (
        counts_df.withColumn("_all", sum(col(name) for name in string_cols))
        .unpivot(["_rows", "_all"], string_cols, "column_name", "unknown_count")
        .filter(unknown_count > 0)
        .select(
            "column_name",
            unknown_count,
            (100 * unknown_count / row_count).alias("missing_percent"),
            (100 * col("_all") / (analysed_columns * row_count)).alias("total_percent"),
            single_partition_rank(unknown_count.desc(), "column_name").alias("rank"),
        )
    )


def find_duplicate_records(
    df: DataFrame, key: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Return the rows that match a row with a smaller key on all ``compare_cols``; missing values compare equal.

    Records are shuffled as 128-bit fingerprints: for a trillion records, the collision probability is below 1e-14.
    """
    normalized_cols = _columns_with_nan_as_null(df)
    first_key_col = f"first_{key}"
    # xxhash64 skips nulls, so each column's null flag must be hashed as well.
    hash_inputs = [
        *(normalized_cols[name] for name in compare_cols),
        *(normalized_cols[name].isNull() for name in compare_cols),
    ]
    fingerprint_cols = {
        f"_hash_{seed}": xxhash64(lit(seed), *hash_inputs) for seed in (1, 2)
    }
    hashed_df = df.withColumns(fingerprint_cols).select(key, *fingerprint_cols)
    groups_df = hashed_df.groupBy(*fingerprint_cols).agg(
        F.min(key).alias(first_key_col), count("*").alias("group_size")
    )
    duplicate_groups_df = materialize(groups_df.filter(col("group_size") > 1))
    duplicates_df = join_group_values(
        hashed_df,
        duplicate_groups_df,
        list(fingerprint_cols),
        "group_size",
        duplicate_groups_df.count(),
    )
    return duplicates_df.filter(col(key) != col(first_key_col)).select(
        key, first_key_col, "group_size"
    )


def _columns_with_nan_as_null(df: DataFrame) -> dict[str, Column]:
    """Map each column name to an expression for that column, with NaN converted to null."""
    numeric_cols = get_numeric_columns(df)
    return {
        name: number(name) if name in numeric_cols else col(name) for name in df.columns
    }
