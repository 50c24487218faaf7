"""Readers that load the input tables and enforce their declared schemas."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    when,
)

from holdfast.functions.labels import has_valid_flag, training_label
from holdfast.operators.columns import to_source_names
from holdfast.schema import (
    ATTRIBUTES,
    CUSTOMER_ID,
    LABEL,
    LEAKAGE_COLUMNS,
    TABLE_SCHEMAS,
    to_ddl,
    require_columns,
)
from holdfast.sources import files
from holdfast.sources.store import read_published

# Lowercase CSV header aliases, mapped to their canonical column names.
_LONG_SCORE_NAME = (
    "naive_bayes_classifier_attrition_flag_card_category_contacts_count_12_mon_"
    "dependent_count_education_level_months_inactive_12_mon"
)
CSV_ALIASES = {
    f"{_LONG_SCORE_NAME}_1": "naive_bayes_1",
    f"{_LONG_SCORE_NAME}_2": "naive_bayes_2",
    "recall": "recall_score",
    "precision": "precision_score",
}

# Columns that are filled with nulls when missing from the input.
OPTIONAL_COLUMNS = {
    "card_customers": LEAKAGE_COLUMNS,
    "experiment_runs": (
        "feature_selection",
        "feature_engineering",
        "accuracy",
        "f1",
        "device",
    ),
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, falling back to ``<table_name>.csv`` (file or directory)."""
    return _conform_to_schema(_read_raw_table(spark, data_dir, table_name), table_name)


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_customers")


def read_scoring_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ID and available attributes of the customers to score, accepting source or display column names."""
    raw_df = to_source_names(_read_raw_table(spark, data_dir, "card_customers"))
    require_columns(raw_df, [CUSTOMER_ID], "card_customers")
    schema = TABLE_SCHEMAS["card_customers"]
    input_cols = {column.lower() for column in raw_df.columns}
    return raw_df.select(
        *(
            col(c).cast(schema[c]).alias(c)
            for c in (CUSTOMER_ID, *ATTRIBUTES)
            if c in input_cols
        )
    )


def read_scores(
    spark: SparkSession, data_dir: str, scores_path: str | None = None
) -> DataFrame:
    """Read a scoring job's output from ``scores_path`` if set, otherwise the ``churn_scores`` input table."""
    if scores_path is None:
        return read_table(spark, data_dir, "churn_scores")
    scores_df = read_published(spark, scores_path).withColumnRenamed(
        "probability", "churn_probability"
    )
    if "customer_name" not in scores_df.columns:
        scores_df = scores_df.withColumn("customer_name", lit(None))
    return _conform_to_schema(scores_df, "churn_scores")


def read_labelled_customers(
    spark: SparkSession, data_dir: str, valid_flags_only: bool = False
) -> DataFrame:
    """Read each customer's ID, training label and attributes, dropping the raw flag and the leakage columns."""
    customers_df = read_customers(spark, data_dir)
    if valid_flags_only:
        customers_df = customers_df.filter(has_valid_flag())
    return customers_df.select(CUSTOMER_ID, training_label().alias(LABEL), *ATTRIBUTES)


def read_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet table as a streaming file source."""
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table_name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The braces make the path a glob, which is the only way a streaming file source accepts a single file.
    return reader.parquet(f"{data_dir.rstrip('/')}/{{{table_name}.parquet}}")


def _read_raw_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    base_path = f"{data_dir.rstrip('/')}/{table_name}"
    if not files.exists(spark, f"{base_path}.parquet") and files.exists(
        spark, f"{base_path}.csv"
    ):
        return _read_csv(spark, f"{base_path}.csv", table_name)
    return spark.read.parquet(f"{base_path}.parquet")


def _read_csv(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a table from a well-formed CSV file whose header names may be in any case and order.

    Malformed numbers and fractional values in integer columns are errors. Dirty exports go through
    :mod:`holdfast.sources.export` instead. Experiment logs without IDs are assigned them in file order.
    """
    df = to_source_names(spark.read.csv(path, header=True, escape='"', mode="FAILFAST"))
    df = df.toDF(
        *(CSV_ALIASES.get(column.lower(), column.lower()) for column in df.columns)
    )
    if table_name == "experiment_runs" and "run_id" not in df.columns:
        df = df.withColumn("run_id", monotonically_increasing_id().cast("string"))
    int_cols = [
        column
        for column, dtype in TABLE_SCHEMAS[table_name].items()
        if dtype in ("int", "bigint") and column in df.columns
    ]
    return df.withColumns({column: _strip_zero_fraction(column) for column in int_cols})


def _strip_zero_fraction(column: str) -> Column:
    """Strip the zero fraction from integers exported like '240.0'. Any other fraction raises an error."""
    stripped = regexp_replace(column, r"\.0*$", "")
    error = raise_error(concat(lit(f"{column} must be a whole number, not "), column))
    return when(stripped.contains("."), error).otherwise(stripped)


def _conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    schema = TABLE_SCHEMAS[table_name]
    if df.dtypes == list(schema.items()):
        return df
    require_columns(
        df,
        [
            column
            for column in schema
            if column not in OPTIONAL_COLUMNS.get(table_name, ())
        ],
        table_name,
    )
    input_cols = {column.lower() for column in df.columns}
    exprs = {
        column: col(column) if column in input_cols else lit(None) for column in schema
    }
    return df.select(
        *(exprs[column].cast(dtype).alias(column) for column, dtype in schema.items())
    )
