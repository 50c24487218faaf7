"""Parsing and validation of dirty CSV customer exports.

Spark's CSV reader repairs what it can and does not report why a line is malformed. Exports need strict validation
and a reason for each rejected line, so lines are checked against the declared schema with regular expressions.
Each line is parsed independently, so parsing needs no shuffle.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    coalesce,
    col,
    concat,
    create_map,
    get,
    length,
    lit,
    lower,
    ltrim,
    monotonically_increasing_id,
    nullif,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from holdfast.operators.ranking import with_position
from holdfast.schema import CUSTOMER_ID, TABLE_SCHEMAS
from holdfast.session import materialize
from holdfast.sources.tables import CSV_ALIASES

EXPORT_TYPES = TABLE_SCHEMAS["card_customers"]

# Matches one field and its trailing comma. Possessive quantifiers avoid backtracking on long lines.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|(?!")[^,]*+),'
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DOUBLE_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``file_id, line_no, raw_line``, where ``file_id`` is a hash of the file path."""
    lines_df = spark.read.text(path).select(
        xxhash64("_metadata.file_path").alias("file_id"),
        col("_metadata.file_block_start").alias("block_start"),
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("raw_line"),
    )
    numbered_df = with_position(
        materialize(lines_df), ["block_start", "read_order"], within=["file_id"]
    )
    return numbered_df.select(
        "file_id", (col("position") + 1).alias("line_no"), "raw_line"
    )


def parse_export(lines_df: DataFrame) -> DataFrame:
    """Parse each non-empty data line into typed columns. Invalid lines get null values and a ``reject_reason``."""
    reject_reason = col("reject_reason")
    split_df = lines_df.filter(
        (col("line_no") != 1) & (col("raw_line") != "")
    ).withColumn("fields", _split_fields(col("raw_line")))
    raw_cols = {
        name: nullif(get("fields", i), lit("")) for i, name in enumerate(EXPORT_TYPES)
    }
    typed_df = split_df.withColumns(
        {
            name: _cast_field(raw_cols[name], dtype)
            for name, dtype in EXPORT_TYPES.items()
        }
    )
    cast_failures = [
        raw_cols[name].isNotNull() & col(name).isNull()
        for name, dtype in EXPORT_TYPES.items()
        if dtype != "string"
    ]
    validated_df = typed_df.withColumn(
        "reject_reason",
        when(~array_size("fields").eqNullSafe(len(EXPORT_TYPES)), "field_count")
        .when(reduce(or_, cast_failures), "bad_number")
        .when(col(CUSTOMER_ID).isNull(), "no_id"),
    )
    value_cols = [
        when(reject_reason.isNull(), col(name)).alias(name) for name in EXPORT_TYPES
    ]
    return validated_df.select(
        "file_id", "line_no", "raw_line", reject_reason, *value_cols
    )


def header_problems(lines_df: DataFrame) -> DataFrame:
    """Return ``file_id, missing_columns`` for each file whose header lacks declared columns."""
    aliases = create_map(*(lit(name) for pair in CSV_ALIASES.items() for name in pair))
    header_names = _split_fields(lower(ltrim("raw_line", lit("\N{BYTE ORDER MARK}"))))
    canonical_names = transform(
        header_names, lambda name: coalesce(try_element_at(aliases, name), name)
    )
    missing = array_except(lit(list(EXPORT_TYPES)), coalesce(canonical_names, array()))
    headers_df = lines_df.filter(col("line_no") == 1).select(
        "file_id", missing.alias("missing_columns")
    )
    return headers_df.filter(size("missing_columns") > 0)


def _split_fields(line: Column) -> Column:
    """Split a CSV line and unquote its fields. Return null if a quote is unclosed or followed by extra text."""
    terminated = concat(line, lit(","))
    fields = transform(regexp_extract_all(terminated, lit(_FIELD_PATTERN), 1), _unquote)
    return when(~line.contains('"'), split(line, ",")).when(
        terminated.rlike(rf"\A(?:{_FIELD_PATTERN})++\z"), fields
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def _cast_field(raw_col: Column, dtype: str) -> Column:
    if dtype == "string":
        return raw_col
    value = raw_col.try_cast(dtype)
    if dtype == "double":
        return when(
            raw_col.rlike(_DOUBLE_PATTERN) & (F.abs(value) < float("inf")), value
        )
    return when(raw_col.rlike(_INTEGER_PATTERN), value)
