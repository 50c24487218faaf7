"""Upsert scoring feed records into the customer table.

A customer's latest record is the one with the greatest ``as_of``, with ties broken by the largest ``feed_id``. Arrival
order is ignored, so late or duplicate deliveries never overwrite a newer record.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnull, lit, max_by, struct, when

from holdfast.functions import advice
from holdfast.operators.skew import deduplicate_by_key
from holdfast.schema import ATTRIBUTES, CUSTOMER_ID, ATTRITION_FLAG

VERSION_COLUMNS = ("as_of", "feed_id")


def latest_record_agg(columns: Sequence[str]) -> Column:
    """Aggregate to the latest record's version and ``columns``. Each task shuffles only one record per customer."""
    return max_by(struct(*VERSION_COLUMNS, *columns), struct(*VERSION_COLUMNS))


def to_merge_schema(customers_df: DataFrame) -> DataFrame:
    """Convert the snapshot to the merged table's schema, with no feed records applied yet."""
    return customers_df.select(
        CUSTOMER_ID,
        lit("kept").alias("merge_action"),
        lit(None).cast("timestamp").alias("as_of"),
        lit(None).cast("bigint").alias("feed_id"),
        ATTRITION_FLAG,
        *ATTRIBUTES,
    )


def upsert_feed(target_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Upsert each customer's latest feed record into ``target_df``, overwriting only older versions.

    The table stores each row's version, so the merge is idempotent. ``merge_action`` records how the row last
    changed.
    """
    latest_df = (
        feed_df.dropna(subset=CUSTOMER_ID)
        .groupBy(CUSTOMER_ID)
        .agg(latest_record_agg(ATTRIBUTES).alias("record"))
    )
    record = col("record")
    # A row with no feed record applied has an all-null version, which sorts before any other version.
    is_newer = record.isNotNull() & (
        struct(*(record[name].alias(name) for name in VERSION_COLUMNS))
        > struct(*VERSION_COLUMNS)
    )
    action = when(isnull("merge_action"), "inserted").when(col("_newer"), "updated")
    merged_cols = {
        name: when(col("_newer"), record[name]).otherwise(col(name))
        for name in (*VERSION_COLUMNS, *ATTRIBUTES)
    }
    return (
        target_df.join(latest_df, CUSTOMER_ID, "full")
        .withColumn("_newer", is_newer)
        .withColumns(
            {"merge_action": action.otherwise(col("merge_action")), **merged_cols}
        )
        .select(*target_df.columns)
    )


def customer_state(feed_df: DataFrame) -> DataFrame:
    """Return each customer's number of ``versions`` and latest feedback. Supports streaming input."""
    versions_df = feed_df.dropna(subset=CUSTOMER_ID).select(
        CUSTOMER_ID, *VERSION_COLUMNS, advice.feedback().alias("feedback")
    )
    return (
        deduplicate_by_key(versions_df, "feed_id")
        .groupBy(CUSTOMER_ID)
        .agg(
            count("*").alias("versions"),
            latest_record_agg(["feedback"]).alias("record"),
        )
        .select(
            CUSTOMER_ID, "versions", "record.feed_id", "record.as_of", "record.feedback"
        )
    )
