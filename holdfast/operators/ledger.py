"""Aggregate raw account ledger events into monthly totals and yearly activity columns.

Events are deduplicated by event id and partially aggregated within each task, so a high-volume pooled account does
not cause skew.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    try_divide,
    when,
)

from holdfast.functions import utc
from holdfast.operators.skew import deduplicate_by_key
from holdfast.schema import CUSTOMER_ID


def deduplicate_valid_events(events_df: DataFrame) -> DataFrame:
    """Return deduplicated purchases and contacts with a customer id and event time. Supports streaming input."""
    valid_df = events_df.filter(col("event_type").isin("purchase", "contact")).dropna(
        subset=[CUSTOMER_ID, "event_time"]
    )
    is_purchase = col("event_type") == "purchase"
    cents = coalesce(when(is_purchase, col("amount_cents")), lit(0))
    projected_df = valid_df.select(
        "event_id",
        CUSTOMER_ID,
        "event_time",
        is_purchase.alias("purchase"),
        cents.alias("cents"),
    )
    return deduplicate_by_key(projected_df, "event_id")


def monthly_activity(events_df: DataFrame) -> DataFrame:
    """Aggregate purchase count, spend and contact count per account and UTC month. Supports streaming input."""
    month_start = utc.month_start(col("event_time")).alias("month_start")
    return (
        deduplicate_valid_events(events_df)
        .groupBy(CUSTOMER_ID, month_start)
        .agg(
            count_if("purchase").alias("purchases"),
            F.sum("cents").alias("purchase_cents"),
            count_if(~col("purchase")).alias("contacts"),
        )
    )


def aggregate_yearly_activity(events_df: DataFrame, year: int) -> DataFrame:
    """Compute the snapshot's activity columns for each account with a purchase or contact in the UTC calendar year."""
    event_time = col("event_time")
    is_purchase = col("purchase")
    month = col("month")
    year_events_df = events_df.filter(
        (event_time >= datetime(year, 1, 1, tzinfo=UTC))
        & (event_time < datetime(year + 1, 1, 1, tzinfo=UTC))
    )

    def q4_to_q1_ratio(amount: Column) -> Column:
        return try_divide(
            F.sum(when(month >= 10, amount).otherwise(0)),
            F.sum(when(month <= 3, amount)),
        )

    # Count distinct months with a bitmask to avoid a second shuffle.
    active_months = bit_count(bit_or(expr("shiftleft(int(purchase), month)")))
    return (
        deduplicate_valid_events(year_events_df)
        .withColumn("month", F.month(utc.day(event_time)))
        .groupBy(CUSTOMER_ID)
        .agg(
            count_if(is_purchase).alias("total_trans_ct"),
            F.sum("cents").alias("total_trans_cents"),
            q4_to_q1_ratio(is_purchase.cast("int")).alias("total_ct_chng_q4_q1"),
            q4_to_q1_ratio(col("cents")).alias("total_amt_chng_q4_q1"),
            (12 - active_months).alias("months_inactive_12_mon"),
            count_if(~is_purchase).alias("contacts_count_12_mon"),
            F.max(when(is_purchase, event_time)).alias("last_purchase"),
        )
    )
