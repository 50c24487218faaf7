"""Ingestion jobs for the customer CSV export, the account ledger and the scoring feed."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, isnotnull, isnull, when

from holdfast.operators import feed, ledger
from holdfast.schema import CUSTOMER_ID, ATTRITION_FLAG
from holdfast.session import run_concurrently, resolve_output_dir
from holdfast.sources import export
from holdfast.sources.store import Table
from holdfast.sources.tables import read_customers, read_table

log = logging.getLogger(__name__)


def load_customer_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Load the CSV export into a typed table and quarantine lines that fail schema validation.

    Reads the ``customer_export_lines`` table, or the text files at ``csv_path``. Writes ``header_problems`` and
    ``lines``, the latter partitioned by ``destination`` (``customers`` or ``quarantine``); a rerun overwrites both.
    Each line is parsed and written once. Returns every data line with its ``reject_reason``, which is null if valid.
    """
    output_dir = resolve_output_dir(spark, out_dir, "load_customer_export")
    if csv_path:
        lines_df = export.read_export_lines(spark, csv_path)
    else:
        lines_df = read_table(spark, data_dir, "customer_export_lines")

    is_rejected = isnotnull("reject_reason")
    parsed_df = export.parse_export(lines_df).withColumn(
        "raw_line", when(is_rejected, col("raw_line"))
    )
    parsed_df = parsed_df.withColumn(
        "destination", when(is_rejected, "quarantine").otherwise("customers")
    )
    written_df, header_problems_df = run_concurrently(
        spark,
        [
            lambda: Table(spark, f"{output_dir}/lines").replace(
                parsed_df, partition_by="destination"
            ),
            lambda: Table(spark, f"{output_dir}/header_problems").replace(
                export.header_problems(lines_df)
            ),
        ],
    )
    for column, file_count in (
        header_problems_df.select(explode("missing_columns"))
        .groupBy("col")
        .count()
        .collect()
    ):
        log.warning(
            "%d export file(s) lack the column %s in their header", file_count, column
        )
    return written_df.drop("raw_line", "destination")


def snapshot_from_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, year: int = 2025
) -> DataFrame:
    """Rebuild known customers' activity columns from one year of ledger events and write them to ``snapshot``."""
    output_dir = resolve_output_dir(spark, out_dir, "snapshot_from_events")
    customers_df = read_customers(spark, data_dir).select(
        CUSTOMER_ID, ATTRITION_FLAG, "card_category"
    )
    activity_df = ledger.aggregate_yearly_activity(
        read_table(spark, data_dir, "account_events"), year
    )
    return Table(spark, f"{output_dir}/snapshot").replace(
        customers_df.join(activity_df, CUSTOMER_ID)
    )


def merge_feed_into_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each customer's latest feed record into the ``customers`` table, which is seeded from the snapshot.

    Records with a null customer ID are appended to ``quarantine``.
    """
    output_dir = resolve_output_dir(spark, out_dir, "merge_feed_into_customers")
    feed_df = read_table(spark, data_dir, "scoring_feed")
    customers = Table(spark, f"{output_dir}/customers")
    quarantine = Table(spark, f"{output_dir}/quarantine")

    target_df = (
        customers.read()
        if customers.exists()
        else feed.to_merge_schema(read_customers(spark, data_dir))
    )
    missing_id_df = feed_df.filter(isnull(CUSTOMER_ID)).distinct()
    if quarantine.exists():
        missing_id_df = missing_id_df.join(quarantine.read(), "feed_id", "left_anti")
    merged_df, _ = run_concurrently(
        spark,
        [
            lambda: customers.replace(feed.upsert_feed(target_df, feed_df)),
            lambda: quarantine.append(missing_id_df),
        ],
    )
    return merged_df.drop("as_of")
