"""Structured Streaming job entry points.

Each job reads new files of an input table and incrementally updates one table under ``out_dir``. Without an
``interval`` it processes the available data and stops; a rerun with the same ``out_dir`` resumes from the checkpoint.
Duplicates may arrive weeks apart, so no job sets a watermark, and results do not depend on arrival order or batching.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdfast.functions import risk
from holdfast.operators import campaigns, feed, ledger
from holdfast.operators.skew import deduplicate_by_key
from holdfast.plans.scoring import saved_model
from holdfast.schema import CUSTOMER_ID
from holdfast.session import resolve_output_dir
from holdfast.sources.tables import read_stream
from holdfast.streaming.sinks import append_to, upsert_into


def stream_score_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_path: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score incoming records with the saved model, deduplicate by ``feed_id`` and append to ``scores``.

    Without a ``model_path``, the first run fits the logistic baseline on the snapshot and later runs reuse it.
    """
    output_dir = resolve_output_dir(spark, out_dir, "stream_score_feed")
    model = saved_model(spark, data_dir, output_dir, model_path, strategy="logistic")
    feed_df = read_stream(spark, data_dir, "scoring_feed", files_per_batch)
    scored_df = deduplicate_by_key(
        model.transform(feed_df).select("feed_id", CUSTOMER_ID, "probability"),
        "feed_id",
    )
    return append_to(
        f"{output_dir}/scores",
        scored_df.withColumns(risk.build_grade_columns(col("probability"))),
        interval,
    )


def stream_customer_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each customer's latest feed record and its feedback into ``customer_state``."""
    output_dir = resolve_output_dir(spark, out_dir, "stream_customer_state")
    state_df = feed.customer_state(
        read_stream(spark, data_dir, "scoring_feed", files_per_batch)
    )
    return upsert_into(
        f"{output_dir}/customer_state", state_df, [CUSTOMER_ID], interval
    )


def stream_message_dedup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the first message and the attempt count per campaign and customer into ``history``."""
    output_dir = resolve_output_dir(spark, out_dir, "stream_message_dedup")
    first_attempts_df = campaigns.first_attempts(
        read_stream(spark, data_dir, "message_log", files_per_batch)
    )
    return upsert_into(
        f"{output_dir}/history", first_attempts_df, campaigns.RECIPIENT, interval
    )


def stream_message_kpis(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each campaign's daily total, sent and scheduled message counts into ``daily_counts``."""
    output_dir = resolve_output_dir(spark, out_dir, "stream_message_kpis")
    counts_df = campaigns.daily_counts(
        read_stream(spark, data_dir, "message_log", files_per_batch)
    )
    return upsert_into(
        f"{output_dir}/daily_counts", counts_df, ["campaign_id", "sent_day"], interval
    )


def stream_monthly_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each account's monthly purchase and contact totals into ``monthly_activity``."""
    output_dir = resolve_output_dir(spark, out_dir, "stream_monthly_activity")
    totals_df = ledger.monthly_activity(
        read_stream(spark, data_dir, "account_events", files_per_batch)
    )
    return upsert_into(
        f"{output_dir}/monthly_activity",
        totals_df,
        [CUSTOMER_ID, "month_start"],
        interval,
    )
