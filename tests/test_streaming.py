"""Tests that streaming results match batch results regardless of input order, batching or restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from holdfast.learning.model import ChurnModel
from holdfast.schema import LABEL
from holdfast.sources import files
from holdfast.sources.store import Document
from holdfast.sources.tables import read_labelled_customers, read_table
from holdfast.streaming import jobs, jobs_sql, sinks
from tests import odd_tables
from tests.support import assert_tables_equal, roc_auc, run_sql, write_rows


def write_stream_files(input_dir, table: str, *parts: int) -> str:
    """Write one file per part, each with a third of the shuffled edge-case rows. Duplicates go to different files."""
    for part in parts:
        write_rows(
            input_dir / f"{table}.parquet" / f"{part}.parquet",
            table,
            odd_tables.build()[table][part::3],
        )
    return str(input_dir)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.stream_customer_state, "scoring_feed"),
        (jobs.stream_message_dedup, "message_log"),
        (jobs.stream_message_kpis, "message_log"),
        (jobs.stream_monthly_activity, "account_events"),
    ],
)
def test_results_are_unaffected_by_batching_restarts_and_compaction(
    spark, tmp_path, out, monkeypatch, job, table
):
    monkeypatch.setattr(sinks, "MERGE_FROM_FOLDERS", 2)
    for parts in ((2, 0), (1,)):
        input_dir = write_stream_files(tmp_path / "in", table, *parts)
        actual_df = job(spark, input_dir, out, files_per_batch=1)
        assert_tables_equal(
            actual_df, run_sql(getattr(jobs_sql, job.__name__.upper()), input_dir)
        )


def test_small_batches_do_not_rewrite_base_or_list_old_batches(spark, out, monkeypatch):
    monkeypatch.setattr(sinks, "MERGE_FROM_FOLDERS", 3)
    table = sinks.KeyedTable(spark, out, ["id"])
    original_list_names = files.list_names
    listed_dirs = []
    table.write_batch(
        spark.range(50_000, numPartitions=1).selectExpr("id", "id AS value"), 0
    )
    (base_dir,) = table.live_folders()
    monkeypatch.setattr(
        files,
        "list_names",
        lambda spark, path: listed_dirs.append(path)
        or original_list_names(spark, path),
    )
    for batch_id in range(1, 10):
        listed_dirs.clear()
        updates_df = spark.range(10 - batch_id, numPartitions=1).selectExpr(
            "id", f"-{batch_id}L AS value"
        )
        table.write_batch(updates_df, batch_id)
        assert set(listed_dirs) == {
            f"{out}/batches/{batch_id - 1}",
            f"{out}/batches/{batch_id}",
        }
        assert table.live_folders()[0] == base_dir and len(table.live_folders()) <= 4
    assert table.read().count() == 50_000
    assert [
        row.value for row in table.read().where("id < 11").orderBy("id").collect()
    ] == [*range(-9, 0), 9, 10]


@pytest.mark.parametrize("published", [False, True])
def test_batch_replayed_after_crash_is_counted_exactly_once(
    spark, tmp_path, out, monkeypatch, published
):
    input_dir = write_stream_files(tmp_path / "in", "message_log", 0, 1, 2)
    original_replace = Document.replace

    def crash_on_second_manifest(manifest, content):
        if published or not manifest.path.endswith("/1"):
            original_replace(manifest, content)
        if manifest.path.endswith("/1"):
            monkeypatch.undo()
            raise OSError("lost before the stream could commit")

    monkeypatch.setattr(Document, "replace", crash_on_second_manifest)
    with pytest.raises(StreamingQueryException, match="lost before"):
        jobs.stream_message_kpis(spark, input_dir, out, files_per_batch=1)
    kpis_df = jobs.stream_message_kpis(spark, input_dir, out, files_per_batch=1)
    assert_tables_equal(kpis_df, run_sql(jobs_sql.STREAM_MESSAGE_KPIS, input_dir))


def test_each_record_is_scored_once_and_matches_batch_scoring(
    spark, odd_dir, tmp_path, out
):
    jobs.stream_score_feed(spark, odd_dir, str(tmp_path / "first"))
    model_path = str(tmp_path / "first/models/logistic")
    for parts in ((2, 0), (1,)):
        input_dir = write_stream_files(tmp_path / "in", "scoring_feed", *parts)
        streamed_df = jobs.stream_score_feed(
            spark, input_dir, out, model_path, files_per_batch=1
        ).drop("grade", "at_risk")

    batch_df = ChurnModel.load(spark, model_path).transform(
        read_table(spark, odd_dir, "scoring_feed")
    )
    assert_tables_equal(
        streamed_df, batch_df.select(*streamed_df.columns).distinct(), tolerance=0
    )
    assert all(0 <= row.probability <= 1 for row in streamed_df.collect())


def test_streamed_scores_meet_minimum_roc_auc(spark, data_dir):
    mean_scores_df = (
        jobs.stream_score_feed(spark, data_dir).groupBy("clientnum").avg("probability")
    )
    labelled_scores = mean_scores_df.join(
        read_labelled_customers(spark, data_dir), "clientnum"
    ).toPandas()
    assert roc_auc(labelled_scores[LABEL], labelled_scores["avg(probability)"]) >= 0.82


def test_scoring_with_missing_model_raises(spark, odd_dir, out):
    with pytest.raises(FileNotFoundError, match="no churn model"):
        jobs.stream_score_feed(spark, odd_dir, out, model_path=f"{out}/nothing")
