"""Tests for reading inputs, publishing outputs and resolving the checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from holdfast.schema import TABLE_SCHEMAS, MissingColumnsError
from holdfast.session import get_checkpoint_dir
from holdfast.sources.store import CsvReport, Document, Table
from holdfast.sources.tables import read_table
from tests.odd_tables import EXPORT_FIELDS, EXPORT_HEADER
from tests.support import assert_tables_equal


def ids(table: Table) -> list[int]:
    return sorted(row.id for row in table.read().collect())


def test_replace_supersedes_previous_versions(spark, out):
    table = Table(spark, out)
    table.replace(spark.range(2))
    table.append(spark.range(5, 6))
    assert ids(table) == [0, 1, 5]
    table.replace(table.read().filter("id > 0"))
    assert ids(table) == [1, 5]


def test_failed_or_interrupted_write_preserves_existing_data(spark, out):
    table = Table(spark, out)
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(spark.range(9).filter(assert_true(col("id") < 8).isNull()))
    with pytest.raises(KeyboardInterrupt), table.new_version() as version_dir:
        spark.range(9).write.parquet(version_dir)
        raise KeyboardInterrupt
    assert ids(table) == [0, 1]
    table.append(spark.range(7, 8))
    assert ids(table) == [0, 1, 7]


def test_replace_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for _ in range(2):
        Table(spark, str(tmp_path)).replace(spark.range(1))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_reading_unpublished_table_raises(spark, out):
    with pytest.raises(FileNotFoundError, match="nothing has been published"):
        Table(spark, out).read()


def test_csv_and_json_round_trip(spark, out):
    strings_df = spark.createDataFrame(
        enumerate([' a, "b" ', "two\nlines", "대졸\\", None]), "id bigint, text string"
    )
    CsvReport(spark, f"{out}/csv").replace(strings_df)
    assert_tables_equal(
        CsvReport(spark, f"{out}/csv").read(strings_df.schema), strings_df
    )
    content = {"mean": 0.1 + 0.2, "levels": ["", "대졸"], "none": None}
    Document(spark, f"{out}/json").replace(content)
    assert Document(spark, f"{out}/json").read() == content


def test_reads_csv_with_case_insensitive_header(spark, tmp_path):
    (tmp_path / "card_customers.csv").write_text(
        f"{EXPORT_HEADER.title()}\n{EXPORT_FIELDS}\n"
    )
    customers_df = read_table(spark, str(tmp_path), "card_customers")
    assert customers_df.dtypes == list(TABLE_SCHEMAS["card_customers"].items())
    assert customers_df.select("clientnum", "gender", "credit_limit").collect() == [
        (7, "F", 1200.5)
    ]


def test_csv_integer_column_accepts_only_zero_fractional_part(spark, tmp_path):
    (tmp_path / "past_campaigns.csv").write_text("campaign_id,template_id\n7.00,7.9\n")
    campaigns_df = read_table(spark, str(tmp_path), "past_campaigns")
    assert campaigns_df.select("campaign_id").collect() == [(7,)]
    with pytest.raises(
        PySparkException, match="template_id must be a whole number, not 7.9"
    ):
        campaigns_df.collect()


def test_error_lists_missing_columns(spark, tmp_path):
    (tmp_path / "churn_scores.csv").write_text("clientnum\n1\n")
    with pytest.raises(MissingColumnsError, match="customer_name, churn_probability"):
        read_table(spark, str(tmp_path), "churn_scores")


def test_spark_context_uses_shared_checkpoint_dir(spark):
    assert Path(get_checkpoint_dir(spark)).name in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
