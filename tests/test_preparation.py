"""Tests for the tables and fitted parameters that the preparation jobs publish."""

import pytest

from holdfast.operators.preparation import Fills, Preparation
from holdfast.plans import preparation
from holdfast.schema import CUSTOMER_ID, LABEL, MEASURES
from holdfast.sources.store import Document, Table
from holdfast.sources.tables import read_customers
from tests.support import assert_tables_equal, collect_by_key


def test_saved_params_round_trip_and_encode_feed(spark, odd_dir, out):
    stats_df = preparation.preparation_statistics(spark, odd_dir, out)
    assert_tables_equal(
        Preparation.from_document(
            Document(spark, f"{out}/preparation").read()
        ).describe(spark),
        stats_df,
        0,
    )
    encoded_df = preparation.encode_feed_for_model(
        spark, odd_dir, preparation_path=f"{out}/preparation"
    )
    assert_tables_equal(encoded_df, preparation.encode_feed_for_model(spark, odd_dir))


def test_missing_values_can_be_imputed_from_feed(spark, odd_dir):
    encoded_df = preparation.encode_feed_for_model(
        spark, odd_dir, fill_from_feed=True
    ).select("feed_id", *MEASURES)
    assert_tables_equal(
        encoded_df,
        preparation.clean_feed_unencoded(spark, odd_dir).select(*encoded_df.columns),
    )


def test_prepared_table_has_one_column_per_indicator(spark, odd_dir, out):
    rows_by_customer = collect_by_key(
        preparation.prepare_training_table(spark, odd_dir, out), CUSTOMER_ID
    )
    stored_df = Table(spark, f"{out}/prepared").read()
    indicator_cols = stored_df.columns[2 + len(MEASURES) :]
    assert {"gender_F", "gender_M", "gender_f_"} <= set(indicator_cols)
    for row in stored_df.collect():
        assert {row[name] for name in indicator_cols} <= {0, 1}
        assert (
            sorted(name.rstrip("_") for name in indicator_cols if row[name])
            == rows_by_customer[row.clientnum].indicators
        )


def test_engineered_table_extends_prepared_table(spark, small_dir, out):
    preparation.prepare_training_table(spark, small_dir, out)
    derived_cols = (
        preparation.prepare_engineered_table(spark, small_dir, out)
        .drop(CUSTOMER_ID, LABEL)
        .columns
    )
    assert_tables_equal(
        Table(spark, f"{out}/engineered").read().drop(*derived_cols),
        Table(spark, f"{out}/prepared").read(),
    )


def test_only_selected_features_are_published(spark, small_dir, out):
    report = preparation.select_features(spark, small_dir, out).collect()
    selected_features = {row.feature for row in report if row.kept}
    assert 0 < len(selected_features) < len(report)
    assert {
        name.rstrip("_") for name in Table(spark, f"{out}/selected").read().columns
    } == {CUSTOMER_ID, LABEL, *selected_features}


def test_high_cardinality_column_can_be_imputed_but_not_encoded(spark, odd_dir):
    customers_df = read_customers(spark, odd_dir)
    assert Fills.fit(customers_df).texts["card_category"] is not None
    with pytest.raises(ValueError, match="more than 5 levels"):
        preparation.prepare_training_table(spark, odd_dir, max_levels=5)
