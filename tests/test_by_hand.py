"""Tests on small tables with hand-calculated expected results."""

import pytest
from holdfast.plans import evaluation, exploration, preparation
from tests.support import at, collect_by_key, write_tables

SENT_AT = at("2025-03-01 09:00")
# Each case holds a customer's event times and whether they count as a response to a message sent at SENT_AT.
RESPONSE_CASES = [
    (["2025-03-01 08:59"], 0),
    (["2025-03-01 09:00"], 0),
    (["2025-03-01 10:00"], 1),
    (["2025-03-01 07:00", "2025-03-01 08:00", "2025-03-01 23:00"], 1),
    (["2025-03-15 09:00"], 1),
    (["2025-03-15 09:00:00.000001"], 0),
    (["2025-03-15 08:00", "2025-03-15 10:00", "2025-03-15 11:00"], 1),
    (["2025-02-28 12:00", "2025-03-16 08:00"], 0),
]


def test_decision_threshold_maximizes_f2(spark, tmp_path):
    outcomes = [(0.9, True), (0.8, False), (0.4, True), (0.3, False), (0.2, False)]
    rows = [
        {
            "model_id": 1,
            "fold": 1,
            "clientnum": n,
            "held_out": True,
            "attrited": label,
            "probability": p,
        }
        for n, (p, label) in enumerate(outcomes)
    ]
    (best,) = evaluation.decision_thresholds(
        spark, write_tables(tmp_path, validation_predictions=rows)
    ).collect()
    assert (best.threshold, best.f2) == pytest.approx((0.4, 10 / 11))


def test_only_values_outside_iqr_bounds_are_outliers(spark, tmp_path):
    # The quartiles are 40 and 50, so the 1.5 * IQR bounds are 25 and 65.
    ages = [24, 25, 40, 42, 45, 48, 50, 65, 66, None]
    customers = [{"clientnum": n, "customer_age": age} for n, age in enumerate(ages)]
    input_dir = write_tables(tmp_path, card_customers=customers)
    assert set(
        collect_by_key(
            exploration.filter_outlier_customers(spark, input_dir), "clientnum"
        )
    ) == {1, 2, 3, 4, 5, 6, 7, 9}


def test_drift_is_zero_for_equal_distributions_and_counts_unseen_levels(
    spark, tmp_path
):
    snapshot = [
        {"clientnum": n, "customer_age": 30 + n % 2, "gender": "FM"[n % 2]}
        for n in range(4)
    ]
    feed = [
        {"feed_id": n, "customer_age": 30 + n % 2, "gender": "FFMX"[n]}
        for n in (0, 1, 2, 3, 3)
    ]
    input_dir = write_tables(tmp_path, card_customers=snapshot, scoring_feed=feed)
    report = collect_by_key(
        preparation.feed_drift_report(spark, input_dir), "attribute"
    )
    assert (report["customer_age"][1:], report["credit_limit"][1:]) == (
        (0, 0, 0, 0),
        (0, 1, 1, 0),
    )
    assert report["gender"][1:] == pytest.approx(
        (0.25 * 0.693147 + 0.2499 * 7.824046, 0, 0, 1)
    )
