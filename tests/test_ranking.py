"""Tests for ranking, running totals and joins on skewed data with one hot key."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from holdfast.operators import ranking, skew
from tests.support import assert_tables_equal, collect_by_key

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    ids = rng.sample(range(-(2**62), 2**62, 2**40), 3000)
    return [
        (
            "hot" if rng.random() < 0.6 else f"g{rng.randrange(300)}",
            id_,
            rng.randrange(9),
        )
        for id_ in ids
    ]


@pytest.fixture(scope="module")
def df(spark, rows):
    return spark.createDataFrame(rows, "team string, id bigint, amount bigint").cache()


def test_running_totals_match_brute_force(df, rows):
    actual = collect_by_key(
        ranking.with_running_totals(df, ["id"], ["amount"], ["team"]), "id"
    )
    running_totals = Counter()
    for team, id_, amount in sorted(rows):
        running_totals[team] += amount
        assert actual[id_].amount_through == running_totals[team]
    assert all(row.amount_total == running_totals[row.team] for row in actual.values())


def test_hot_key_is_distributed_across_slices(df, rows):
    sliced_df = ranking.RangeBuckets.sampled(
        df, ["team", "id"], len(rows), count=20
    ).assign(df)
    slice_sizes = [
        row["count"] for row in sliced_df.groupBy("_slice").count().collect()
    ]
    assert len(slice_sizes) == 20
    assert max(slice_sizes) < 2 * len(rows) / 20


def test_max_slice_count_preserves_sort_order(df, rows):
    sliced_df = ranking.RangeBuckets.sampled(
        df, ["id"], len(rows), ranking.MAX_SLICES
    ).assign(df)
    slice_ids = [
        row["_slice"] for row in sorted(sliced_df.collect(), key=lambda row: row.id)
    ]
    assert slice_ids == sorted(set(slice_ids))


@pytest.mark.parametrize("hashed", [False, True])
def test_find_keys_at_positions(df, rows, hashed):
    ids = sorted(id_ for _, id_, _ in rows)
    actual = ranking.find_keys_at_positions(
        df, "id", [-1, 0, 1, 1500, 2999, 3000], len(rows), hashed=hashed
    )
    assert actual == {position: ids[position] for position in (0, 1, 1500, 2999)}


def test_rank_sorts_nulls_last_and_breaks_ties(spark):
    scores = [
        ("e", None),
        ("d", 0.5),
        ("c", 0.5),
        ("b", 0.0),
        ("a", None),
        ("f", 0.9),
        ("g", -0.0),
    ]
    ranked_df = ranking.with_rank_by_score(
        spark.createDataFrame(scores, "name string, x double"), col("x"), "name"
    )
    assert "".join(row.name for row in ranked_df.orderBy("rank").collect()) == "fcdbgae"


def test_salted_join_matches_plain_join(df):
    counts_df = df.groupBy("team").count()
    assert_tables_equal(
        skew.join_group_values(df, counts_df, ["team"], "count", counts_df.count()),
        df.join(counts_df, "team"),
    )
