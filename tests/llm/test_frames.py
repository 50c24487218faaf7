"""Tests for which row the corpus operators keep when deduplicating by document ID."""

import pytest

from holdfast.llm.frames import deduplicate_by_key
from holdfast.operators import skew

ROWS = [
    (1, "a", 9),
    (1, "b", 0),
    (2, None, 5),
    (3, "c", 1),
    (3, "c", 1),
    (3, None, 2),
    (None, "d", 3),
]


@pytest.mark.parametrize("few_repeats", [True, False])
def test_keeps_max_row_per_id_regardless_of_broadcast_threshold(
    spark, monkeypatch, few_repeats
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_GROUPS", 2 if few_repeats else 1)
    docs_df = spark.createDataFrame(ROWS, "doc_id int, text string, count int")
    assert sorted(deduplicate_by_key(docs_df, "text", "count").collect()) == [
        (1, "b", 0),
        (2, None, 5),
        (3, "c", 1),
    ]
