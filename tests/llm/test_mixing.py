"""Test source targets against hand-computed values and the curriculum against its integrated schedules."""

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from holdfast.llm import jobs, jobs_sql, mixing
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_edge_case_corpus,
    run_sql,
    words_of,
)
from tests.support import assert_tables_equal

SIZES_SCHEMA = "doc_id long, source string, size long"
SCHEDULES_SCHEMA = "source string, schedule array<double>"


def table(spark, rows, schema):
    return spark.createDataFrame(rows, schema).coalesce(2)


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = table(
        spark,
        [(0, "a", 10), (1, "b", 80), (2, "c", 400), (3, None, 500), (4, "d", 10)],
        SIZES_SCHEMA,
    )
    schedules = table(
        spark,
        [("a", [3.0]), ("b", [0.0, 2.0]), ("c", [2.0, 2.0]), (None, [None, 2.0, -1.0])],
        SCHEDULES_SCHEMA,
    )
    targets = dict(
        mixing.compute_source_targets(sizes, schedules)
        .select("source", "target")
        .collect()
    )
    assert targets == pytest.approx(
        {"a": 30, "b": 240, "c": 730 * 2 / 3, None: 730 / 3, "d": 0}
    )


@pytest.mark.usefixtures("as_if_large")
def test_curriculum_follows_each_source_schedule(spark):
    sizes = table(
        spark,
        [(n, "rising" if n < 60 else None, n % 7) for n in range(300)],
        SIZES_SCHEMA,
    )
    schedules = table(
        spark, [("rising", [0.0, 2.0]), (None, [3.0, 0.0, 0.0, 3.0])], SCHEDULES_SCHEMA
    )
    targets = mixing.compute_source_targets(sizes, schedules)
    curriculum = mixing.build_curriculum(sizes, targets)
    assert_tables_equal(
        mixing.build_curriculum(sizes.repartition(5), targets), curriculum
    )
    reads = curriculum.toPandas().sort_values("position")
    target = sum(n % 7 for n in range(300)) / 2
    assert (
        list(reads.position) == list(range(len(reads)))
        and reads.time.is_monotonic_increasing
    )

    times = np.linspace(0, 1, 30_001)
    for source, schedule in schedules.collect():
        source_reads = reads[reads.source.isna() == (source is None)]
        demand = np.interp(times, np.linspace(0, 1, len(schedule)), schedule).cumsum()
        expected = np.interp(source_reads.time, times, demand / demand[-1] * target)
        assert list(
            source_reads["size"].cumsum() - source_reads["size"] / 2
        ) == pytest.approx(expected, abs=0.1)
        assert (
            abs(source_reads["size"].sum() - target) <= 3
            and np.ptp(source_reads.groupby("doc_id").size()) <= 1
        )


def test_documents_are_sorted_into_range_partitions_sized_by_word_count(spark):
    docs = make_corpus(spark, [f"text {n}" for n in range(50)])
    order = [n * 7 % 40 for n in range(100)]
    reads = table(
        spark,
        [(doc_id, 2, i) for i, doc_id in enumerate(order)],
        "doc_id long, size long, position long",
    )
    rows = (
        mixing.sort_by_training_position(docs, reads, range_words=40)
        .withColumn("range", spark_partition_id())
        .collect()
    )
    assert [(row.doc_id, row.text, row.range) for row in rows] == [
        (doc_id, f"text {doc_id}", i // 20) for i, doc_id in enumerate(order)
    ]


def test_document_sizes_count_edge_case_texts_once(spark):
    sizes = mixing.compute_document_sizes(
        make_edge_case_corpus(spark).withColumnRenamed("shard", "source")
    )
    assert dict(sizes.select("doc_id", "size").collect()) == dict(
        enumerate(len(words_of(text)) for text in EDGE_CASE_TEXTS)
    )


def test_mixing_job_meets_weighted_source_targets(spark, data_dir):
    mixed = jobs.mix_sources(spark, data_dir).toArrow()
    expected = run_sql(jobs_sql.SOURCE_SIZES_SQL, documents=jobs.read(spark, data_dir))
    assert_tables_equal(mixed.select(expected.column_names), expected)
    mixed = mixed.to_pandas()
    sources = mixed.groupby("source").agg(
        {"target": "max", "taken": "sum", "size": "max"}
    )
    weights = np.arange(len(sources)) % 3 + 1
    assert list(sources.target) == pytest.approx(
        weights / weights.sum() * mixed["size"].sum()
    )
    assert ((sources.taken - sources.target).abs() <= sources["size"] / 2).all()
    assert (
        mixed.taken == mixed["size"] * mixed.positions.map(len)
    ).all() and mixed.positions.map(len).max() <= 3
