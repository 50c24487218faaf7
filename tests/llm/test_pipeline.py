"""Test each corpus pipeline stage and check that its output propagates to the packed sequences."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length, max_by

import corpus_pipeline
from holdfast.llm import jobs, jobs_sql
from holdfast.llm.frames import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_edge_case_corpus,
    run_sql,
)


@pytest.fixture(scope="module")
def stages(spark, data_dir):
    """Return the input, extended with edge-case rows and columns, and the output of each stage."""
    edge_cases = make_edge_case_corpus(spark).withColumn("doc_id", -1 - col("doc_id"))
    outputs = {
        "input": materialize(
            jobs.read(spark, data_dir).unionByName(edge_cases, allowMissingColumns=True)
        )
    }
    for name, stage in corpus_pipeline.STAGES:
        outputs[name] = materialize(stage(spark, list(outputs.values())[-1], data_dir))
    return outputs


def test_stages_before_packing_preserve_schema_and_return_only_input_rows(stages):
    tables = list(stages.values())[:-1]
    for before, after in zip(tables, tables[1:]):
        assert after.dtypes == before.dtypes and set(after.collect()) <= set(
            before.collect()
        )


def test_filters_drop_toxic_and_non_alphabetic_texts_and_keep_clean_texts(
    spark, data_dir, stages
):
    retained_ids = {row.doc_id for row in stages["language_id"].collect()}
    labels = jobs.read(spark, data_dir, "labels").toPandas()
    clean_retention, toxic_retention = (
        labels.doc_id.isin(retained_ids).groupby(labels.toxic).mean()
    )
    assert clean_retention >= 0.99 and toxic_retention <= 0.15
    assert retained_ids.isdisjoint(
        -1 - i
        for i, text in enumerate(EDGE_CASE_TEXTS)
        if not any(map(str.isalpha, text or ""))
    )


def test_language_filter_drops_unknown_languages_and_gibberish_in_known_script(
    spark, small_dir
):
    # Synthetic samples: Polish, Finnish and random letters.
    unknown_texts = [
        "Wczoraj wieczorem poszliśmy z przyjaciółmi do małej restauracji przy rynku",
        "Eilen illalla menimme ystävien kanssa pieneen ravintolaan torin laidalla",
        "xkqzv wjfpb mgyqx zzkvw qpfjx bvxkq",
    ]
    examples = (
        jobs.read(spark, small_dir)
        .groupBy("lang")
        .agg(max_by("text", length("text")))
        .orderBy("lang")
    )
    known_texts = [text[:400] for _, text in examples.collect()]
    known_texts.append(" ".join(known_texts[:2]))
    filtered = corpus_pipeline.keep_known_languages(
        spark, make_corpus(spark, [*unknown_texts, *known_texts, None]), small_dir
    )
    assert sorted(row.text for row in filtered.collect()) == sorted(known_texts)
    assert corpus_pipeline.keep_known_languages(
        spark, make_corpus(spark, [None, "42"]), small_dir
    ).isEmpty()


def test_deduplication_keeps_one_document_per_group(stages):
    groups = run_sql(
        jobs_sql.NEAR_DUPLICATE_GROUPS_SQL,
        documents=stages["language_id"].dropna(subset="doc_id"),
    )
    retained_ids = sorted(row.doc_id for row in stages["near_duplicates"].collect())
    assert retained_ids == np.unique(groups["component_id"]).tolist()


def test_every_mixed_row_is_packed_once(stages):
    mixed = stages["mixing"].toPandas()
    pieces = stages["packing"].toPandas()
    assert (
        mixed.doc_id.value_counts().max() in (2, 3)
        and mixed.doc_id.nunique() < stages["near_duplicates"].count()
    )
    entries = (
        pieces.groupby(["entry_id", "doc_id", "doc_tokens"]).length.sum().reset_index()
    )
    assert (
        list(entries.doc_id) == list(mixed.doc_id)
        and (entries.length == entries.doc_tokens).all()
    )
    assert pieces.groupby("sequence_id").length.sum().max() == jobs.SEQUENCE_LENGTH


def test_part_files_are_packed_in_numeric_order(spark, small_dir, tmp_path):
    part_numbers = [7, 99_999, 100_000]
    for number in part_numbers:
        pq.write_table(
            pa.table({"doc_id": [number], "text": ["some words"]}),
            tmp_path / f"part-{number:05}-a.parquet",
        )
    pieces = corpus_pipeline.pack(spark, spark.read.parquet(str(tmp_path)), small_dir)
    assert [row.doc_id for row in pieces.orderBy("entry_id").collect()] == part_numbers


def test_empty_input_produces_no_sequences(spark, small_dir, tmp_path):
    for name in ("documents", "labels"):
        jobs.read(spark, small_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
