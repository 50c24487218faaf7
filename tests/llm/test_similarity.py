"""Test digests, the Jaccard join and nearest-neighbour search against brute-force references."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from holdfast.llm import fingerprints, jobs, jobs_sql, neighbours
from holdfast.llm.components import connected_components
from holdfast.llm.jaccard import JaccardIndex
from holdfast.llm.neighbours import GraphIndex
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_edge_case_corpus,
    generate_zipf_words,
    run_sql,
    words_of,
)
from tests.support import assert_tables_equal


def reference_distance(first: str, second: str) -> int:
    a, b = (
        np.frombuffer(bytes.fromhex(digest), np.uint8) for digest in (first, second)
    )
    checksum_diff, *header_diffs = np.abs(a[:4].astype(int) - b[:4])
    body_diffs = np.abs(
        np.subtract(
            *([2, 1] @ np.unpackbits(side[4:]).reshape(2, -1) for side in (a, b))
        )
    )
    header_cost = sum(diff if diff <= 1 else 12 * (diff - 1) for diff in header_diffs)
    return min(
        400,
        (checksum_diff > 0)
        + header_cost
        + np.where(body_diffs == 3, 6, body_diffs).sum(),
    )


def test_fingerprint_distance_grows_with_edit_size_and_is_bounded(spark):
    words = generate_zipf_words(random.Random(0), 1_000)
    replacements = generate_zipf_words(random.Random(1), 1_000, "uoybdgrzwt")
    edited = [
        " ".join(words[: 1_000 - num_edits] + replacements[:num_edits])
        for num_edits in (0, 20, 300, 1_000)
    ]
    original = fingerprints.digest(edited[0].encode())
    digests = make_edge_case_corpus(spark, [*EDGE_CASE_TEXTS, *edited]).select(
        "text", fingerprints.fingerprint("text").alias("digest")
    )
    rows = digests.withColumn(
        "gap", fingerprints.difference("digest", lit(original))
    ).collect()
    assert all(
        row.digest == fingerprints.digest((row.text or "").encode()) for row in rows
    )
    assert all(row.gap == reference_distance(row.digest, original) for row in rows)
    identical, small_edit, large_edit, unrelated = (
        {row.text: row.gap for row in rows}[text] for text in edited
    )
    assert (
        0
        == identical
        < small_edit
        < large_edit
        < unrelated
        <= fingerprints.MAX_DISTANCE
    )
    assert fingerprints.digest(b"") == "0" * 72
    assert (
        spark.range(1)
        .select(fingerprints.fingerprint_similarity(lit(original), lit(None)))
        .first()[0]
        is None
    )


@pytest.fixture(scope="module")
def relatives():
    """Return texts for near-duplicate detection.

    Includes edge cases, exact duplicates, a cluster of near duplicates around the Jaccard threshold,
    a chain of overlapping texts, and pairs at and just below the threshold.
    """
    rng = random.Random(4)
    base = generate_zipf_words(rng, 90)
    long_text = generate_zipf_words(rng, 300)
    unique_words = [f"p{n}" for n in range(50)]
    cluster = [
        [f"e{rng.randrange(3)}" if rng.random() < 0.025 else word for word in base]
        for _ in range(120)
    ]
    chain = [long_text[start : start + 100] for start in range(0, 200, 10)]
    texts = [
        *cluster,
        *chain,
        *[generate_zipf_words(rng, 30)] * 3,
        unique_words[:44],
        unique_words[:34],
        unique_words[::-1],
        unique_words[::-1][:38],
    ]
    return [
        *EDGE_CASE_TEXTS,
        "",
        " ",
        *(" ".join(words) for words in rng.sample(texts, len(texts))),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_pairs_and_components_are_exact_across_many_small_blocks(spark, relatives):
    index = JaccardIndex.build(
        make_edge_case_corpus(spark, relatives), block_shingles=1_500
    )
    expected = run_sql(
        jobs_sql.NEAR_DUPLICATE_GROUPS_SQL,
        documents=make_corpus(spark, relatives, source=relatives),
    )
    assert_tables_equal(index.components().drop("representative"), expected)

    shingles = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))}
        for w in map(words_of, relatives)
    ]
    overlapping = (
        (b, a, shingles[a], shingles[b])
        for a, b in combinations(range(len(shingles)), 2)
        if shingles[a] & shingles[b]
    )
    edges = {
        (b, a): len(x & y) / len(x | y)
        for b, a, x, y in overlapping
        if 4 * len(x & y) >= 3 * len(x | y)
    }
    canonical_ids = {relatives.index(text) for text in relatives}
    assert 0.75 in edges.values()
    assert sorted(index.pairs().collect()) == sorted(
        (*pair, j) for pair, j in edges.items() if set(pair) <= canonical_ids
    )
    assert dict(index.link_counts().collect()) == {
        i: sum(i in pair for pair in edges) for i in range(len(shingles))
    }


@pytest.fixture
def fixed_shuffle_joins(spark):
    """Disable automatic broadcast joins and AQE, which could coalesce or split partitions."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.usefixtures("as_if_large", "fixed_shuffle_joins")
def test_skewed_duplicate_group_is_spread_across_partitions(spark):
    texts = (
        ["one very common text"] * 300
        + [f"pair {n // 2}" for n in range(10)]
        + [" ", " "]
    )
    rows = (
        JaccardIndex.build(make_corpus(spark, texts))
        .membership()
        .withColumn("task", spark_partition_id())
        .collect()
    )
    expected = [
        (i, texts.index(text), 1) if text.strip() else (i, i, 0)
        for i, text in enumerate(texts)
    ]
    assert sorted(row[:3] for row in rows) == expected
    assert max(Counter(row.task for row in rows).values()) < 250


def test_near_duplicate_job_matches_sql(spark, data_dir):
    expected = run_sql(
        jobs_sql.NEAR_DUPLICATE_GROUPS_SQL, documents=jobs.read(spark, data_dir)
    )
    assert_tables_equal(
        jobs.group_near_duplicates(spark, data_dir).drop("representative"), expected
    )


def test_connected_components_labels_chain_and_star_graphs(spark):
    chain = random.Random(5).sample(range(-20, 40), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, 150) for leaf in range(100, 200)),
        (150, 100),
    ]
    actual = dict(
        connected_components(
            spark.createDataFrame(edges, "a long, b long").coalesce(2)
        ).collect()
    )
    assert actual == dict.fromkeys(chain, -20) | dict.fromkeys(range(100, 200), 100)


def make_vector_table(spark, rows):
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return vectors.withColumn("shard", lit("x")).coalesce(2).cache()


def test_graph_search_reaches_90_percent_recall_with_dense_cluster(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 100)
    points = np.random.default_rng(0).normal(size=(3_000, 48))
    points[::3] = points[0] + points[::3] / 100
    vectors = make_vector_table(spark, list(enumerate(points.tolist())))
    index = GraphIndex.build(vectors, shard_vectors=1_500)
    queries = vectors.where("vec_id % 20 = 0")
    results = index.search(queries).toPandas().sort_values("rank")
    hits = 0
    for query_id, matches in results.groupby("query_id"):
        distances = np.linalg.norm(points - points[query_id], axis=1)
        assert (
            list(matches["rank"]) == list(range(1, 11))
            and matches.score.is_monotonic_increasing
        )
        assert list(matches.score) == pytest.approx(
            distances[matches.vec_id], rel=1e-12
        )
        hits += np.isin(matches.vec_id, np.argsort(distances)[1:11]).sum()
    assert index.recall(queries) == pytest.approx(hits / 1_500) and hits / 1_500 >= 0.9


def test_search_ignores_invalid_vectors_and_breaks_ties_by_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        *[(9, [4.0, 5.0])] * 2,
        *((n, [1.0, 1.0]) for n in [None, *range(10, 60)]),
    ]
    vectors = make_vector_table(spark, rows)
    results = GraphIndex.build(vectors, shard_vectors=30).search(
        vectors.where("vec_id <= 9 OR vec_id = 11"), k=2
    )
    assert sorted(results.collect()) == [
        (9, 1, 10, 5.0),
        (9, 2, 11, 5.0),
        (11, 1, 10, 0.0),
        (11, 2, 12, 0.0),
    ]
    assert GraphIndex.build(vectors.limit(0)).search(vectors).isEmpty()


def test_search_job_finds_neighbours_of_every_hundredth_vector(spark, small_dir):
    vectors = jobs.read(spark, small_dir, "embeddings")
    exact = GraphIndex.build(vectors).search_exactly(vectors.where("vec_id % 100 = 0"))
    assert (
        len(
            set(jobs.find_nearest_neighbours(spark, small_dir).collect())
            & set(exact.collect())
        )
        >= 0.9 * 50
    )
