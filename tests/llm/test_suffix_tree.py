"""Test the suffix tree model against SQL and naive n-gram counts, and check that its probabilities sum to one."""

import math
import random
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkFiles

from holdfast.llm import batches, jobs, jobs_sql, suffix_tree
from holdfast.llm.suffix_tree import SuffixTreeModel
from holdfast.session import get_checkpoint_dir
from holdfast.sources import files
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_edge_case_corpus,
    run_sql,
    words_of,
)
from tests.support import assert_tables_equal, collect_by_key

NOISE = ["n0", "n1", "n2", "n3"]
# The word after "b c" depends on the word before it, so prediction needs a three-word context.
PHRASES = ["a b c x", "d b c y"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    fragments = [*NOISE, *PHRASES, *["n0"] * 8]
    return [" ".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(400)]


@pytest.fixture(scope="module")
def model(spark, texts):
    return SuffixTreeModel.fit(make_corpus(spark, texts), shard_tokens=2_000)


def find_state(model: SuffixTreeModel, context: tuple) -> int | None:
    """Return the index of the retained state for a context, or None if there is none.

    The context lists words oldest first, with None marking the start of the text.
    """
    key = np.zeros(1, np.uint64)
    for word in reversed(context):
        key = batches.mix64(key) + (
            batches.hash_text_words(pa.array([word]))[0] if word else np.uint64(1)
        )
    return next(
        iter(np.flatnonzero((model.tree.keys == key) & model.tree.retained)), None
    )


def test_only_contexts_that_change_the_prediction_are_retained(model):
    assert all(
        find_state(model, context) for context in [("a",), ("b", "c"), ("a", "b", "c")]
    )
    assert not any(
        find_state(model, context)
        for context in [("n0", "a"), ("n1", "n0"), ("n0", "a", "b", "c")]
    )
    assert np.diff(model.parts).max() > 1


def test_scores_match_naive_counts_and_probabilities_sum_to_one(spark, texts, model):
    def get_ngrams(text: str | None):
        tokens = [None, *words_of(text), None]
        return [
            (tuple(tokens[max(i - 4, 0) : i]), tokens[i]) for i in range(1, len(tokens))
        ]

    events = [
        (context[start:], token)
        for text in texts
        for context, token in get_ngrams(text)
        for start in range(len(context) + 1)
    ]
    counts = Counter(events)
    totals = Counter(context for context, _ in events)
    vocabulary = {token for _, token in events}
    priors = {
        context: model.tree.prior[state]
        for context in totals
        if (state := find_state(model, context))
    }

    def probability(context: tuple, token: str | None) -> float:
        if not context:
            return (counts[context, token] + 1) / (
                totals[context] + len(vocabulary) + 1
            )
        backoff = probability(context[1:], token)
        if context not in priors:
            return backoff
        return (counts[context, token] + priors[context] * backoff) / (
            totals[context] + priors[context]
        )

    assert all(
        sum(probability(context, token) for token in [*vocabulary, "new"])
        == pytest.approx(1)
        for context in priors
    )
    scored_texts = [*EDGE_CASE_TEXTS, *texts[:20], "A b c x", "a b c y new"]
    actual = collect_by_key(
        model.score(make_edge_case_corpus(spark, scored_texts)), "doc_id"
    )
    assert len(actual) == len(scored_texts)
    for doc_id, text in enumerate(scored_texts):
        assert actual[doc_id].score == pytest.approx(
            sum(math.log10(probability(*ngram)) for ngram in get_ngrams(text))
        )
        assert actual[doc_id][1:3] == (
            len(get_ngrams(text)),
            sum(token in vocabulary for _, token in get_ngrams(text)),
        )


def test_context_seen_four_times_is_retained_in_large_corpus(spark):
    filler = [" ".join(["n0"] * 10_000)] * 100
    fitted_model = SuffixTreeModel.fit(
        make_corpus(spark, [*filler, *["rare pair"] * 4, *["odd couple"] * 3])
    )
    actual = collect_by_key(
        fitted_model.score(make_corpus(spark, ["new rare pair", "new odd couple"])),
        "doc_id",
    )
    assert actual[0].score > actual[1].score + 8


@pytest.mark.parametrize("trunk_share", [0.02, 0.3, 1.0])
def test_scores_are_independent_of_trunk_share(spark, texts, model, trunk_share):
    branched_model = SuffixTreeModel.fit(
        make_corpus(spark, texts), trunk_share=trunk_share, shard_tokens=2_000
    )
    assert len(branched_model.tree.keys) < len(model.tree.keys) / 4
    docs = make_edge_case_corpus(
        spark, [*EDGE_CASE_TEXTS, *texts[:50], "A b c x", "a b c y new"]
    )
    actual, expected = (
        np.array(sorted(m.score(docs).collect())) for m in (branched_model, model)
    )
    assert actual == pytest.approx(expected, rel=1e-9)


def test_scoring_job_matches_sql_and_beats_unigram_baseline_on_held_out_texts(
    spark, data_dir
):
    docs = jobs.read(spark, data_dir)
    scored = jobs.score_with_suffix_tree(spark, data_dir).toArrow()
    expected = run_sql(
        jobs_sql.WORD_FREQUENCY_SCORES_SQL,
        documents=docs,
        held_out=docs.where(jobs.held_out(7, 2)),
    )
    assert_tables_equal(scored.select(expected.column_names), expected)
    held_out = scored.to_pandas().query("held_out")
    assert (held_out.score > held_out.base_score).mean() > 0.8


def test_empty_training_set_makes_every_token_unknown(spark):
    empty_model = SuffixTreeModel.fit(make_corpus(spark, []))
    assert empty_model.score(make_corpus(spark, ["two words"])).collect() == [
        (0, 3, 0, 0.0, 0.0)
    ]
    assert empty_model.score(make_corpus(spark, [])).isEmpty()


def test_training_and_scoring_clean_up_shuffle_and_scratch_files(spark, texts):
    def list_shuffle_files() -> set[Path]:
        return set(
            Path(SparkFiles.getRootDirectory())
            .parents[1]
            .glob("blockmgr-*/*/shuffle_*.data")
        )

    docs = make_corpus(spark, texts)
    existing_files = list_shuffle_files()
    fitted_model = SuffixTreeModel.fit(docs, trunk_share=1.0, shard_tokens=6_000)
    assert len(fitted_model.score(docs).collect()) == len(texts)
    time.sleep(1)
    # Only the shuffle files for the small aggregates collected to the driver remain.
    assert sum(
        path.stat().st_size for path in list_shuffle_files() - existing_files
    ) < sum(map(len, texts))
    assert not [
        name
        for name in files.list_names(spark, get_checkpoint_dir(spark))
        if name.startswith("scratch-")
    ]


def test_scoring_shuffles_each_model_block_once(spark, texts, monkeypatch):
    fitted_model = SuffixTreeModel.fit(
        make_corpus(spark, texts), trunk_share=1.0, shard_tokens=4_000
    )
    map_pairs = suffix_tree.map_pairs
    shuffle_counts = Counter()

    def spy_map_pairs(model, *args):
        shuffle_counts.update(map(tuple, model.select("part", "branch").collect()))
        return map_pairs(model, *args)

    monkeypatch.setattr(suffix_tree, "map_pairs", spy_map_pairs)
    assert fitted_model.score(make_corpus(spark, texts)).count() == len(texts)
    assert list(shuffle_counts.values()) == [1] * (
        fitted_model.parts[-1] + fitted_model.branches.count()
    )


def test_waves_share_a_single_input_scan(spark, texts, monkeypatch):
    map_slices = suffix_tree.map_slices
    rows_read = spark.sparkContext.accumulator(0)

    def spy_map_slices(docs, function, columns):
        return map_slices(
            docs, lambda batch: rows_read.add(len(batch)) or function(batch), columns
        )

    monkeypatch.setattr(suffix_tree, "map_slices", spy_map_slices)
    fitted_model = SuffixTreeModel.fit(
        make_corpus(spark, texts), trunk_share=1.0, shard_tokens=6_000
    )
    assert fitted_model.parts[-1] > 1 and rows_read.value == 2 * len(texts)
    assert fitted_model.score(make_corpus(spark, texts)).count() == len(texts)
    assert rows_read.value == 3 * len(texts)


@pytest.mark.parametrize("shards", [1, 3, 8, 211])
def test_hashes_at_shard_boundaries_are_assigned_to_correct_wave(shards):
    boundaries = [
        ((shard << 32) // shards + step << 32)
        for shard in range(shards + 1)
        for step in (0, 1)
    ]
    hashes = np.array(
        [(boundary - offset) % 2**64 for boundary in boundaries for offset in (0, 1)],
        np.uint64,
    )
    for wave in suffix_tree._split_into_waves(shards, 4):
        expected = np.flatnonzero(np.isin(batches.hash_to_shard(hashes, shards), wave))
        assert list(suffix_tree._find_indices_in_shards(hashes, shards, wave)) == list(
            expected
        )


@pytest.mark.parametrize("count", [0, 1, 5_000])
@pytest.mark.parametrize("highest", [0, 2**64 - 100])
def test_hashes_differing_only_in_low_bits_are_sorted_exactly(count, highest):
    rng = np.random.default_rng(0)
    values = rng.choice(np.array([0, highest], np.uint64), count) + rng.integers(
        100, size=count, dtype=np.uint64
    )
    assert list(batches.stable_sort_with_indices(values)[0]) == list(
        np.argsort(values, kind="stable")
    )
    distinct, ranks = np.unique(values, return_inverse=True)
    assert list(map(list, batches.factorize_sorted(values))) == [
        list(ranks),
        list(distinct),
    ]
    matched, positions = batches.HashIndex(distinct[::2]).find(
        np.append(values, ~np.uint64(0))
    )
    assert list(matched) == list(np.flatnonzero(ranks % 2 == 0)) and list(
        positions
    ) == list(ranks[matched] // 2)
