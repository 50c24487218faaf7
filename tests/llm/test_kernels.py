"""The work inside one task, against brute force. None of this needs a session."""

import random
from itertools import combinations, groupby, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import batches, fingerprints, proximity_graph
from holdfast.llm.divide_skip import InvertedIndex, divide_skip
from holdfast.llm.language import viterbi
from holdfast.llm.letters import extract_letter_runs
from holdfast.llm.toxicity import find_maximal_segments
from tests.llm.corpora import EDGE_CASE_TEXTS, words_of

fast_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)
texts = st.lists(
    st.none() | st.text("aAbéÉ́я語 \n\x00\xa0.1", max_size=50), min_size=1, max_size=6
)


@fast_settings
@given(texts)
def test_equal_words_and_only_those_have_equal_hashes(some):
    some = [*some, "x" * 40 + "a", "X" * 40 + "a", "x" * 40 + "b"]
    hashes, bounds = batches.hash_text_words(
        pa.array(["skipped", *some], pa.string())[1:]
    )
    words = [word for text in some for word in words_of(text)]
    assert np.diff(bounds).tolist() == [len(words_of(text)) for text in some]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@fast_settings
@given(texts)
def test_letter_runs_know_their_places(some):
    runs = extract_letter_runs(pa.array(some, pa.string()))
    script = dict.fromkeys("abé́", "Latin") | {"я": "Cyrillic", "語": "Han"}
    lowered = [(text or "").lower() for text in some]
    grouped = ["".join(run) for text in lowered for _, run in groupby(text, script.get)]
    expected = [run for run in grouped if any(map(str.isalpha, run))]
    assert runs.words.distinct.take(runs.words.codes).to_pylist() == expected
    assert [
        lowered[r][at : at + n]
        for r, at, n in zip(runs.words.rows, runs.starts, runs.lengths)
    ] == expected


def test_slices_keep_every_row_and_stay_near_their_limit():
    rows = pa.record_batch({"text": EDGE_CASE_TEXTS * 2})
    slices = list(
        batches.rebatch_by_text_size([rows[:3], rows[3:3], rows[3:]], limit=300)
    )
    assert pa.concat_batches(slices) == rows
    assert all(
        sum(len((text or "").encode()) for text in part["text"][:-1].to_pylist()) < 300
        for part in slices
    )


def test_packed_columns_round_trip():
    columns = [
        np.array([2**64 - 1, 0], np.uint64),
        np.zeros(0, np.int16),
        np.arange(-5, 90, dtype=np.int8)[::2],
    ]
    for found, column in zip(
        batches.unpack(batches.pack(*columns)), columns, strict=True
    ):
        np.testing.assert_array_equal(found, column, strict=True)


@pytest.mark.parametrize("penalty", [0.0, 1.5, 50.0])
def test_viterbi_finds_the_best_of_all_labellings(penalty):
    bounds = batches.offsets(np.array([3, 0, 6, 1, 6, 2]))
    scores = np.random.default_rng(1).normal(0, 2, (3, bounds[-1]))
    labels = viterbi(scores, bounds, penalty)
    for start, stop in zip(bounds, bounds[1:]):
        totals = {
            path: scores[list(path), range(start, stop)].sum()
            - penalty * np.count_nonzero(np.diff(path))
            for path in product(range(3), repeat=stop - start)
        }
        assert totals[tuple(labels[start:stop])] == pytest.approx(max(totals.values()))


@pytest.mark.parametrize("seed", range(20))
def test_the_scan_finds_all_maximal_segments(seed):
    chance = random.Random(seed)
    scores = [
        chance.uniform(1, 4) if chance.random() < 0.25 else -0.9 for _ in range(60)
    ]

    def best_then_the_rest(start: int, stop: int) -> list[tuple[int, int, float]]:
        spans = (
            (sum(scores[a:b]), a, b) for a, b in combinations(range(start, stop + 1), 2)
        )
        total, a, b = max(spans, default=(0, 0, 0))
        if total <= 0:
            return []
        return [
            *best_then_the_rest(start, a),
            (a, b - 1, pytest.approx(total)),
            *best_then_the_rest(b, stop),
        ]

    places = [at for at, score in enumerate(scores) if score > 0]
    assert find_maximal_segments(
        places, [scores[at] for at in places], -0.9
    ) == best_then_the_rest(0, len(scores))


@fast_settings
@given(
    st.lists(st.sets(st.integers(0, 14), min_size=1), min_size=2, max_size=25),
    st.integers(1, 9),
    st.integers(0, 3),
)
def test_divide_skip_finds_the_first_document_with_enough_overlap(sets, least, start):
    query, *sets = sets
    index = InvertedIndex(
        np.array([item for each in sets for item in each]),
        np.array(list(map(len, sets))),
    )
    required, start = [least + at % 2 for at in range(len(sets))], min(start, len(sets))
    enough = [
        (at, len(query & sets[at]))
        for at in range(start, len(sets))
        if len(query & sets[at]) >= required[at]
    ]
    found = divide_skip(
        index.of(np.array(sorted(query))), least, required, start, len(sets)
    )
    assert found == next(iter(enough), None)


def test_every_byte_of_a_long_text_is_counted_and_each_quartile_holds_a_quarter():
    data = random.Random(0).randbytes(50_001)
    assert fingerprints.count_triplet_buckets(data).sum() == 6 * len(data)
    high, low = np.unpackbits(
        np.frombuffer(bytes.fromhex(fingerprints.digest(data))[4:], np.uint8)
    ).reshape(2, -1)
    codes = (2 * high + low)[np.argsort(fingerprints.count_triplet_buckets(data))]
    assert (np.diff(codes.astype(int)) >= 0).all()
    assert np.bincount(codes) == pytest.approx([32] * 4, abs=3)


def test_pruning_keeps_one_edge_per_direction_and_relaxing_it_keeps_far_ones():
    points = np.array([[0, 0], [1, 0], [2, 0], [0, 3], [30, 0]], np.float32)
    candidates = np.array([[4, 3, 2, 1, 0, -1]])
    assert proximity_graph.robust_prune(
        points, np.array([0]), candidates, 4, 1.0
    ).tolist() == [[1, 3, -1, -1]]
    assert proximity_graph.robust_prune(
        points, np.array([0]), candidates, 4, 1.2
    ).tolist() == [[1, 3, 4, -1]]
