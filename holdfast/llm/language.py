"""Span-level language identification for mixed-language text.

Each word is scored by its character n-grams against the languages that use its script. Viterbi decoding then finds
the label sequence with the highest total score, with a penalty for each language switch.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, pmod, try_element_at, xxhash64

from holdfast.functions.values import typed_literal
from holdfast.llm.batches import offsets, lengths_to_run_ids, get_utf8_buffers
from holdfast.llm.frames import Columns, map_slices, map_text_column
from holdfast.llm.letters import (
    OTHER_SCRIPT,
    LetterRuns,
    decode_code_points,
    extract_letter_runs,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 500
NGRAM_BITS = 16
MAX_NGRAM_LENGTH = 4
SMOOTHING = 0.02
MIN_SCRIPT_SHARE = 0.02
# Cap how much one word can count against a language, so that names and loanwords do not start a new span.
MAX_WORD_EVIDENCE = 6.0

_NUM_BUCKETS = 1 << NGRAM_BITS
_EXCLUDED_SCORE = -1e4
_MAX_SCORES = 1 << 23
_RESULT_SCHEMA = "struct<lang: string, score: double, spans: array<struct<start: long, length: long, lang: string>>>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-probabilities of hashed character n-grams, and the scripts that each language uses."""

    languages: list[str]
    weights: np.ndarray
    scripts: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, samples_per_language: int = 5_000) -> Self:
        """Train on ``text`` and ``lang``, using a hash-based sample of about ``samples_per_language`` rows per language.

        Rows with a null ``lang`` are ignored. To bound the model size, more than ``MAX_LANGUAGES`` languages raises
        ``ValueError``.
        """
        labelled = docs.select("text", "lang").filter(col("lang").isNotNull())
        row_counts = dict(
            labelled.groupBy("lang")
            .count()
            .orderBy("lang")
            .limit(MAX_LANGUAGES + 1)
            .collect()
        )
        if len(row_counts) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        languages = list(row_counts)
        sample_key = pmod(
            xxhash64("text"),
            try_element_at(typed_literal(row_counts, "map<string, long>"), "lang"),
        )
        language_id = (
            array_position(typed_literal(languages, "array<string>"), col("lang")) - 1
        )
        sample = labelled.filter(sample_key < samples_per_language).select(
            "text", language_id.alias("language")
        )
        partial_counts = map_slices(
            sample, _count_features, "language long, feature long, amount double"
        )
        totals = (
            partial_counts.groupBy("language", "feature")
            .agg(F.sum("amount").alias("amount"))
            .toArrow()
        )

        counts = np.zeros((len(languages), _NUM_BUCKETS + OTHER_SCRIPT + 1))
        counts[totals["language"].to_numpy(), totals["feature"].to_numpy()] = totals[
            "amount"
        ].to_numpy()
        ngram_counts = counts[:, :_NUM_BUCKETS]
        letter_counts = counts[:, _NUM_BUCKETS:]
        probs = (1 - SMOOTHING) * ngram_counts / ngram_counts.sum(
            1, keepdims=True
        ).clip(1) + SMOOTHING / _NUM_BUCKETS
        scripts = letter_counts > MIN_SCRIPT_SHARE * letter_counts.sum(1, keepdims=True)
        return cls(languages, np.log(probs).astype(np.float32), scripts)

    def identify(self, text: Column | str, switch_penalty: float = 10.0) -> Column:
        """Return a struct of ``lang``, ``score`` and ``spans`` (``start`` and ``length`` in code points, and ``lang``).

        ``lang`` is the language with the highest letter count, weighted by the probability of each span's label, and
        ``score`` is that count as a fraction of all letters. Ties are broken by language name. Text in a script that
        no language uses scores 0. Text that is null or has no letters returns ``und`` with score 0 and no spans, as
        does all text if the model has no languages.
        """
        return map_text_column(
            text, lambda texts: self._identify(texts, switch_penalty), _RESULT_SCHEMA
        )

    def likelihood(self, text: Column | str) -> Column:
        """Return the per-letter log-likelihood minus that of the training data.

        The result is near 0 for a known language and much lower otherwise. Each word is scored under the best-fitting
        language that uses its script, so mixed-language text is not penalized. Words in a script that no language uses
        are ignored, and a text with no remaining words scores 0.
        """
        return map_text_column(text, self._likelihood, "double")

    def word_scores(self, runs: LetterRuns) -> np.ndarray:
        """Return a (languages, words) matrix of scores relative to each word's best candidate language."""
        buckets, starts = _hash_ngrams(runs.words.distinct)
        scores = np.stack(
            [
                np.add.reduceat(weights.take(buckets).sum(0), starts[:-1])
                for weights in self.weights
            ]
        )
        scripts = np.zeros(len(runs.words.distinct), np.uint8)
        scripts[runs.words.codes] = runs.scripts
        is_candidate = self.scripts[:, scripts]
        relative_scores = (
            scores - scores.max(0, where=is_candidate, initial=-np.inf)
        ) / MAX_NGRAM_LENGTH
        scores = np.where(
            is_candidate,
            relative_scores.clip(-MAX_WORD_EVIDENCE),
            _EXCLUDED_SCORE * is_candidate.any(0),
        )
        return scores.astype(np.float32).take(runs.words.codes, axis=1)

    def _likelihood(self, texts: pa.Array) -> pa.Array:
        runs = extract_letter_runs(texts)
        buckets, starts = _hash_ngrams(runs.words.distinct)
        num_positions = np.diff(starts)
        scripts = np.zeros(len(num_positions), np.uint8)
        best_scores = np.full(len(num_positions), -np.inf)
        scripts[runs.words.codes] = runs.scripts
        for weights, uses_script in zip(self.weights, self.scripts):
            expected_log_prob = (
                (np.exp(weights) - SMOOTHING / _NUM_BUCKETS) * weights
            ).sum() / (1 - SMOOTHING)
            scores = (
                np.add.reduceat(weights.take(buckets).mean(0), starts[:-1])
                - expected_log_prob * num_positions
            )
            np.maximum(best_scores, scores, out=best_scores, where=uses_script[scripts])
        is_known_script = self.scripts.any(0)[runs.scripts]
        rows = runs.words.rows[is_known_script]
        codes = runs.words.codes[is_known_script]
        totals, letter_counts = (
            np.bincount(rows, values[codes], len(texts))
            for values in (best_scores, num_positions)
        )
        return pa.array(totals / letter_counts.clip(1))

    def _identify(self, texts: pa.Array, switch_penalty: float) -> pa.Array:
        if not self.languages:
            fallback = LanguageModel(
                [UNDETERMINED],
                np.zeros((1, _NUM_BUCKETS)),
                np.zeros((1, OTHER_SCRIPT + 1), bool),
            )
            return fallback._identify(pa.repeat("", len(texts)), switch_penalty)
        if (
            len(texts) > 1
            and pc.sum(pc.binary_length(texts)).as_py() // 4 * len(self.languages)
            > _MAX_SCORES
        ):
            halves = texts[: len(texts) // 2], texts[len(texts) // 2 :]
            return pa.concat_arrays(
                [self._identify(half, switch_penalty) for half in halves]
            )

        runs = extract_letter_runs(texts)
        scores = self.word_scores(runs)
        rows = runs.words.rows
        labels = viterbi(scores, runs.words.bounds, switch_penalty)
        span_bounds = np.flatnonzero(
            np.diff(labels, prepend=-1, append=-1)
            | np.diff(rows, prepend=-1, append=-1)
        )
        first_word = span_bounds[:-1]
        last_word = span_bounds[1:] - 1

        span_scores = np.add.reduceat(scores, first_word, axis=1, dtype=np.float64)
        exp_scores = np.exp(span_scores - span_scores.max(0))
        confidence = exp_scores[
            labels[first_word], np.arange(len(first_word))
        ] / exp_scores.sum(0)
        known_letter_counts = np.add.reduceat(
            runs.lengths * self.scripts.any(0)[runs.scripts], first_word
        )
        weighted_counts = np.zeros((len(texts), len(self.languages)))
        np.add.at(
            weighted_counts,
            (rows[first_word], labels[first_word]),
            confidence * known_letter_counts,
        )
        letter_counts = np.diff(offsets(runs.lengths)[runs.words.bounds])

        label_names = pa.array([*self.languages, UNDETERMINED])
        span_lengths = (
            runs.starts[last_word] + runs.lengths[last_word] - runs.starts[first_word]
        )
        spans = pa.StructArray.from_arrays(
            [
                runs.starts[first_word],
                span_lengths,
                label_names.take(labels[first_word]),
            ],
            ["start", "length", "lang"],
        )
        result = {
            "lang": label_names.take(
                np.where(
                    letter_counts > 0, weighted_counts.argmax(1), len(self.languages)
                )
            ),
            "score": (weighted_counts.max(1) / letter_counts.clip(1)).clip(0, 1),
            "spans": pa.ListArray.from_arrays(
                np.searchsorted(first_word, runs.words.bounds).astype(np.int32), spans
            ),
        }
        return pa.record_batch(result).to_struct_array()


def viterbi(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """Decode the best label for each word, given a (labels, words) ``scores`` matrix and the text offsets ``bounds``.

    Decoding is vectorized across texts, one word per step. Words are arranged in time-major order, longest text first,
    so the texts active at each step are a prefix of those active at the previous step.
    """
    lengths = np.diff(bounds)
    rank = np.argsort(np.argsort(-lengths, kind="stable"))
    rows = lengths_to_run_ids(lengths)
    step = np.arange(len(rows)) - bounds[rows]
    starts = offsets(np.bincount(step))
    time_major_idx = starts[step] + rank[rows]
    order = np.empty_like(time_major_idx)
    order[time_major_idx] = np.arange(len(time_major_idx))
    path_scores = scores.take(order, axis=1)
    steps = list(
        zip(starts[:-2].tolist(), starts[1:-1].tolist(), np.diff(starts)[1:].tolist())
    )

    for prev_start, start, num_active in steps:
        prev_scores = path_scores[:, prev_start : prev_start + num_active]
        path_scores[:, start : start + num_active] += np.maximum(
            prev_scores - prev_scores.max(0), -penalty
        )

    labels = path_scores.argmax(0)
    within_penalty = path_scores >= path_scores.max(0) - penalty
    positions = np.arange(len(labels))
    for prev_start, start, num_active in reversed(steps):
        next_labels = labels[start : start + num_active]
        keep_label = within_penalty[
            next_labels, positions[prev_start : prev_start + num_active]
        ]
        np.copyto(
            labels[prev_start : prev_start + num_active], next_labels, where=keep_label
        )
    return labels[time_major_idx]


def _hash_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-grams that end at each character of each word, or at its end-of-word marker.

    Return an (n-gram lengths, positions) matrix of hash buckets and the start offset of each word's positions.
    The start and end of a word count as characters.
    """
    word_offsets = offsets(pc.utf8_length(words).to_numpy())
    code_points = np.insert(
        decode_code_points(get_utf8_buffers(words)[0]), word_offsets[1:], 0
    )
    buckets = np.empty((MAX_NGRAM_LENGTH, len(code_points)), np.uint16)
    hashes = np.zeros(len(code_points), np.uint32)
    in_word = np.ones(len(code_points), bool)
    for lag in range(MAX_NGRAM_LENGTH):
        lagged = np.roll(code_points, lag) * in_word
        hashes = ((hashes ^ hashes >> 15) + lagged + np.uint32(1)) * np.uint32(
            0x9E3779B1
        )
        buckets[lag] = hashes >> 32 - NGRAM_BITS
        if lag:
            in_word &= lagged > 0
    return buckets, word_offsets + np.arange(len(word_offsets))


def _count_features(batch: pa.RecordBatch) -> Iterator[Columns]:
    """Yield sparse feature counts for each language: n-gram bucket counts, followed by letter counts per script."""
    for language in pc.unique(batch["language"]).to_pylist():
        runs = extract_letter_runs(
            batch["text"].filter(pc.equal(batch["language"], language))
        )
        buckets, starts = _hash_ngrams(runs.words.distinct)
        occurrences = np.repeat(np.bincount(runs.words.codes), np.diff(starts))
        ngram_counts = sum(
            np.bincount(bucket_ids, occurrences, _NUM_BUCKETS) for bucket_ids in buckets
        )
        counts = np.concatenate(
            [ngram_counts, np.bincount(runs.scripts, runs.lengths)], dtype=np.float64
        )
        feature_ids = np.flatnonzero(counts)
        yield {
            "language": np.full(len(feature_ids), language),
            "feature": feature_ids,
            "amount": counts[feature_ids],
        }
