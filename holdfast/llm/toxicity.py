"""Finding toxic passages as the maximum-scoring segments of a text.

Words score their log-odds of standing in toxic rather than clean text, under an informative Dirichlet prior
(Monroe, Colaresi and Quinn, 2008). One scan finds all maximal segments (Ruzzo and Tompa, 1999). In clean text the
best of them follows an extreme-value law that depends on the text's length (Karlin and Altschul, 1990), which
gives each segment a p-value. The p-values are combined, and a logistic curve turns the sum into a probability.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_repeat,
    col,
    concat,
    exp,
    expm1,
    greatest,
    lit,
    log1p,
    size,
    struct,
    substring,
    xxhash64,
    zip_with,
)

from holdfast.llm.frames import (
    CHARACTER_SLICE_BYTES,
    Columns,
    map_slices,
    map_text_column,
    materialize,
)
from holdfast.llm.letters import extract_letter_runs
from holdfast.operators.skew import broadcast_if_small

MAX_TERMS = 100_000
STEM_LENGTH = 5
PRIOR_PSEUDOCOUNT = 1.0
MIN_LOG_ODDS = 2.0
SIGNIFICANCE_LEVEL = 0.05
CALIBRATION_PENALTY = 0.005

_SEGMENTS_SCHEMA = "array<struct<start: long, length: long, score: double>>"
_SEGMENTS_ARROW_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "length": pa.int64(), "score": pa.float64()})
)


@dataclass(frozen=True)
class Lexicon:
    """The terms that lean toxic, with the numbers of ``toxic`` and ``clean`` examples that hold them.

    A term is a word, or a stem followed by ``*``. A stem pools the words that start with it but are too rare to be
    listed themselves, such as the inflections of an insult. The totals count every example's distinct words.
    """

    terms: pa.Table
    toxic_total: int
    clean_total: int

    @classmethod
    def count(cls, examples: DataFrame) -> Self:
        """Count the words of ``examples``, and keep the ``MAX_TERMS`` most significant of those that lean toxic."""
        sums = [F.sum(name).alias(name) for name in ("toxic", "clean")]
        per_slice = map_slices(
            examples,
            _count_words_by_class,
            "term string, toxic long, clean long",
            CHARACTER_SLICE_BYTES,
        )
        words = materialize(per_slice.groupBy("term").agg(*sums))
        toxic_total, clean_total = (total or 0 for total in words.agg(*sums).first())
        if not toxic_total or not clean_total:
            return cls(words.limit(0).toArrow(), 1, 1)

        _, statistic, listed = _compute_term_statistics(
            col("toxic"), col("clean"), toxic_total, clean_total, F.log
        )
        stem = concat(substring("term", 1, STEM_LENGTH), lit("*")).alias("term")
        stems = (
            words.filter(~listed & (F.length("term") >= STEM_LENGTH))
            .groupBy(stem)
            .agg(*sums)
        )
        terms = (
            words.unionByName(stems)
            .filter(listed)
            .orderBy(statistic.desc(), "term")
            .limit(MAX_TERMS)
        )
        return cls(terms.toArrow(), toxic_total, clean_total)

    def segments(
        self, texts: pa.Array, counted_as: np.ndarray | None = None
    ) -> Columns:
        """``n_words`` and the maximal ``segments`` of each text.

        For texts that were examples, ``counted_as`` gives their labels, and each is scored as if it had been left out.
        """
        runs = extract_letter_runs(texts)
        words = runs.words
        terms = self.terms["term"].combine_chunks()
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words.distinct, 0, STEM_LENGTH), "*", ""
        )
        entries = (
            pc.coalesce(pc.index_in(words.distinct, terms), pc.index_in(stems, terms))
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero((entries >= 0)[words.codes])
        toxic, clean = (
            self.terms[name].to_numpy()[entries[words.codes[hits]]]
            for name in ("toxic", "clean")
        )
        if counted_as is not None:
            own = counted_as[words.rows[hits]]
            toxic = (toxic - own).clip(0)
            clean = (clean - (1 - own)).clip(0)
        scores, _, listed = _compute_term_statistics(
            toxic, clean, self.toxic_total, self.clean_total, np.log
        )
        hits, scores = hits[listed], scores[listed]

        bounds = np.searchsorted(hits, words.bounds).tolist()
        neutral = self.neutral_score()
        starts = runs.starts
        ends = runs.starts + runs.lengths
        found = (
            find_maximal_segments(hits[a:b].tolist(), scores[a:b].tolist(), neutral)
            for a, b in pairwise(bounds)
        )
        segments = [
            [(starts[a], ends[b] - starts[a], score) for a, b, score in of_text]
            for of_text in found
        ]
        return {
            "n_words": np.diff(words.bounds),
            "segments": pa.array(segments, _SEGMENTS_ARROW_TYPE),
        }

    def neutral_score(self) -> float:
        """The log-odds of all unlisted words taken as one, which is a little below 0."""
        toxic, clean = (
            self.terms[name].to_numpy().sum() for name in ("toxic", "clean")
        )
        return math.log1p(-toxic / (self.toxic_total + 1)) - math.log1p(
            -clean / (self.clean_total + 1)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and its calibration.

    Clean text has ``rate`` segments per word, whose scores exceed ``MIN_LOG_ODDS`` by an exponential amount with
    mean ``scale``. ``intercept`` and ``slope`` map a document's combined evidence to its log-odds of being toxic.
    A share ``unexplained`` of all texts is labelled toxic for no reason that shows in its words.
    """

    lexicon: Lexicon
    rate: float = 1.0
    scale: float = 1.0
    intercept: float = -math.inf
    slope: float = 0.0
    unexplained: float = 0.0

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = 100_000
    ) -> Self:
        """Learn from at most ``max_examples`` documents, chosen by hash, for which ``labels`` has ``toxic`` 0 or 1.

        Other labels are ignored. Equal texts are one example, which is toxic if any of its labels says so. Unless both
        kinds of example have words, nothing can be learned and every text scores 0.
        """
        toxic = F.max(col("toxic").cast("int")).alias("toxic")
        known = (
            labels.filter(col("toxic").cast("int").isin(0, 1))
            .groupBy("doc_id")
            .agg(toxic)
        )
        texts = docs.select("doc_id", "text", xxhash64("text").alias("content"))
        labelled = texts.drop("text").join(known, "doc_id")
        distinct = labelled.groupBy("content").agg(
            F.min("doc_id").alias("doc_id"), toxic
        )
        chosen = materialize(distinct.orderBy("content").limit(max_examples))
        examples = texts.join(
            broadcast_if_small(chosen, max_examples), ["doc_id", "content"]
        ).select("text", "toxic")
        lexicon = Lexicon.count(examples)
        if not len(lexicon.terms):
            return cls(lexicon)

        def left_out(batch: pa.RecordBatch) -> Iterator[Columns]:
            yield {
                "toxic": batch["toxic"],
                **lexicon.segments(batch["text"], batch["toxic"].to_numpy()),
            }

        columns = f"toxic int, n_words long, segments {_SEGMENTS_SCHEMA}"
        scanned = materialize(
            map_slices(examples, left_out, columns, CHARACTER_SLICE_BYTES)
        )
        # The median is safe from the few clean texts that repeat one word. One imagined segment steadies small samples.
        best = array_max("segments.score") - MIN_LOG_ODDS
        clean = scanned.filter(col("toxic") == 0)
        words, segments, median = clean.agg(
            F.sum("n_words"), F.sum(size("segments")), F.median(best)
        ).first()
        scale = max(1.0, (median or 0) / math.log(2))
        model = cls(lexicon, (segments + 1) / words, scale)

        evidence = model._evidence(model._passages(col("segments"), col("n_words")))
        cells = (
            scanned.groupBy(F.round(evidence, 2).alias("evidence"), "toxic")
            .count()
            .orderBy("evidence", "toxic")
        )
        intercept, slope, unexplained = _fit_logistic(
            *np.array(cells.collect(), float).T
        )
        return replace(model, intercept=intercept, slope=slope, unexplained=unexplained)

    def judge(self, text: Column | str) -> Column:
        """A struct of ``score``, the probability that the text is toxic, and its significant ``passages``.

        A passage has ``start`` and ``length`` in code points, its ``score`` and its ``p_value``. A null or empty text
        scores like any other text without a toxic word, and has no passages.
        """
        lexicon = self.lexicon
        scanned = map_text_column(
            text,
            lambda texts: pa.record_batch(lexicon.segments(texts)).to_struct_array(),
            f"struct<n_words: long, segments: {_SEGMENTS_SCHEMA}>",
        )
        passages = self._passages(scanned["segments"], scanned["n_words"])
        score = 1 - (1 - self.unexplained) / (
            1 + exp(self.intercept + self.slope * self._evidence(passages))
        )
        significant = F.filter(
            passages, lambda passage: passage["p_value"] <= SIGNIFICANCE_LEVEL
        )
        return struct(score.alias("score"), significant.alias("passages"))

    def _passages(self, segments: Column, n_words: Column) -> Column:
        """Each segment with the chance that a clean text of this length holds one as high, by the Gumbel law."""

        def with_p_value(segment: Column, length: Column) -> Column:
            expected = (
                self.rate * length * exp((MIN_LOG_ODDS - segment["score"]) / self.scale)
            )
            return segment.withField(
                "p_value", greatest(-expm1(-expected), lit(1e-300))
            )

        return zip_with(segments, array_repeat(n_words, size(segments)), with_p_value)

    @staticmethod
    def _evidence(passages: Column) -> Column:
        """Fisher's sum of the passages' log p-values, on a logarithmic scale."""
        return log1p(
            aggregate(
                passages,
                lit(0.0),
                lambda total, passage: total - F.log(passage["p_value"]),
            )
        )


def find_maximal_segments(
    places: Sequence[int], scores: Sequence[float], neutral: float
) -> list[tuple[int, int, float]]:
    """First place, last place and score of all maximal segments, in linear time.

    The words at the ascending ``places`` have the positive ``scores``, and every other word scores ``neutral``.
    """
    # Each candidate: its first and last place, the running total before and after it, and the nearest earlier
    # candidate that starts from a lower total.
    found: list[tuple[int, int, float, float, int]] = []
    total = 0.0
    previous = places[0] - 1 if places else 0
    for place, score in zip(places, scores):
        first, before = place, total + neutral * (place - previous - 1)
        total = before + score
        previous = place
        lower = len(found) - 1
        while True:
            while lower >= 0 and found[lower][2] >= before:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= total:
                break
            absorbed = lower
            first, _, before, _, lower = found[absorbed]
            del found[absorbed:]
        found.append((first, place, before, total, lower))
    return [(first, last, after - before) for first, last, before, after, _ in found]


def _compute_term_statistics(toxic, clean, toxic_total: int, clean_total: int, log):
    """A term's log-odds, its G statistic, and whether both are high enough; for columns and arrays alike.

    The prior divides its imagined occurrences between the classes by their size, which pulls rare terms towards 0.
    """
    share = toxic_total / (toxic_total + clean_total)
    odds = log(
        (toxic / share + PRIOR_PSEUDOCOUNT) / (clean / (1 - share) + PRIOR_PSEUDOCOUNT)
    )
    seen, tiny = toxic + clean + 1e-9, 1e-12
    statistic = 2 * (
        toxic * log(toxic / (seen * share) + tiny)
        + clean * log(clean / (seen * (1 - share)) + tiny)
    )
    return (
        odds,
        statistic,
        (odds >= MIN_LOG_ODDS) & (statistic >= math.log(toxic_total + clean_total)),
    )


def _count_words_by_class(batch: pa.RecordBatch) -> Iterator[Columns]:
    words = extract_letter_runs(batch["text"]).words
    rows, codes, _ = words.frequencies()
    toxic = np.bincount(
        codes[batch["toxic"].to_numpy()[rows] == 1], minlength=len(words.distinct)
    )
    yield {"term": words.distinct, "toxic": toxic, "clean": np.bincount(codes) - toxic}


def _fit_logistic(
    evidence: np.ndarray, toxic: np.ndarray, examples: np.ndarray
) -> tuple[float, float, float]:
    """Intercept, slope and the unexplained share, by Newton steps within expectation maximisation.

    Without that share, a few toxic labels on texts without any evidence would flatten the whole curve. A slight
    penalty keeps the fit finite when the classes are separable.
    """
    features = np.stack([np.ones_like(evidence), evidence])
    fitted = np.zeros(2)
    unexplained = 0.01
    for _ in range(300):
        predicted = (1 + np.tanh(fitted @ features / 2)) / 2
        either = unexplained + (1 - unexplained) * predicted
        explained = toxic * predicted / either
        unexplained = (examples @ (toxic * unexplained / either) + 0.5) / (
            examples.sum() + 1
        )
        curvature = features * (
            examples * predicted * (1 - predicted)
        ) @ features.T + CALIBRATION_PENALTY * np.eye(2)
        step = np.linalg.solve(
            curvature,
            features @ (examples * (explained - predicted))
            - CALIBRATION_PENALTY * fitted,
        )
        fitted += step / max(1.0, np.abs(step).max())
    return float(fitted[0]), float(fitted[1]), float(unexplained)
