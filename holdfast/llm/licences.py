"""Detect licence notices with a trained paragraph classifier. Everything runs in the JVM as DataFrame operations.

A multinomial logistic regression on binary unigram and bigram features distinguishes licence families, other licence
notices (``unknown``) and ordinary prose (``none``). It is trained on known and short notices augmented with feature
dropout, and on negative examples sampled from the corpus itself, so it needs no labelled documents.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    exp,
    explode,
    get,
    lit,
    log,
    lower,
    percentile,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from holdfast.functions.values import typed_literal
from holdfast.llm.frames import deduplicate_by_key, materialize
from holdfast.llm.licence_notices import (
    MENTION_TEMPLATES,
    NOTICES,
    NOTICE_PREFIXES,
    SHORT_NAMES,
    SHORT_NOTICE_TEMPLATES,
    UNKNOWN,
)
from holdfast.operators.columns import create_small_df

NO_LICENCE = "none"
# Split on blank lines and on line breaks that follow the end of a sentence. Other breaks are treated as line wrapping.
PARAGRAPH_BREAK_PATTERN = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*\n)\s*"
# N-grams that occur in more than this fraction of ordinary paragraphs are dropped as uninformative.
MAX_PROSE_SHARE = 0.001
COPIES_PER_NOTICE = 20
FEATURE_DROPOUT_RATE = 0.15
TEMPERATURES = [0.4, 0.5, 0.65, 0.8, 1.0, 1.25, 1.6, 2.0]
# Fraction of correct held-out predictions allowed to fall below the threshold and be reported as unknown.
MISS_RATE = 0.05
MIN_SIMILARITY = 0.6
# Minimum probability of containing any licence for a paragraph to be reported without matching a known notice.
MIN_CONFIDENCE = 0.95


@dataclass(frozen=True)
class LicenceScanner:
    """A trained licence classifier. Its size is bounded by the notices, so its parameters are broadcast as literals."""

    #: Hashes of the feature n-grams, in the same order as ``weights``.
    ngrams: list[int]
    classes: list[str]
    weights: list[list[float]]
    intercepts: list[float]
    #: Feature indices of each notice, grouped by class.
    templates: list[list[list[int]]]
    temperature: float = 1.0
    threshold: float = 0.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        notices: Mapping[str, Sequence[str]] = NOTICES,
        max_negatives: int = 20_000,
    ) -> Self:
        """Train on ``notices``, with up to ``max_negatives`` hash-sampled paragraphs of ``docs`` as negative examples.

        20% of the examples are held out to calibrate the softmax temperature and the unknown threshold.
        """
        spark = docs.sparkSession
        classes = list(dict.fromkeys([NO_LICENCE, UNKNOWN, *notices]))
        seed_rows = [
            {"label": classes.index(family), "text": variant, "confirms": True}
            for family, texts in notices.items()
            for text in texts
            for variant in dict.fromkeys(
                text.replace(NOTICE_PREFIXES[0], prefix) for prefix in NOTICE_PREFIXES
            )
        ]
        short_names = [
            (family, name) for family in notices for name in SHORT_NAMES.get(family, [])
        ]
        seed_rows += [
            {"label": label, "text": pattern.format(name), "confirms": False}
            for family, name in short_names
            for label, patterns in [
                (classes.index(family), SHORT_NOTICE_TEMPLATES),
                (0, MENTION_TEMPLATES),
            ]
            for pattern in patterns
        ]
        seed_rows += [
            {"label": 0, "text": prefix, "confirms": False}
            for prefix in NOTICE_PREFIXES
            if prefix.count(" ") == 1
        ]
        seed_df = create_small_df(
            spark, seed_rows, "label int, text string, confirms boolean"
        )
        seed_examples = (
            _collect_ngram_sets(seed_df, "label", "confirms")
            .orderBy("text", "label", "confirms")
            .collect()
        )
        notice_ngrams = [example.ngrams for example in seed_examples if example.label]
        candidate_ngrams = sorted(
            {ngram for notice in notice_ngrams for ngram in notice}
        )
        negatives, sample_size = _sample_negative_paragraphs(
            docs, candidate_ngrams, notice_ngrams, max_negatives
        )
        common_ngrams = negatives.select(explode("ngrams")).groupBy("col").count()
        common_ngrams = common_ngrams.filter(
            col("count") > max(2, MAX_PROSE_SHARE * sample_size)
        ).collect()
        ngrams = sorted(set(candidate_ngrams) - {row.col for row in common_ngrams})

        feature_index = {ngram: index for index, ngram in enumerate(ngrams)}
        templates = [[] for _ in classes]
        training_templates = [[] for _ in classes]
        for example in seed_examples:
            features = sorted(
                feature_index[ngram]
                for ngram in example.ngrams
                if ngram in feature_index
            )
            training_templates[example.label].append(features)
            if example.confirms:
                templates[example.label].append(features)
        examples = materialize(
            _build_training_examples(negatives, ngrams, training_templates)
        )
        vectorizer = CountVectorizerModel.from_vocabulary(
            list(map(str, range(len(ngrams)))), "names", "vector"
        )
        train_df = examples.filter("NOT held_out").withColumn(
            "names", col("features").cast("array<string>")
        )
        regression = LogisticRegression(
            featuresCol="vector",
            family="multinomial",
            regParam=1e-4,
            standardization=False,
            maxIter=40,
        )
        model = regression.fit(vectorizer.transform(train_df))
        weights = model.coefficientMatrix.toArray().T.round(4).tolist()
        scanner = cls(
            ngrams,
            classes,
            weights,
            model.interceptVector.toArray().round(4).tolist(),
            templates,
        )
        return scanner._calibrated(examples.filter("held_out"))

    def findings(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, paragraph, family, probability, similarity`` for each paragraph with a licence notice.

        Paragraph indices are zero-based. ``similarity`` is the largest fraction of any notice of the predicted class
        that the paragraph contains. The family is ``unknown`` if the probability is below the threshold or the
        similarity is below ``MIN_SIMILARITY``. A paragraph that matches no notice of any class is reported only if
        its probability of containing any licence is at least ``MIN_CONFIDENCE``.
        """
        return self._findings(deduplicate_by_key(docs, "text"))

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, family, probability, families, findings`` per document, with its most probable known family.

        A document without findings, such as one with null or empty text, gets the family ``none``, a null probability
        and empty arrays. Rows with a null id are dropped, and the rest are deduplicated by id.
        """
        docs = deduplicate_by_key(docs, "text")
        finding = struct("paragraph", "family", "probability", "similarity")
        best = F.max(
            struct((col("family") != UNKNOWN).alias("known"), "probability", "family")
        ).alias("best")
        per_doc = (
            self._findings(docs)
            .groupBy("doc_id")
            .agg(best, sort_array(collect_list(finding)).alias("all"))
        )
        findings = coalesce("all", array())
        return (
            docs.select("doc_id")
            .join(per_doc, "doc_id", "left")
            .select(
                "doc_id",
                coalesce("best.family", lit(NO_LICENCE)).alias("family"),
                "best.probability",
                sort_array(array_distinct(findings["family"])).alias("families"),
                findings.alias("findings"),
            )
        )

    def _findings(self, docs: DataFrame) -> DataFrame:
        indexed_ngrams = posexplode(typed_literal(self.ngrams, "array<long>")).alias(
            "feature", "ngram"
        )
        vocabulary = docs.sparkSession.range(1, numPartitions=1).select(indexed_ngrams)
        # The inner join drops paragraphs with no features, since they carry no evidence of a licence.
        paragraphs = (
            _explode_ngrams(_explode_paragraphs(docs, "doc_id"), "doc_id", "paragraph")
            .join(broadcast(vocabulary), "ngram")
            .groupBy("doc_id", "paragraph")
            .agg(sort_array(collect_set("feature")).alias("features"))
        )
        templates = typed_literal(self.templates, "array<array<array<int>>>")
        similarities = transform(
            templates, lambda notices: _max_containment(notices, col("features"))
        )
        predictions = (
            self._predicted(paragraphs)
            .filter("predicted > 0")
            .withColumn("similarities", similarities)
        )
        similarity = get("similarities", col("predicted"))
        is_confirmed = (col("probability") >= self.threshold) & (
            similarity >= MIN_SIMILARITY
        )
        class_name = get(typed_literal(self.classes, "array<string>"), col("predicted"))
        family = when(is_confirmed, class_name).otherwise(UNKNOWN)
        is_confident = (
            1 - _softmax_probability(get("logits", 0), self.temperature)
            >= MIN_CONFIDENCE
        )
        return predictions.filter(
            is_confident | (array_max("similarities") >= MIN_SIMILARITY)
        ).select(
            "doc_id",
            "paragraph",
            family.alias("family"),
            "probability",
            similarity.alias("similarity"),
        )

    def _logits(self) -> Column:
        weights = typed_literal(self.weights, "array<array<double>>")
        return aggregate(
            "features",
            typed_literal(self.intercepts, "array<double>"),
            lambda acc, feature: zip_with(
                acc, get(weights, feature), lambda total, weight: total + weight
            ),
        )

    def _predicted(self, df: DataFrame) -> DataFrame:
        """Add the predicted class and its probability, based on each row's ``features``."""
        # Wrapping the logits in a generator makes Spark evaluate them once instead of at every reference.
        scored = df.withColumn("logits", explode(array(self._logits())))
        return scored.withColumn("top", array_max("logits")).withColumns(
            {
                "predicted": (array_position("logits", col("top")) - 1).cast("int"),
                "probability": _softmax_probability(col("top"), self.temperature),
            }
        )

    def _calibrated(self, held_out: DataFrame) -> Self:
        label_logit = get("logits", col("label"))
        log_likelihoods = (
            self._predicted(held_out)
            .agg(
                *(
                    F.sum(log(_softmax_probability(label_logit, t)))
                    for t in TEMPERATURES
                )
            )
            .first()
        )
        scaled = replace(self, temperature=max(zip(log_likelihoods, TEMPERATURES))[1])
        correct_df = scaled._predicted(held_out).filter(
            "predicted = label AND label > 1"
        )
        return replace(
            scaled,
            threshold=correct_df.agg(percentile("probability", MISS_RATE)).first()[0]
            or 0.0,
        )


def _explode_paragraphs(docs: DataFrame, *keep_cols: str) -> DataFrame:
    return docs.select(
        *keep_cols,
        posexplode(split("text", PARAGRAPH_BREAK_PATTERN)).alias("paragraph", "text"),
    )


def _explode_ngrams(texts: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each text into hashed unigrams and bigrams. Tokens are runs of ASCII letters or digits."""
    words = texts.select(*keep_cols, split("text", "[^A-Za-z0-9]+").alias("words"))
    tokens = words.select(
        *keep_cols, "words", posexplode("words").alias("place", "word")
    ).filter("word != ''")
    next_word = coalesce(get("words", col("place") + 1), lit(""))
    hashed = tokens.select(
        *keep_cols,
        xxhash64(lower("word")).alias("word"),
        lower(next_word).alias("following"),
    )
    bigram = when(col("following") != "", xxhash64("word", "following")).otherwise(
        col("word")
    )
    return hashed.select(*keep_cols, explode(array("word", bigram)).alias("ngram"))


def _collect_ngram_sets(texts: DataFrame, *keep_cols: str) -> DataFrame:
    return (
        _explode_ngrams(texts, "text", *keep_cols)
        .groupBy("text", *keep_cols)
        .agg(collect_set("ngram").alias("ngrams"))
    )


def _sample_negative_paragraphs(
    docs: DataFrame, ngrams: list[int], notices: list[list[int]], max_samples: int
) -> tuple[DataFrame, int]:
    """Return the ``ngrams`` found in each sampled paragraph that matches no notice, and the total sample size."""
    is_sampled = (
        pmod(xxhash64("text"), lit(max(1, 4 * docs.count() // max_samples))) == 0
    )
    paragraphs = _explode_paragraphs(docs.select("text").filter(is_sampled)).select(
        xxhash64("text").alias("draw"), "text"
    )
    sample = materialize(paragraphs.distinct().orderBy("draw").limit(max_samples))
    vocabulary = docs.sparkSession.range(1, numPartitions=1).select(
        explode(typed_literal(ngrams, "array<long>"))
    )
    matches = _explode_ngrams(sample, "draw").join(
        broadcast(vocabulary.toDF("ngram")), "ngram"
    )
    ngram_sets = matches.groupBy("draw").agg(collect_set("ngram").alias("ngrams"))
    similarity = _max_containment(
        typed_literal(notices, "array<array<long>>"), col("ngrams")
    )
    return materialize(ngram_sets.filter(similarity < MIN_SIMILARITY)), sample.count()


def _build_training_examples(
    negatives: DataFrame, ngrams: list[int], templates: list[list[list[int]]]
) -> DataFrame:
    """Return ``label, features, held_out`` for templates with dropout, ``negatives`` and single-feature negatives."""
    spark = negatives.sparkSession
    rows = [
        {"label": label, "features": notice}
        for label, notices in enumerate(templates)
        for notice in notices
    ]
    copies = create_small_df(spark, rows, "label int, features array<int>").select(
        "*", explode(sequence(lit(1), lit(COPIES_PER_NOTICE))).alias("copy")
    )
    copies = copies.withColumn("draw", xxhash64("features", "copy"))
    retained_features = F.filter(
        "features",
        lambda feature: pmod(xxhash64(feature, "draw"), lit(100))
        >= 100 * FEATURE_DROPOUT_RATE,
    )
    vocabulary = typed_literal(ngrams, "array<long>")
    feature_indices = transform(
        "ngrams", lambda ngram: (array_position(vocabulary, ngram) - 1).cast("int")
    )
    examples = (
        copies.select("label", retained_features.alias("features"), "draw")
        .union(
            negatives.select(
                lit(0), sort_array(array_remove(feature_indices, -1)), "draw"
            )
        )
        .union(
            spark.range(len(ngrams), numPartitions=1).selectExpr(
                "0", "array(int(id))", "xxhash64(id)"
            )
        )
        .filter(size("features") > 0)
    )
    ordered = examples.repartition(1).sortWithinPartitions("draw", "label")
    return ordered.select(
        "label", "features", (pmod("draw", lit(5)) == 0).alias("held_out")
    )


def _max_containment(notices: Column, features: Column) -> Column:
    """Return the largest fraction of any notice contained in ``features``, or 0 if there are no notices."""
    scores = transform(
        notices,
        lambda notice: try_divide(
            size(array_intersect(notice, features)), size(notice)
        ),
    )
    return zeroifnull(array_max(scores))


def _softmax_probability(logit: Column, temperature: float) -> Column:
    """Return the temperature-scaled softmax probability of ``logit`` over the ``logits`` column."""
    return 1 / aggregate(
        "logits", lit(0.0), lambda acc, x: acc + exp((x - logit) / temperature)
    )
