"""Tests for the language, toxicity and licence classifiers on held-out data, synthetic examples and edge cases.

The insults are made-up words.
"""

import random
import re

import pytest

from holdfast.llm import jobs
from holdfast.llm.language import LanguageModel
from holdfast.llm.licences import LicenceScanner
from holdfast.llm.toxicity import ToxicityModel
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_edge_case_corpus,
    generate_zipf_words,
)
from tests.support import collect_by_key, roc_auc

ALPHABETS = {"soft": "aeiklmnost", "hard": "uoybdgrzwt", "east": "аеиклмност"}
INSULTS = ["zorblat", "grumwit", "flarnhead"]


def values(docs_df, column) -> list:
    rows = docs_df.select("doc_id", column.alias("value")).collect()
    return [row.value for row in sorted(rows, key=lambda row: row.doc_id or 0)]


@pytest.fixture(scope="module")
def languages(spark):
    rng, langs = random.Random(0), [*ALPHABETS] * 20
    texts = [" ".join(generate_zipf_words(rng, 80, ALPHABETS[lang])) for lang in langs]
    return LanguageModel.fit(
        make_corpus(spark, [*texts, None, "unlabelled"], lang=[*langs, "soft", None])
    )


def test_splits_mixed_language_text_into_spans_but_ignores_single_loanword(
    spark, languages
):
    rng = random.Random(1)
    span_specs = [("soft", 30), ("hard", 70), ("east", 1), ("soft", 20)]
    parts = [
        " ".join(generate_zipf_words(rng, num_words, ALPHABETS[lang]))
        for lang, num_words in span_specs
    ]
    text = "😀 " + ". ".join(parts)
    mixed, with_loanword = values(
        make_corpus(spark, [text, f"{parts[0]} zugby {parts[3]}"]),
        languages.identify("text"),
    )
    assert [
        text[span.start : span.start + span.length] for span in mixed.spans
    ] == parts
    assert [span.lang for span in mixed.spans] == [lang for lang, _ in span_specs]
    assert mixed.lang == "hard" and 0.5 < mixed.score < 0.7
    assert (with_loanword.lang, len(with_loanword.spans), with_loanword.score) == (
        "soft",
        1,
        pytest.approx(1),
    )


def test_only_texts_without_letters_are_undetermined(spark, languages):
    docs_df = make_edge_case_corpus(spark, [*EDGE_CASE_TEXTS, "́", "λόγος"])
    for row in docs_df.select(
        "text", languages.identify("text").alias("value")
    ).collect():
        assert (
            (row.value.lang in ALPHABETS)
            == any(map(str.isalpha, row.text or ""))
            == (row.value.lang != "und")
        )
        assert 0 <= row.value.score <= (row.value.lang != "und" and row.text != "λόγος")
    untrained_model = LanguageModel.fit(make_corpus(spark, [], lang=[]))
    assert {
        value.lang for value in values(docs_df, untrained_model.identify("text"))
    } == {"und"}
    assert values(make_corpus(spark, []), languages.identify("text")) == []


def test_language_accuracy_on_held_out_documents(spark, data_dir):
    predictions = (
        jobs.identify_languages(spark, data_dir)
        .join(jobs.read(spark, data_dir), "doc_id")
        .toPandas()
    )
    assert 0.15 < predictions.held_out.mean() < 0.25
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() >= 0.98


@pytest.fixture(scope="module")
def toxicity(spark):
    rng = random.Random(2)
    texts = [
        generate_zipf_words(rng, 120) + rng.sample(INSULTS, 2) * (n % 5 == 0)
        for n in range(300)
    ]
    labels = [
        *((n, int(n % 5 == 0)) for n in range(300)),
        (0, 1),
        (1, None),
        (2, 7),
        (None, 1),
        (999, 1),
    ]
    docs_df = make_corpus(spark, map(" ".join, texts))
    return ToxicityModel.fit(
        docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )


def test_detects_all_toxic_passages_in_long_document(spark, toxicity):
    clean_text = " ".join(generate_zipf_words(random.Random(3), 20_000))
    passages = ["Zorblat, a grumwit flarnhead", "GRUMWIT zorblat zorblat"]
    text = f"é {clean_text} {passages[0]} {clean_text} {passages[1]}"
    toxic_result, clean_result = values(
        make_corpus(spark, [text, clean_text]), toxicity.judge("text")
    )
    assert [
        text[passage.start : passage.start + passage.length]
        for passage in toxic_result.passages
    ] == passages
    assert toxic_result.score > 0.5 > clean_result.score and not clean_result.passages


def test_edge_cases_are_not_toxic_and_model_scores_zero_without_both_classes(
    spark, toxicity
):
    docs_df = make_edge_case_corpus(spark)
    assert [
        0 <= value.score < 0.5 for value in values(docs_df, toxicity.judge("text"))
    ] == [True] * docs_df.count()
    for labels in ([], [(5, 1)]):
        untrained_model = ToxicityModel.fit(
            docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")
        )
        assert {
            value.score for value in values(docs_df, untrained_model.judge("text"))
        } == {0}


def test_toxicity_auc_and_accuracy_on_held_out_documents(spark, data_dir):
    predictions = (
        jobs.score_toxicity(spark, data_dir)
        .where("held_out")
        .join(jobs.read(spark, data_dir, "labels"), "doc_id")
    )
    predictions = predictions.toPandas()
    assert roc_auc(predictions.toxic, predictions.score) >= 0.9
    assert (predictions.toxic == predictions.predicted).mean() >= 0.95


@pytest.fixture(scope="module")
def scanner(spark, small_dir):
    return LicenceScanner.fit(jobs.read(spark, small_dir))


def test_classifies_licence_notices_with_unseen_wording(spark, scanner):
    cases = {
        "Copyright 2020 A. Person. The code is made available under the MIT license, see below.": "MIT",
        " * This tool is distributed under the GNU Lesser General\n * Public License, version 3 or later.": "LGPL",
        "Both parts are released under the GNU General Public License version 2 only.": "GPL",
        "THE PHOTOS ARE LICENSED UNDER CC BY-SA 4.0": "CC-BY-SA",
        "The maps are licensed under CC BY 4.0, unless noted.": "CC-BY",
        "(c) Example Press. All Rights Reserved": "proprietary",
        "This work is licensed under the Purple Otter License.": "unknown",
        "She studied at MIT and lost her driving license in the general public park.": "none",
        "The Apache fought for all their rights.": "none",
    }
    results = collect_by_key(scanner.scan(make_corpus(spark, cases)), "doc_id")
    assert {text: results[doc_id].family for doc_id, text in enumerate(cases)} == cases


def test_short_licence_statements_without_matching_notice_are_unknown(spark, scanner):
    # All of these examples are synthetic.
    licence_texts = [
        "Licensed under MIT",
        "Licensed under Apache 2.0",
        "MIT License",
        "License: BSD",
        "Apache License 2.0",
    ]
    unrelated_texts = [
        "He lost the license.",
        "The book was published under a pen name.",
        "Version 2.0 of the game is out.",
    ]
    results = collect_by_key(
        scanner.scan(make_corpus(spark, [*licence_texts, *unrelated_texts])), "doc_id"
    )
    expected = dict.fromkeys(licence_texts, "unknown") | dict.fromkeys(
        unrelated_texts, "none"
    )
    assert {
        text: results[doc_id].family for doc_id, text in enumerate(expected)
    } == expected


def test_scans_every_paragraph_and_finds_no_licence_in_edge_cases(spark, scanner):
    dual_licence_text = f"Released under the MIT License.\n{EDGE_CASE_TEXTS[-1]}\n\nLicensed under the Apache License, Version 2.0."
    results = collect_by_key(
        scanner.scan(
            make_edge_case_corpus(spark, [*EDGE_CASE_TEXTS, dual_licence_text])
        ),
        "doc_id",
    )
    assert [
        (finding.paragraph, finding.family)
        for finding in results.pop(len(EDGE_CASE_TEXTS)).findings
    ] == [(0, "MIT"), (2, "Apache")]
    assert [(row.family, row.families) for row in results.values()] == [
        ("none", [])
    ] * len(EDGE_CASE_TEXTS)


def test_corpus_scan_finds_expected_licences_without_python_udfs(
    spark, data_dir, scanner, capsys
):
    docs_df = jobs.read(spark, data_dir)
    keywords = {
        "Apache": "Apache",
        "CC-BY-NC": "BY-NC",
        "GPL": "GNU",
        "MIT": "MIT License",
        "proprietary": "reserved",
    }
    for row in scanner.scan(docs_df).join(docs_df, "doc_id", "right").collect():
        assert row.families == [
            family for family, keyword in keywords.items() if keyword in row.text
        ]
    scanner.scan(docs_df).explain()
    assert not re.search("Python|Pandas|Arrow|RDD", capsys.readouterr().out)


def test_scanner_fits_on_reference_notices_when_corpus_is_empty(spark):
    scanner = LicenceScanner.fit(make_corpus(spark, []))
    assert scanner.scan(make_corpus(spark, [])).isEmpty()
    assert (
        scanner.scan(make_corpus(spark, ["Licensed under the ISC License."]))
        .first()
        .family
        == "ISC"
    )
