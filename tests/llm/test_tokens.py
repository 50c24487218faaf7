"""Test token counts and packed sequences against whole-text encoding by the tokenizer libraries."""

import math
import random
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from holdfast.llm import jobs, packing, tokenizing
from holdfast.llm.batches import encode_words, offsets
from holdfast.llm.token_counts import count_tokens
from holdfast.llm.tokenizing import Tokenizer, resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_edge_case_corpus,
    generate_zipf_words,
)

FRAGMENTS = [
    *" \n\r\xa0\N{EM SPACE}▁aÉßΣ\N{COMBINING ACUTE ACCENT}1½.",
    "  ",
    "The",
    "'S",
    "<|endoftext|>",
]


@cache
def whole_text_encoder(name: str):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=resolve_tokenizer_path(name)
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def get_packed_ids(text: str | None) -> list[int]:
    return [*whole_text_encoder(jobs.PACKING_TOKENIZER)(text or ""), jobs.EOS_TOKEN_ID]


def pack(docs, **options):
    return packing.pack_by_retrieval(
        docs,
        resolve_tokenizer_path(jobs.PACKING_TOKENIZER),
        jobs.EOS_TOKEN_ID,
        **options,
    )


@pytest.mark.parametrize(
    "name", [jobs.PACKING_TOKENIZER, jobs.COUNTING_TOKENIZER, "byte_bpe_50k.json"]
)
def test_pre_token_encoding_matches_whole_text_encoding(spark, name):
    tokenizer = Tokenizer.load(spark, resolve_tokenizer_path(name))
    fragments = st.sampled_from(FRAGMENTS) | st.characters(max_codepoint=0x17F)

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(st.lists(fragments, max_size=15).map("".join), min_size=1, max_size=4)
    )
    def check(texts):
        words = tokenizer.pre_tokens(pa.array(texts))
        ids = tokenizer.encode_cached(words.distinct).take(words.codes)
        actual = [
            ids[start:stop].flatten().to_pylist()
            for start, stop in zip(words.bounds, words.bounds[1:])
        ]
        assert actual == list(map(whole_text_encoder(name), texts))

    check()


def test_word_variants_share_one_cache_entry(spark):
    tokenizer = Tokenizer.load(spark, resolve_tokenizer_path(jobs.PACKING_TOKENIZER))
    suffixes = ["", ",", "?!", "***", "'", '")']
    variants = [
        space + word + suffix
        for space in ("", " ", "\n")
        for word in ("élan", "Élan", "ÉLAN")
        for suffix in suffixes
    ]
    tokenizing._get_encoding_cache.cache_clear()
    assert tokenizer.encode_cached(pa.array(variants)).to_pylist() == [
        get_packed_ids(variant)[:-1] for variant in variants
    ]
    assert sum(map(len, tokenizing._get_encoding_cache(tokenizer))) == 1 + len(suffixes)


@pytest.mark.parametrize("common", [0, 50, 100_000])
def test_token_counts_are_exact_for_any_broadcast_size(spark, common):
    counts = count_tokens(
        make_edge_case_corpus(spark),
        resolve_tokenizer_path(jobs.COUNTING_TOKENIZER),
        common,
    )
    encode = whole_text_encoder(jobs.COUNTING_TOKENIZER)
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    assert sorted(counts.collect()) == [
        (i, len(text.encode()), len(encode(text))) for i, text in enumerate(texts)
    ]


def test_token_count_job_flags_long_documents(spark, data_dir):
    counts = (
        jobs.count_document_tokens(spark, data_dir)
        .join(jobs.read(spark, data_dir), "doc_id", "right")
        .toPandas()
    )
    assert list(counts.n_tokens) == [
        len(whole_text_encoder(jobs.COUNTING_TOKENIZER)(text)) for text in counts.text
    ]
    assert (
        counts.over_limit.any()
        and (counts.over_limit == (counts.n_tokens > 4096)).all()
    )


def test_packing_preserves_all_tokens_and_sequences_have_no_gaps(spark):
    docs = make_edge_case_corpus(spark)
    packed = pack(docs, window=64, shard_bytes=70_000)
    pieces = packed.fillna({"doc_id": -1}).toPandas()
    reconstructed = Counter()
    for (doc_id, _), group in pieces.sort_values("start").groupby(
        ["doc_id", "entry_id"]
    ):
        assert [*group.start, group.doc_tokens.max()] == offsets(
            group.length.to_numpy()
        ).tolist()
        reconstructed[doc_id, *np.frombuffer(b"".join(group.ids), "<u4").tolist()] += 1
    rows = docs.select("doc_id", "text").fillna({"doc_id": -1}).collect()
    assert reconstructed == Counter(
        (row.doc_id, *get_packed_ids(row.text)) for row in rows
    )

    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed).collect()
    }
    for sequence_id, group in pieces.sort_values("offset").groupby("sequence_id"):
        assert [*group.offset, sequences[sequence_id].n_tokens] == offsets(
            group.length.to_numpy()
        ).tolist()
        assert (
            sequences[sequence_id].ids == b"".join(group.ids)
            and group.length.sum() <= 64
        )
    assert sum(row.n_tokens < 64 for row in sequences.values()) <= 5


def test_packing_groups_documents_by_topic_and_respects_order_across_shards(spark):
    rng = random.Random(0)
    docs = make_corpus(
        spark,
        [
            " ".join(f"t{n % 6}w{rng.randrange(30)}" for _ in range(12))
            for n in range(120)
        ],
    )
    topics = [
        row.doc_id % 6
        for row in pack(docs, window=256).orderBy("sequence_id", "offset").collect()
    ]
    assert np.count_nonzero(np.diff(topics)) < 25

    ordered = pack(
        docs, window=256, order=[-col("doc_id")], shard_bytes=2_000
    ).toPandas()
    shard_bounds = (
        ordered.groupby(ordered.sequence_id // 2**32)
        .doc_id.agg(["max", "min"])
        .to_numpy()
        .ravel()
    )
    assert len(shard_bounds) > 4 and (np.diff(shard_bounds) <= 0).all()


def test_small_topics_are_colocated_with_many_shards(spark):
    rng = random.Random(2)
    passages = [[f"t{topic}w{word}" for word in range(6)] for topic in range(150)]
    texts = [
        " ".join(
            [
                *generate_zipf_words(rng, 20, vocabulary=12),
                f"own{n}",
                *passages[n % 150],
            ]
        )
        for n in range(600)
    ]
    pieces = pack(make_corpus(spark, texts), window=512, shard_bytes=4_000).toPandas()
    topics = pieces.doc_id % 150
    shards = pieces.sequence_id // 2**32
    assert shards.nunique() >= 15
    assert (shards.groupby(topics).nunique() == 1).mean() > 0.8
    assert (pieces.sequence_id.groupby(topics).nunique() < 4).mean() > 0.8


def test_high_frequency_terms_still_group_documents(spark):
    docs = make_corpus(
        spark, [["sail mast keel", "oven flour yeast"][n % 2] for n in range(600)]
    )
    topics = [
        row.doc_id % 2
        for row in pack(docs, window=64).orderBy("sequence_id", "offset").collect()
    ]
    assert np.count_nonzero(np.diff(topics)) == 1


def test_rows_with_same_id_are_spread_across_shards(spark):
    docs = make_corpus(spark, [f"text number {n}" for n in range(400)]).withColumn(
        "doc_id", lit(None).cast("long")
    )
    shard_counts = Counter(
        row.entry_id >> 32
        for row in pack(docs, shard_bytes=1_000).where("start = 0").collect()
    )
    assert shard_counts.total() == 400 and max(shard_counts.values()) < 150


def test_index_scores_match_bm25_formula():
    rng = random.Random(1)
    texts = [
        generate_zipf_words(rng, rng.randrange(40), vocabulary=60) for _ in range(15)
    ]
    terms = encode_words(
        pa.array([word for text in texts for word in text]),
        offsets(np.array(list(map(len, texts)))),
    )

    def bm25_weight(term: str, text: list[str]) -> float:
        doc_freq = sum(term in doc for doc in texts)
        term_freq = text.count(term)
        length_norm = 1.2 * (0.25 + 0.75 * len(text) / np.mean(list(map(len, texts))))
        return (
            math.log(1 + (15 - doc_freq + 0.5) / (doc_freq + 0.5))
            * term_freq
            * 2.2
            / (term_freq + length_norm)
        )

    expected = [
        sum(bm25_weight(term, text) for term in set(texts[0])) for text in texts[1:]
    ]
    assert packing.Bm25Index(terms).scores(0)[1:] == pytest.approx(expected)

    rare_terms = {term for term in texts[0] if sum(term in text for text in texts) <= 5}
    without_stop_words = [
        sum(bm25_weight(term, text) for term in rare_terms) for text in texts[1:]
    ]
    assert any(without_stop_words) and without_stop_words != pytest.approx(expected)
    assert packing.Bm25Index(terms, max_postings=5).scores(0)[1:] == pytest.approx(
        without_stop_words
    )


@pytest.mark.parametrize(("vocabulary", "window"), [(40, 64), (600, 256)])
def test_retrieval_order_matches_full_ranking_with_few_exact_scores(
    monkeypatch, vocabulary, window
):
    rng = random.Random(3)
    texts = rng.choices(
        [
            generate_zipf_words(rng, rng.randrange(80), vocabulary=vocabulary)
            for _ in range(300)
        ],
        k=400,
    )
    sizes = np.array(list(map(len, texts))) + 1
    doc_ids = np.arange(400) % 150
    index = packing.Bm25Index(
        encode_words(
            pa.array([word for text in texts for word in text]), offsets(sizes - 1)
        )
    )
    expected = [0]
    while unused := sorted(set(range(400)) - set(expected)):
        seed = expected[-1]
        remaining_tokens = window - sizes[expected].sum() % window
        scores = np.where(doc_ids == doc_ids[seed], -1, index.scores(seed))
        for row in sorted(unused, key=scores.item, reverse=True):
            if remaining_tokens > 0:
                expected.append(row)
                remaining_tokens -= sizes[row]

    original_exact, scored_counts = index.exact, []
    monkeypatch.setattr(
        index,
        "exact",
        lambda query, rows: scored_counts.append(len(rows))
        or original_exact(query, rows),
    )
    assert list(packing.retrieval_order(index, sizes, doc_ids, window)) == expected
    assert np.mean(scored_counts) < 40


def test_packing_job_has_correct_checksums_and_minimal_padding(spark, small_dir):
    ids = {
        row.doc_id: np.array(get_packed_ids(row.text), "<u4")
        for row in jobs.read(spark, small_dir).collect()
    }
    pieces = jobs.pack_documents(spark, small_dir).collect()
    assert all(
        zlib.crc32(ids[p.doc_id][p.start : p.start + p.length].tobytes()) == p.ids_crc32
        for p in pieces
    )
    assert sum(piece.length for piece in pieces) == sum(map(len, ids.values()))
    assert len({piece.sequence_id for piece in pieces}) == math.ceil(
        sum(map(len, ids.values())) / jobs.SEQUENCE_LENGTH
    )


def test_empty_corpus_returns_no_rows(spark):
    assert pack(make_corpus(spark, [])).isEmpty()
    assert count_tokens(
        make_corpus(spark, []), resolve_tokenizer_path(jobs.COUNTING_TOKENIZER)
    ).isEmpty()
