"""Test worker memory usage while packing a shard."""

import tracemalloc

import numpy as np
import pyarrow as pa

from holdfast.llm import jobs, packing
from holdfast.llm.batches import EncodedWords
from holdfast.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import make_corpus


def test_index_build_peak_memory_is_at_most_about_twice_index_size():
    codes = (np.random.default_rng(0).zipf(1.1, 250_000) % 30_000).astype(np.int32)
    terms = EncodedWords(
        pa.array(np.arange(30_000).astype(str)),
        codes,
        np.arange(0, len(codes) + 1, 250),
    )
    tracemalloc.start()
    try:
        index = packing.Bm25Index(terms)
        retained_bytes, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert index.size == 1000 and peak_bytes / retained_bytes < 2.1


def test_unused_memory_is_released_before_and_after_search(spark, monkeypatch):
    calls = []
    original_search = packing.retrieval_order
    monkeypatch.setattr(
        packing, "release_unused_memory", lambda: calls.append("release")
    )
    monkeypatch.setattr(
        packing,
        "retrieval_order",
        lambda *args: calls.append("search") or original_search(*args),
    )
    monkeypatch.setattr(
        packing,
        "map_slices",
        lambda df, pack, *_: list(pack(*df.toArrow().to_batches())),
    )
    docs = make_corpus(spark, ["red apples", "blue whales", "green apples"])
    (pieces,) = packing.pack_by_retrieval(
        docs, resolve_tokenizer_path(jobs.PACKING_TOKENIZER), 1, order=[docs.doc_id]
    )
    assert list(pieces["entry_id"]) == [0, 2, 1]
    assert calls[-3:] == ["release", "search", "release"]
