"""Build word shingle sets and count how many of each document's shingles occur elsewhere in the corpus.

Text is split into words on ASCII whitespace, and A-Z is lowercased. Each shingle is identified by a 64-bit hash.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.llm import batches
from holdfast.llm.frames import (
    PACKED_SCHEMA,
    Columns,
    map_groups,
    map_slices,
    pack_by_id,
    compute_num_partitions,
    sum_by_id,
)

# A word plus its separator takes at least two bytes and about six in prose, giving roughly 2.5M shingles per shard.
SHARD_TEXT_BYTES = 16 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id, shingles``. Texts shorter than ``width`` words have one shingle, or none if without words."""

    def shingle_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        shingles, rows = _hash_distinct_shingles(batch["text"], width)
        bounds = np.searchsorted(rows, np.arange(len(batch) + 1)).astype(np.int32)
        yield {
            "doc_id": batch["doc_id"],
            "shingles": pa.ListArray.from_arrays(bounds, shingles.view(np.int64)),
        }

    return map_slices(
        docs.select("doc_id", "text"),
        shingle_batch,
        "doc_id long, shingles array<long>",
    )


def count_shared_shingles(docs: DataFrame, width: int, total_bytes: int) -> DataFrame:
    """Return ``doc_id, n_shingles, n_shared`` for each document with at least one word.

    ``n_shared`` is an upper bound on the number of the document's shingles that also occur in another document. It
    may overcount slightly because only 32 bits of each hash are shuffled to its shard. Shingles are deduplicated
    within each slice before the shuffle, so even the most frequent shingle costs only one entry per slice.
    """
    num_shards = compute_num_partitions(total_bytes, SHARD_TEXT_BYTES)

    def partition_shingles(batch: pa.RecordBatch) -> Iterator[Columns]:
        shingles, rows = _hash_distinct_shingles(batch["text"], width)
        order = np.argsort(shingles)
        shingles, rows, doc_ids = (
            shingles[order],
            rows[order],
            batch["doc_id"].to_numpy(),
        )
        shard_ids = batches.hash_to_shard(shingles, num_shards)
        bounds = batches.find_run_boundaries(shard_ids)
        blocks = [
            _serialize_shard_block(shingles[a:b], rows[a:b], doc_ids)
            for a, b in zip(bounds, bounds[1:])
        ]
        yield {"part": shard_ids[bounds[:-1]], "block": blocks}

    blocks_df = map_slices(
        docs.select("doc_id", "text"), partition_shingles, PACKED_SCHEMA
    ).repartitionById(num_shards, "part")
    counts_df = map_groups(
        blocks_df,
        ["part"],
        partial(_count_shared_in_shard, parts=num_shards),
        PACKED_SCHEMA,
    )
    return sum_by_id(
        counts_df, num_shards, "doc_id long, n_shingles long, n_shared long"
    )


def _hash_distinct_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text, sorted within the text, and the row index of each hash."""
    word_hashes, bounds = batches.hash_text_words(texts)
    lengths = np.diff(bounds)
    # Zero-pad each text so that shingles never span two texts and a short text still yields one full-width shingle.
    starts = batches.offsets(lengths + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[batches.concat_ranges(starts[:-1], lengths)] = word_hashes
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]

    counts = np.maximum(lengths - width + 1, lengths > 0)
    shingles = batches.mix64(rolling_hashes[batches.concat_ranges(starts[:-1], counts)])
    rows = batches.lengths_to_run_ids(counts)
    shingle_offsets = batches.offsets(counts).tolist()
    for start, stop in zip(shingle_offsets, shingle_offsets[1:]):
        shingles[start:stop].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (rows[1:] != rows[:-1])
    return shingles[is_first], rows[is_first]


def _serialize_shard_block(
    shingles: np.ndarray, rows: np.ndarray, doc_ids: np.ndarray
) -> bytes:
    """Serialize one slice's data for one shard: document ids, shingle counts, and unique and repeated shingles."""
    counts = np.bincount(rows)
    present = np.flatnonzero(counts)
    runs = batches.find_run_boundaries(shingles)
    unique = runs[:-1][np.diff(runs) == 1]
    repeated = runs[:-1][np.diff(runs) > 1]
    unique = unique[np.argsort(rows[unique])]
    hashes32 = shingles.astype(np.uint32)
    unique_counts = np.bincount(rows[unique], minlength=len(counts))
    return batches.pack(
        doc_ids[present],
        counts[present],
        unique_counts[present],
        hashes32[unique],
        hashes32[repeated],
    )


def _count_shared_in_shard(shard: pa.Table, parts: int) -> Columns:
    blocks = (batches.unpack(block.as_py()) for block in shard["block"])
    doc_ids, counts, unique_counts, unique, repeated = map(np.concatenate, zip(*blocks))
    # Sort by a composite (hash, document index) key. Repeated shingles get an out-of-range sentinel index.
    doc_idx = np.concatenate(
        [
            batches.lengths_to_run_ids(unique_counts),
            np.full(len(repeated), len(doc_ids), np.int32),
        ]
    )
    keys = np.concatenate([unique, repeated]).astype(np.uint64) << 32 | doc_idx.view(
        np.uint32
    )
    keys.sort()
    runs = batches.find_run_boundaries(keys >> 32)
    unshared_counts = np.bincount(
        keys[runs[:-1][np.diff(runs) == 1]].astype(np.uint32),
        minlength=len(doc_ids) + 1,
    )[:-1]
    return pack_by_id(parts, doc_ids, counts, counts - unshared_counts)
