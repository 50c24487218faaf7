"""Pack related documents into the same training sequence using lexical retrieval.

Based on Staniszewski et al., "Structured packing in LLM training improves long context utilization" (2023).
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    mode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from holdfast.llm.batches import (
    EncodedWords,
    offsets,
    lengths_to_run_ids,
    pack,
    concat_ranges,
    release_unused_memory,
    find_run_boundaries,
    hash_to_shard,
    stable_sort_with_indices,
    unpack,
)
from holdfast.llm.frames import (
    PACKED_SCHEMA,
    Columns,
    map_groups,
    map_slices,
    pack_by_id,
    compute_num_partitions,
    materialize,
    count_text_bytes,
)
from holdfast.llm.tokenizing import Tokenizer
from holdfast.operators.ranking import MAX_SLICES, RangeBuckets
from holdfast.session import parallelism

SHARD_BYTES = 8 << 20
# Serialized postings are much smaller than the source text, so one task can count this many shards' worth of them.
SHARDS_PER_COUNT = 16
BM25_K1 = 1.2
BM25_B = 0.75
# Terms in more than this fraction of a shard's documents use dense weight vectors, which sum faster than postings.
DENSE_SHARE = 1 / 16

# Posting lists are padded to a multiple of this block size, since blocks are faster to fetch than single postings.
_BLOCK_POSTINGS = 8
_AROUND_TERMS = " \t\n\v\f\r.,;:!?\"'()[]{}"
_PIECES = "doc_id long, entry_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_by_retrieval(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 2048,
    order: Sequence[Column] = (),
    shard_bytes: int = SHARD_BYTES,
    max_postings: int | None = None,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and split them into pieces that fill ``window``-token sequences.

    The corpus is partitioned into shards of about ``shard_bytes`` of text, each with its own BM25 index. Each window
    starts with a seed document and is filled with its highest-scoring unused neighbours. The neighbour that overflows
    is split and its remainder seeds the next window, so only the last sequence of a shard needs padding.

    Shards are range-partitioned by ``order``, and ``sequence_id`` increases in shard order. If ``order`` is empty,
    corpus-wide keys from :func:`compute_lexical_sort_keys` are used. These colocate related documents but do not
    guarantee that a seed and its best neighbour share a shard. The query uses every term of the seed, and every
    unused document in the shard is a candidate. If ``max_postings`` is set, terms that occur in more documents of a
    shard are treated as stop words in that shard. This affects how documents are grouped, never which are packed.

    Each output row is one piece: ``length`` token ids starting at ``start`` within the ``doc_tokens`` tokens of
    ``doc_id``, placed at ``offset`` in ``sequence_id``. ``ids`` stores them as little-endian 32-bit integers. Every
    input row is packed and gets a unique ``entry_id``, including rows with a null or duplicate id. Rows with the same
    id are not treated as neighbours. A null or empty text produces only ``end_id``.
    """
    if window < 1:
        raise ValueError("the window must hold at least one token")
    tokenizer = Tokenizer.load(docs.sparkSession, tokenizer_path)
    order_cols = {f"key_{i}": key for i, key in enumerate(order)}
    rows = docs.select(
        col("doc_id").cast("long"),
        "text",
        *(key.alias(name) for name, key in order_cols.items()),
    )
    num_rows = rows.count()
    num_shards = min(
        compute_num_partitions(count_text_bytes(rows), shard_bytes),
        num_rows,
        MAX_SLICES,
    )
    if order_cols:
        sort_keys = list(order_cols)
        buckets = RangeBuckets.sampled(rows, list(order_cols), num_rows, num_shards)
    else:
        rows = rows.withColumn("hash", xxhash64("doc_id", "text"))
        sort_keys = ["commonest", "heaviest", "hash"]
        lexical_keys_df = materialize(
            compute_lexical_sort_keys(rows, tokenizer, num_rows, num_shards), num_rows
        )
        rows = rows.join(lexical_keys_df, "hash", "left")
        num_distinct = lexical_keys_df.count()
        buckets = RangeBuckets.sampled(
            lexical_keys_df, sort_keys, num_distinct, min(num_shards, num_distinct)
        )
    sorted_df = (
        buckets.assign(rows)
        .repartitionById(buckets.count, "_slice")
        .sortWithinPartitions(*sort_keys, "doc_id")
    )
    # An oversized slice is split into several shards, so track the next entry and sequence ids for each slice.
    next_ids: dict[int, tuple[int, int]] = {}

    def pack_shard(shard: pa.RecordBatch) -> Iterator[Columns]:
        base_id = shard["_slice"][0].as_py() << 32
        first_entry_id, first_sequence_id = next_ids.get(base_id, (base_id, base_id))
        words = tokenizer.pre_tokens(shard["text"])
        release_unused_memory()
        (token_ids, bounds), words = _encode_token_ids(
            words, tokenizer, end_id
        ), _terms(words)
        release_unused_memory()
        token_counts = np.diff(bounds)
        doc_id_codes = shard["doc_id"].dictionary_encode("encode").indices.to_numpy()
        row_order = retrieval_order(
            Bm25Index(words, max_postings), token_counts, doc_id_codes, window
        )
        release_unused_memory()

        doc_offsets = offsets(token_counts[row_order])
        splits = np.union1d(doc_offsets, np.arange(0, doc_offsets[-1], window))
        positions = np.searchsorted(doc_offsets, splits[:-1], side="right") - 1
        piece_rows = row_order[positions]
        starts = splits[:-1] - doc_offsets[positions]
        lengths = np.diff(splits)
        next_ids[base_id] = first_entry_id + len(shard), first_sequence_id + -(
            -int(doc_offsets[-1]) // window
        )
        yield {
            "doc_id": shard["doc_id"].take(piece_rows),
            "entry_id": first_entry_id + piece_rows,
            "start": starts,
            "length": lengths,
            "doc_tokens": token_counts[piece_rows],
            "sequence_id": first_sequence_id + splits[:-1] // window,
            "offset": splits[:-1] % window,
            "ids": [
                token_ids[i : i + length].tobytes()
                for i, length in zip(bounds[piece_rows] + starts, lengths)
            ],
        }

    return map_slices(
        sorted_df.select("_slice", "doc_id", "text"),
        pack_shard,
        _PIECES,
        shard_bytes * 3 // 2,
    )


def compute_lexical_sort_keys(
    rows: DataFrame, tokenizer: Tokenizer, total: int, num_shards: int
) -> DataFrame:
    """Return a ``commonest, heaviest, hash`` sort key for each ``hash``, computed from the full ``text``.

    ``total`` is the number of input rows. ``heaviest`` is the hash of the term with the highest BM25 weight, using
    corpus-wide document frequencies, among the terms that also occur in another text, or 0 if there are none. Texts
    are grouped by ``heaviest``. ``commonest`` is the group's mode of each text's most frequent term hash, so groups
    in the same language sort together.
    """
    num_parts = max(
        compute_num_partitions(num_shards, SHARDS_PER_COUNT),
        min(num_shards, parallelism(rows.sparkSession)),
    )

    def build_postings(batch: pa.RecordBatch) -> Iterator[Columns]:
        words = _terms(tokenizer.pre_tokens(batch["text"]))
        hashes = np.fromiter(
            map(
                xxhash.xxh3_64_intdigest,
                words.distinct.cast(pa.binary()).to_numpy(False),
            ),
            np.uint64,
        )
        terms, ranks = np.unique(hashes, return_inverse=True)
        pairs, counts = np.unique(
            ranks[words.codes] << 32 | words.rows, return_counts=True
        )
        codes = pairs >> 32
        doc_idx = pairs & 0xFFFFFFFF
        term_ids = terms.astype(np.uint32)
        commonest = _max_per_group(
            doc_idx, _encode_weight_keys(counts, term_ids[codes]), len(batch)
        ).astype(np.uint32)
        part_ids = hash_to_shard(terms, num_parts)[codes]
        doc_hashes = batch["hash"].to_numpy()
        blocks = []
        part_bounds = find_run_boundaries(part_ids)
        for span in map(slice, part_bounds, part_bounds[1:]):
            present, runs = np.bincount(
                doc_idx[span], minlength=len(batch)
            ) > 0, find_run_boundaries(codes[span])
            arrays = (
                arr.astype(np.int32)
                for arr in (
                    np.diff(runs),
                    offsets(present)[doc_idx[span]],
                    counts[span],
                )
            )
            blocks.append(
                pack(
                    terms[codes[span][runs[:-1]]],
                    *arrays,
                    doc_hashes[present],
                    commonest[present],
                )
            )
        yield {"part": part_ids[part_bounds[:-1]], "block": blocks}

    def score_terms(blocks: pa.Table) -> Columns:
        all_terms, block_freqs = map(
            np.concatenate,
            zip(*(unpack(block.as_py())[:2] for block in blocks["block"])),
        )
        codes, _ = pd.factorize(all_terms)
        doc_freqs = np.bincount(codes, block_freqs)
        results = []
        idf = _compute_idf(doc_freqs, total) * (doc_freqs > 1)
        for block in blocks["block"]:
            terms, run_lengths, doc_idx, counts, doc_hashes, commonest = unpack(
                block.as_py()
            )
            block_idf = idf[codes[: len(terms)]]
            codes = codes[len(terms) :]
            term_idx = lengths_to_run_ids(run_lengths)
            term_ids = terms.astype(np.uint32) * (block_idf > 0)
            weight_keys = _encode_weight_keys(
                block_idf[term_idx] * counts / (counts + BM25_K1), term_ids[term_idx]
            )
            results.append(
                (
                    doc_hashes,
                    _max_per_group(doc_idx, weight_keys, len(doc_hashes)),
                    commonest,
                )
            )
        return pack_by_id(num_parts, *map(np.concatenate, zip(*results)))

    def select_top_terms(blocks: pa.Table) -> Columns:
        hashes, weight_keys, commonest = map(
            np.concatenate, zip(*(unpack(block.as_py()) for block in blocks["block"]))
        )
        codes, distinct = pd.factorize(hashes)
        top_terms = (
            _max_per_group(codes, arr, len(distinct)).astype(np.uint32)
            for arr in (commonest, weight_keys)
        )
        return dict(zip(["commonest", "heaviest"], top_terms), hash=distinct)

    # Replace null or empty text with a space so that every row has at least one term and gets a sort key.
    texts_df = rows.select(
        "hash", when(col("text") != "", col("text")).otherwise(" ").alias("text")
    )
    postings_df = map_slices(
        texts_df, build_postings, PACKED_SCHEMA, SHARD_BYTES
    ).repartitionById(num_parts, "part")
    scored_df = map_groups(
        postings_df, ["part"], score_terms, PACKED_SCHEMA
    ).repartitionById(num_parts, "part")
    keys_df = materialize(
        map_groups(
            scored_df,
            ["part"],
            select_top_terms,
            "commonest long, heaviest long, hash long",
        ),
        total,
    )
    groups_df = keys_df.groupBy("heaviest").agg(
        mode("commonest", deterministic=True).alias("commonest")
    )
    return (
        keys_df.drop("commonest")
        .join(groups_df, "heaviest")
        .select("commonest", "heaviest", "hash")
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into one training row per sequence: ``sequence_id, n_tokens, doc_ids, lengths, ids``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )


class Bm25Query(NamedTuple):
    """Per-document scores for a query's sparse terms (``sparse``) and matrix rows of its dense terms (``lines``)."""

    sparse: np.ndarray
    lines: np.ndarray


class Bm25Index:
    """Inverted index for one shard. Terms that occur in only one document cannot match a neighbour and are omitted."""

    def __init__(self, terms: EncodedWords, max_postings: int | None = None):
        self.size = len(terms.bounds) - 1
        rows, codes, weights = self._weigh(terms, max_postings)
        self._terms, self._bounds = codes, np.searchsorted(
            rows, np.arange(self.size + 1)
        )
        doc_freqs = np.bincount(codes, minlength=len(terms.distinct))
        is_dense = doc_freqs > DENSE_SHARE * self.size
        # Build in separate steps so that each step's temporary arrays are freed before the next allocates its own.
        self._index_sparse(rows, weights, doc_freqs * ~is_dense)
        self._index_dense(rows, weights, is_dense)

    def scores(self, row: int) -> np.ndarray:
        """Score every document against the :meth:`query` built from ``row``."""
        return self.exact(self.query(row), np.arange(self.size))

    def query(self, row: int) -> Bm25Query:
        """Build a query from all distinct terms of ``row``."""
        terms = self._terms[self._bounds[row] : self._bounds[row + 1]]
        block_counts = self._blocks.take(terms)
        block_ids = concat_ranges(self._starts.take(terms), block_counts)
        scores = np.bincount(
            self._rows.take(block_ids, 0).ravel(),
            self._weights.take(block_ids, 0).ravel(),
            self.size,
        )
        return Bm25Query(
            scores.astype(np.float64, copy=False),
            self._lines.take(terms[block_counts == 0]),
        )

    def estimates(self, query: Bm25Query) -> tuple[np.ndarray, float]:
        """Return approximate scores for all documents, with dense weights rounded down, and a strict error bound."""
        dense_scores = self._rounded.take(query.lines, 0).sum(axis=0, dtype=np.uint16)
        return (
            query.sparse + dense_scores * self._unit,
            (len(query.lines) + 1) * self._unit,
        )

    def exact(self, query: Bm25Query, rows: np.ndarray) -> np.ndarray:
        """Return exact scores for ``rows``. Weights are summed in the same order regardless of the row count."""
        if len(rows) < DENSE_SHARE * self.size:
            return np.vstack(
                [query.sparse[rows], self._dense[query.lines[:, None], rows]]
            ).cumsum(axis=0)[-1]
        scores = query.sparse.copy()
        for dense_row in query.lines.tolist():
            scores += self._dense[dense_row]
        return scores[rows]

    def _weigh(
        self, terms: EncodedWords, max_postings: int | None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, term code and BM25 weight of each posting that passes the document frequency filter."""
        rows, codes, counts = terms.frequencies()
        doc_freqs = np.bincount(codes, minlength=len(terms.distinct))
        is_indexed = ((doc_freqs > 1) & (doc_freqs <= (max_postings or self.size)))[
            codes
        ]
        rows = rows[is_indexed]
        codes = codes[is_indexed]
        counts = counts[is_indexed]
        doc_lengths = np.diff(terms.bounds)
        norms = BM25_K1 * (
            1 - BM25_B + BM25_B * doc_lengths / (doc_lengths.mean() or 1)
        )
        return (
            rows,
            codes,
            _compute_idf(doc_freqs, self.size)[codes]
            * counts
            * (BM25_K1 + 1)
            / (counts + norms[rows]),
        )

    def _index_sparse(
        self, rows: np.ndarray, weights: np.ndarray, doc_freqs: np.ndarray
    ) -> None:
        by_term = np.flatnonzero((doc_freqs > 0)[self._terms])
        by_term = by_term[
            stable_sort_with_indices(self._terms[by_term].astype(np.int64))[0]
        ]
        self._blocks = -(-doc_freqs // _BLOCK_POSTINGS)
        self._starts = offsets(self._blocks)
        positions = concat_ranges(self._starts[:-1] * _BLOCK_POSTINGS, doc_freqs)
        self._rows, self._weights = (
            np.zeros((self._starts[-1], _BLOCK_POSTINGS), dtype)
            for dtype in (int, float)
        )
        self._rows.put(positions, rows[by_term])
        self._weights.put(positions, weights[by_term])

    def _index_dense(
        self, rows: np.ndarray, weights: np.ndarray, is_dense: np.ndarray
    ) -> None:
        dense_mask, self._lines = is_dense[self._terms], offsets(is_dense)
        self._dense = np.zeros((self._lines[-1], self.size))
        self._dense[self._lines[self._terms[dense_mask]], rows[dense_mask]] = weights[
            dense_mask
        ]
        # Choose the quantization step so that each dense weight fits in uint8 and each document's sum fits in uint16.
        self._unit = max(
            self._dense.max(initial=1) / 0xFF,
            self._dense.sum(axis=0).max(initial=0) / 0xFFFF,
        )
        self._rounded = np.divide(
            self._dense,
            self._unit,
            np.empty(self._dense.shape, np.uint8),
            casting="unsafe",
        )


def retrieval_order(
    index: Bm25Index, sizes: np.ndarray, identities: np.ndarray, window: int
) -> np.ndarray:
    """Return row indices in packing order, falling back to the first unused row when no neighbour remains.

    Each window is first filled tentatively using approximate scores. Exact scores are only needed for the selected
    rows and for rows that could outscore one of them.
    """
    used_mask = np.zeros(index.size)
    row_order, filled = [0], int(sizes[0])
    used_mask[0] = -np.inf
    while rows_left := index.size - len(row_order):
        seed, filled = row_order[-1], filled % window
        query = index.query(seed)
        is_same_id = identities == identities[seed]
        estimates, error_bound = index.estimates(query)
        estimates[is_same_id] = -1.0
        estimates += used_mask
        remaining_scores = estimates.copy()
        capacity = window - filled
        while capacity > 0 and rows_left:
            last_row = remaining_scores.argmax()
            remaining_scores[last_row], capacity, rows_left = (
                -np.inf,
                capacity - sizes[last_row],
                rows_left - 1,
            )

        shortlist = np.flatnonzero(estimates >= estimates[last_row] - error_bound)
        if len(shortlist) > 1:
            shortlist = shortlist[
                np.where(
                    is_same_id[shortlist], 1.0, -index.exact(query, shortlist)
                ).argsort(kind="stable")
            ]
        selected = shortlist[
            : sizes[shortlist].cumsum().searchsorted(window - filled) + 1
        ]
        row_order += selected.tolist()
        used_mask[selected], filled = -np.inf, filled + int(sizes[selected].sum())
    return np.array(row_order)


def _compute_idf(doc_freqs: np.ndarray, documents: int) -> np.ndarray:
    return np.log1p((documents - doc_freqs + 0.5) / (doc_freqs + 0.5))


def _encode_weight_keys(weights: np.ndarray, term_ids: np.ndarray) -> np.ndarray:
    """Encode uint64 keys that sort by weight, then by the term id in the low 32 bits. Weights must be non-negative."""
    return weights.astype(np.float32).view(np.uint32).astype(np.uint64) << 32 | term_ids


def _max_per_group(group_ids: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    max_values = np.zeros(size, values.dtype)
    np.maximum.at(max_values, group_ids, values)
    return max_values


def _encode_token_ids(
    words: EncodedWords, tokenizer: Tokenizer, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token ids, with ``end_id`` after each text, and the offsets of the texts in it."""
    encoded = tokenizer.encode_cached(words.distinct).take(words.codes)
    bounds = encoded.offsets.to_numpy()[words.bounds].astype(np.int64)
    token_ids = np.insert(
        encoded.values.to_numpy().astype("<u4", copy=False), bounds[1:], end_id
    )
    return token_ids, bounds + np.arange(len(bounds))


def _terms(words: EncodedWords) -> EncodedWords:
    """Normalize pre-tokens into terms by trimming surrounding whitespace and punctuation and lowercasing."""
    terms = pc.utf8_lower(
        pc.ascii_trim(words.distinct, _AROUND_TERMS)
    ).dictionary_encode()
    return EncodedWords(
        terms.dictionary, terms.indices.to_numpy()[words.codes], words.bounds
    )
