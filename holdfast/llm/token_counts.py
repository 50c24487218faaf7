"""Compute exact token counts without materializing each document's token ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, octet_length

from holdfast.llm.frames import (
    Columns,
    map_batches,
    map_slices,
    deduplicate_by_key,
    materialize,
)
from holdfast.llm.tokenizing import Tokenizer

MAX_COMMON_PRE_TOKENS = 1 << 18
COMMON_MAX_BYTES = 40


def count_tokens(
    docs: DataFrame, tokenizer_path: str, max_common: int = MAX_COMMON_PRE_TOKENS
) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens`` for each document, excluding BOS, EOS and other added tokens.

    Each distinct pre-token in the corpus is encoded once. Its piece count is joined to the per-document pre-token
    frequencies and summed. Up to ``max_common`` of the most frequent short pre-tokens, which would be hot keys in the
    join, are broadcast and joined map-side; only the rest are shuffled. ``max_common`` does not affect the result.

    Null and empty texts have zero bytes and zero tokens. Rows with a null id are dropped, and the rest are
    deduplicated by id.
    """
    tokenizer = Tokenizer.load(docs.sparkSession, tokenizer_path)
    docs = deduplicate_by_key(docs, "text")
    vocabulary = materialize(count_pre_token_pieces(docs, tokenizer))
    candidates = vocabulary.filter(
        (col("occurrences") > 1) & (octet_length("pre_token") <= COMMON_MAX_BYTES)
    )
    hot_keys = candidates.filter(
        col("occurrences") > _find_frequency_cutoff(candidates, max_common)
    ).select("pre_token", "pieces")
    hot_keys_bc = docs.sparkSession.sparkContext.broadcast(hot_keys.toArrow())

    def count_frequencies(batch: pa.RecordBatch) -> Iterator[Columns]:
        pre_tokens = tokenizer.pre_tokens(batch["text"])
        lookup = hot_keys_bc.value
        match_indices = pc.index_in(lookup["pre_token"], pre_tokens.distinct)
        piece_counts = np.full(len(pre_tokens.distinct), -1)
        piece_counts[match_indices.drop_null().to_numpy()] = (
            lookup["pieces"].filter(match_indices.is_valid()).to_numpy()
        )
        doc_indices, codes, counts = pre_tokens.frequencies()
        is_rare = piece_counts[codes] < 0
        yield {
            "doc_id": batch["doc_id"].take(doc_indices[is_rare]),
            "pre_token": pre_tokens.distinct.take(codes[is_rare]),
            "amount": counts[is_rare],
            "n_bytes": pa.nulls(is_rare.sum(), pa.int64()),
        }
        # Emit one extra row per document with the total piece count of its common pre-tokens.
        # Its join key never matches a pre-token, and is unique per document to avoid skew.
        yield {
            "doc_id": batch["doc_id"],
            "pre_token": pc.utf8_replace_slice(
                batch["doc_id"].cast(pa.string()), 0, 0, "# "
            ),
            "amount": np.bincount(
                doc_indices, counts * piece_counts.clip(0)[codes], len(batch)
            ).astype(np.int64),
            "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
        }

    frequencies = map_slices(
        docs,
        count_frequencies,
        "doc_id long, pre_token string, amount long, n_bytes long",
    )
    return (
        frequencies.join(vocabulary.drop("occurrences"), "pre_token", "left")
        .groupBy("doc_id")
        .agg(
            F.max("n_bytes").alias("n_bytes"),
            F.sum(expr("amount * coalesce(pieces, 1)")).alias("n_tokens"),
        )
    )


def count_pre_token_pieces(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``pre_token, occurrences, pieces`` for each distinct pre-token in the corpus."""

    def count_occurrences(batch: pa.RecordBatch) -> Iterator[Columns]:
        pre_tokens = tokenizer.pre_tokens(batch["text"])
        yield {
            "pre_token": pre_tokens.distinct,
            "occurrences": np.bincount(pre_tokens.codes),
        }

    def add_piece_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield dict(
                zip(batch.column_names, batch.columns),
                pieces=tokenizer.count(batch["pre_token"]),
            )

    slice_counts = map_slices(
        docs.select("text"), count_occurrences, "pre_token string, occurrences long"
    )
    total_counts = slice_counts.groupBy("pre_token").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return map_batches(
        total_counts,
        add_piece_counts,
        "pre_token string, occurrences long, pieces long",
    )


def _find_frequency_cutoff(vocabulary: DataFrame, limit: int) -> int:
    """Return the lowest occurrence count that at most ``limit`` pre-tokens exceed."""
    top_counts = (
        vocabulary.select("occurrences").orderBy(desc("occurrences")).limit(limit + 1)
    )
    num_rows, min_occurrences = top_counts.agg(count("*"), F.min("occurrences")).first()
    return min_occurrences if num_rows > limit else 0
