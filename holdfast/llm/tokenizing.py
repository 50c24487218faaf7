"""Tokenization with public tokenizers, encoding each distinct pre-token once instead of every full text.

A pre-token extends to the next space or newline that follows a non-whitespace character. Common subword tokenizers
never merge across these boundaries, so a text's token IDs are the concatenation of its pre-tokens' IDs.
"""

import os
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain
from operator import attrgetter
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from holdfast.llm.batches import (
    EncodedWords,
    split_at_offsets,
    encode_words,
    offsets,
    get_utf8_buffers,
)
from holdfast.sources import files

CACHE_BYTES = 64 << 20

# Non-ASCII whitespace, plus the SentencePiece whitespace marker (U+2581).
_MULTIBYTE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x2581,
    0x3000,
]
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(chr(space).encode()[-2:]) for space in _MULTIBYTE_SPACES
]
_PROBE_TEXT = "  It's 2024:  one of the\ttabs,\n  lines.\nAnd\n\nmore;\r\n  and ▁ marks in the U.S. — naïve ΟΔΟΣ 語 ! "
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD_PATTERN = f"^[ \n]?[{_LETTERS}]+[[:punct:]]*$"
_PLAIN_PROBES = [
    *(text for letter in _LETTERS for text in (f" {letter}a!?", f"\nx{letter}")),
    *(text for mark in string.punctuation for text in (f"It{mark}", f" é{mark * 4}")),
]
_ENCODE_CHUNK_SIZE = 8192
# Words per chunk, small enough that their tokens stay in the CPU cache until the IDs are read.
_MERGE_CHUNK_SIZE = 512
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_CACHE_SCHEMA = pa.schema({"pre_token": pa.string(), "ids": _TOKEN_IDS_TYPE})

type Encode = Callable[[pa.Array], pa.ListArray]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of ``name`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"give the folder of {name}, or set TOKENIZER_DIR")
    return f"{directory.rstrip('/')}/{name}"


@dataclass(frozen=True)
class Tokenizer:
    """A SentencePiece model or ``tokenizers`` file, serialized with each task so executors need no file access."""

    content: bytes
    is_sentencepiece: bool
    #: Whether to split pre-tokens at newlines. False if the tokenizer merges a newline with preceding punctuation.
    cuts_lines: bool

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a ``.model`` or ``.json`` file. Raise ``ValueError`` if its tokens span pre-token boundaries."""
        content = (
            Path(path).read_bytes()
            if os.path.isfile(path)
            else files.read_file(spark, path)
        )
        for split_on_newlines in (True, False):
            tokenizer = cls(content, path.endswith(".model"), split_on_newlines)
            probe, (expected,) = tokenizer.pre_tokens(
                pa.array([_PROBE_TEXT])
            ), _get_encoder(tokenizer)([_PROBE_TEXT])
            if (
                tokenizer.encode(probe.distinct).take(probe.codes).flatten().to_pylist()
                == expected
            ):
                return tokenizer
        raise ValueError(f"{path} does not encode words independently of each other")

    def pre_tokens(self, texts: pa.Array) -> EncodedWords:
        """Split texts into pre-tokens, explicitly adding the leading space that SentencePiece prepends."""
        if self.is_sentencepiece:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
            )
        data, text_offsets = get_utf8_buffers(texts)
        is_separator = (
            (data == 0x20) | (data == 0x0A) if self.cuts_lines else data == 0x20
        )
        is_start = np.zeros(len(data) + 1, bool)
        np.logical_and(is_separator[1:], data[:-1] > 0x20, out=is_start[1:-1])
        after_multibyte = np.flatnonzero(is_start[1:] & (data > 0x7F)) + 1
        preceding_bytes = (
            data[after_multibyte - 2].astype(np.int32) << 8 | data[after_multibyte - 1]
        )
        is_start[
            after_multibyte[
                np.isin(preceding_bytes, _MULTIBYTE_SPACE_SUFFIXES, kind="table")
            ]
        ] = False
        is_start[text_offsets] = True
        split_offsets = np.flatnonzero(is_start)
        return encode_words(
            split_at_offsets(data, split_offsets),
            np.searchsorted(split_offsets, text_offsets),
        )

    def count(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the number of tokens in each pre-token."""
        return np.fromiter(
            (len(ids) for chunk in self._chunks(pre_tokens) for ids in chunk), np.int64
        )

    def encode(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Return the token IDs of each pre-token."""
        return pa.chunked_array(
            self._chunks(pre_tokens), _TOKEN_IDS_TYPE
        ).combine_chunks()

    def encode_cached(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Like :meth:`encode`, but using a per-worker cache. The pre-tokens must be distinct."""
        if encode_parts := _get_part_encoder(self):
            return _encode_in_parts(pre_tokens, partial(self._recall, encode_parts))
        return self._recall(self.encode, pre_tokens)

    def _recall(self, encode: Encode, pre_tokens: pa.Array) -> pa.ListArray:
        cache = _get_encoding_cache(self)
        cache_table = pa.Table.from_batches(cache, _CACHE_SCHEMA)
        matches = pc.index_in(cache_table["pre_token"], pre_tokens)
        hit_indices = matches.drop_null().to_numpy()
        is_miss = np.ones(len(pre_tokens), bool)
        is_miss[hit_indices] = False
        misses = pre_tokens.filter(is_miss)
        encoded = encode(misses)
        if len(misses) and cache_table.nbytes < CACHE_BYTES:
            cache.append(pa.record_batch([misses, encoded], schema=_CACHE_SCHEMA))
        order = np.argsort(np.concatenate([hit_indices, np.flatnonzero(is_miss)]))
        return pa.concat_arrays(
            [*cache_table["ids"].filter(matches.is_valid()).chunks, encoded]
        ).take(order)

    def _chunks(self, pre_tokens: pa.Array) -> Iterator[list[list[int]]]:
        encode = _get_encoder(self)
        space_ids = encode(["a "])[0][len(encode(["a"])[0]) :]
        for start in range(0, len(pre_tokens), _ENCODE_CHUNK_SIZE):
            chunk = (
                pre_tokens[start : start + _ENCODE_CHUNK_SIZE]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            if self.is_sentencepiece:
                # SentencePiece prepends a space to non-empty text. Drop that token when it precedes a newline.
                encoded = zip(
                    chunk, encode([pre_token.removeprefix(" ") for pre_token in chunk])
                )
                yield [
                    ids[1:] if text[0] != " " else ids or space_ids
                    for text, ids in encoded
                ]
            else:
                yield encode(chunk)


@lru_cache(maxsize=2)
def _get_encoder(tokenizer: Tokenizer) -> Callable[[list[str]], list[list[int]]]:
    """Return the library's full-text encoder, single-threaded because Spark already runs one task per core."""
    if tokenizer.is_sentencepiece:
        return sentencepiece.SentencePieceProcessor(
            model_proto=tokenizer.content, num_threads=1
        ).encode
    encode = partial(
        _load_tokenizer(tokenizer).encode_batch_fast, add_special_tokens=False
    )
    return lambda texts: [encoding.ids for encoding in encode(texts)]


@lru_cache(maxsize=2)
def _load_tokenizer(tokenizer: Tokenizer) -> tokenizers.Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    hf_tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer.content)
    hf_tokenizer.no_truncation()
    hf_tokenizer.no_padding()
    return hf_tokenizer


@lru_cache(maxsize=2)
def _get_part_encoder(tokenizer: Tokenizer) -> Encode | None:
    """Return the encoder for :func:`_encode_in_parts`, or None if the probes show it would produce different IDs.

    Normalisation and pre-tokenization dominate the library's runtime, so words go directly to its subword model.
    """
    if tokenizer.is_sentencepiece:
        return None
    hf_tokenizer = _load_tokenizer(tokenizer)
    to_bytes = tokenizers.pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    ).pre_tokenize_str
    byte_map = {ord(letter): to_bytes(letter)[0][0] for letter in _LETTERS}
    tokenize = hf_tokenizer.model.tokenize

    def apply_merges(words: pa.Array) -> pa.ListArray:
        tokens = [
            tokenize(word if word.isascii() else word.translate(byte_map))
            for word in words.to_numpy(False)
        ]
        ids = np.fromiter(map(attrgetter("id"), chain.from_iterable(tokens)), np.uint32)
        return pa.ListArray.from_arrays(
            offsets(np.fromiter(map(len, tokens), np.int64)), ids
        )

    def encode(parts: pa.Array) -> pa.ListArray:
        is_word = pc.match_substring_regex(parts, f"^[{_LETTERS}]+$")
        words = parts.filter(is_word)
        non_words = parts.filter(pc.invert(is_word))
        word_ids = (
            apply_merges(words[i : i + _MERGE_CHUNK_SIZE])
            for i in range(0, len(words), _MERGE_CHUNK_SIZE)
        )
        inverse_order = np.empty(len(parts), np.int64)
        inverse_order[np.argsort(is_word.to_numpy(False), kind="stable")] = np.arange(
            len(parts)
        )
        return pa.concat_arrays([tokenizer.encode(non_words), *word_ids]).take(
            inverse_order
        )

    added_tokens = [
        token.content for token in hf_tokenizer.get_added_tokens_decoder().values()
    ]
    probes = pa.array(
        [*_PLAIN_PROBES, *added_tokens, *(f"x{token}" for token in added_tokens)]
    )
    return (
        encode
        if _encode_in_parts(probes, encode).equals(tokenizer.encode(probes))
        else None
    )


def _encode_in_parts(pre_tokens: pa.Array, encode: Encode) -> pa.ListArray:
    """Return each pre-token's IDs, lowercasing Latin-letter words and splitting off their trailing punctuation.

    ``encode`` receives each distinct part once, so case and punctuation variants of a word share one encoding.
    """
    is_plain = pc.match_substring_regex(pre_tokens, _PLAIN_WORD_PATTERN)
    words = pc.if_else(
        is_plain,
        pc.utf8_lower(pc.ascii_trim(pre_tokens, f" \n{string.punctuation}")),
        pre_tokens,
    )
    suffixes = pc.if_else(is_plain, pc.utf8_ltrim(pre_tokens, f" \n{_LETTERS}"), "")
    parts = pa.concat_arrays([words, suffixes]).dictionary_encode()
    interleaved_ids = encode(parts.dictionary).take(
        parts.indices.to_numpy().reshape(2, -1).T.ravel()
    )
    return pa.ListArray.from_arrays(
        interleaved_ids.offsets.to_numpy()[::2], interleaved_ids.values
    )


@lru_cache(maxsize=1)
def _get_encoding_cache(tokenizer: Tokenizer) -> list[pa.RecordBatch]:
    """Return this worker's cache of token IDs by pre-token or part.

    Frequent entries appear early, so a full cache stops growing instead of evicting.
    """
    return []
