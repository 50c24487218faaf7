"""NumPy and Arrow helpers used within a task: size-bounded batching, tokenization, hashing and column packing."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

SLICE_BYTES = 4 << 20
ROW_OVERHEAD_BYTES = 64
# Multi-step operations run in chunks of this many elements so that their arrays stay in the CPU cache.
CHUNK_ITEMS = 1 << 14

# Words up to this length use vectorized hashing, eight bytes at a time. The rare longer ones are hashed individually.
_SHORT_WORD_BYTES = 32
_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * min(count, 8)) - 1 for count in range(_SHORT_WORD_BYTES + 1)], np.uint64
)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that each batch ends with the row whose ``text`` brings its size to at least ``limit`` bytes."""
    pending, remaining_bytes = [], limit
    for batch in batches:
        row_offsets = offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(row_offsets, row_offsets[start] + remaining_bytes)),
                len(batch),
            )
            pending.append(batch.slice(start, stop - start))
            remaining_bytes = remaining_bytes - (row_offsets[stop] - row_offsets[start])
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], limit
    if pending:
        yield pa.concat_batches(pending)


def release_unused_memory() -> None:
    """Return freed memory to the OS. Arrow and NumPy use separate allocators and cannot reuse each other's memory."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words in order, as ``codes`` into ``distinct``. Text ``r`` spans ``bounds[r]:bounds[r + 1]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The row index of each word."""
        return lengths_to_run_ids(np.diff(self.bounds))

    def frequencies(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-text term frequencies as ``(rows, codes, counts)``, sorted by row and code."""
        pairs, counts = np.unique(
            self.rows.astype(np.int64) << 32 | self.codes, return_counts=True
        )
        return (pairs >> 32).astype(np.int32), pairs.astype(np.int32), counts


def encode_words(words: pa.Array, bounds: np.ndarray) -> EncodedWords:
    encoded = words.dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def hash_text_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace, returning 64-bit word hashes and each text's offset into them."""
    data, text_offsets = get_utf8_buffers(
        pc.binary_join_element_wise(pc.ascii_lower(texts.fill_null("")), "", " " * 8)
    )
    word_bounds = np.flatnonzero(
        np.diff((data == 0x20) | (data - 0x09 <= 0x0D - 0x09), prepend=True)
    )
    starts = word_bounds[::2]
    stops = word_bounds[1::2]
    hashes = np.empty(len(word_bounds) // 2, np.uint64)
    for chunk in pieces(len(hashes)):
        hashes[chunk] = _hash_byte_ranges(
            data, starts[chunk].copy(), stops[chunk] - starts[chunk]
        )
    return hashes, np.searchsorted(word_bounds, text_offsets) // 2


def _hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash the given byte ranges of ``data``, which must extend at least eight bytes past the end of each range."""
    windows = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    seeds = mix64(np.arange(_SHORT_WORD_BYTES + 1, dtype=np.uint64))
    hashes = mix64(
        seeds.take(lengths, mode="clip")
        ^ windows[starts] & _PREFIX_BYTE_MASKS.take(lengths, mode="clip")
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ windows[starts[pending] + offset]
            & _PREFIX_BYTE_MASKS.take(remaining, mode="clip")
        )
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes


def pieces(count: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``CHUNK_ITEMS`` elements that cover ``count`` elements."""
    return (
        slice(start, min(start + CHUNK_ITEMS, count))
        for start in range(0, count, CHUNK_ITEMS)
    )


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their start offsets, followed by the final end offset."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, text_offsets, data = texts.buffers()
    text_offsets = np.frombuffer(text_offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[text_offsets[0] : text_offsets[-1]],
        text_offsets - text_offsets[0],
    )


def split_at_offsets(data: np.ndarray, byte_offsets: np.ndarray) -> pa.Array:
    """Split UTF-8 ``data`` into the strings between consecutive ``byte_offsets``."""
    return pa.StringArray.from_buffers(
        len(byte_offsets) - 1,
        pa.py_buffer(byte_offsets.astype(np.int32)),
        pa.py_buffer(data),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit values that maps 0 to 0."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def hash_to_shard(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition 64-bit hashes into equal-width shards, so that sorted hashes are also sorted by shard."""
    return ((hashes >> 32) * np.uint64(num_shards) >> 32).astype(np.int64)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    range_offsets = offsets(lengths)
    return np.repeat(starts - range_offsets[:-1], lengths) + np.arange(
        range_offsets[-1]
    )


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def stable_sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable argsort of non-negative 64-bit values, and the sorted values.

    Sorting is several times faster than argsort, so each value's high bits and its index are packed into one sort key.
    """
    index_bits = len(values).bit_length()
    dropped_bits = max(int(values.max(initial=0)).bit_length() + index_bits - 64, 0)
    sort_keys = np.arange(len(values), dtype=np.uint64)
    sorted_values = np.empty_like(values)
    for chunk in pieces(len(values)):
        sort_keys[chunk] |= values[chunk].view(np.uint64) >> dropped_bits << index_bits
    sort_keys.sort()
    order = sort_keys.view(np.int64)
    for chunk in pieces(len(values)):
        high_bits = sort_keys[chunk] >> index_bits
        order[chunk] &= (1 << index_bits) - 1
        sorted_values[chunk] = (
            values[order[chunk]] if dropped_bits else high_bits.view(values.dtype)
        )
    if dropped_bits and len(
        inversions := np.flatnonzero(sorted_values[1:] < sorted_values[:-1])
    ):
        # Only values with the same high bits can be out of order, and those are contiguous.
        prefixes = np.unique(sorted_values[inversions] >> dropped_bits << dropped_bits)
        starts = sorted_values.searchsorted(prefixes)
        stops = sorted_values.searchsorted(
            prefixes | (1 << dropped_bits) - 1, side="right"
        )
        positions = concat_ranges(starts, stops - starts)
        sorted_positions = positions[
            np.argsort(sorted_values[positions], kind="stable")
        ]
        order[positions], sorted_values[positions] = (
            order[sorted_positions],
            sorted_values[sorted_positions],
        )
    return order, sorted_values


def factorize_sorted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return dense ranks and sorted distinct values. Input requirements match :func:`stable_sort_with_indices`."""
    order, sorted_values = stable_sort_with_indices(values)
    bounds = find_run_boundaries(sorted_values)
    ranks = np.empty(len(values), np.int32)
    ranks[order] = lengths_to_run_ids(np.diff(bounds))
    return ranks.astype(np.int64), sorted_values[bounds[:-1]]


class HashIndex:
    """Lookup index over sorted hashes, bucketed by their high bits. Uniform hashes keep the linear probes short."""

    def __init__(self, sorted_hashes: np.ndarray):
        prefix_bits = len(sorted_hashes).bit_length() + 1
        self._shift = 64 - prefix_bits
        self._hashes = np.append(sorted_hashes, ~np.uint64(0))
        bucket_sizes = np.bincount(
            (sorted_hashes >> self._shift).view(np.int64), minlength=1 << prefix_bits
        )
        self._starts = np.cumulative_sum(
            bucket_sizes, dtype=np.int32, include_initial=True
        )

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching ``hashes`` and their positions in the index."""
        positions = self._starts.take((hashes >> self._shift).view(np.int64)).astype(
            np.int64
        )
        candidates = self._hashes.take(positions)
        pending = np.flatnonzero(candidates < hashes)
        while len(pending):
            positions[pending] = next_positions = positions[pending] + 1
            candidates[pending] = next_candidates = self._hashes[next_positions]
            pending = pending[next_candidates < hashes[pending]]
        matches = np.flatnonzero(
            (candidates == hashes) & (positions < len(self._hashes) - 1)
        )
        return matches, positions[matches]


def pack(*columns: np.ndarray) -> bytes:
    """Serialize integer arrays into one compressed blob, which is far cheaper to shuffle than one row per element.

    Bytes of equal significance are stored together, so small and sorted numbers compress well.
    """
    header = np.array(
        [len(columns), *(n for c in columns for n in (len(c), ord(c.dtype.char)))],
        np.int64,
    )
    byte_planes = (
        np.ascontiguousarray(c).view(np.uint8).reshape(-1, c.itemsize).T.copy().ravel()
        for c in columns
    )
    return zstandard.compress(b"".join([header.tobytes(), *byte_planes]), 1)


def unpack(packed: bytes) -> list[np.ndarray]:
    raw = zstandard.decompress(packed)
    num_columns = int(np.frombuffer(raw, np.int64, 1)[0])
    columns, offset = [], 8 + 16 * num_columns
    for length, type_code in (
        np.frombuffer(raw, np.int64, 2 * num_columns, 8).reshape(-1, 2).tolist()
    ):
        itemsize = np.dtype(chr(type_code)).itemsize
        byte_planes = np.frombuffer(raw, np.uint8, length * itemsize, offset).reshape(
            itemsize, length
        )
        columns.append(np.stack(byte_planes, axis=1).reshape(-1).view(chr(type_code)))
        offset += length * itemsize
    return columns
