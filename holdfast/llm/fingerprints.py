"""Locality-sensitive text fingerprints based on quartile-coded bucket counts. Similar texts get similar digests.

The design follows Oliver, Cheng and Chen, "TLSH: a locality sensitive hash" (2013), but uses different hash
functions, so the digests are not compatible with TLSH. A digest has 72 hexadecimal digits:

    checksum (2) | length (2) | two quartile ratios (4) | high bits of 128 bucket codes (32) | their low bits (32)
"""

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bitwise_not, conv, sign, substring, when

from holdfast.llm.batches import mix64
from holdfast.llm.frames import map_text_column

NUM_BUCKETS = 128
MAX_DISTANCE = 400
LENGTH_STEP = 1.3
RATIO_LEVELS = 16
HEADER_PENALTY = 12
OPPOSITE_PENALTY = 6

# Bit masks for the six triplets of a five-byte window that include its first byte. Each has its own hash multiplier.
_TRIPLET_MASKS = np.array(
    [
        [0xFF | 0xFF << 8 * b | 0xFF << 8 * c]
        for b in range(1, 5)
        for c in range(b + 1, 5)
    ],
    np.uint64,
)
_MULTIPLIERS = mix64(_TRIPLET_MASKS) | np.uint64(1)
_CHUNK_BYTES = 2048


def fingerprint(text: Column | str) -> Column:
    """Compute the digest of the full text, regardless of length. Null and empty text both give the all-zero digest."""
    return map_text_column(
        text,
        lambda texts: pa.array(map(digest, texts.cast(pa.binary()).to_pylist())),
        "string",
    )


def difference(left: Column | str, right: Column | str) -> Column:
    """Compute the distance between two digests, from 0 (identical) to ``MAX_DISTANCE``, or null if either is null.

    Each bucket adds the distance between its quartile codes, with a penalty for opposite extremes. The length and
    ratio fields add little for one step, which a small edit can cause, and a large penalty for each further step.
    """

    def parse_field(start: int, num_digits: int) -> tuple[Column, Column]:
        left_value, right_value = (
            conv(substring(col, start, num_digits), 16, 10).cast("long")
            for col in (left, right)
        )
        return left_value, right_value

    checksum_diff, *header_diffs = (
        F.abs(a - b) for a, b in (parse_field(start, 2) for start in (1, 3, 5, 7))
    )
    distance = sign(checksum_diff) + sum(
        when(diff <= 1, diff).otherwise((diff - 1) * HEADER_PENALTY)
        for diff in header_diffs
    )
    for start in range(9, 41, 8):
        (left_high, right_high), (left_low, right_low) = parse_field(
            start, 8
        ), parse_field(start + 32, 8)
        high_diff = left_high.bitwiseXOR(right_high)
        low_diff = left_low.bitwiseXOR(right_low)
        both_diff = high_diff.bitwiseAND(low_diff)
        opposite_mask = both_diff.bitwiseAND(
            bitwise_not(left_high.bitwiseXOR(left_low))
        )
        distance += (
            bit_count(low_diff)
            + 2 * bit_count(high_diff - both_diff)
            + (OPPOSITE_PENALTY - 1) * bit_count(opposite_mask)
        )
    return when(distance > MAX_DISTANCE, MAX_DISTANCE).otherwise(distance).cast("int")


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Convert the :func:`difference` of two digests to a similarity score from 0 (unrelated) to 1 (identical)."""
    return 1 - difference(left, right) / MAX_DISTANCE


def digest(data: bytes) -> str:
    counts = count_triplet_buckets(data)
    quartiles = np.sort(counts)[NUM_BUCKETS // 4 - 1 : -1 : NUM_BUCKETS // 4]
    codes = np.searchsorted(quartiles, counts)
    lower, median, upper = quartiles.tolist()
    ratios = [RATIO_LEVELS * quartile // max(upper, 1) for quartile in (lower, median)]
    header = bytes(
        [zlib.crc32(data) & 0xFF, int(math.log(len(data) + 1, LENGTH_STEP)), *ratios]
    )
    return (header + np.packbits([codes >> 1, codes & 1]).tobytes()).hex()


def count_triplet_buckets(data: bytes) -> np.ndarray:
    """Count the triplets that hash to each bucket. The window slides one byte at a time, zero-padded at the end."""
    windows = np.ndarray(len(data), "<u8", data + bytes(8), strides=1)
    counts = np.zeros(NUM_BUCKETS, np.int64)
    for start in range(0, len(data), _CHUNK_BYTES):
        hashed = windows[start : start + _CHUNK_BYTES].copy() & _TRIPLET_MASKS
        hashed *= _MULTIPLIERS
        hashed >>= 65 - NUM_BUCKETS.bit_length()
        counts += np.bincount(hashed.view(np.int64).ravel(), minlength=NUM_BUCKETS)
    return counts
