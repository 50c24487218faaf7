"""Tokenize text into runs of letters from a single Unicode script, tracking their offsets."""

import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.batches import (
    EncodedWords,
    split_at_offsets,
    encode_words,
    offsets,
    get_utf8_buffers,
)

# Inclusive code point ranges of each script's Unicode blocks. Letters outside these ranges map to OTHER_SCRIPT.
SCRIPT_RANGES = {
    "Latin": [
        (0x41, 0x36F),
        (0x1D00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F), (0xA640, 0xA69F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF), (0xFB1D, 0xFB4F)],
    "Arabic": [
        (0x600, 0x6FF),
        (0x750, 0x77F),
        (0x8A0, 0x8FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Gurmukhi": [(0xA00, 0xA7F)],
    "Gujarati": [(0xA80, 0xAFF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Kannada": [(0xC80, 0xCFF)],
    "Malayalam": [(0xD00, 0xD7F)],
    "Sinhala": [(0xD80, 0xDFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Lao": [(0xE80, 0xEFF)],
    "Tibetan": [(0xF00, 0xFFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0x31F0, 0x31FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3005, 0x3006), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)],
}
OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
MAX_LETTER_CODE_POINT = 0x3FFFF


@dataclass(frozen=True)
class LetterRuns:
    """Lowercased words with their script ids, and their start offsets and lengths in code points within each text."""

    words: EncodedWords
    scripts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def extract_letter_runs(texts: pa.Array) -> LetterRuns:
    """Split texts into maximal runs of letters and combining marks from one script, dropping runs with only marks."""
    lowercased = pc.utf8_lower(texts.fill_null(""))
    data, _ = get_utf8_buffers(lowercased)
    code_points = decode_code_points(data)
    text_starts = offsets(pc.utf8_length(lowercased).to_numpy())
    script_lookup, is_letter = _build_lookup_tables()
    scripts = script_lookup.take(code_points)

    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[1:-1] = scripts[1:] != scripts[:-1]
    is_boundary[text_starts] = True
    bounds = np.flatnonzero(is_boundary)
    is_word = is_letter[code_points[bounds[:-1]]]
    for run in np.flatnonzero(~is_word & (scripts[bounds[:-1]] > 0)):
        is_word[run] = is_letter[code_points[bounds[run] : bounds[run + 1]]].any()
    is_byte_boundary = np.zeros(len(data) + 1, bool)
    is_byte_boundary[np.append(data & 0xC0 != 0x80, True)] = is_boundary
    byte_bounds = np.flatnonzero(is_byte_boundary)

    starts = bounds[:-1][is_word]
    words = encode_words(
        split_at_offsets(data, byte_bounds).filter(is_word),
        np.searchsorted(starts, text_starts),
    )
    return LetterRuns(
        words,
        scripts[starts],
        starts - text_starts[words.rows],
        np.diff(bounds)[is_word],
    )


def decode_code_points(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)


@cache
def _build_lookup_tables() -> tuple[np.ndarray, np.ndarray]:
    """Return two arrays indexed by code point: the script id (0 if not a letter or mark) and an is-letter flag."""
    categories = np.zeros(0x110000, "S1")
    categories[: MAX_LETTER_CODE_POINT + 1] = [
        unicodedata.category(chr(cp))[0] for cp in range(MAX_LETTER_CODE_POINT + 1)
    ]
    scripts = np.full(len(categories), OTHER_SCRIPT, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in ranges:
            scripts[first : last + 1] = script_id
    return scripts * np.isin(categories, [b"L", b"M"]), categories == b"L"
