"""Extract per-line shape and repetition features from text in any language with whitespace-delimited words."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidemill.llm.arrays import (
    EncodedWords,
    as_unchecked_strings,
    sizes_to_bounds,
    flatten_bytes,
    segment_ids,
    segment_sums,
    split_words,
)

# Non-ASCII bytes are treated as lowercase letters.
_SMALL, _CAPITAL, _DIGIT, _SPACE, _STOP, _PUNCTUATION, _SYMBOL = range(7)
_BYTE_CLASS = np.where(np.arange(256) < 128, _SYMBOL, _SMALL).astype(np.uint8)
_BYTE_CLASS[list(string.ascii_lowercase.encode())] = _SMALL
_BYTE_CLASS[list(string.ascii_uppercase.encode())] = _CAPITAL
_BYTE_CLASS[list(string.digits.encode())] = _DIGIT
_BYTE_CLASS[list(string.whitespace.encode())] = _SPACE
_BYTE_CLASS[list(b".?")] = _STOP
_BYTE_CLASS[list(b",;:'\"()-")] = _PUNCTUATION
_SHORT_WORD_BYTES = 3


class LineFeatures(NamedTuple):
    """Features of the non-blank lines in a batch of texts. Text `i` spans rows `bounds[i]:bounds[i + 1]`."""

    numbers: np.ndarray
    sizes: np.ndarray
    features: np.ndarray
    bounds: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Return each non-blank line's zero-based line number, trimmed size in bytes, and features scaled to [0, 1]."""
    line_lists = pc.split_pattern(as_unchecked_strings(texts), "\n")
    lines = pc.ascii_trim_whitespace(line_lists.flatten())
    all_bounds = sizes_to_bounds(line_lists.value_lengths().to_numpy())
    is_nonblank = pc.binary_length(lines).to_numpy() > 0
    lines = lines.filter(is_nonblank)
    bounds = sizes_to_bounds(is_nonblank)[all_bounds]
    line_text_ids = segment_ids(bounds)
    line_indices = np.arange(len(lines))

    data, byte_bounds = flatten_bytes(lines)
    byte_classes = _BYTE_CLASS[data]
    sizes = np.diff(byte_bounds)
    text_sizes = segment_sums(sizes, bounds)[line_text_ids]
    ratios = [
        *(
            segment_sums(byte_classes == byte_class, byte_bounds) / sizes
            for byte_class in range(_CAPITAL, _SYMBOL + 1)
        ),
        *_compute_word_ratios(split_words(lines), line_text_ids),
    ]
    features = [
        np.ones(len(lines)),
        *ratios,
        *np.sqrt(ratios),
        *(
            scale / (scale + size)
            for size in (sizes, text_sizes)
            for scale in (30, 300)
        ),
        byte_classes[byte_bounds[:-1]] == _CAPITAL,
        byte_classes[byte_bounds[1:] - 1] == _STOP,
        _flag_repeats(lines.dictionary_encode().indices.to_numpy(), line_text_ids),
        line_indices == bounds[line_text_ids],
        line_indices == bounds[line_text_ids + 1] - 1,
    ]
    line_numbers = np.flatnonzero(is_nonblank) - all_bounds[line_text_ids]
    return LineFeatures(
        line_numbers, sizes, np.stack(features, axis=1, dtype=np.float32), bounds
    )


def _compute_word_ratios(
    words: EncodedWords, line_text_ids: np.ndarray
) -> list[np.ndarray]:
    """Compute per-line word ratios.

    These cover short words, words with no letters, consecutive duplicates, and words or bigrams already seen in
    the same text.
    """
    data, bounds = flatten_bytes(words.distinct)
    is_short = np.diff(bounds) <= _SHORT_WORD_BYTES
    has_no_letters = segment_sums(_BYTE_CLASS[data] <= _CAPITAL, bounds) == 0
    prev_word_ids = np.roll(words.indices.astype(np.int64), 1)
    prev_word_ids[words.bounds[:-1]] = -1
    word_text_ids = line_text_ids[segment_ids(words.bounds)]
    flags = (
        is_short[words.indices],
        has_no_letters[words.indices],
        prev_word_ids == words.indices,
        _flag_repeats(words.indices, word_text_ids),
        _flag_repeats(
            prev_word_ids * len(words.distinct) + words.indices, word_text_ids
        ),
    )
    return [segment_sums(flag, words.bounds) / np.diff(words.bounds) for flag in flags]


def _flag_repeats(values: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Flag values that have already occurred in the same text."""
    order = np.argsort(values, kind="stable")
    is_repeat = np.zeros(len(values), bool)
    is_repeat[order[1:]] = (np.diff(values[order]) == 0) & (
        np.diff(text_ids[order]) == 0
    )
    return is_repeat
