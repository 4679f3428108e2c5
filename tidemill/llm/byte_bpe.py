"""Byte-level BPE tokenization that applies merges only once per distinct word."""

from __future__ import annotations

import json
import string
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tidemill.llm.arrays import (
    sizes_to_bounds,
    unflatten_bytes,
    split_at_boundaries,
    flatten_bytes,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_BYTES = 32
_WORDS_PER_RUN = 128

_SPACE, _PUNCTUATION, _ALPHANUMERIC = 1, 2, 3
_BYTE_CLASS = np.zeros(256, np.uint8)
_BYTE_CLASS[list(string.whitespace.encode())] = _SPACE
_BYTE_CLASS[list(b".,;:!?")] = _PUNCTUATION
_BYTE_CLASS[list((string.ascii_letters + string.digits).encode())] = _ALPHANUMERIC


class ByteBpe:
    """Encoder that produces the same ids as `tokenizers` does on full texts, without adding special tokens.

    Encoded words are stored in a bounded cache, so reuse one instance per worker.
    """

    def __init__(self, path: str | Path):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        if (
            not splits_words
            or pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, bounds = flatten_bytes(texts)
        words = split_at_boundaries(data, bounds, _find_safe_boundaries(data))
        ids_by_word = pa.array(
            self._encode_words(words.distinct_bytes()), pa.large_binary()
        )
        ids, word_bounds = flatten_bytes(ids_by_word.take(words.indices))
        return (
            ids.view(TOKEN_ID_DTYPE),
            word_bounds[words.bounds] // TOKEN_ID_DTYPE.itemsize,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, by id. The vocabulary uses one character per byte, except for added tokens."""
        sizes = np.zeros(self._tokenizer.get_vocab_size(), np.int64)
        for token, token_id in self._tokenizer.get_vocab().items():
            sizes[token_id] = len(token)
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(token.content.encode())
        return sizes

    def _encode_words(self, words: np.ndarray) -> np.ndarray:
        if len(self._remembered) > _MAX_CACHED_WORDS:
            # Evict the newest entries first, since frequent words tend to be cached early.
            for _ in range(len(self._remembered) - _MAX_CACHED_WORDS * 3 // 4):
                self._remembered.popitem()
        encoded = np.fromiter(map(self._remembered.get, words), object, len(words))
        if len(cache_misses := np.flatnonzero(np.equal(encoded, None))):
            encoded[cache_misses] = self._encode_unseen(words[cache_misses])
            entries = zip(words[cache_misses], encoded[cache_misses], strict=True)
            self._remembered.update(
                entry for entry in entries if len(entry[0]) <= _MAX_CACHED_WORD_BYTES
            )
        return encoded

    def _encode_unseen(self, words: np.ndarray) -> np.ndarray:
        """Encode uncached words in runs to amortize per-text overhead, joining them only at guaranteed split points."""
        data, bounds = flatten_bytes(
            pa.array(
                [word.decode(errors="replace") for word in words], pa.large_string()
            )
        )
        is_run_start = np.ones(len(bounds), bool)
        is_run_start[1:-1] = ~_find_safe_boundaries(data)[bounds[1:-1] - 1]
        is_run_start[::_WORDS_PER_RUN] = True
        runs = (
            unflatten_bytes(data, bounds[is_run_start])
            .view(pa.large_string())
            .to_pylist()
        )
        encodings = (
            self._tokenizer.encode_batch_fast([run], add_special_tokens=False)[0]
            for run in runs
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_ID_DTYPE
        )
        word_bounds = np.searchsorted(sizes_to_bounds(self._token_bytes[ids]), bounds)
        return unflatten_bytes(ids, word_bounds * TOKEN_ID_DTYPE.itemsize).to_numpy(
            zero_copy_only=False
        )


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of positions where the pre-tokenizer regex always splits, regardless of context.

    These are between a letter or digit and punctuation, and where whitespace follows non-whitespace.
    """
    classes = _BYTE_CLASS[data]
    before, after = classes[:-1], classes[1:]
    is_non_space = before > _SPACE
    # The two-byte characters from U+00C0 to U+07FF are never whitespace.
    is_non_space[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    return (is_non_space & (after == _SPACE)) | (
        (before == _ALPHANUMERIC) & (after == _PUNCTUATION)
    )
