"""Count tokens with a unigram tokenizer, reusing Viterbi state across words with a common prefix.

The best segmentation of a word's first `n` characters does not depend on what follows them, so distinct
pre-tokens are stored in a trie whose nodes cache the forward score and token count. Inserting a word computes
only the new nodes, and a document's count is the sum of the counts at its words' terminal nodes.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tidemill.llm.arrays import (
    chunk_batches,
    split_at_boundaries,
    flatten_bytes,
    segment_sums,
)
from tidemill.llm.documents import select_id_and_text
from tidemill.llm.workers import broadcast_with_code

COUNT_SCHEMA = "doc_id bigint, n_bytes bigint, n_pretokens bigint, n_tokens bigint, log_probability double"
MAX_TRIE_NODES = 1_200_000
_CODE_POINT_BITS = 21
# Log-probability penalty for an out-of-vocabulary character relative to the rarest piece, as in SentencePiece.
_UNKNOWN_PENALTY = 10.0


def load_vocabulary(model_path: str | Path) -> dict[str, float]:
    """Load a SentencePiece model's non-special pieces and their log probabilities, decoding space markers to spaces.

    A BPE model stores ranks instead of probabilities, so its pieces are assigned probabilities by Zipf's law.
    """
    model = SentencePieceProcessor(model_file=str(model_path))
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        id_
        for id_ in range(model.get_piece_size())
        if not any(check(id_) for check in special_checks)
    ]
    scores = np.array([model.get_score(id_) for id_ in ids])
    if np.array_equal(scores, scores.round()):
        weights = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(weights / weights.sum())
    pieces = (
        model.id_to_piece(id_).replace("\N{LOWER ONE EIGHTH BLOCK}", " ") for id_ in ids
    )
    return dict(zip(pieces, scores.tolist(), strict=True))


class PrefixTrie:
    """Trie of pre-tokens that caches the score and token count of each prefix's best segmentation.

    The trie is cleared once it reaches `max_nodes`, which bounds memory use without affecting results.
    """

    def __init__(
        self, vocabulary: Mapping[str, float], max_nodes: int = MAX_TRIE_NODES
    ):
        # Index every suffix of every piece, so that the search for pieces ending at a node can stop early.
        self._endings = {
            piece[start:]: -math.inf
            for piece in vocabulary
            for start in range(len(piece))
        }
        self._endings.update(vocabulary)
        self._unknown_score = min(vocabulary.values(), default=0.0) - _UNKNOWN_PENALTY
        self._max_nodes = max_nodes
        self._clear()

    def __len__(self) -> int:
        return len(self._children)

    def insert(self, word: str) -> tuple[int, float]:
        """Insert `word` and return the token count and log probability stored at its terminal node."""
        if len(self) >= self._max_nodes:
            self._clear()
        path = [0]
        for character in word:
            edge = path[-1] << _CODE_POINT_BITS | ord(character)
            path.append(self._children.get(edge) or self._add_node(edge, word, path))
        return self._counts[path[-1]], self._scores[path[-1]]

    def _clear(self) -> None:
        self._children: dict[int, int] = {}
        self._scores, self._counts = array("d", [0.0]), array("q", [0])

    def _add_node(self, edge: int, word: str, ancestors: list[int]) -> int:
        """Add a node with one Viterbi step, maximizing the last piece's score plus that of the ancestor it extends."""
        end = len(ancestors)
        score = self._scores[ancestors[-1]] + self._unknown_score
        count = self._counts[ancestors[-1]] + len(word[end - 1].encode())
        for start in range(end - 1, -1, -1):
            piece_score = self._endings.get(word[start:end])
            if piece_score is None:
                break
            if (candidate := self._scores[ancestors[start]] + piece_score) >= score:
                score = candidate
                count = self._counts[ancestors[start]] + 1
        self._children[edge] = node = len(self._scores)
        self._scores.append(score)
        self._counts.append(count)
        return node


def count_tokens(documents: DataFrame, vocabulary: Mapping[str, float]) -> DataFrame:
    """Return each row's byte, pre-token and token counts, and the natural log probability of its tokens.

    Text is prefixed with a space and split into pre-tokens before each space and line feed. An
    out-of-vocabulary character counts as one token per UTF-8 byte, and ties between segmentations favor the
    longer last piece. Null or empty text has no tokens. Rows are counted independently, including duplicates
    and null ids, and there is no shuffle: each worker builds its own trie.
    """
    trie = broadcast_with_code(documents.sparkSession, PrefixTrie(vocabulary))

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            data, offsets = flatten_bytes(chunk["text"])
            words = split_at_boundaries(
                data, offsets, (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
            )
            word_stats = [
                trie.value.insert(word.decode(errors="replace"))
                for word in words.distinct_bytes()
            ]
            counts, scores = segment_sums(
                np.array(word_stats).reshape(-1, 2)[words.indices], words.bounds
            ).T
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_bytes": pc.cast(chunk["n_bytes"], pa.int64()),
                    "n_pretokens": np.diff(words.bounds),
                    "n_tokens": counts.astype(np.int64),
                    "log_probability": scores,
                }
            )

    prefixed_text = F.when(
        F.length("text") > 0, F.concat(F.lit(b" "), "text")
    ).otherwise(F.col("text"))
    prepared = select_id_and_text(documents).select(
        "doc_id", F.length("text").alias("n_bytes"), prefixed_text.alias("text")
    )
    return prepared.mapInArrow(count_partition_tokens, COUNT_SCHEMA)
