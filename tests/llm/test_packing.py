import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_rows, to_row_tuples
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, stored_rows
from tidemill.llm import jobs
from tidemill.llm.byte_bpe import ByteBpe
from tidemill.llm.packing import OpenBins, Piece, pack_sequences, explode_pieces

EDGE_CASE_FRAGMENTS = [
    "a",
    "B7",
    " ",
    "  ",
    "\n",
    "\t",
    ".",
    "!?",
    "'s",
    "'",
    "é",
    " ",
    "\u0085",
    " ",
    "語",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def bpe(bpe_path):
    return ByteBpe(bpe_path)


def expected_pieces(rows, encode, max_tokens):
    for doc_id, text in rows:
        token_ids = [*encode(text), 0]
        start = 0
        piece_index = 0
        while start < len(token_ids):
            length = (len(token_ids) - start) % max_tokens or max_tokens
            yield doc_id, piece_index, start, length, np.array(
                token_ids[start : start + length], "<u4"
            ).tobytes()
            start = start + length
            piece_index = piece_index + 1


def count_gapless_sequences(pieces, max_tokens):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        to_row_tuples(pieces.select(["sequence_id", "offset", "length"]))
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= max_tokens
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(bpe, plain_ids, texts):
    token_ids, offsets = bpe.encode(pa.array(texts))
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
    ] == list(map(plain_ids, texts))


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(jobs.resolve_tokenizer_path("word_bpe_49k.json"))


@given(st.lists(st.integers(1, 20)), st.integers(1, 4))
def test_bin_packing_matches_reference_best_fit(lengths, max_open):
    open_loads, closed_loads = [], []
    for length in lengths:
        best_fit_load = max(
            (load for load in open_loads if load + length <= 20), default=0
        )
        if best_fit_load:
            open_loads.remove(best_fit_load)
        open_loads = sorted([*open_loads, best_fit_load + length])
        if open_loads[-1] == 20 or len(open_loads) > max_open:
            closed_loads.append(open_loads.pop())
    bins = OpenBins(20, max_open).pack(
        Piece(0, 0, 0, length, b"") for length in lengths
    )
    assert [
        sum(piece.length for piece in pieces) for pieces in bins
    ] == closed_loads + open_loads[::-1]


def test_packs_edge_case_documents_without_losing_tokens(spark, bpe_path, plain_ids):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, "a" + " a" * 62),
        (2, "a" + " a" * 63),
        (3, "a" + " a" * 126),
    ]
    pieces = explode_pieces(
        pack_sequences(
            make_documents_df(spark, rows).repartition(2), bpe_path, 64, open_bins=3
        )
    ).toArrow()
    actual = to_row_tuples(
        pieces.select(["doc_id", "piece", "start", "length", "token_ids"])
    )
    assert_rows(actual, expected_pieces(rows, plain_ids, 64))
    count_gapless_sequences(pieces, 64)


def test_sample_packs_into_near_optimal_sequence_count(spark, sample_dir, plain_ids):
    pieces = jobs.packed_pieces(spark, sample_dir).toArrow()
    expected = list(
        expected_pieces(
            stored_rows(sample_dir, "documents", "doc_id", "text"), plain_ids, 2048
        )
    )
    assert_rows(
        to_row_tuples(pieces.select(range(5))),
        [(*piece[:4], zlib.crc32(piece[4])) for piece in expected],
    )
    assert (
        count_gapless_sequences(pieces, 2048)
        <= sum(piece[3] for piece in expected) / 2048 + 2
    )


def test_empty_input_produces_no_sequences(spark, bpe_path):
    assert pack_sequences(make_documents_df(spark, []), bpe_path).count() == 0
