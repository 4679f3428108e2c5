import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers.models import Unigram

from tests.compare import assert_rows, to_row_tuples
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, stored_rows
from tidemill.llm import jobs
from tidemill.llm.token_counts import PrefixTrie, count_tokens, load_vocabulary

VOCABULARY = {
    "a": -2.1,
    "b": -2.53,
    " ": -1.07,
    "ab": -3.011,
    "bab": -4.4,
    " a": -2.9,
    "aaaa": -8.77,
}


def enumerate_segmentations(word):
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        if word[:end] in VOCABULARY:
            yield from (
                [word[:end], *rest] for rest in enumerate_segmentations(word[end:])
            )


def pretokenize(text):
    return re.findall("[ \n][^ \n]*", f" {text}") if text else []


@given(st.lists(st.text("ab ", max_size=9), max_size=8), st.sampled_from([3, 1000]))
def test_trie_finds_highest_scoring_segmentation(words, max_nodes):
    trie = PrefixTrie(VOCABULARY, max_nodes)
    for word in words:
        score, count = max(
            (sum(map(VOCABULARY.get, pieces)), len(pieces))
            for pieces in enumerate_segmentations(word)
        )
        assert trie.insert(word) == (count, pytest.approx(score))


def test_trie_reuses_nodes_for_shared_prefixes():
    trie = PrefixTrie(VOCABULARY)
    for word in ("abab", "abaa", "ab", "abab"):
        trie.insert(word)
    assert len(trie) == 5


def test_unknown_characters_use_byte_fallback_and_ties_prefer_longer_piece():
    assert PrefixTrie(VOCABULARY).insert("aé😀b")[0] == 1 + 2 + 4 + 1
    assert PrefixTrie({"a": -1.0, "aa": -2.0}).insert("aa") == (1, -2.0)


def test_counts_tokens_per_row_for_edge_case_documents(spark):
    def expected_row(doc_id, text):
        word_results = [
            PrefixTrie(VOCABULARY).insert(word) for word in pretokenize(text)
        ]
        counts, scores = zip((0, 0.0), *word_results, strict=True)
        return (
            doc_id,
            len((text or "").encode()),
            len(word_results),
            sum(counts),
            sum(scores),
        )

    assert_rows(
        count_tokens(make_documents_df(spark, EDGE_CASE_DOCUMENTS), VOCABULARY),
        [expected_row(*row) for row in EDGE_CASE_DOCUMENTS],
    )
    assert count_tokens(make_documents_df(spark, []), VOCABULARY).count() == 0


def test_sample_token_counts_match_hugging_face_unigram(spark, sample_dir):
    vocabulary = load_vocabulary(jobs.resolve_tokenizer_path(jobs.PIECE_MODEL_FILE))
    byte_pieces = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    model = Unigram([("<unk>", 0.0), *byte_pieces, *vocabulary.items()], 0, True)
    expected = {
        doc_id: sum(len(model.tokenize(word)) for word in pretokenize(text))
        for doc_id, text in stored_rows(sample_dir, "documents", "doc_id", "text")
    }
    assert (
        dict(
            to_row_tuples(
                jobs.token_counts(spark, sample_dir).select("doc_id", "n_tokens")
            )
        )
        == expected
    )
