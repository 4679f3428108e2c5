import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_rows, to_row_tuples
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, run_sql
from tidemill.llm import blocks, jobs, seating, word_pairs
from tidemill.llm.jobs_sql import WORD_FREQUENCY_SCORES
from tidemill.llm.perplexity import score_documents
from tidemill.llm.pitman_yor import SamplingConfig, train_language_model
from tidemill.llm.seating import Restaurants

PITMAN_YOR_PARAMS = Restaurants(discount=0.7, strength=1.5)
FAST_SAMPLING = SamplingConfig(samples=2)
GRAMMAR = (
    ["The", "a"],
    ["cat", "dog", "émeu"],
    ["sees", "likes"],
    ["fish", "grass", "rain"],
)
WORDS = [word.lower() for choices in GRAMMAR for word in choices]


def make_sentence(seed):
    return " ".join(map(random.Random(seed).choice, GRAMMAR))


TRAINING_ROWS = [*((n, make_sentence(n)) for n in range(100)), (100, None), (None, "")]


def tokenize(text):
    return [*(text or "").encode().lower().split(), b""]


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on a multi-cell grid with two-hop routing, using hashed IDs for most words."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(word_pairs, "MAX_RANKED_WORDS", 4)
        patch.setattr(blocks, "MAX_DIRECT_SLOTS", 4)
        yield train_language_model(
            make_documents_df(spark, TRAINING_ROWS), FAST_SAMPLING, tokens_per_cell=60
        )


@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1)), min_size=1, max_size=4))
def test_blocks_round_trip(columns):
    packed = blocks.pack(*(np.array(column, np.int64) for column in columns))
    assert [column.tolist() for column in blocks.unpack_block(packed)] == columns


@pytest.mark.parametrize("kind", [pa.binary(), pa.large_binary()])
def test_tokenization_respects_arrow_slice_offsets(kind):
    texts = [b"The cat", b"", b"A DOG likes rain", "ÉMEU sees".encode(), b"fish"]
    for start in range(len(texts)):
        actual = word_pairs.Tokens.of(pa.array(texts, kind)[start : start + 2])
        expected = word_pairs.Tokens.of(pa.array(texts[start : start + 2], kind))
        assert [field.tolist() for field in actual] == [
            field.tolist() for field in expected
        ]


def test_gibbs_sampler_converges_to_exact_seating_posterior():
    dishes = [0, 1, 0, 0, 1, 0]
    parent_probs = np.array([0.3, 0.1])
    n_chains = 20_000
    seatings = {(): 1.0}
    for dish in dishes:
        next_seatings = Counter()
        for tables, weight in seatings.items():
            next_seatings[*tables, (dish, 1)] += (
                weight * (1.5 + 0.7 * len(tables)) * parent_probs[dish]
            )
            for i, (table_dish, size) in enumerate(tables):
                next_seatings[*tables[:i], (dish, size + 1), *tables[i + 1 :]] += (
                    weight * (size - 0.7) * (table_dish == dish)
                )
        seatings = next_seatings
    posterior = np.zeros((7, 7))
    for tables, weight in seatings.items():
        posterior[
            *np.bincount([dish for dish, _ in tables], minlength=2)
        ] += weight / sum(seatings.values())

    rng, tables = np.random.default_rng(0), np.ones((n_chains, 2), int)
    for _ in range(10):
        weights = np.outer(
            PITMAN_YOR_PARAMS.draw_openness(tables.sum(axis=1), rng), parent_probs
        )
        tables = PITMAN_YOR_PARAMS.draw_tables(
            np.tile([4, 2], n_chains), weights.ravel(), rng
        ).reshape(-1, 2)
    assert np.bincount(tables @ [7, 1], minlength=49) / n_chains == pytest.approx(
        posterior.ravel(), abs=0.01
    )


@pytest.mark.parametrize("weight", [0.05, 3.0, 100.0, 2_000.0, 100_000.0])
def test_table_sampling_approximates_exact_conditional_for_large_counts(
    monkeypatch, weight
):
    args = np.full(4_000, 700), np.full(4_000, weight), np.random.default_rng(0)
    approximate = PITMAN_YOR_PARAMS.draw_tables(*args)
    monkeypatch.setattr(seating, "MAX_EXACT_CUSTOMERS", 700)
    exact = PITMAN_YOR_PARAMS.draw_tables(*args)
    assert approximate.mean() == pytest.approx(exact.mean(), rel=0.03)
    assert approximate.std() == pytest.approx(exact.std(), rel=0.15, abs=0.2)


def test_next_word_probabilities_sum_to_one(spark, model):
    texts = [
        "",
        "?",
        "? ?",
        *(f"{word} ?" for word in WORDS),
        *(f"? {word} ?" for word in WORDS),
    ]
    scores = dict(
        to_row_tuples(
            score_documents(
                make_documents_df(spark, list(enumerate(texts))), model
            ).select("doc_id", "score")
        )
    )
    text_probs = {text: 10 ** scores[doc_id] for doc_id, text in enumerate(texts)}
    assert all(0 < prob < 1 for prob in text_probs.values())

    shards = [
        blocks.unpack_block(block)
        for (block,) in to_row_tuples(model.shards.select("block"))
    ]
    ids, counts, *samples = blocks.concat_columns(shards)
    cell_rows = to_row_tuples(model.cells.select("block", "tables"))
    cells = [
        (word_pairs.Cell.unpacked(block), *blocks.unpack_block(sums))
        for block, sums in cell_rows
    ]
    contexts, words, customers, tables = blocks.concat_columns(
        [*cell.entries(), sums] for cell, sums in cells
    )
    index_by_id = {id_: i for i, id_ in enumerate(ids)}
    seating_counts = np.zeros((2, len(ids) + 1, len(ids) + 1))
    seating_counts[
        :, list(map(index_by_id.get, contexts)), list(map(index_by_id.get, words))
    ] = (customers, tables / 2)
    bigram_probs = 0
    for context_tables, parent_customers, parent_tables in np.pad(
        samples, ((0, 0), (0, 1))
    ).reshape(2, 3, -1):
        totals = parent_customers.sum(), parent_tables.sum()
        parent_probs = FAST_SAMPLING.parent.predict(
            parent_customers, parent_tables, *totals, 1 / (len(ids) + 1)
        )
        bigram_probs += (
            FAST_SAMPLING.contexts.predict(
                *seating_counts,
                np.append(counts, 0)[:, None],
                context_tables[:, None],
                parent_probs,
            )
            / 2
        )
    assert bigram_probs.sum(axis=1) == pytest.approx(1)

    for text in texts:
        tokens = word_pairs.Tokens.of(pa.array([text]))
        indices = np.array(
            [
                index_by_id.get(id_, len(ids))
                for id_ in model.grid.ids(tokens.hashes)[tokens.indices]
            ]
        )
        assert text_probs[text] == pytest.approx(
            bigram_probs[np.roll(indices, 1), indices].prod(), rel=1e-6, abs=0
        )


def test_held_out_text_scores_higher_than_reversed_text(spark, model):
    rows = [(0, make_sentence(n)) for n in range(200, 600)]
    rows += [(1, " ".join(make_sentence(n).split()[::-1])) for n in range(200, 600)]
    avg_exprs = [
        F.avg(name).alias(name) for name in ("base_score", "score", "perplexity")
    ]
    ordered_avg, reversed_avg = sorted(
        score_documents(make_documents_df(spark, rows), model)
        .groupBy("doc_id")
        .agg(*avg_exprs)
        .collect()
    )
    assert ordered_avg.base_score == pytest.approx(reversed_avg.base_score)
    assert ordered_avg.score > ordered_avg.base_score > reversed_avg.score
    assert ordered_avg.perplexity == pytest.approx((2 * 3 * 2 * 3) ** (1 / 5), rel=0.35)


def test_scores_edge_case_rows_independently(spark, model, sliced):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (-(2**63), make_sentence(1)),
        *[(900, make_sentence(1))] * 30,
        (900, "rain"),
        (None, make_sentence(1)),
    ]
    counts = Counter(token for _, text in TRAINING_ROWS for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    freqs_per_doc = [
        (doc_id, [counts[token] for token in tokenize(text)]) for doc_id, text in rows
    ]
    expected = [
        (
            doc_id,
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((count + 0.5) / smoothed_total) for count in freqs),
        )
        for doc_id, freqs in freqs_per_doc
    ]
    scored = to_row_tuples(score_documents(make_documents_df(spark, rows), model))
    assert len({row[4] for row in scored if row[0] in (-(2**63), 900)}) == 2
    assert_rows([row[:4] for row in scored], expected)
    assert all(-math.inf < row[4] < 0 for row in scored)
    assert score_documents(make_documents_df(spark, []), model).count() == 0


def test_trains_and_scores_all_chunks_of_a_batch(spark, tmp_path):
    texts = [
        make_sentence(0) + " " * word_pairs.CHUNK_BYTES,
        *(f"{make_sentence(n)} Word{n}" for n in range(30)),
        None,
    ]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    rows = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 1, tokenize(text))
        for doc_id, text in enumerate(texts)
    ]
    counts = Counter(
        token for _, held_out, tokens in rows if not held_out for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    def build_expected_row(doc_id, held_out, tokens):
        freqs = [counts[token] for token in tokens]
        base_score = sum(math.log10((count + 0.5) / smoothed_total) for count in freqs)
        return (
            doc_id,
            held_out,
            len(freqs),
            sum(map(bool, freqs)),
            counts.total(),
            base_score,
        )

    scored_df = jobs.language_model_scores(spark, str(tmp_path)).drop(
        "score", "perplexity"
    )
    assert_rows(scored_df, [build_expected_row(*row) for row in rows])


def test_base_score_does_not_accumulate_rounding_error_for_repeated_words(spark, model):
    counts = Counter(token for _, text in TRAINING_ROWS for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    texts = [f"{word} " * 100_000 for word in ("cat", "the", "unseen")]
    expected = [
        math.fsum(
            math.log10((counts[token] + 0.5) / smoothed_total)
            for token in tokenize(text)
        )
        for text in texts
    ]
    scored_df = score_documents(
        make_documents_df(spark, list(enumerate(texts))), model
    ).select("doc_id", "base_score")
    assert [
        base_score for _, base_score in sorted(to_row_tuples(scored_df))
    ] == pytest.approx(expected, rel=0, abs=1e-9)


def test_empty_model_treats_all_tokens_as_unknown(spark):
    empty_model = train_language_model(
        make_documents_df(spark, []), SamplingConfig(burn_in=0, samples=1)
    )
    assert_rows(
        score_documents(make_documents_df(spark, [(1, "a b")]), empty_model),
        [(1, 3, 0, 0.0, 0.0, 1.0)],
    )


def test_base_scores_match_reference_sql_and_model_beats_unigram_baseline(
    spark, sample_dir
):
    scored = jobs.language_model_scores(spark, sample_dir).toArrow()
    expected = run_sql(
        WORD_FREQUENCY_SCORES, sample_dir, folds=scored.select(["doc_id", "held_out"])
    )
    assert_rows(
        to_row_tuples(scored.select(expected.column_names)), to_row_tuples(expected)
    )
    held_out = scored.filter(scored["held_out"])
    assert held_out["score"].to_numpy().sum() > held_out["base_score"].to_numpy().sum()
