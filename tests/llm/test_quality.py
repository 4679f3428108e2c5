import zlib
from itertools import product

import numpy as np
import pytest

from tests.compare import to_row_tuples
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, prose, stored_rows
from tidemill.llm import jobs
from tidemill.llm.crf import ChainCrf
from tidemill.llm.quality import (
    drop_low_quality,
    label_lines,
    score_quality,
    train_quality_model,
)
from tidemill.runtime import create_small_df

RNG = np.random.default_rng(0)
FEATURES = RNG.normal(size=(8, 2))
BOUNDS = np.array([0, 1, 1, 5, 8])
PARAMETERS = RNG.normal(size=10)
LABEL_SCHEMA = "doc_id bigint, quality int"


def make_crf(parameters):
    return ChainCrf(parameters[4:].reshape(2, 3), parameters[:4].reshape(2, 2))


def junk(seed, words=60):
    """Generate low-quality text by corrupting synthetic prose."""
    return prose(seed, words).upper().replace(" ", "$$ ")


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, (junk, prose)[n % 2](n, 10 + n)) for n in range(120)]
    labels = [(n, n % 2) for n in range(120)]
    labels += [(1, 1), (2, 1), (None, 1), (1001, 1), (1006, 1), (1008, None), (999, 0)]
    return train_quality_model(
        make_documents_df(spark, rows + EDGE_CASE_DOCUMENTS),
        create_small_df(spark, labels, LABEL_SCHEMA),
        100,
    )


def test_marginals_match_brute_force_enumeration():
    crf, expected = make_crf(PARAMETERS), []
    for chain in np.split(FEATURES, BOUNDS[1:-1]):
        padded = np.pad(chain, ((1, 1), (0, 0)))
        emissions = np.array(
            [(padded[i : i + 3].T * crf.weights).sum() for i in range(len(chain))]
        )
        label_sequences = np.array(list(product((0, 1), repeat=len(chain))), int)
        potentials = np.exp(
            label_sequences @ emissions
            + crf.transitions[label_sequences[:, :-1], label_sequences[:, 1:]].sum(
                axis=1
            )
        )
        expected += list(potentials @ label_sequences / potentials.sum())
    assert crf.marginals(FEATURES, BOUNDS) == pytest.approx(expected)


def test_gradient_matches_finite_differences():
    def loss(parameters):
        return make_crf(parameters).loss(
            FEATURES, np.array([1, 0, 1, 1, 0, 0, 0, 1]), BOUNDS
        )

    numerical_gradient = [
        (loss(PARAMETERS + step)[0] - loss(PARAMETERS - step)[0]) / 2e-6
        for step in 1e-6 * np.eye(10)
    ]
    assert loss(PARAMETERS)[1] == pytest.approx(numerical_gradient, abs=1e-5)


def test_labels_each_line_and_weights_score_by_byte_length(spark, model):
    good_line, bad_line = (
        generate("line", words).replace("\n", " ")
        for generate, words in ((prose, 90), (junk, 30))
    )
    mixed_df = make_documents_df(spark, [(1, f"{good_line}\n\n{bad_line}")])
    lines = sorted(
        to_row_tuples(label_lines(mixed_df, model).select("line_no", "n_bytes", "good"))
    )
    assert [
        (line_no, size, round(probability)) for line_no, size, probability in lines
    ] == [
        (0, len(good_line.encode()), 1),
        (2, len(bad_line.encode()), 0),
    ]
    _, sizes, probabilities = zip(*lines, strict=True)
    assert score_quality(mixed_df, model).first().score == pytest.approx(
        np.average(probabilities, weights=sizes)
    )


def test_edge_case_documents_are_scored_and_blank_documents_score_zero(spark, model):
    scores = to_row_tuples(
        score_quality(make_documents_df(spark, EDGE_CASE_DOCUMENTS), model)
    )
    assert len(scores) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert [dict(scores)[doc_id] for doc_id in (1001, 1002, 1003)] == [0, 0, 0]
    assert dict(scores)[1006] > 0.9


def test_filter_keeps_high_quality_rows_and_all_columns(spark, model):
    documents_df = make_documents_df(
        spark,
        [
            (1, prose("a")),
            (1, prose("a")),
            (2, junk("b")),
            (None, prose("c")),
            (3, None),
        ],
    )
    filtered_df = drop_low_quality(documents_df, model)
    assert filtered_df.columns == documents_df.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [1, 1, None]


def test_empty_training_set_gives_neutral_scores(spark):
    untrained_model = train_quality_model(
        make_documents_df(spark, []), create_small_df(spark, [], LABEL_SCHEMA)
    )
    assert to_row_tuples(
        score_quality(make_documents_df(spark, [(1, junk(1))]), untrained_model)
    ) == [(1, pytest.approx(0.5))]
    assert score_quality(make_documents_df(spark, []), untrained_model).collect() == []


def test_held_out_recall_exceeds_90_percent_per_class(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels = dict(stored_rows(data_dir, "labels", "doc_id", "quality"))
    scored_rows = jobs.quality_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in scored_rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) > 0.9 * len(predictions)
