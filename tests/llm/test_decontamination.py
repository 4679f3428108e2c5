import math
import random
import re
from itertools import groupby

import pytest

from tests.compare import assert_rows, to_row_tuples
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    prose,
    run_sql,
    with_conflicting_columns,
)
from tidemill.llm import decontamination, jobs
from tidemill.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from tidemill.llm.jobs_sql import BENCHMARK_OVERLAP
from tidemill.runtime import create_small_df

QUESTION = "Which of the twelve rivers runs past the old mill, and why so?"
ITEMS = [
    (2, QUESTION),
    (2, QUESTION),
    (10, QUESTION.upper()),
    (3, "one"),
    (4, "ÉCOLE straße"),
    (5, None),
    (6, "?!"),
    (None, prose("no id")),
    (7, prose("long", 40_000)[-200:]),
    (8, prose("twice")),
    (9, prose("two texts")),
]
ROWS = [
    *EDGE_CASE_DOCUMENTS,
    (1, f"So: {QUESTION.replace(' ', '_')}"),
    (2, QUESTION[:42]),
    (3, "école straße"),
]


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        create_small_df(spark, items, "item_id bigint, text string")
    )


def reference_words(text):
    return re.findall(
        "[0-9a-z\x80-\U0010ffff]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def window_matches(window, candidate, config):
    if config.min_containment == 1:
        return window == candidate
    size = min(config.shingle_words, len(window))
    shingle_matches = [
        window[i : i + size] == candidate[i : i + size]
        for i in range(len(window) - size + 1)
    ]
    return sum(shingle_matches) >= math.ceil(
        config.min_containment * len(shingle_matches)
    )


def reference_contamination(rows, items, config):
    windows = []
    for item_id, words in ((item_id, reference_words(text)) for item_id, text in items):
        width = min(config.window_words, len(words))
        windows += [
            (item_id, words[start : start + width])
            for start in range(len(words) - width + 1)
            if words
        ]
    for doc_id, words in ((doc_id, reference_words(text)) for doc_id, text in rows):
        hit_positions, item_ids = set(), set()
        for item_id, window in windows:
            for start in range(len(words) - len(window) + 1):
                if window_matches(window, words[start : start + len(window)], config):
                    hit_positions.update(range(start, start + len(window)))
                    item_ids.add(item_id)
        spans = [
            list(span)
            for is_hit, span in groupby(range(len(words)), hit_positions.__contains__)
            if is_hit
        ]
        yield doc_id, len(words), len(hit_positions), [
            (span[0], span[-1] + 1) for span in spans
        ], sorted(map(str, item_ids - {None}))


def test_edge_case_documents_and_items_match_brute_force(spark):
    expected = list(reference_contamination(ROWS, ITEMS, MatchConfig()))
    assert expected[-3:] == [
        (1, 14, 13, [(1, 14)], ["10", "2"]),
        (2, 9, 0, [], []),
        (3, 2, 0, [], []),
    ]
    assert_rows(
        find_contamination(
            make_documents_df(spark, ROWS), make_benchmark_df(spark, ITEMS)
        ),
        expected,
    )


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(12, 3, 0.7)])
def test_repetitive_texts_match_brute_force_with_blocking_and_salting(
    spark, monkeypatch, matching
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_SHINGLES", 20)
    monkeypatch.setattr(decontamination, "ROWS_PER_SALT", 10)
    rng = random.Random(1)
    rows = [(n, " ".join(rng.choices("ab", k=n))) for n in range(60)]
    items = [(n, " ".join(rng.choices("ab", k=n))) for n in (7, 10, 11, 15)]
    actual_df = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), matching
    )
    assert_rows(actual_df, reference_contamination(rows, items, matching))


def test_drops_only_contaminated_rows(spark):
    docs = make_documents_df(spark, ROWS)
    clean_df = drop_contaminated(docs, make_benchmark_df(spark, ITEMS))
    assert clean_df.columns == docs.columns
    assert_rows(
        clean_df.select("doc_id"),
        [(n,) for n in (1001, 1002, 1003, 1007, 1009, None, -(2**62), 2, 3)],
    )


def test_handles_empty_benchmark_or_documents(spark):
    assert_rows(
        find_contamination(
            make_documents_df(spark, ROWS[-1:]), make_benchmark_df(spark, [])
        ),
        [(3, 2, 0, [], [])],
    )
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, ITEMS)
        ).count()
        == 0
    )


def test_benchmark_overlap_matches_reference_sql(spark, sample_dir):
    actual_df = jobs.benchmark_overlap(spark, sample_dir)
    expected = run_sql(BENCHMARK_OVERLAP, sample_dir)
    assert (
        actual_df.columns == expected.column_names
        and True in expected["contaminated"].to_pylist()
    )
    assert_rows(actual_df, to_row_tuples(expected))
