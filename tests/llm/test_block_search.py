import math

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_rows, to_row_tuples
from tests.llm.corpus import run_sql, with_conflicting_columns
from tidemill.llm import jobs
from tidemill.llm.block_search import BlockIndex, quantize, top_k
from tidemill.llm.jobs_sql import NEAREST_VECTORS
from tidemill.runtime import create_small_df


def reference_top_k(vectors, k):
    for query_id, query in vectors.items():
        scores = {
            vec_id: sum(a * b for a, b in zip(query, vec, strict=False))
            for vec_id, vec in vectors.items()
        }
        neighbors = sorted(
            (-min(max(score, -(2**63)), 2**63 - 1), vec_id)
            for vec_id, score in scores.items()
            if vec_id != query_id
        )[:k]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(neighbors, 1)
        )


def run_block_search(vectors, k, block_rows):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    index = BlockIndex(ids, matrix, block_rows)
    row_indices, scores, blocks_scored = index.search(ids, matrix, k)
    valid_positions = np.argwhere(row_indices < len(index))
    return [
        (ids[q], i + 1, index.ids[row_indices[q, i]], scores[q, i])
        for q, i in valid_positions
    ], blocks_scored


def frame(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "vec_id bigint, vector array<bigint>")
    )


@given(
    st.dictionaries(
        st.integers(-50, 50),
        st.lists(st.integers(-2, 2), min_size=3, max_size=3),
        min_size=1,
    ),
    st.integers(1, 6),
    st.integers(1, 5),
)
def test_pruned_search_matches_brute_force_including_ties(vectors, k, block_rows):
    assert run_block_search(vectors, k, block_rows)[0] == list(
        reference_top_k(vectors, k)
    )


def test_prunes_most_blocks_for_clustered_or_duplicate_vectors():
    rng = np.random.default_rng(0)
    clustered = np.repeat(rng.choice([-50, 50], (40, 32)), 8, axis=0) + rng.integers(
        -2, 3, (320, 32)
    )
    for matrix in (clustered, np.ones((320, 4), int)):
        vectors = dict(enumerate(matrix.tolist()))
        actual, blocks_scored = run_block_search(vectors, 5, 8)
        assert actual == list(reference_top_k(vectors, 5)) and blocks_scored <= 2 * len(
            vectors
        )


def test_prunes_clusters_with_non_contiguous_ids():
    rng = np.random.default_rng(0)
    clustered = np.repeat(rng.choice([-50, 50], (40, 32)), 8, axis=0) + rng.integers(
        -2, 3, (320, 32)
    )
    vectors = dict(enumerate(rng.permutation(clustered).tolist()))
    actual, blocks_scored = run_block_search(vectors, 5, 8)
    assert actual == list(reference_top_k(vectors, 5)) and blocks_scored <= 2 * len(
        vectors
    )


def test_top_k_handles_edge_case_vectors_across_shards_and_groups(spark):
    vectors = dict(
        enumerate(np.random.default_rng(1).integers(-3, 4, (30, 3)).tolist())
    )
    vectors |= {-1: [], 31: [2], 32: [1, 1, 1, 9], 36: [0, 2]}
    vectors |= {33: [2**62, 0, 1], 34: [-(2**63), 0, 0], 35: [2**30 + 1] * 3}
    df = frame(
        spark,
        [
            *(vectors | {36: [None, 2]}).items(),
            (31, [2]),
            (31, [1]),
            (None, [9, 9, 9]),
            (40, None),
        ],
    )
    assert_rows(
        top_k(df, df, 4, block_rows=2, task_rows=12), reference_top_k(vectors, 4)
    )


def test_top_k_handles_fewer_than_k_candidates(spark):
    df = frame(spark, [(1, [1]), (2, [-3])])
    assert_rows(top_k(df, df, 5), [(1, 1, 2, -3), (2, 1, 1, -3)])
    assert top_k(df, frame(spark, []), 5).count() == 0


def test_quantize_returns_null_for_null_or_non_finite_components(spark):
    embeddings = [[0.5, -0.001], [], None, [1.0, None], [math.nan], [1.0, -math.inf]]
    df = create_small_df(
        spark, [(embedding,) for embedding in embeddings], "embedding array<float>"
    )
    assert_rows(
        df.select(quantize(F.col("embedding"))), [([128, -1],), ([],), *[(None,)] * 4]
    )


def test_nearest_vectors_matches_reference_sql(spark, sample_dir):
    assert_rows(
        jobs.nearest_vectors(spark, sample_dir),
        to_row_tuples(run_sql(NEAREST_VECTORS, sample_dir)),
    )
