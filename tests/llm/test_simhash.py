import random
import re
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64

from tests.compare import assert_rows, to_row_tuples
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, prose, stored_rows
from tidemill.llm import jobs
from tidemill.llm.simhash import (
    drop_near_duplicates,
    compute_simhash,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
)
from tidemill.runtime import create_small_df

ORIGINAL = prose("original", 2_000)
ROWS = [
    *EDGE_CASE_DOCUMENTS,
    (7, ORIGINAL),
    (None, ORIGINAL),
    *((n, f"{ORIGINAL} {n}") for n in (9, 5, 8)),
]


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64(shingle.encode(), 42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_close_pairs(fingerprints, max_distance):
    return {
        (b, a)
        for a, b in combinations(sorted(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    }


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        components.update(
            dict.fromkeys(
                components[left] | components[right],
                components[left] | components[right],
            )
        )
    return components


def reference_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct = {fingerprint for _, fingerprint in fingerprints}
    groups = connected_components(distinct, find_close_pairs(distinct, 2))
    for doc_id, fingerprint in fingerprints:
        yield doc_id, fingerprint, min(
            (
                n
                for n, other in fingerprints
                if other in groups[fingerprint] and n is not None
            ),
            default=None,
        )


@given(st.text("aAbÉ \n\t\x0b\x1c 😀"))
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert compute_simhash(text.encode()) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize(("distance", "max_bucket"), [(2, 1_000), (2, 3), (3, 3)])
def test_edges_yield_same_components_as_brute_force(spark, distance, max_bucket):
    rng = random.Random(distance)
    centres = [0, *(rng.getrandbits(64) for _ in range(5))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(1, 4)))
        for _ in range(400)
    )
    fingerprints = {(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks}
    fingerprints_df = create_small_df(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = set(
        to_row_tuples(find_near_duplicate_edges(fingerprints_df, distance, max_bucket))
    )
    expected = find_close_pairs(fingerprints, distance)
    assert edges == expected if max_bucket > len(fingerprints) else edges < expected
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, expected
    )


def test_edge_case_groups_match_reference(spark):
    actual = to_row_tuples(find_near_duplicate_groups(make_documents_df(spark, ROWS)))
    assert_rows(
        [
            (doc_id, fingerprint % 2**64, group_id)
            for doc_id, fingerprint, group_id in actual
        ],
        reference_groups(ROWS),
    )
    assert {group_id for doc_id, _, group_id in actual if doc_id in (5, 7, 8, 9)} == {5}


def test_deduplication_keeps_one_row_per_group(spark):
    documents_df = make_documents_df(spark, ROWS)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    expected = (5, 1001, 1004, 1005, 1006, 1007, 1008, 1009, 1009, None, -(2**62))
    assert_rows(deduplicated_df.select("doc_id"), [(doc_id,) for doc_id in expected])


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_sample_groups_match_reference(spark, sample_dir):
    expected = reference_groups(stored_rows(sample_dir, "documents", "doc_id", "text"))
    assert_rows(
        jobs.near_duplicates(spark, sample_dir),
        [
            (doc_id, f"{fingerprint:016x}", group_id)
            for doc_id, fingerprint, group_id in expected
        ],
    )
