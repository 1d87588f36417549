"""Test Golay keys on all one- and two-bit errors, and grouping against all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from claimtrail.llm import queries
from claimtrail.llm.golay import GolayKeys
from claimtrail.llm.simhash import (
    drop_near_duplicates,
    fingerprint_links,
    group_near_duplicates,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_column_by_key,
)
from tests.support.frames import collect_multiset, create_df, collect_rows


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def label_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def brute_force(texts):
    fingerprints = {doc_id: simhash(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    return {
        n: (fingerprints[n], component_id)
        for n, component_id in label_connected_components(fingerprints, edges).items()
    }


def test_fingerprints_within_hamming_distance_two_share_a_key():
    golay, rng = GolayKeys(), random.Random(1)
    error_masks = [1 << a | 1 << b for a in range(64) for b in range(a + 1)]
    for fingerprint in [0, 2**64 - 1, *[rng.getrandbits(64) for _ in range(20)]]:
        original_keys, _ = golay.keys(np.array([to_signed_int64(fingerprint)]))
        keys, row_indices = golay.keys(
            np.array([to_signed_int64(fingerprint ^ mask) for mask in error_masks])
        )
        assert len(set(original_keys)) == len(original_keys) <= 108
        assert len(set(row_indices[np.isin(keys, original_keys)])) == len(error_masks)


def test_unrelated_fingerprints_share_no_key():
    keys, _ = GolayKeys().keys(
        np.random.default_rng(1).integers(-(2**63), 2**63, 5_000)
    )
    assert len(np.unique(keys)) == len(keys)


@pytest.mark.parametrize(("max_distance", "bucket_size"), [(2, 1_000), (2, 3), (1, 3)])
def test_connected_components_match_all_pairs_comparison(
    spark, max_distance, bucket_size
):
    rng, fingerprints = random.Random(2), set()
    for _ in range(12):
        centre, bits = rng.getrandbits(64), [63, *rng.sample(range(63), 11)]
        for _ in range(40):
            fingerprints.add(
                to_signed_int64(
                    centre ^ sum(1 << n for n in bits if rng.random() < 0.3)
                )
            )
    fingerprints_df = create_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = collect_rows(fingerprint_links(fingerprints_df, max_distance, bucket_size))
    reference_edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(a, b) <= max_distance
    ]
    assert all(distance(a, b) <= max_distance for a, b in edges)
    assert label_connected_components(
        fingerprints, edges
    ) == label_connected_components(fingerprints, reference_edges)


def test_groups_match_brute_force(spark):
    prefix = generate_text(1, 600)
    texts = [
        f"{prefix} {generate_text(seed, seed % 9)}" for seed in range(150)
    ] + EDGE_CASE_TEXTS
    texts += ["A b", "a\tB", "a b c", "É", "é", generate_text(2, 150_000)]
    result = collect_by_id(
        group_near_duplicates(documents(spark, texts)), "fingerprint", "component_id"
    )
    expected = brute_force(dict(enumerate(texts)))
    assert result == {
        n: (to_signed_int64(fingerprint), component_id)
        for n, (fingerprint, component_id) in expected.items()
    }
    assert (
        len(
            {
                fingerprint
                for fingerprint, component_id in expected.values()
                if component_id == 0
            }
        )
        > 10
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (2, "a b", "y"),
        (2, "a b", "x"),
        (2, "a b", "x"),
        (3, "A b", "w"),
        (None, "a b", "v"),
    ]
    rows += [(None, "alone", "u"), (5, None, "t"), (6, "", "s"), (2, "other", None)]
    docs_df = create_df(spark, rows, f"{DOCUMENT_SCHEMA}, fingerprint string")
    assert collect_multiset(drop_near_duplicates(docs_df)) == dict.fromkeys(
        [rows[n] for n in (1, 5, 6, 8)], 1
    )


def test_empty_table(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force(
        read_column_by_key(sample_dir, "documents", "doc_id", "text")
    )
    result_df = queries.near_duplicate_groups(spark, sample_dir)
    assert collect_by_id(result_df, "fingerprint", "component_id") == {
        doc_id: (f"{fingerprint:016x}", component_id)
        for doc_id, (fingerprint, component_id) in expected.items()
    }
