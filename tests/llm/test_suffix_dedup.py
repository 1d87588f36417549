"""Test deep-shallow suffix sorting against `sorted`, and byte deduplication against brute force."""

import hashlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from claimtrail.llm import queries
from claimtrail.llm.deep_shallow import sort_suffixes
from claimtrail.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_overlapping_texts,
    generate_text,
    read_column_by_key,
)
from tests.support.frames import collect_multiset, create_df


def brute_force(texts, window):
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        is_removed = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1):
            if (substring := data[start : start + window]) in seen:
                is_removed[start : start + window] = True
            seen.add(substring)
        bounds = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).tolist()
        kept_bytes = np.frombuffer(data, np.uint8)[~is_removed].tobytes()
        results[doc_id] = (
            len(data),
            int(is_removed.sum()),
            list(zip(bounds[::2], bounds[1::2])),
            kept_bytes,
        )
    return results


@given(
    st.lists(
        st.sampled_from([b"a" * 9, b"ab" * 7, b"\x00", b"\xff", b"b"]), min_size=45
    ),
    st.sampled_from([1, 8, 16, 21, 40]),
    st.sampled_from([0, 8, 16]),
)
def test_suffixes_are_sorted_stably_and_ties_are_marked(
    fragments, depth, shallow_depth
):
    data = b"".join(fragments)
    starts = np.arange(len(data) - depth + 1)
    keys = [(start % 2, data[start : start + depth]) for start in starts.tolist()]
    order, is_new_key = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, starts % 2, depth, shallow_depth
    )
    assert order.tolist() == sorted(range(len(keys)), key=keys.__getitem__)
    assert is_new_key.tolist() == [True] + [
        keys[a] != keys[b] for a, b in zip(order, order[1:])
    ]


@pytest.mark.parametrize(
    ("window", "seed", "bucket", "vocabulary"),
    [(100, 26, 2_000, 5_000), (100, 26, 3, 5_000), (30, 4, 20, 3)],
)
def test_matches_brute_force_regardless_of_bucket_size(
    spark, window, seed, bucket, vocabulary
):
    long_text = generate_text("long", 130_000 if bucket > 100 else 2_000, vocabulary)
    texts = [
        *generate_overlapping_texts(2, 120, vocabulary),
        *EDGE_CASE_TEXTS,
        "a" * 300,
        "é😀" * 50,
        long_text,
        long_text[-999:],
    ]
    texts += ["b" * 99, "b" * 99, "c" * 100, "c" * 100]
    deduped_df = remove_repeated_bytes(documents(spark, texts), window, seed, bucket)
    expected = brute_force(dict(enumerate(texts)), window)
    assert (
        collect_by_id(deduped_df, "n_bytes", "n_removed", "removed", "kept_bytes")
        == expected
    )


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    first_text, second_text = (
        hashlib.sha512(seed).hexdigest() for seed in (b"1", b"2")
    )
    rows = [
        (None, first_text),
        (1, first_text),
        (2, second_text),
        (2, second_text),
        (2, "other text"),
        (3, second_text),
    ]
    schema = f"{DOCUMENT_SCHEMA}, doc string, starts string, removed string"
    deduped_df = remove_repeated_bytes(
        create_df(spark, [(*r, "a", "b", "c") for r in rows], schema)
    )
    assert collect_multiset(deduped_df, "doc_id", "n_removed", "doc", "starts") == {
        (None, 0, "a", "b"): 1,
        (1, 128, "a", "b"): 1,
        (2, 0, "a", "b"): 3,
        (3, 128, "a", "b"): 1,
    }


def test_empty_table(spark):
    assert remove_repeated_bytes(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force(
        read_column_by_key(sample_dir, "documents", "doc_id", "text"), 100
    )
    result_df = queries.repeated_bytes(spark, sample_dir)
    assert collect_by_id(
        result_df, "n_bytes", "n_removed", "n_spans", "kept_sha256"
    ) == {
        doc_id: (n_bytes, n_removed, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for doc_id, (n_bytes, n_removed, spans, kept_bytes) in expected.items()
    }
