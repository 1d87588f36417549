"""Test the FM-index against a linear scan, and decontamination against an n-gram lookup."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from claimtrail.llm import queries
from claimtrail.llm.decontamination import decontaminate, remove_benchmark_passages
from claimtrail.llm.fm_index import FmIndex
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

ITEM_SCHEMA = "item_id long, text string"
SYMBOLS = st.integers(1, 5)


def tokenize_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force(texts, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[words[start : start + 10]].add(str(item_id))
    lengths = {len(ngram) for ngram in ngram_index}
    results = {}
    for doc_id, text in texts.items():
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        results[doc_id] = (len(words), len(hit_positions), sorted(matched_ids))
    return results


@given(st.lists(SYMBOLS, max_size=200), st.lists(SYMBOLS, min_size=1, max_size=4))
def test_index_locates_every_occurrence(text, phrase):
    index = FmIndex(np.array(text, int), sample_rate=7)
    symbols = np.array([symbol if symbol in text else -1 for symbol in phrase])
    (first,), (count,) = index.search(
        symbols, np.array([len(phrase)]), np.array([len(phrase)])
    )
    expected = [
        start
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


@pytest.mark.parametrize("limits", [{}, {"shard_bytes": 3_000, "block_bytes": 1_200}])
def test_matches_brute_force_across_shard_and_block_sizes(spark, limits):
    *texts, first, second, third = generate_overlapping_texts(3, 80)
    texts += [
        *EDGE_CASE_TEXTS,
        "la " * 500,
        generate_text(4, 200_000) + " " + second.upper(),
        "one two",
        "three",
    ]
    items = [
        (2, first),
        (10, second),
        (10, third),
        (3, first),
        (4, "LA, la"),
        (5, "two three"),
    ]
    items += enumerate(EDGE_CASE_TEXTS, 20)
    result = decontaminate(
        documents(spark, texts), create_df(spark, items, ITEM_SCHEMA), **limits
    )
    expected = brute_force(dict(enumerate(texts)), items)
    assert collect_by_id(result, "n_words", "n_hit", "item_ids") == expected


def test_merges_and_removes_spans_in_edge_case_rows(spark):
    benchmark = create_df(spark, [(1, "él b"), (2, "b c"), (None, "z")], ITEM_SCHEMA)
    text = "Año: él, B-c! y z."
    rows = [
        (1, text, "a", "b"),
        (1, text, "a", "b"),
        (None, "b", "a", "b"),
        (2, None, "a", "b"),
    ]
    docs = create_df(spark, rows, f"{DOCUMENT_SCHEMA}, found string, spans string")
    result = decontaminate(docs, benchmark).select(
        "found", "item_ids", "spans", "clean_text"
    )
    assert result.collect() == [
        *2 * [("a", ["1", "2"], [(6, 14), (18, 19)], "Año: ! y .")],
        ("a", [], [], "b"),
        ("a", [], [], None),
    ]
    assert [row.n_hit for row in decontaminate(docs, benchmark.limit(0)).collect()] == [
        0
    ] * 4
    assert decontaminate(docs.limit(0), benchmark).collect() == []


@pytest.mark.parametrize("limits", [{}, {"block_bytes": 8}])
def test_passage_removal_leaves_no_new_ngram_matches(spark, limits):
    benchmark = create_df(spark, [(1, "a b"), (2, "c d")], ITEM_SCHEMA)
    cases = [
        ("x c d y", "x  y"),
        ("x c d y", "x  y"),
        ("b a", "b a"),
        ("", ""),
        (None, None),
    ]
    rows = [
        (None, text, 7) for text in [*[text for text, _ in cases], "x a c d b", "C, d!"]
    ]
    docs = create_df(spark, rows, f"{DOCUMENT_SCHEMA}, n_hit int")
    cleaned = remove_benchmark_passages(docs, benchmark, **limits)
    assert collect_multiset(cleaned) == Counter(
        (None, text, 7, clean_text) for text, clean_text in cases
    )
    assert remove_benchmark_passages(docs.limit(0), benchmark).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force(
        read_column_by_key(sample_dir, "documents", "doc_id", "text"),
        read_column_by_key(sample_dir, "benchmark", "item_id", "text").items(),
    )
    result = queries.benchmark_overlap(spark, sample_dir)
    assert collect_by_id(
        result, "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
    ) == {
        doc_id: (
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, (n_words, n_hit, ids) in expected.items()
    }
