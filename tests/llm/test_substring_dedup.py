"""Test seed-and-extend deduplication against a brute-force scan of all word windows."""

import re

import duckdb
import pytest

from claimtrail.llm import queries
from claimtrail.llm.statements import REPEATED_WORDS_SQL
from claimtrail.llm.substring_dedup import (
    remove_repeated_passages,
    find_repeated_passages,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_overlapping_texts,
    generate_text,
)
from tests.support.frames import collect_multiset, create_df, collect_rows


def brute_force(texts, window):
    seen, results = set(), {}
    for doc_id, text in enumerate(texts):
        words, removed_indices = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed_indices.update(range(start, start + window))
            seen.add(ngram)
        kept_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        results[doc_id] = (len(words), len(removed_indices), kept_text)
    return results


@pytest.mark.parametrize(("window", "seed", "vocabulary"), [(20, 7, 5_000), (9, 2, 3)])
def test_matches_brute_force(spark, monkeypatch, window, seed, vocabulary):
    monkeypatch.setattr("claimtrail.operators.joins.ROWS_PER_PIECE", 50)
    long_text = generate_text("long", 150_000 if vocabulary > 3 else 3_000, vocabulary)
    texts = [
        *generate_overlapping_texts(1, 150, vocabulary),
        *EDGE_CASE_TEXTS,
        "la " * 90,
        "a b c " * 40,
        long_text,
        long_text[99:],
    ]
    texts += [" ".join(EDGE_CASE_TEXTS[1:] * 9)]
    deduped_df = remove_repeated_passages(documents(spark, texts), window, seed)
    assert collect_by_id(
        deduped_df, "n_words", "n_removed", "kept_text"
    ) == brute_force(texts, window)


def test_repeated_passages_are_maximal_and_meet_minimum_length(spark):
    passage = generate_text(1, 60)
    short_passage = generate_text(2, 19)
    texts = [
        f"a b {passage} c {short_passage} d",
        f"e {short_passage} f g h {passage} i",
    ]
    assert collect_rows(find_repeated_passages(documents(spark, texts))) == [
        (1, 23, 83, 0, 2)
    ]


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    first_text = generate_text(1, 30)
    second_text = generate_text(2, 25)
    rows = [
        (None, first_text),
        (1, first_text),
        (2, second_text),
        (2, second_text),
        (2, "other text"),
        (3, second_text),
    ]
    schema = f"{DOCUMENT_SCHEMA}, doc string, ranges string, n_removed string"
    deduped_df = remove_repeated_passages(
        create_df(spark, [(*r, "a", "b", "c") for r in rows], schema)
    )
    assert collect_multiset(deduped_df, "doc_id", "n_removed", "doc", "ranges") == {
        (None, 0, "a", "b"): 1,
        (1, 30, "a", "b"): 1,
        (2, 0, "a", "b"): 3,
        (3, 25, "a", "b"): 1,
    }


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
    )
    expected = connection.sql(REPEATED_WORDS_SQL).to_arrow_table()
    assert collect_multiset(
        queries.repeated_words(spark, sample_dir)
    ) == collect_multiset(expected)
