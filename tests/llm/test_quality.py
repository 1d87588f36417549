"""Test the quality classifier's held-out accuracy, class prior estimate and edge cases."""

import pytest

from claimtrail.llm import queries
from claimtrail.llm.quality import fit_quality, score_quality
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_column_by_key,
)
from tests.support.frames import collect_multiset, create_df


def generate_low_quality_text(seed):
    # Deliberately corrupted synthetic text.
    words = generate_text(seed, 80).split()
    return [" ".join(words[:1] * 80), " $$$ ".join(words), "!! ".join(words).upper()][
        seed % 3
    ]


def ids(spark, doc_ids):
    return create_df(spark, [(doc_id,) for doc_id in doc_ids], "doc_id long")


@pytest.fixture(scope="module")
def model(spark):
    texts = [generate_text(seed, 40 + seed % 90) for seed in range(700)] + [
        generate_low_quality_text(n) for n in range(300)
    ]
    return fit_quality(
        documents(spark, texts + EDGE_CASE_TEXTS),
        ids(spark, [*range(200), 5, None, -1]),
    )


def test_learns_from_positive_labels_only_and_estimates_class_prior(spark, model):
    held_out_texts = [generate_text(-seed, 60) for seed in range(1, 51)] + [
        generate_low_quality_text(n) for n in range(900, 950)
    ]
    predictions = collect_by_id(
        score_quality(documents(spark, held_out_texts), model), "predicted"
    )
    assert predictions == {doc_id: int(doc_id < 50) for doc_id in range(100)}
    assert model.prior == pytest.approx(0.7, abs=0.07)


def test_scores_full_text_without_truncation(spark, model):
    prefix = generate_text(1, 5_000)
    texts = [
        prefix + generate_text(2, 150_000),
        prefix + generate_low_quality_text(1) * 2_000,
    ]
    assert collect_by_id(
        score_quality(documents(spark, texts), model), "predicted"
    ) == {0: 1, 1: 0}


def test_handles_edge_case_rows(spark, model):
    rows = [(None, text, "a", "b") for text in EDGE_CASE_TEXTS * 2]
    scored_df = score_quality(
        create_df(spark, rows, f"{DOCUMENT_SCHEMA}, signals string, score string"),
        model,
    )
    scores = [row.score for row in scored_df.collect()]
    assert scores[:3] == [0, 0, 0] and scores[:6] == scores[6:]
    assert all(0 <= score <= 1 for score in scores)
    assert collect_multiset(scored_df, "signals") == {("a",): 12}


def test_model_without_positive_examples_accepts_non_empty_text(spark):
    docs_df = documents(spark, ["some words", None])
    for train_df in (docs_df, docs_df.limit(0)):
        scored_df = score_quality(docs_df, fit_quality(train_df, ids(spark, [1])))
        assert collect_by_id(scored_df, "score", "predicted") == {
            0: (0.5, 1),
            1: (0, 0),
        }


def test_query_is_accurate_on_both_held_out_classes(spark, sample_dir):
    labels = read_column_by_key(sample_dir, "labels", "doc_id", "quality")
    result = collect_by_id(
        queries.quality_scores(spark, sample_dir), "held_out", "predicted"
    )
    assert (
        result.keys()
        == read_column_by_key(sample_dir, "documents", "doc_id", "text").keys()
    )
    for label in (0, 1):
        held_out_predictions = [
            result[n][1] for n in labels if labels[n] == label and result[n][0]
        ]
        assert held_out_predictions.count(label) >= 0.95 * len(held_out_predictions) > 0
