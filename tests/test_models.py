"""Tests that the models beat their baselines on a time-based holdout set without data leakage."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimtrail.models import destinations, evaluation, learners, outcomes
from claimtrail.queries import predictions, sql
from claimtrail.queries.books import ReconciliationPipeline
from claimtrail.session import materialize
from tests.support.frames import (
    collect_multiset,
    connect_duckdb,
    create_df,
    collect_rows,
    create_source_df,
)


def labels(data_dir, since, *columns):
    holdout = (
        connect_duckdb(data_dir)
        .sql(sql.load_statement("folio_labels"))
        .filter(f"reserved_on >= '{since}'")
    )
    return collect_multiset(holdout.to_arrow_table(), "folio", *columns)


def area_under_curve(labeled_scores):
    positives, negatives = [
        np.array([s for label, s in labeled_scores if label is target])
        for target in (True, False)
    ]
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def make_writeoff_line(folio, day, destination, cause="Recobro a transportadora"):
    codes = {"type_code": "4", "state_code": "2", "cause": cause}
    return codes | dict(
        folio=folio, reserved_at=day, registered_at=day, destination=destination
    )


def test_carrier_model_beats_majority_class_baseline(spark, sample_dir, run):
    result_df = predictions.predict_carrier(spark, sample_dir, run)
    expected = labels(sample_dir, "2022-08-01", "actual_carrier")
    assert collect_multiset(result_df, "folio", "actual_carrier") == expected
    rows = collect_rows(result_df, "actual_carrier", "predicted_carrier", "confidence")
    assert all(predicted and 0 <= confidence <= 1 for _, predicted, confidence in rows)
    metrics = run.report("carrier_model").read("quality").first()
    assert metrics.accuracy == pytest.approx(np.mean([a == p for a, p, _ in rows if a]))
    assert metrics.accuracy >= metrics.baseline_accuracy + 0.3
    assert metrics.converged and metrics.iterations > 0


def test_cause_model_meets_auc_threshold(spark, sample_dir, run):
    result_df = predictions.predict_cause(spark, sample_dir, run)
    expected = (
        connect_duckdb(sample_dir)
        .sql(sql.load_statement("cause_labels"))
        .to_arrow_table()
    )
    assert collect_multiset(result_df, "folio", "is_carrier") == collect_multiset(
        expected
    )
    auc = area_under_curve(collect_rows(result_df, "is_carrier", "score"))
    assert auc >= 0.85
    assert run.report("cause_model").read("quality").first().auc == pytest.approx(
        auc, abs=1e-9
    )


def test_recovery_model_meets_auc_threshold(spark, large_sample_dir, run):
    result_df = predictions.predict_recovery(spark, large_sample_dir, run)
    expected = labels(large_sample_dir, "2022-06-01", "reserved_on", "recovered")
    assert collect_multiset(result_df.drop("score")) == expected
    matured_df = result_df.filter("reserved_on < '2022-09-01'")
    auc = area_under_curve(collect_rows(matured_df, "recovered", "score"))
    assert auc >= 0.63
    assert run.report("recovery_model").read("quality").first().auc == pytest.approx(
        auc, abs=1e-9
    )


def test_delay_model_beats_median_baseline(spark, large_sample_dir, run):
    result_df = predictions.predict_posting_delay(spark, large_sample_dir, run)
    expected = labels(large_sample_dir, "2022-06-01", "reserved_on", "actual_days")
    assert collect_multiset(result_df.drop("predicted_days")) == expected
    rows = collect_rows(result_df, "actual_days", "predicted_days")
    assert all(0 <= predicted <= 365 for _, predicted in rows)
    metrics = run.report("delay_model").read("quality").first()
    assert metrics.error == pytest.approx(
        np.mean([abs(a - p) for a, p in rows if a is not None])
    )
    assert metrics.error <= 0.9 * metrics.baseline_error


@pytest.mark.parametrize(
    "query, since, label, highest",
    [
        (predictions.predict_carrier, "2022-08-01", "actual_carrier", 1),
        (predictions.predict_recovery, "2022-06-01", "recovered", 1),
        (predictions.predict_posting_delay, "2022-06-01", "actual_days", 365),
    ],
)
def test_edge_case_folios_are_all_scored_within_range(
    spark, odd_dir, query, since, label, highest
):
    result_df = query(spark, odd_dir)
    assert collect_multiset(result_df, "folio", label) == labels(odd_dir, since, label)
    assert {0 <= row[-1] <= highest for row in collect_rows(result_df)} == {True}


def test_holdout_causes_do_not_leak_into_edge_case_scores(spark, odd_dir):
    lines_df = ReconciliationPipeline(spark, odd_dir).writeoff_lines
    before_df = destinations.predict_cause(lines_df)
    expected = (
        connect_duckdb(odd_dir).sql(sql.load_statement("cause_labels")).to_arrow_table()
    )
    assert collect_multiset(before_df, "folio", "is_carrier") == collect_multiset(
        expected
    )

    holdout_positives = [
        folio for folio, is_carrier in collect_rows(expected) if is_carrier
    ]
    altered_cause = F.when(F.col("folio").isin(holdout_positives), "Hurto").otherwise(
        F.col("cause")
    )
    after_df = destinations.predict_cause(lines_df.withColumn("cause", altered_cause))
    scores = [dict(collect_rows(df, "folio", "score")) for df in (before_df, after_df)]
    assert holdout_positives and scores[1] == pytest.approx(scores[0], abs=1e-5)


def test_holdout_outcomes_do_not_leak_into_predictions(spark, sample_dir):
    pipeline = ReconciliationPipeline(spark, sample_dir)
    examples_df = materialize(
        outcomes.build_claim_examples(pipeline.claims, pipeline.followups)
    )
    is_train = F.col("reserved_on") < outcomes.TRAIN_BEFORE
    altered_df = examples_df.withColumn(
        "delay", F.when(is_train, F.col("delay")).otherwise(1)
    )
    for predict, column in [
        (outcomes.predict_recovery, "score"),
        (outcomes.predict_delay, "predicted_days"),
    ]:
        before, after = [
            dict(collect_rows(predict(df), "folio", column))
            for df in (examples_df, altered_df)
        ]
        assert after == pytest.approx(before, abs=1e-5)


def test_predicts_misspelled_carrier_regardless_of_holdout_label(spark):
    lines = [
        make_writeoff_line(f"a{n}", "2022-02-01", f"guía {n} Fletumbra")
        for n in range(5)
    ]
    lines += [make_writeoff_line(f"b{n}", "2022-02-01", "Rodañil") for n in range(6)]
    lines += [make_writeoff_line(f"c{n}", "2022-08-01", "FLETUNBRA") for n in range(20)]
    lines += [
        make_writeoff_line("d", "2022-09-01", None),
        make_writeoff_line(None, "2022-09-01", "Rodañil"),
    ]
    carrier_names = {"a": " fletumbra", "b": "RODAÑIL", "c": "RODAÑIL"}
    tracking_rows = [
        dict(
            folio=row["folio"],
            carrier_name=carrier_names[row["folio"][0]],
            source_file="s",
            source_row=n,
        )
        for n, row in enumerate(lines[:-2])
    ]
    result_df = destinations.predict_carrier(
        create_source_df(spark, "writeoff_lines", lines),
        create_source_df(spark, "tracking_rows", tracking_rows),
    )
    predicted = dict(
        collect_rows(result_df.filter("is_scored"), "folio", "predicted_carrier")
    )
    assert predicted.pop("d") in ("FLETUMBRA", "RODAÑIL")
    assert predicted == {f"c{n}": "FLETUMBRA" for n in range(20)}


@pytest.mark.parametrize(
    "cause, score", [("Recobro a transportadora", 1), ("Merma", 0), (None, 0.5)]
)
def test_cause_model_handles_fewer_than_two_training_classes(spark, cause, score):
    lines = [
        make_writeoff_line("old", "2022-01-01", "tcc", cause),
        make_writeoff_line("new", "2022-09-01", "tcc", "Hurto"),
    ]
    result_df = destinations.predict_cause(
        create_source_df(spark, "writeoff_lines", lines)
    )
    assert dict(collect_rows(result_df, "folio", "score"))["new"] == score


def test_empty_training_set_yields_null_delay_and_neutral_score(spark, odd_dir):
    pipeline = ReconciliationPipeline(spark, odd_dir)
    examples_df = materialize(
        outcomes.build_claim_examples(pipeline.claims, pipeline.followups)
    )
    assert set(
        collect_rows(outcomes.predict_recovery(examples_df, date(2022, 1, 1)), "score")
    ) == {(0.5,)}
    delays_df = outcomes.predict_delay(examples_df, date(2022, 1, 1))
    assert set(collect_rows(delays_df, "predicted_days")) == {(None,)}


def test_classifier_learns_rare_tokens_in_large_vocabulary(spark):
    common_tokens = [f"t{n}" for n in range(4_200)]
    examples = [(common_tokens, "a"), (common_tokens, "b")] * 3 + [
        (["rare a"], "a"),
        (["rare b"], "b"),
    ]
    schema = "tokens array<string>, label string, weight double"
    train_df = create_df(spark, [(*example, 100.0) for example in examples], schema)
    fit_summary = learners.FitSummary()
    scored_rows = learners.classify(
        train_df, train_df.filter(F.size("tokens") == 1), fit=fit_summary
    ).collect()
    assert [row.chances[row.label] > 0.9 for row in scored_rows] == [True, True]
    assert fit_summary.converged


def test_classifier_rejects_high_cardinality_labels(spark):
    df = spark.range(learners.MAX_LABELS + 1).selectExpr("id AS label", "1d AS weight")
    with pytest.raises(learners.TooManyLabelsError):
        learners.classify(df, df)


def test_auc_distinguishes_nearly_equal_scores(spark):
    scores = [
        (False, 0.500001),
        (True, 0.500002),
        (False, 0.500002),
        (True, 0.500003),
        (None, 0.9),
    ]
    scored_df = create_df(spark, scores, "actual boolean, score double")
    assert collect_rows(evaluation.evaluate_auc(scored_df, "actual")) == [(4, 3.5 / 4)]
