"""Predict a folio's carrier, and whether a carrier is at fault, from its destination text.

Features are character trigrams, which are robust to misspellings. Each training example is a
distinct destination text. A folio has a total weight of 1, split across its destinations by line
count, so a large folio is never collected into one task and cannot dominate training.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtrail.functions.dates import day_literal, parse_day
from claimtrail.functions.text import letters_only, strip_text, trigrams
from claimtrail.models.learners import FitSummary, classify, token
from claimtrail.operators.joins import lookup
from claimtrail.operators.rows import SOURCE_ORDER, first_per_key
from claimtrail.plans.claims import filter_claim_lines
from claimtrail.session import materialize
from claimtrail.vocabulary import CARRIER_CAUSE

TRAIN_BEFORE = date(2022, 8, 1)


def predict_carrier(
    writeoffs: DataFrame,
    tracking_rows: DataFrame,
    train_before: date = TRAIN_BEFORE,
    fit: FitSummary | None = None,
) -> DataFrame:
    """Predict the tracking sheet carrier name for claimed folios dated on or after `train_before`.

    Earlier folios form the training set, labelled with the carrier on their first tracking row.
    All folios are returned: `is_scored` marks those with a `predicted_carrier` and `confidence`.
    """
    first_tracking_rows = first_per_key(
        tracking_rows.select("folio", "carrier_name", *SOURCE_ORDER), ["folio"]
    )
    labels = first_tracking_rows.select(
        "folio", F.nullif(F.upper(strip_text("carrier_name")), F.lit("")).alias("label")
    )
    destination_counts = _count_lines_by_destination(
        filter_claim_lines(writeoffs), "reserved_at", []
    )
    folios = materialize(
        _label_folios(destination_counts)
        .drop("label")
        .join(labels, "folio", "left")
        .withColumn("is_scored", F.col("dated") >= day_literal(train_before))
    )
    probabilities = _predict_probabilities(destination_counts, folios, [], fit)
    top_predictions = first_per_key(
        probabilities, ["folio"], [-F.col("chance"), "candidate"]
    )
    return folios.join(top_predictions, "folio", "left").select(
        "folio",
        F.col("label").alias("actual_carrier"),
        F.col("candidate").alias("predicted_carrier"),
        F.col("chance").alias("confidence"),
        "is_scored",
    )


def predict_cause(
    writeoffs: DataFrame,
    train_before: date = TRAIN_BEFORE,
    fit: FitSummary | None = None,
) -> DataFrame:
    """Return each folio's probability of carrier fault (`score`) and actual label (`is_carrier`).

    Scores folios registered on or after `train_before`, plus earlier ones without a cause.
    If there is no training data, every score is 0.5.
    """
    categorical_cols = ["type_code"]
    destination_counts = _count_lines_by_destination(
        writeoffs, "registered_at", categorical_cols
    )
    is_scored = (F.col("dated") >= day_literal(train_before)) | F.isnull("label")
    folios = materialize(
        _label_folios(destination_counts).withColumn("is_scored", is_scored)
    )
    score = F.sum(F.when(F.col("candidate"), F.col("chance")).otherwise(0.0))
    scores = (
        _predict_probabilities(destination_counts, folios, categorical_cols, fit)
        .groupBy("folio")
        .agg(score.alias("score"))
    )
    scored_df = folios.filter("is_scored").join(scores, "folio", "left")
    return scored_df.select(
        "folio",
        F.col("label").alias("is_carrier"),
        F.coalesce("score", F.lit(0.5)).alias("score"),
    )


def _count_lines_by_destination(
    lines: DataFrame, date_col: str, categorical_cols: Sequence[str]
) -> DataFrame:
    """Count lines by folio, destination and `categorical_cols`."""
    return materialize(
        lines.filter(F.isnotnull("folio"))
        .groupBy("folio", "destination", *categorical_cols)
        .agg(
            F.count("*").alias("lines"),
            F.min(parse_day(date_col)).alias("dated"),
            F.bool_or(F.col("cause") == CARRIER_CAUSE).alias("blames_carrier"),
        )
        .withColumn("destination", F.coalesce(letters_only("destination"), F.lit("")))
    )


def _label_folios(destination_counts: DataFrame) -> DataFrame:
    """Label each folio by whether any line has a carrier cause, dropping folios without a date."""
    return (
        destination_counts.groupBy("folio")
        .agg(
            F.sum("lines").alias("folio_lines"),
            F.min("dated").alias("dated"),
            F.bool_or("blames_carrier").alias("label"),
        )
        .filter(F.isnotnull("dated"))
    )


def _predict_probabilities(
    destination_counts: DataFrame,
    folios: DataFrame,
    categorical_cols: Sequence[str],
    fit: FitSummary | None,
) -> DataFrame:
    """Return the probability (`chance`) of each `candidate` label for each scored folio."""
    feature_cols = ["destination", *categorical_cols]
    tokens = F.concat(
        trigrams(F.concat(F.lit("<<"), "destination", F.lit(">"))),
        F.array(*map(token, categorical_cols)),
    )
    weighted_df = lookup(
        destination_counts.drop("dated"), folios, ["folio"], "inner"
    ).withColumn("weight", F.col("lines") / F.col("folio_lines"))
    train_df = materialize(
        weighted_df.filter(~F.col("is_scored") & F.isnotnull("label"))
        .groupBy(*feature_cols, "label")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("tokens", tokens)
    )
    inference_df = weighted_df.filter("is_scored")
    distinct_features = (
        inference_df.select(*feature_cols).distinct().withColumn("tokens", tokens)
    )
    predictions = classify(train_df, distinct_features, fit=fit)
    return (
        lookup(
            inference_df,
            predictions.drop("tokens"),
            feature_cols,
            "inner",
            match_nulls=True,
        )
        .select("folio", "weight", F.explode("chances").alias("candidate", "chance"))
        .groupBy("folio", "candidate")
        .agg(F.round(F.sum(F.col("weight") * F.col("chance")), 6).alias("chance"))
    )
