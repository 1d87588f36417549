"""Predict from historical claims whether, and how soon, a new claim will be posted to the ledger.

Features come only from the write-off lines, since nothing else is known when a claim is made.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtrail.functions.dates import day_literal, day_of, days_between
from claimtrail.functions.money import total
from claimtrail.functions.rules import location_type
from claimtrail.models.learners import FitSummary, classify, regress, token
from claimtrail.session import materialize

TRAIN_BEFORE = date(2022, 6, 1)


def build_claim_examples(claims: DataFrame, followups: DataFrame) -> DataFrame:
    """Build one feature row per claimed folio, with its `delay` in days if it has been posted.

    Each folio is assigned the combination of carrier and site type with the most lines.
    """
    carrier_site_totals = (
        claims.filter(F.isnotnull("folio"))
        .groupBy("folio", "carrier", location_type("location_id").alias("site"))
        .agg(
            F.count("*").alias("lines"),
            total("cost").alias("cost"),
            F.min("reserved_at").alias("reserved_at"),
        )
    )
    tokens = F.array(token("carrier"), token("site"))
    folios = carrier_site_totals.groupBy("folio").agg(
        day_of(F.min("reserved_at")).alias("reserved_on"),
        F.max_by(tokens, F.struct("lines", "carrier", "site")).alias("tokens"),
        F.log1p(F.greatest(total("cost"), F.lit(0))).alias("log_cost"),
    )
    posted_df = followups.filter(F.isnotnull("amount")).select("folio", "posted_at")
    return folios.join(posted_df, "folio", "left").select(
        *folios.columns,
        days_between("reserved_on", "posted_at").alias("delay"),
        F.lit(1.0).alias("weight"),
    )


def predict_recovery(
    examples: DataFrame,
    train_before: date = TRAIN_BEFORE,
    within_days: int = 90,
    fit: FitSummary | None = None,
) -> DataFrame:
    """Predict the probability (`score`) that a folio is `recovered` within `within_days`.

    Only folios reserved on or after `train_before` are returned.
    """
    is_recovered = F.coalesce(F.col("delay") <= within_days, F.lit(False))
    labelled_df = materialize(examples.withColumn("label", is_recovered))
    is_scored = F.col("reserved_on") >= day_literal(train_before)
    scored_df = classify(
        labelled_df.filter(~is_scored), labelled_df.filter(is_scored), ["log_cost"], fit
    )
    default_score = F.when(F.size("chances") == 0, 0.5).otherwise(0.0)
    score = F.round(
        F.coalesce(F.try_element_at("chances", F.lit(True)), default_score), 6
    )
    return scored_df.select(
        "folio", "reserved_on", F.col("label").alias("recovered"), score.alias("score")
    )


def predict_delay(
    examples: DataFrame, train_before: date = TRAIN_BEFORE, max_days: int = 365
) -> DataFrame:
    """Return `predicted_days` until posting, and `actual_days` where between 0 and `max_days`.

    Delays are right-skewed. The model is fitted on log delay so that it targets the median, which
    minimises absolute error. All folios are returned: `is_scored` marks those reserved on or after
    `train_before`, which are held out from training.
    """
    actual_days = F.when(F.col("delay").between(0, max_days), F.col("delay"))
    labelled_df = materialize(
        examples.withColumns(
            {
                "actual_days": actual_days,
                "label": F.log1p(actual_days),
                "is_scored": F.col("reserved_on") >= day_literal(train_before),
            }
        )
    )
    train_df = labelled_df.filter(~F.col("is_scored") & F.isnotnull("label"))
    days = F.round(F.expm1("estimate"), 3)
    clipped_days = (
        F.when(days < 0, 0.0).when(days > max_days, float(max_days)).otherwise(days)
    )
    return regress(train_df, labelled_df, ["log_cost"]).select(
        "folio",
        "reserved_on",
        "actual_days",
        clipped_days.alias("predicted_days"),
        "is_scored",
    )
