"""Propose matches between orphan postings and folios that were not found in the ledger."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtrail.functions.dates import day_of
from claimtrail.functions.money import MONEY, total
from claimtrail.functions.rules import match_carrier
from claimtrail.operators.pairing import pair_by_nearest_day
from claimtrail.session import run_concurrently, materialize

# A posting is expected within this many days of the reservation.
MAX_POSTING_DAYS = 120


def open_folios(claims: DataFrame, followups: DataFrame) -> DataFrame:
    """Return folios with a positive `cost` and no ledger amount, dated by their earliest line.

    `carrier` and `location_id` are null unless the lines have exactly one distinct non-null value;
    `case_id` and `ledger_ref` come from the tracking sheet. Folios whose cost overflows the `MONEY`
    type are excluded, since no posting could match them.
    """

    def get_unique_value(name: str) -> Column:
        return F.when(F.min(name) == F.max(name), F.min(name)).alias(name)

    folios = (
        claims.filter(F.isnotnull("folio"))
        .groupBy("folio")
        .agg(
            total("cost").try_cast(MONEY).alias("cost"),
            day_of(F.min("reserved_at")).alias("reserved_on"),
            get_unique_value("carrier"),
            get_unique_value("location_id"),
        )
        .filter(F.col("cost") > 0)
    )
    unposted = folios.join(followups, "folio", "left").filter(F.isnull("amount"))
    return unposted.select(*folios.columns, "case_id", "ledger_ref")


def eligible_orphan_postings(orphans: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the orphan postings eligible for matching: those with a date and a positive amount."""
    return (
        orphans.filter(F.isnotnull("posted_at") & (F.col("amount") > 0))
        .withColumn("ledger_carrier", F.lower("ledger_carrier"))
        .select(
            *extra_columns,
            "ledger_ref",
            match_carrier("ledger_carrier").alias("carrier"),
            day_of("posted_at").alias("posted_on"),
            "amount",
        )
    )


def match_by_amount(
    folios: DataFrame, postings: DataFrame, max_days: int = MAX_POSTING_DAYS
) -> DataFrame:
    """Match open folios one-to-one with orphan postings of the same amount, nearest date first."""
    pairs = pair_by_nearest_day(
        folios.withColumnsRenamed(
            {"folio": "id", "reserved_on": "day", "cost": "amount"}
        ),
        postings.withColumnsRenamed({"ledger_ref": "id", "posted_on": "day"}),
        ["amount"],
        max_days,
    )
    return pairs.select(
        F.col("earlier_id").alias("folio"),
        F.col("later_id").alias("ledger_ref"),
        F.col("earlier_day").alias("reserved_on"),
        "amount",
        "days_between",
    )


def get_unmatched_items(
    folios: DataFrame, postings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the open folios and orphan postings left unmatched by `match_by_amount`."""
    folios, postings = run_concurrently(
        folios.sparkSession, materialize, [folios, postings]
    )
    pairs = materialize(match_by_amount(folios, postings))
    return folios.join(pairs, "folio", "left_anti"), postings.join(
        pairs, "ledger_ref", "left_anti"
    )
