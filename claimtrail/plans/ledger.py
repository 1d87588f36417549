"""Deduplicate ledger entries across overlapping exports; entries are re-exported once cleared."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtrail.functions.dates import day_literal, days_between
from claimtrail.operators.joins import salted_lookup
from claimtrail.operators.rows import SOURCE_ORDER
from claimtrail.plans.reconciliation import (
    join_on_folio,
    parse_postings,
    with_clean_reference,
)
from claimtrail.session import materialize
from claimtrail.settings import CAMPAIGN_CUT

ENTRY_FIELDS = (
    "ledger_ref",
    "posted_at",
    "amount",
    "clearing_status",
    "clearing_entry",
)


def entry_versions(postings: DataFrame) -> DataFrame:
    """Parse each exported row with an `entry_id` into an entry version with `times_seen` of 1."""
    return parse_postings(
        with_clean_reference(postings.filter(F.isnotnull("entry_id")))
    ).select(
        "entry_id",
        *ENTRY_FIELDS,
        *SOURCE_ORDER,
        F.col("source_file").alias("first_file"),
        F.lit(1).cast("long").alias("times_seen"),
    )


def merge_versions(versions: DataFrame) -> DataFrame:
    """Merge each entry's versions, keeping the latest. Results can be re-merged in any order."""
    latest_version = F.max_by(
        F.struct(*ENTRY_FIELDS, *SOURCE_ORDER), F.struct(*SOURCE_ORDER)
    )
    return (
        versions.groupBy("entry_id")
        .agg(
            latest_version.alias("last"),
            F.min("first_file").alias("first_file"),
            F.sum("times_seen").alias("times_seen"),
        )
        .select("entry_id", "last.*", "first_file", "times_seen")
    )


def get_latest_exports(postings: DataFrame) -> DataFrame:
    """Return the latest exported row per entry, keeping all rows with a null `entry_id`."""
    source_position = F.struct(*SOURCE_ORDER)
    by_entry = postings.groupBy(
        "entry_id", F.when(F.isnull("entry_id"), source_position)
    )
    return by_entry.agg(
        F.max_by(F.struct(*postings.columns), source_position).alias("last")
    ).select("last.*")


def uncleared_recoveries(
    claims: DataFrame,
    tracking: DataFrame,
    postings: DataFrame,
    cutoff: date = CAMPAIGN_CUT,
) -> DataFrame:
    """Return entries that match a claim's reference and are uncleared in their latest export.

    Adds the reference's `folio_count` and `days_open`, which is null if posted after the cutoff.
    """
    party_columns = ("party_id", "party_name")
    output_columns = (
        *SOURCE_ORDER,
        "entry_id",
        *party_columns,
        "ledger_ref",
        "posted_at",
        "amount",
    )
    uncleared = get_latest_exports(postings.select(*output_columns, "clearing_entry"))
    uncleared = materialize(
        with_clean_reference(uncleared.filter(F.isnull("clearing_entry")))
    )
    references = (
        join_on_folio(claims.select("folio").distinct(), tracking)
        .groupBy("ledger_ref")
        .agg(F.count("folio").alias("folio_count"))
    )
    days_open = days_between("posted_at", day_literal(cutoff))
    return parse_postings(
        salted_lookup(uncleared, references, ["ledger_ref"], "inner")
    ).select(
        *output_columns,
        "folio_count",
        F.when(days_open >= 0, days_open).alias("days_open"),
    )
