"""Detect discrepancies between sources and conflicts hidden by keep-first deduplication."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtrail.functions.dates import day_literal, days_between, parse_day
from claimtrail.functions.money import difference, parse_money, total
from claimtrail.functions.rules import is_charged
from claimtrail.functions.text import clean_reference, differing_fields, strip_text
from claimtrail.operators.joins import (
    having_match,
    lacking_match,
    lookup,
    salted_lookup,
)
from claimtrail.operators.rows import SOURCE_ORDER, first_per_key, union_by_name
from claimtrail.operators.similarity import find_pairs_within_one_edit
from claimtrail.plans.claims import select_claim_columns, folio_costs, is_claim
from claimtrail.plans.reconciliation import (
    TRACKING_FIELDS,
    join_on_folio,
    prepare_tracking,
    filter_with_reference,
)
from claimtrail.settings import CAMPAIGN_CUT, ClaimSettings


def normalized_tracking_fields() -> Column:
    """Return a struct of the tracking fields with insignificant hyphens and padding removed."""
    return F.struct(
        "case_id",
        strip_text("doc_type").alias("doc_type"),
        clean_reference("ledger_ref").alias("ledger_ref"),
        strip_text("tracking_status").alias("tracking_status"),
    )


def source_coverage(
    writeoffs: DataFrame,
    tracking_rows: DataFrame,
    closures: DataFrame,
    settings: ClaimSettings = ClaimSettings(),
) -> DataFrame:
    """Count folios by the sources they appear in, aggregating over a union to avoid joins."""
    flags = ("in_writeoffs", "is_claim", "in_tracking", "in_closures", "is_charged")
    true_lit = F.lit(True)
    flagged_rows = union_by_name(
        select_claim_columns(writeoffs, settings).select(
            "folio",
            "cost",
            true_lit.alias("in_writeoffs"),
            is_claim(settings).alias("is_claim"),
        ),
        tracking_rows.select("folio", true_lit.alias("in_tracking")),
        closures.select(
            "folio", true_lit.alias("in_closures"), is_charged().alias("is_charged")
        ),
    )
    return (
        flagged_rows.filter(F.isnotnull("folio"))
        .groupBy("folio")
        .agg(
            *[F.coalesce(F.bool_or(flag), F.lit(False)).alias(flag) for flag in flags],
            total(parse_money("cost"), F.col("is_claim")).alias("cost"),
        )
        .groupBy(*flags)
        .agg(F.count("*").alias("folio_count"), total("cost").alias("claim_cost"))
    )


def case_cost_variance(
    claims: DataFrame, tracking: DataFrame, case_lines: DataFrame
) -> DataFrame:
    """Return tracked cases whose recorded cost is missing or differs from the claimed cost."""
    folio_totals = claims.groupBy("folio").agg(total("cost").alias("cost"))
    claimed_costs = (
        join_on_folio(folio_totals, tracking.select("folio", "case_id"))
        .filter(F.isnotnull("case_id"))
        .groupBy("case_id")
        .agg(F.count("folio").alias("folio_count"), total("cost").alias("claim_cost"))
    )
    recorded_costs = case_lines.groupBy("case_id").agg(
        total(parse_money("case_cost")).alias("case_cost")
    )
    cost_diff = F.col("difference")
    finding = (
        F.when(cost_diff.isNull(), "no_case")
        .when(cost_diff > 0, "claim_higher")
        .when(cost_diff < 0, "case_higher")
    )
    return (
        claimed_costs.join(recorded_costs, "case_id", "left")
        .withColumn("difference", difference("claim_cost", "case_cost"))
        .withColumn("finding", finding)
        .filter(F.isnotnull("finding"))
    )


def conflicting_tracking_rows(tracking_rows: DataFrame) -> DataFrame:
    """Return tracking rows dropped by deduplication that conflict with their folio's first row."""
    normalized = tracking_rows.filter(F.isnotnull("folio")).select(
        *SOURCE_ORDER, "folio", normalized_tracking_fields().alias("entry")
    )
    first_rows = first_per_key(normalized, ["folio"]).withColumnsRenamed(
        {"source_file": "first_file", "source_row": "first_row", "entry": "first_entry"}
    )
    return (
        salted_lookup(normalized, first_rows, ["folio"], "inner")
        .withColumn(
            "differing", differing_fields("entry", "first_entry", TRACKING_FIELDS)
        )
        .filter(F.col("differing") != "")
        .drop("entry", "first_entry")
    )


def orphan_postings(
    claims: DataFrame, tracking_rows: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return posted references that are not linked to any claim, with a `reason` for each."""
    claimed_folios = (
        claims.select("folio").distinct().withColumn("claimed", F.lit(True))
    )
    first_rows = join_on_folio(prepare_tracking(tracking_rows), claimed_folios)
    reference_flags = (
        union_by_name(
            first_rows.select(
                "ledger_ref", "claimed", F.lit(True).alias("on_first_row")
            ),
            filter_with_reference(tracking_rows.select("ledger_ref")).withColumn(
                "on_first_row", F.lit(False)
            ),
        )
        .groupBy("ledger_ref")
        .agg(
            F.bool_or("claimed").alias("claimed"),
            F.bool_or("on_first_row").alias("on_first_row"),
        )
    )
    on_first_row = F.col("on_first_row")
    reason = F.when(on_first_row, "no_claim").when(~on_first_row, "discarded_row")
    return (
        ledger.join(reference_flags, "ledger_ref", "left")
        .filter(F.isnull("claimed"))
        .select(
            "ledger_ref",
            "posted_at",
            "amount",
            "ledger_carrier",
            reason.otherwise("untracked").alias("reason"),
        )
    )


def near_miss_references(
    tracking_rows: DataFrame, postings: DataFrame, min_length: int = 6
) -> DataFrame:
    """Suggest the closest ledger reference within one edit of each unmatched tracking reference.

    References are normalized to upper-case ASCII letters and digits for comparison.
    Those with the same normalized value are aggregated before candidate pairs are generated.
    """
    normalized_ref = F.upper(F.regexp_replace("ledger_ref", "[^A-Za-z0-9]+", ""))
    tracked_refs = filter_with_reference(tracking_rows.select("ledger_ref")).distinct()
    posted_refs = filter_with_reference(postings.select("ledger_ref")).distinct()

    unmatched = (
        tracked_refs.join(posted_refs, "ledger_ref", "left_anti")
        .select(F.col("ledger_ref").alias("tracking_ref"), normalized_ref.alias("text"))
        .filter(F.length("text") >= min_length)
    )
    candidate_refs = (
        posted_refs.groupBy(normalized_ref.alias("partner"))
        .agg(
            F.min("ledger_ref").alias("suggested_ref"), F.count("*").alias("references")
        )
        .filter(F.length("partner") >= min_length)
    )
    suggestions = (
        find_pairs_within_one_edit(unmatched.select("text").distinct(), candidate_refs)
        .groupBy("text")
        .agg(
            F.min(F.struct("distance", "suggested_ref")).alias("best"),
            F.sum("references").alias("candidate_count"),
        )
    )
    return lookup(unmatched, suggestions, ["text"], "inner").select(
        "tracking_ref", "best.suggested_ref", "best.distance", "candidate_count"
    )


def mangled_folios(claims: DataFrame, tracking: DataFrame) -> DataFrame:
    """Match unclaimed tracking folios to untracked claims, ignoring spreadsheet number formatting.

    Spreadsheets pad numbers, drop leading zeros and append '.0'. Any of these changes puts the
    folio on both exception lists. If several claims match, the lowest folio is suggested.
    """
    normalized_folio = F.regexp_replace(
        strip_text("folio"), r"\A0*([0-9]+)(?:\.0+)?\z", "$1"
    ).alias("number")
    source_positions = tracking.select("folio", F.struct(*SOURCE_ORDER).alias("place"))
    folios = (
        union_by_name(folio_costs(claims), source_positions)
        .filter(F.isnotnull("folio"))
        .groupBy("folio")
        .agg(F.max("cost").alias("cost"), F.max("place").alias("place"))
    )
    untracked = (
        folios.filter(F.isnull("place"))
        .groupBy(normalized_folio)
        .agg(
            F.min("folio").alias("suggested_folio"),
            F.min_by("cost", "folio").alias("cost"),
            F.count("*").alias("candidate_count"),
        )
    )
    unclaimed = folios.filter(F.isnull("cost")).select(
        "place.*", "folio", normalized_folio
    )
    return lookup(unclaimed, untracked, ["number"], "inner").drop("number")


def tracked_cost_variance(claims: DataFrame, tracking_rows: DataFrame) -> DataFrame:
    """Return products on claimed folios whose tracking sheet total differs from the write-off total.

    `claims` must include `sku`. Sheet rows without a product or a parseable cost are skipped.
    `finding` is the first of the following that applies:

    - 'not_on_folio': the folio has no such product;
    - 'line_not_billed': each sheet row matches a separate claim line, but some line has no row;
    - 'billed_again': each sheet row matches a line cost or the product total, but there are more
      such rows than the claim lines account for;
    - 'sheet_higher' or 'sheet_lower'.
    """
    product_keys = ["folio", "sku"]
    cost = F.col("cost")
    billed = tracking_rows.select(
        *product_keys, parse_money("tracked_cost").alias("cost")
    ).dropna()
    counts_by_cost = (
        union_by_name(
            having_match(billed, claims, ["folio"]).withColumn("in_sheet", F.lit(True)),
            claims.select(*product_keys, "cost", F.lit(False).alias("in_sheet")),
        )
        .groupBy(*product_keys, "cost")
        .agg(
            F.count_if("in_sheet").alias("rows"),
            F.count_if(~F.col("in_sheet")).alias("lines"),
        )
    )
    sheet_row_count = F.col("rows")
    claim_line_count = F.col("lines")
    unmatched_cost = F.when(claim_line_count == 0, cost)
    product_totals = counts_by_cost.groupBy(*product_keys).agg(
        F.sum(sheet_row_count).alias("row_count"),
        F.sum(claim_line_count).alias("line_count"),
        total(cost * sheet_row_count).alias("tracked_cost"),
        total(cost * claim_line_count).alias("claim_cost"),
        F.bool_and(sheet_row_count <= claim_line_count).alias("has_own_lines"),
        F.array(F.min(unmatched_cost), F.max(unmatched_cost)).alias("foreign_costs"),
    )
    is_duplicate_billing = F.forall(
        F.array_compact("foreign_costs"), lambda x: x == F.col("claim_cost")
    )
    finding = (
        F.when(F.col("line_count") == 0, "not_on_folio")
        .when(F.col("has_own_lines"), "line_not_billed")
        .when(is_duplicate_billing, "billed_again")
        .when(F.col("difference") > 0, "sheet_higher")
        .otherwise("sheet_lower")
    )
    return (
        product_totals.filter(F.col("row_count") > 0)
        .withColumn("difference", difference("tracked_cost", "claim_cost"))
        .filter((F.col("difference") != 0) | (F.col("line_count") == 0))
        .withColumn("finding", finding)
        .drop("has_own_lines", "foreign_costs")
    )


def closed_without_recovery(
    claims: DataFrame,
    tracking_rows: DataFrame,
    postings: DataFrame,
    closures: DataFrame,
    cutoff: date = CAMPAIGN_CUT,
) -> DataFrame:
    """Return claimed folios whose case was closed as charged but that have no payment in the ledger.

    A payment is any non-zero posting under any of the folio's references in the tracking sheet.
    Closed cases are not followed up, so this cost is lost unless the case is reopened. `days_closed`
    runs from the first charged closure to the cutoff and is null when `after_cutoff` is true.
    """
    closed_folios = (
        closures.filter(is_charged())
        .groupBy("folio")
        .agg(F.min(parse_day("closed_at")).alias("closed_on"))
    )
    folio_refs = (
        filter_with_reference(tracking_rows).select("folio", "ledger_ref").distinct()
    )
    payments = filter_with_reference(postings).filter(parse_money("amount") != 0)
    paid_folios = having_match(folio_refs, payments, ["ledger_ref"])
    days_closed = days_between("closed_on", day_literal(cutoff))
    return lacking_match(
        folio_costs(claims).join(closed_folios, "folio"), paid_folios, ["folio"]
    ).withColumns(
        {
            "after_cutoff": days_closed < 0,
            "days_closed": F.when(days_closed >= 0, days_closed),
        }
    )
