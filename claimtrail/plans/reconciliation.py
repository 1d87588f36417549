"""Reconcile claims against case closures, the tracking sheet and the ledger.

Claim lines are by far the largest input, so the tracking, ledger and closure data are first merged
into one row per folio. The lines then need only one join, which is salted to handle skewed folios.
Summaries pre-aggregate the lines before that join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtrail import vocabulary
from claimtrail.functions import ColumnLike
from claimtrail.functions.dates import parse_timestamp
from claimtrail.functions.money import zero_if_null, parse_money, total
from claimtrail.functions.rules import is_charged
from claimtrail.functions.text import clean_reference
from claimtrail.operators.joins import (
    count_rows_per_key,
    lacking_match,
    lookup,
    salted_lookup,
)
from claimtrail.operators.rows import SOURCE_ORDER, first_per_key, union_by_name

TRACKING_FIELDS = ("case_id", "doc_type", "ledger_ref", "tracking_status")
POSTING_FIELDS = (
    "posted_at",
    "clearing_entry",
    "created_by",
    "ledger_carrier",
    "posting_type",
    "amount",
)
CLAIM_KEYS = ("folio", "location", "reserved_at", "carrier")
DOCUMENT_KEYS = (
    "doc_type",
    "ledger_ref",
    "tracking_status",
    *POSTING_FIELDS,
    "ledger_status",
)
FOLIO_KEYS = (*CLAIM_KEYS, "case_id", *DOCUMENT_KEYS)
MATCH_COLUMNS = (
    "closure_match",
    *TRACKING_FIELDS,
    "tracking_match",
    *POSTING_FIELDS,
    "ledger_status",
)


def with_clean_reference(rows: DataFrame) -> DataFrame:
    """Normalize `ledger_ref` in tracking or ledger rows for use as a join key."""
    return rows.withColumn("ledger_ref", clean_reference("ledger_ref"))


def filter_with_reference(rows: DataFrame) -> DataFrame:
    """Filter to rows with a non-null `ledger_ref` and normalize it."""
    return with_clean_reference(rows.filter(F.isnotnull("ledger_ref")))


def parse_postings(postings: DataFrame) -> DataFrame:
    """Parse the `posted_at` and `amount` string columns of ledger rows."""
    return postings.withColumns(
        {"posted_at": parse_timestamp("posted_at"), "amount": parse_money("amount")}
    )


def prepare_tracking(tracking_rows: DataFrame) -> DataFrame:
    """Deduplicate the tracking sheet to the first row per folio and normalize its reference."""
    rows = tracking_rows.select("folio", *TRACKING_FIELDS, *SOURCE_ORDER)
    return with_clean_reference(first_per_key(rows, ["folio"]))


def prepare_ledger(postings: DataFrame) -> DataFrame:
    """Parse the first posting per normalized reference. Later postings are dropped, not summed."""
    rows = filter_with_reference(
        postings.select("ledger_ref", *POSTING_FIELDS, *SOURCE_ORDER)
    )
    return parse_postings(first_per_key(rows, ["ledger_ref"]))


def join_tracking_to_ledger(tracking: DataFrame, ledger: DataFrame) -> DataFrame:
    """Left join tracking rows to postings by reference, returning one row per tracked folio."""
    # Many folios have no reference yet, so use a synthetic key per folio to avoid null-key skew.
    # It never matches a posting, because normalized references contain no hyphens.
    join_key = F.coalesce("ledger_ref", F.concat(F.lit("-"), "folio"))
    return lookup(
        tracking.select("folio", *TRACKING_FIELDS, join_key.alias("key")),
        ledger.select(F.col("ledger_ref").alias("key"), *POSTING_FIELDS).filter(
            F.isnotnull("key")
        ),
        ["key"],
        match_nulls=True,
    ).drop("key")


def join_on_folio(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Left join a lookup table that has one row per folio, using null-safe equality."""
    return lookup(rows, table, ["folio"], match_nulls=True)


def with_ledger_status(rows: DataFrame) -> DataFrame:
    """Add `ledger_status` (found if `amount` is set), then fill null amounts and costs with 0."""
    status = F.when(F.isnotnull("amount"), vocabulary.FOUND).otherwise(
        vocabulary.NOT_FOUND
    )
    return rows.withColumn("ledger_status", status).withColumns(
        {"amount": zero_if_null("amount"), "cost": zero_if_null("cost")}
    )


def closures_without_claim(closures: DataFrame, claims: DataFrame) -> DataFrame:
    """Return closures that were charged to a third party but have no claim for their folio."""
    return lacking_match(
        closures.filter(is_charged()), claims, ["folio"], match_nulls=True
    )


def compare_closures(claims: DataFrame, closures: DataFrame) -> DataFrame:
    """Return all claims plus unmatched charged closures, labelled by `closure_match`."""
    lines, claimed = _join_claims(claims, _charged_folios(closures))
    unclaimed = closures_without_claim(closures, claimed).withColumn(
        "closure_match", F.lit(vocabulary.CLOSURE_WITHOUT_CLAIM)
    )
    return union_by_name(
        lines.fillna({"closure_match": vocabulary.CLAIM_WITHOUT_CLOSURE}), unclaimed
    )


def compare_tracking(claims: DataFrame, tracking: DataFrame) -> DataFrame:
    """Return all claims plus unmatched tracked folios, labelled by `tracking_match`."""
    tracking = tracking.drop(*SOURCE_ORDER)
    lines, claimed = _join_claims(claims, tracking)
    return _append_unclaimed_folios(lines, tracking, claimed)


def reconcile_lines(
    claims: DataFrame,
    followups: DataFrame,
    closures: DataFrame | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Build the detail table: all claim lines and unmatched tracked folios, with ledger data.

    If `closures` is given, also add `closure_match` to the claims. In that case, pass a precomputed
    `count` of claims per folio as `sizes`, if available, to avoid an extra scan of the claims.
    """
    if closures is None:
        return with_ledger_status(compare_tracking(claims, followups))

    # Each input has one row per folio, so max() just selects the non-null value.
    combined = union_by_name(followups, _charged_folios(closures))
    folio_lookup = combined.groupBy("folio").agg(
        *[F.max(name).alias(name) for name in combined.columns if name != "folio"]
    )
    lines, claimed = _join_claims(claims, folio_lookup, sizes=sizes)
    lines = lines.fillna({"closure_match": vocabulary.CLAIM_WITHOUT_CLOSURE})
    detail = with_ledger_status(_append_unclaimed_folios(lines, followups, claimed))
    return detail.select(*claims.columns, *MATCH_COLUMNS)


def reconcile_folios(claims: DataFrame, followups: DataFrame) -> DataFrame:
    """Compute the same rows as `summarize_folios` without building the detail table.

    Extra columns in `followups` are passed through.
    """
    extra_columns = [name for name in followups.columns if name not in FOLIO_KEYS]
    totals, claimed = _join_claims(claims, followups, CLAIM_KEYS)
    folios = with_ledger_status(_append_unclaimed_folios(totals, followups, claimed))
    return folios.select(*FOLIO_KEYS, "cost", *extra_columns)


def reconcile_documents(claims: DataFrame, followups: DataFrame) -> DataFrame:
    """Compute the same rows as `summarize_documents` without building the detail table."""
    # Both sides have one row per folio, so the join is not skewed and needs no salting.
    costs = claims.groupBy(F.col("folio").alias("claimed")).agg(
        total("cost").alias("cost")
    )
    folios = costs.join(followups, F.col("claimed").eqNullSafe(F.col("folio")), "full")
    return summarize_documents(with_ledger_status(folios))


def summarize_folios(detail: DataFrame) -> DataFrame:
    """Sum cost by folio, location, reservation time and carrier, with tracking and ledger data."""
    return detail.groupBy(*FOLIO_KEYS).agg(total("cost").alias("cost"))


def summarize_documents(detail: DataFrame) -> DataFrame:
    """Sum cost by accounting document. `amount` repeats on every line, so it is a grouping key."""
    return detail.groupBy(*DOCUMENT_KEYS).agg(total("cost").alias("cost"))


def reconcile_totals(
    claims: DataFrame, followups: DataFrame, *group_cols: ColumnLike
) -> DataFrame:
    """Aggregate `line_count` and `cost` by folio and `group_cols`, then join `followups`."""
    totals = claims.groupBy("folio", *group_cols).agg(
        F.count("*").alias("line_count"), total("cost").alias("cost")
    )
    return with_ledger_status(join_on_folio(totals, followups))


def _charged_folios(closures: DataFrame) -> DataFrame:
    folios = closures.filter(is_charged()).select("folio").distinct()
    return folios.withColumn("closure_match", F.lit(vocabulary.CLAIM_WITH_CLOSURE))


def _join_claims(
    claims: DataFrame,
    table: DataFrame,
    group_cols: Sequence[str] = (),
    sizes: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the claims (optionally aggregated) joined to `table`, and line counts per folio."""
    sizes = count_rows_per_key(claims, ["folio"]) if sizes is None else sizes
    rows = (
        claims.groupBy(*group_cols).agg(total("cost").alias("cost"))
        if group_cols
        else claims
    )
    joined = salted_lookup(rows, table, ["folio"], match_nulls=True, sizes=sizes)
    # Filtering on `count` prevents column pruning, so Spark reuses one shuffle for both outputs.
    return joined, sizes.filter(F.col("count") > 0)


def _append_unclaimed_folios(
    joined: DataFrame, tracking: DataFrame, claimed: DataFrame
) -> DataFrame:
    """Append unmatched tracking rows to emulate a full outer join, which cannot be salted."""
    # A tracking row with a null `case_id` has not been followed up, so treat it as missing.
    match_status = F.when(
        F.isnotnull("case_id"), vocabulary.CLAIM_WITH_TRACKING
    ).otherwise(vocabulary.CLAIM_WITHOUT_TRACKING)
    unclaimed = lacking_match(tracking, claimed, ["folio"], match_nulls=True)
    return union_by_name(
        joined.withColumn("tracking_match", match_status),
        unclaimed.withColumn(
            "tracking_match", F.lit(vocabulary.TRACKING_WITHOUT_CLAIM)
        ),
    )
