"""Enrich reconciled rows with case data and classify whether their cost has been recovered."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtrail import vocabulary
from claimtrail.functions.dates import midnight, month_label, parse_timestamp
from claimtrail.functions.money import parse_money, total
from claimtrail.functions.rules import canonical_doc_type, is_in_ledger
from claimtrail.functions.text import strip_text, translate_value
from claimtrail.operators.joins import lookup, salted_lookup
from claimtrail.operators.rows import find_duplicate_rows
from claimtrail.plans.reconciliation import reconcile_folios
from claimtrail.settings import AuditSettings

CASE_KEYS = (
    "case_id",
    "case_created_at",
    "case_owner",
    "case_state",
    "case_service",
    "case_group",
)


def case_totals(case_lines: DataFrame) -> DataFrame:
    """Sum the cost of each case. A case with conflicting attributes gets one row per version.

    Lines with a null in any case attribute are dropped.
    """
    return (
        case_lines.withColumn("case_created_at", parse_timestamp("case_created_at"))
        .dropna(subset=CASE_KEYS)
        .groupBy(*CASE_KEYS)
        .agg(total(parse_money("case_cost")).alias("case_cost"))
    )


def repeated_cases(totals: DataFrame) -> DataFrame:
    """Return all rows of cases with multiple versions, which fan out their folios in the audit."""
    return find_duplicate_rows(totals, ["case_id"], "version_count")


def attach_cases(
    reconciled: DataFrame, totals: DataFrame, settings: AuditSettings = AuditSettings()
) -> DataFrame:
    """Join stored folio or detail rows to their case versions and normalize the audit columns."""
    return normalize_audit_columns(
        salted_lookup(reconciled, totals, ["case_id"]), settings
    )


def folios_with_cases(
    claims: DataFrame,
    followups: DataFrame,
    totals: DataFrame,
    settings: AuditSettings = AuditSettings(),
) -> DataFrame:
    """Return the same rows as `attach_cases` on the folio table, without building that table first.

    Cases are joined to each folio's single follow-up row, so the folio rows are shuffled only once.
    """
    return normalize_audit_columns(
        reconcile_folios(claims, followups_with_cases(followups, totals)), settings
    )


def followups_with_cases(followups: DataFrame, totals: DataFrame) -> DataFrame:
    """Join each tracked folio to every version of its case."""
    return lookup(followups, totals, ["case_id"], spread_by=["folio"])


def audit(
    reconciled: DataFrame, totals: DataFrame, settings: AuditSettings = AuditSettings()
) -> DataFrame:
    """Add case data and an audit status to stored folio or detail rows."""
    return with_audit_status(attach_cases(reconciled, totals, settings), settings)


def with_audit_status(
    enriched: DataFrame, settings: AuditSettings = AuditSettings()
) -> DataFrame:
    """Add `audit_status` and `early_posting` to rows already enriched with case data.

    The base status depends on the document type and whether it is in the ledger, unless the
    distribution centre does not track the folio. Overdue claims and early postings append a remark,
    though a null status stays null. A pending document overrides all other rules.
    """
    is_overdue = ~is_in_ledger() & (
        F.col("reserved_at") <= midnight(settings.aged_until)
    )
    grace_period = F.make_dt_interval(days=F.lit(settings.early_days))
    is_early = F.col("posted_at") < F.col("reserved_at") - grace_period
    status_with_remarks = F.concat(
        F.coalesce(_untracked_status(settings), _document_status()),
        F.when(is_overdue, vocabulary.REMARK_OVERDUE).otherwise(""),
        F.when(is_early, vocabulary.REMARK_EARLY_POSTING).otherwise(""),
    )
    is_pending = F.col("tracking_status") == vocabulary.STATUS_PENDING
    return enriched.withColumns(
        {
            "audit_status": F.when(is_pending, vocabulary.AUDIT_PENDING).otherwise(
                status_with_remarks
            ),
            "early_posting": F.when(is_early, "y"),
        }
    )


def audit_totals(audited: DataFrame) -> DataFrame:
    """Count rows and rows with a case, and sum cost, per audit status and early-posting flag.

    Groups with null keys are included.
    """
    return audited.groupBy("audit_status", "early_posting").agg(
        F.count("*").alias("row_count"),
        F.count("case_created_at").alias("with_case"),
        total("cost").alias("cost"),
    )


def unclassified_statuses(audited: DataFrame) -> DataFrame:
    """Summarize rows that match no audit rule by tracking status, to help identify missing rules."""
    return (
        audited.filter(F.isnull("audit_status"))
        .groupBy("tracking_status")
        .agg(F.count("*").alias("row_count"), total("cost").alias("cost"))
    )


def shrinkage_rows(audited: DataFrame) -> DataFrame:
    """Return rows that the distribution centre attributed to shrinkage rather than to a carrier."""
    return audited.filter(F.col("tracking_status") == vocabulary.STATUS_SHRINKAGE)


def normalize_audit_columns(rows: DataFrame, settings: AuditSettings) -> DataFrame:
    """Normalize statuses and document types, add month labels, and move case columns to the end."""
    normalized = rows.withColumns(
        {
            "tracking_status": strip_text("tracking_status"),
            "doc_type": canonical_doc_type(strip_text("doc_type")),
            "claim_month": month_label("reserved_at", settings.claim_month_with_year),
            "ledger_month": month_label("posted_at", with_year=True),
        }
    )
    case_columns = [
        name for name in normalized.columns if name in (*CASE_KEYS[1:], "case_cost")
    ]
    return normalized.select(
        *[name for name in normalized.columns if name not in case_columns],
        *case_columns
    )


def _document_status() -> Column:
    return F.when(
        is_in_ledger(), translate_value("doc_type", vocabulary.FOUND_STATUSES)
    ).otherwise(translate_value("doc_type", vocabulary.NOT_FOUND_STATUSES))


def _untracked_status(settings: AuditSettings) -> Column:
    reserved_at = F.col("reserved_at")
    cutoff = midnight(settings.cutoff)
    status_by_date = F.when(reserved_at <= cutoff, vocabulary.AUDIT_UNTRACKED).when(
        reserved_at > cutoff, vocabulary.AUDIT_AFTER_CUTOFF
    )
    return F.when(
        F.isnull("case_created_at") & F.isnull("tracking_status"), status_by_date
    )
