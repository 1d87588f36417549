"""Queries that audit reconciled folios and report on recovery."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimtrail.jobs import audit as jobs
from claimtrail.jobs import cuts
from claimtrail.jobs.reconcile import REPORT as RECONCILIATION
from claimtrail.jobs.reconcile import reconcile_cut
from claimtrail.plans import audit, product_lines, recovery
from claimtrail.queries.books import ReconciliationPipeline
from claimtrail.session import new_scratch_path
from claimtrail.settings import AuditSettings
from claimtrail.sources.reports import Run
from claimtrail.vocabulary import MONTH_PENDING, MONTHS

# Default matrix axes for the campaign: claims from January to November, postings from September
# 2021 to October 2022.
CLAIM_MONTHS = MONTHS[:11]
LEDGER_MONTHS = (
    *[f"{month}-21" for month in MONTHS[8:]],
    *[f"{month}-22" for month in MONTHS[:10]],
    MONTH_PENDING,
)


def case_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case form's total cost, creation date, owner, state, service and group."""
    return ReconciliationPipeline(spark, data_dir).cases


def repeated_case_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases with inconsistent lines, which cause duplicate folio rows in the audit."""
    return audit.repeated_cases(ReconciliationPipeline(spark, data_dir).cases)


def attach_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reconciled folios and enrich them with month labels and case data for the audit."""
    pipeline = ReconciliationPipeline(spark, data_dir)
    return audit.folios_with_cases(pipeline.claims, pipeline.followups, pipeline.cases)


def audit_recovery(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    settings: AuditSettings | None = None,
) -> DataFrame:
    """Publish and return reconciled folios with audit status, by default as of the run's cut."""
    run = run or Run.scratch(spark)
    pipeline = ReconciliationPipeline(
        spark, data_dir, audit_settings=settings or AuditSettings(cutoff=run.cut)
    )
    return jobs.publish_audit(pipeline.audited, run).read("audited")


def audit_cut_folder(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    settings: AuditSettings | None = None,
) -> DataFrame:
    """Run the full audit for one cut, reconciling first if needed, and return totals by status.

    If `settings` is omitted, the cutoff defaults to the cut date, as in the `audit` command.
    """
    files = ReconciliationPipeline(spark, data_dir).cut_files
    run = run or Run.scratch(spark)
    if not run.last_complete(RECONCILIATION):
        reconcile_cut(files, run)
    return jobs.audit_cut(files, run, settings or AuditSettings(cutoff=run.cut)).read(
        "totals"
    )


def cost_by_audit_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank audit statuses by total cost."""
    return recovery.cost_by_status(
        ReconciliationPipeline(spark, data_dir).audited, "audit_status"
    )


def unclassified_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracking statuses of folios that match no audit rule."""
    return audit.unclassified_statuses(ReconciliationPipeline(spark, data_dir).audited)


def shrinkage_folios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return audited folios that the distribution centre marked as shrinkage."""
    return audit.shrinkage_rows(ReconciliationPipeline(spark, data_dir).audited).select(
        "folio",
        "location",
        "reserved_at",
        "carrier",
        "case_id",
        "doc_type",
        "ledger_status",
        "cost",
        "audit_status",
    )


def reference_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each reference's ledger amount with the total cost of its folios."""
    return recovery.reference_balances(ReconciliationPipeline(spark, data_dir).audited)


def reference_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cost and posting count by posted reference and claim month."""
    return recovery.reference_month_totals(
        ReconciliationPipeline(spark, data_dir).audited
    )


def ledger_amount_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum ledger amounts of tracked references by posting month, counting each reference once."""
    pipeline = ReconciliationPipeline(spark, data_dir)
    return recovery.ledger_amount_by_month(pipeline.ledger, pipeline.tracking)


def recovery_report(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Publish the full report and return cost by claim month and recovery month (or pending)."""
    run = run or Run.scratch(spark)
    audited = audit_recovery(spark, data_dir, run)
    return jobs.publish_recovery_report(audited, run).read("month_by_month")


def recovery_matrix(
    spark: SparkSession,
    data_dir: str,
    claim_months: Sequence[str] = CLAIM_MONTHS,
    ledger_months: Sequence[str] = LEDGER_MONTHS,
) -> DataFrame:
    """Pivot cost into a wide matrix of the given claim months by ledger months."""
    monthly = recovery.month_by_month(ReconciliationPipeline(spark, data_dir).audited)
    return recovery.month_matrix(monthly, claim_months, ledger_months)


def recovery_matrix_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month matrix in long format with totals, ordered and formatted in millions."""
    return recovery.month_matrix_totals(
        recovery.month_by_month(ReconciliationPipeline(spark, data_dir).audited)
    )


def recovery_matrix_display(
    spark: SparkSession,
    data_dir: str,
    claim_months: Sequence[str] = CLAIM_MONTHS,
    ledger_months: Sequence[str] = LEDGER_MONTHS,
) -> DataFrame:
    """Return the wide month matrix with totals, formatted in millions."""
    monthly = recovery.month_by_month(ReconciliationPipeline(spark, data_dir).audited)
    return recovery.month_matrix_display(monthly, claim_months, ledger_months)


def cost_by_product_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum claimed cost by product line."""
    return product_lines.cost_by_product_line(
        ReconciliationPipeline(spark, data_dir).claims
    )


def product_line_detail(
    spark: SparkSession, data_dir: str, product_line: str = "j11"
) -> DataFrame:
    """Return a product line's claim lines with their recovery state and audit status."""
    pipeline = ReconciliationPipeline(spark, data_dir)
    lines = product_lines.product_line_detail_with_states(
        pipeline.claims, pipeline.followups, pipeline.cases, product_line
    )
    return lines.select(
        "folio",
        "reserved_at",
        "upc",
        "cost",
        "tracking_status",
        "recovery_state",
        "audit_status",
    )


def product_line_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum claimed cost by product line and follow-up state."""
    pipeline = ReconciliationPipeline(spark, data_dir)
    return product_lines.states_by_product_line(pipeline.claims, pipeline.tracking)


def product_line_report(
    spark: SparkSession,
    data_dir: str,
    product_line: str = "j11",
    run: Run | None = None,
) -> DataFrame:
    """Publish a product line's claim lines and states, and return its month matrix with totals."""
    pipeline = ReconciliationPipeline(spark, data_dir)
    lines = product_lines.product_line_detail_with_states(
        pipeline.claims, pipeline.followups, pipeline.cases, product_line
    )
    report = jobs.publish_product_line_report(
        pipeline.claims, lines, product_line, run or Run.scratch(spark)
    )
    return report.read("matrix")


def product_line_matrix(
    spark: SparkSession,
    data_dir: str,
    product_line: str = "j11",
    run: Run | None = None,
) -> DataFrame:
    """Return a product line's wide cost matrix in calendar order, with row and column totals."""
    pipeline = ReconciliationPipeline(spark, data_dir)
    claims = pipeline.claims.select("folio", "product_line", "reserved_at", "cost")
    lines = product_lines.build_product_line_detail(
        claims, pipeline.followups, product_line
    )
    report = jobs.publish_product_line_matrix(
        lines, product_line, run or Run.scratch(spark)
    )
    return report.read("wide_matrix").orderBy("position")


def backfill_audits(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Backfill missing reports in `folder` for every cut and compare key metrics across cuts."""
    folder = folder or new_scratch_path(spark)
    completed_cuts = cuts.backfill_audits(
        ReconciliationPipeline(spark, data_dir).all_cut_files, folder, date.today()
    )
    return cuts.audit_totals(spark, folder, completed_cuts)


def report_changes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Backfill missing reports, then return folios whose status changed since the previous cut."""
    folder = folder or new_scratch_path(spark)
    completed_cuts = cuts.backfill_audits(
        ReconciliationPipeline(spark, data_dir).all_cut_files, folder, date.today()
    )
    return cuts.report_changes(spark, folder, completed_cuts)
