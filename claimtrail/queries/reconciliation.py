"""Queries for reconciling claims against closures, the tracking sheet and the ledger."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtrail.jobs import exchange, listings, reconcile
from claimtrail.operators.columns import unpivot_expanded_columns
from claimtrail.operators.rows import union_by_name
from claimtrail.plans import reconciliation
from claimtrail.queries.books import ReconciliationPipeline
from claimtrail.session import run_concurrently, new_scratch_path
from claimtrail.settings import ClaimSettings
from claimtrail.sources.reports import Run


def prepare_claims(
    spark: SparkSession, data_dir: str, settings: ClaimSettings = ClaimSettings()
) -> DataFrame:
    """Return typed write-off lines to recover from carriers, enriched with location and carrier."""
    return ReconciliationPipeline(spark, data_dir, settings).claims


def prepare_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the tracking sheet to the first row per folio, with normalized references."""
    return ReconciliationPipeline(spark, data_dir).tracking


def prepare_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first posting per normalized reference, with its date and amount parsed."""
    return ReconciliationPipeline(spark, data_dir).ledger


def compare_closures(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Join claims to cases closed as charged, and publish unmatched rows from both sides."""
    pipeline = ReconciliationPipeline(spark, data_dir)
    report = reconcile.publish_closure_comparison(
        pipeline.claims, pipeline.closure_rows, run or Run.scratch(spark)
    )
    return report.read("compared").select(
        "folio", "upc", "cost", "case_id", "closure_match"
    )


def compare_tracking(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Join claims to the tracking sheet, and publish unmatched rows from both sides."""
    pipeline = ReconciliationPipeline(spark, data_dir)
    report = reconcile.publish_tracking_comparison(
        pipeline.claims, pipeline.tracking, run or Run.scratch(spark)
    )
    return report.read("compared").select(
        "folio",
        "reserved_at",
        "upc",
        "cost",
        "carrier",
        *reconciliation.TRACKING_FIELDS,
        "tracking_match",
    )


def reconcile_detail(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Enrich each claim line with closure, tracking and ledger data; publish the full report."""
    pipeline = ReconciliationPipeline(spark, data_dir)
    report = reconcile.publish_reconciliation(
        pipeline.claims,
        pipeline.followups,
        pipeline.closure_rows,
        run or Run.scratch(spark),
    )
    return report.read("detail")


def reconcile_folios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reconciled cost per folio with tracking and ledger data, as input to the audit."""
    return ReconciliationPipeline(spark, data_dir).folios


def reconcile_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reconciled cost and ledger amount for each accounting document."""
    pipeline = ReconciliationPipeline(spark, data_dir)
    return reconciliation.reconcile_documents(pipeline.claims, pipeline.followups)


def reconcile_cut_folder(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Reconcile one cut end to end from its raw files, and return the published folio table."""
    files = ReconciliationPipeline(spark, data_dir).cut_files
    return reconcile.reconcile_cut(files, run or Run.scratch(spark)).read("folios")


def carry_extra_columns(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Unpivot the unknown extract columns passed through to a cut's detail and returns reports."""
    files, run = ReconciliationPipeline(spark, data_dir).cut_files, run or Run.scratch(
        spark
    )
    jobs = {
        "detail": lambda: reconcile.reconcile_cut(files, run).read("detail"),
        "returns": lambda: listings.check_returns_cut(files, run).read("lines"),
    }

    def run_and_unpivot(job_name: str) -> DataFrame:
        report_df = jobs[job_name]()
        extra_values = unpivot_expanded_columns(report_df, ["path", "source_row"])
        return extra_values.select(F.lit(job_name).alias("listing"), "*")

    return union_by_name(*run_concurrently(spark, run_and_unpivot, jobs))


def backfill_cuts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Reconcile every cut that has no report in `folder` yet, and compare the published totals."""
    files = ReconciliationPipeline(spark, data_dir).cut_files
    runs = reconcile.backfill(files, folder or new_scratch_path(spark), date.today())
    return reconcile.read_published_totals(spark, runs)


def stage_control_totals(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Return row counts and cost per stage. Fail if reconciliation does not preserve total cost."""
    pipeline = ReconciliationPipeline(spark, data_dir)
    report = reconcile.publish_controls(
        pipeline.writeoff_lines,
        pipeline.followups,
        pipeline.cases,
        run or Run.scratch(spark),
    )
    return report.read("stages")


def export_filled_detail(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the detail as delimited text, filling nulls for consumers that do not accept them."""
    pipeline = ReconciliationPipeline(spark, data_dir)
    detail = reconciliation.reconcile_lines(
        pipeline.claims, pipeline.followups, pipeline.closure_rows
    )
    return exchange.export_filled(detail, folder or new_scratch_path(spark))
