"""Queries that detect discrepancies between sources."""

from pyspark.sql import DataFrame, SparkSession

from claimtrail.plans import discrepancies
from claimtrail.queries.books import ReconciliationPipeline
from claimtrail.settings import ClaimSettings


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count folios by their presence in the write-offs, tracking sheet and closures."""
    pipeline = ReconciliationPipeline(spark, data_dir)
    return discrepancies.source_coverage(
        pipeline.writeoff_lines, pipeline.tracking_rows, pipeline.closure_rows
    )


def case_cost_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases that are missing or whose recorded cost differs from their written-off cost."""
    pipeline = ReconciliationPipeline(spark, data_dir)
    return discrepancies.case_cost_variance(
        pipeline.claims, pipeline.tracking, pipeline.case_lines
    )


def conflicting_tracking_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracking rows dropped by deduplication that conflict with their folio's first row."""
    return discrepancies.conflicting_tracking_rows(
        ReconciliationPipeline(spark, data_dir).tracking_rows
    )


def orphan_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posted references with no matching claim, and the reason for each."""
    pipeline = ReconciliationPipeline(spark, data_dir)
    return discrepancies.orphan_postings(
        pipeline.claims, pipeline.tracking_rows, pipeline.ledger
    )


def near_miss_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the likely ledger reference for each mistyped tracking reference."""
    pipeline = ReconciliationPipeline(spark, data_dir)
    return discrepancies.near_miss_references(
        pipeline.tracking_rows, pipeline.ledger_postings
    )


def mangled_folios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match folio numbers padded or reformatted by the spreadsheet to their intended claims."""
    pipeline = ReconciliationPipeline(spark, data_dir)
    return discrepancies.mangled_folios(pipeline.claims, pipeline.tracking)


def tracked_cost_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find variances between tracked and written-off cost by folio and product, with reasons."""
    pipeline = ReconciliationPipeline(
        spark, data_dir, ClaimSettings(extra_columns=("sku",))
    )
    return discrepancies.tracked_cost_variance(pipeline.claims, pipeline.tracking_rows)


def closed_without_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find folios whose case was closed as charged with no recovery posted to the ledger."""
    pipeline = ReconciliationPipeline(spark, data_dir)
    return discrepancies.closed_without_recovery(
        pipeline.claims,
        pipeline.tracking_rows,
        pipeline.ledger_postings,
        pipeline.closure_rows,
    )
