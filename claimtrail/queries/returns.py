"""Queries for analyzing merchandise returns."""

from pyspark.sql import DataFrame, SparkSession

from claimtrail.jobs import listings
from claimtrail.operators.columns import filled_counts
from claimtrail.plans.returns import claims_after_returns, unsupported_lines
from claimtrail.queries.books import ReconciliationPipeline
from claimtrail.sources.reports import Run


def unsupported_returns_report(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Publish and read back the return lines that lack supporting documents, by location type."""
    pipeline = ReconciliationPipeline(spark, data_dir)
    report = listings.publish_unsupported_returns(
        pipeline.return_lines, pipeline.unsupported_returns, run or Run.scratch(spark)
    )
    return report.read("lines")


def unsupported_return_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unsupported return lines and their populated fields by location type."""
    pipeline = ReconciliationPipeline(spark, data_dir)
    lines = unsupported_lines(pipeline.return_lines, pipeline.unsupported_returns)
    return filled_counts(lines, ["location_type"])


def returns_cut_folder(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Run the returns check on one cut's raw files, and count populated fields by location type."""
    files = ReconciliationPipeline(spark, data_dir).cut_files
    return listings.check_returns_cut(files, run or Run.scratch(spark)).read(
        "filled_counts"
    )


def returned_then_written_off(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims made within 30 days after a return of the same product at the same site."""
    pipeline = ReconciliationPipeline(spark, data_dir)
    return claims_after_returns(
        pipeline.claims, pipeline.return_lines, pipeline.unsupported_returns
    )
