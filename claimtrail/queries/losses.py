"""Queries for analyzing write-off losses."""

from pyspark.sql import DataFrame, SparkSession

from claimtrail.functions.dates import parse_timestamp
from claimtrail.functions.money import parse_money
from claimtrail.jobs import listings
from claimtrail.plans import losses
from claimtrail.queries.books import ReconciliationPipeline
from claimtrail.sources.reports import Run


def duplicate_writeoff_lines(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Find reserved lines with a duplicate (folio, product) key, and publish the full lines."""
    writeoffs = ReconciliationPipeline(spark, data_dir).writeoff_lines
    report = listings.publish_duplicate_lines(writeoffs, run or Run.scratch(spark))
    return report.read("lines").select(
        "folio",
        "upc",
        "location_id",
        "cause",
        parse_timestamp("reserved_at").alias("reserved_at"),
        parse_money("cost").alias("cost"),
        "pair_count",
    )


def repeat_writeoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products claimed again at the same site on another folio within a week."""
    return losses.repeat_writeoffs(ReconciliationPipeline(spark, data_dir).claims)


def unit_cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines whose unit cost is above or below the product median by a factor of five."""
    return losses.unit_cost_outliers(
        ReconciliationPipeline(spark, data_dir).writeoff_lines
    )


def top_lost_products(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top `count` products by claimed cost for each carrier."""
    return losses.top_products(ReconciliationPipeline(spark, data_dir).claims, count)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct folio and product counts by site and month, with totals across both."""
    return losses.distinct_count_estimates(
        ReconciliationPipeline(spark, data_dir).writeoff_lines
    )


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cost quantiles by carrier and product line, for setting approval thresholds."""
    return losses.cost_quantile_estimates(
        ReconciliationPipeline(spark, data_dir).claims
    )


def monetary_unit_sample(
    spark: SparkSession, data_dir: str, size: int = 200
) -> DataFrame:
    """Draw a deterministic, systematic monetary unit sample of claimed folios for auditing."""
    return losses.monetary_unit_sample(
        ReconciliationPipeline(spark, data_dir).claims, size
    )
