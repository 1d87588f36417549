"""Queries for carrier classification, outstanding balances and recovery lag."""

from pyspark.sql import DataFrame, SparkSession

from claimtrail.plans import carriers, exposure
from claimtrail.queries.books import ReconciliationPipeline


def carrier_recovery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main summary: written-off cost per carrier, found and not found in the ledger."""
    pipeline = ReconciliationPipeline(spark, data_dir)
    return exposure.carrier_summary(pipeline.claims, pipeline.followups)


def classify_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each free-text destination to a carrier."""
    return carriers.classify_destinations(
        ReconciliationPipeline(spark, data_dir).writeoff_lines
    )


def carrier_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each carrier rule is matched, applied or overridden, with the cost."""
    return carriers.rule_coverage(
        ReconciliationPipeline(spark, data_dir).writeoff_lines
    )


def frequent_unmatched_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent words in unmatched claim destinations, as candidates for new rules."""
    return carriers.frequent_unmatched_words(
        ReconciliationPipeline(spark, data_dir).writeoff_lines
    )


def suggest_carrier_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest carriers for misspelt destinations by fuzzy matching against classified ones."""
    return carriers.suggest_spellings(
        ReconciliationPipeline(spark, data_dir).writeoff_lines
    )


def carrier_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost that was written off against one carrier but posted against another."""
    pipeline = ReconciliationPipeline(spark, data_dir)
    return carriers.carrier_disagreements(pipeline.claims, pipeline.followups)


def open_claim_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group claims missing from the ledger by carrier and age, to prioritize collections."""
    pipeline = ReconciliationPipeline(spark, data_dir)
    return exposure.open_claim_aging(pipeline.claims, pipeline.followups)


def recovery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days from claim to ledger posting per carrier, with exact percentiles."""
    return exposure.recovery_lag(ReconciliationPipeline(spark, data_dir).folios)


def recovery_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of each monthly claim cohort posted after 0 to 12 months."""
    pipeline = ReconciliationPipeline(spark, data_dir)
    return exposure.recovery_cohorts(pipeline.claims, pipeline.followups)


def daily_open_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carrier's end-of-day unrecovered cost for every day up to the cutoff."""
    pipeline = ReconciliationPipeline(spark, data_dir)
    return exposure.daily_open_exposure(pipeline.claims, pipeline.followups)


def location_carrier_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum claimed and recovered cost by location type, location and carrier, with subtotals."""
    pipeline = ReconciliationPipeline(spark, data_dir)
    return exposure.location_subtotals(pipeline.claims, pipeline.followups)
