"""Queries for settling claims against postings."""

from pyspark.sql import DataFrame, SparkSession

from claimtrail.operators.rows import SOURCE_ORDER
from claimtrail.plans import ledger, lump_sums, matching, settlement
from claimtrail.plans.discrepancies import orphan_postings
from claimtrail.plans.reconciliation import parse_postings
from claimtrail.queries.books import ReconciliationPipeline


def instalment_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each claimed reference's balance using all of its postings, not just the first."""
    pipeline = ReconciliationPipeline(spark, data_dir)
    return settlement.instalment_balances(
        pipeline.claims, pipeline.tracking, pipeline.ledger_postings
    )


def allocate_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each posted amount across its folios pro rata by cost, exact to the cent."""
    pipeline = ReconciliationPipeline(spark, data_dir)
    return settlement.allocate_amounts(pipeline.claims, pipeline.followups)


def settle_oldest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match postings to claims, applying instalments to the oldest claims first (FIFO)."""
    pipeline = ReconciliationPipeline(spark, data_dir)
    return settlement.settle_oldest_first(
        pipeline.claims, pipeline.tracking, pipeline.ledger_postings
    )


def settlement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group folios connected by shared cases, references or clearing entries into settlements."""
    pipeline = ReconciliationPipeline(spark, data_dir)
    return settlement.settlement_groups(
        pipeline.tracking_rows, pipeline.ledger_postings
    )


def posting_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the root entry of each instalment, correction or credit, and its chain's net amount."""
    return settlement.posting_chain_roots(
        ReconciliationPipeline(spark, data_dir).ledger_postings
    )


def auto_match_by_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose one-to-one matches between open folios and orphan postings of the same amount."""
    return matching.match_by_amount(
        *_open_items(ReconciliationPipeline(spark, data_dir))
    )


def lump_sum_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphan postings with no single-folio match, and any set of open folios they settle."""
    folios, postings = matching.get_unmatched_items(
        *_open_items(ReconciliationPipeline(spark, data_dir))
    )
    return lump_sums.match_lump_sums(folios, postings, ["ledger_ref"])


def treasury_lump_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming treasury postings, each with any set of open folios it settles."""
    pipeline = ReconciliationPipeline(spark, data_dir)
    entries = parse_postings(ledger.get_latest_exports(pipeline.treasury_postings))
    postings = matching.eligible_orphan_postings(entries, *SOURCE_ORDER)
    folios = matching.open_folios(pipeline.claims, pipeline.followups)
    return lump_sums.match_lump_sums(folios, postings, SOURCE_ORDER)


def uncleared_recoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger items for claims that were posted but never cleared, and so may be unpaid."""
    pipeline = ReconciliationPipeline(spark, data_dir)
    return ledger.uncleared_recoveries(
        pipeline.claims, pipeline.tracking, pipeline.ledger_postings
    )


def _open_items(pipeline: ReconciliationPipeline) -> tuple[DataFrame, DataFrame]:
    orphans = orphan_postings(pipeline.claims, pipeline.tracking_rows, pipeline.ledger)
    return matching.open_folios(
        pipeline.claims, pipeline.followups
    ), matching.eligible_orphan_postings(orphans)
