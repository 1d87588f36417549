"""Queries on changes across successive tracking sheet snapshots and ledger exports."""

from pyspark.sql import DataFrame, SparkSession

from claimtrail.jobs import incremental
from claimtrail.plans import history
from claimtrail.queries.books import ReconciliationPipeline
from claimtrail.session import new_scratch_path


def upsert_tracking_cuts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert unprocessed cuts into the tracking table in `folder` and return the updated table."""
    snapshots = ReconciliationPipeline(spark, data_dir).tracking_history
    return incremental.merge_tracking_cuts(
        snapshots, folder or new_scratch_path(spark)
    ).read("tracking")


def merge_ledger_exports(
    spark: SparkSession, data_dir: str, folder: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge unprocessed export files into the ledger table in `folder` and return its entries."""
    postings = ReconciliationPipeline(spark, data_dir).ledger_postings
    store = incremental.merge_ledger_exports(
        postings, folder or new_scratch_path(spark), batches
    )
    return store.read("entries").drop("source_row")


def tracking_status_periods(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally update the history in `folder` and return each folio's status periods."""
    snapshots = ReconciliationPipeline(spark, data_dir).tracking_history
    return incremental.extend_status_history(
        snapshots, folder or new_scratch_path(spark)
    )


def tracking_cut_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inserts, deletes and updates in the tracking sheet between consecutive cuts."""
    snapshots = ReconciliationPipeline(spark, data_dir).tracking_history
    return history.cut_changes(snapshots, history.collect_cut_dates(snapshots))


def recovery_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report claimed cost moving between untracked, open and found across consecutive cuts."""
    pipeline = ReconciliationPipeline(spark, data_dir)
    snapshots = pipeline.tracking_history
    return history.recovery_movement(
        pipeline.claims,
        snapshots,
        pipeline.ledger,
        history.collect_cut_dates(snapshots),
    )


def status_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, per status, the probability that a folio reaches accounting within 12 cuts."""
    snapshots = ReconciliationPipeline(spark, data_dir).tracking_history
    return history.status_outlook(
        history.count_status_transitions(
            snapshots, history.collect_cut_dates(snapshots)
        )
    )
