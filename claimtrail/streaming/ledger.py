"""Streaming jobs for ledger exports, which arrive late and out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimtrail.functions.money import parse_money, total
from claimtrail.operators.rows import SOURCE_ORDER
from claimtrail.plans.reconciliation import filter_with_reference, parse_postings
from claimtrail.session import cached
from claimtrail.sources import landing
from claimtrail.sources.store import StoreTransaction
from claimtrail.streaming.sink import publish_batches


def start_ledger_landing(
    files: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends ledger rows to `postings` and invalid files to `rejected_files`."""

    def process_batch(batch_df: DataFrame, store: StoreTransaction) -> None:
        with cached(landing.decode_files(batch_df)) as blocks:
            store.append("postings", landing.land_records(blocks, "ledger"))
            store.append("rejected_files", landing.rejected_files(blocks))

    return publish_batches(
        files.filter(F.col("kind") == "ledger"), folder, process_batch, every
    )


def landed_totals(postings: DataFrame) -> DataFrame:
    """Compute ledger control totals (file count, posting count, amount) by cut and posting type."""
    return postings.groupBy("cut", "posting_type").agg(
        F.count_distinct("path").alias("file_count"),
        F.count("*").alias("posting_count"),
        total(parse_money("amount")).alias("amount"),
    )


def start_first_postings(
    postings: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts the first posting per ledger reference into `first_postings`.

    Postings are ordered by source file and row, regardless of arrival time.
    """
    first_posting = F.min_by(
        F.struct("posted_at", "amount", "posting_type", *SOURCE_ORDER),
        F.struct(*SOURCE_ORDER),
    )
    first_postings_df = (
        filter_with_reference(postings)
        .groupBy("ledger_ref")
        .agg(first_posting.alias("first"), (F.count("*") - 1).alias("discarded_count"))
        .select("ledger_ref", "first.*", "discarded_count")
    )

    def process_batch(batch_df: DataFrame, store: StoreTransaction) -> None:
        store.upsert("first_postings", batch_df, ["ledger_ref"])

    return publish_batches(
        parse_postings(first_postings_df), folder, process_batch, every
    )
