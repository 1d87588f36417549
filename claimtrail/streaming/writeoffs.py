"""Streaming queries over write-off lines.

Forms are registered months after their reservation and every line must be counted, so there is no
watermark. Partial aggregation within partitions limits a hot key to one state update per task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimtrail.functions.dates import week_start
from claimtrail.functions.money import parse_money, total
from claimtrail.plans.claims import is_reserved_writeoff, prepare_claims
from claimtrail.settings import ClaimSettings
from claimtrail.sources.store import StoreTransaction
from claimtrail.streaming.sink import publish_batches


def start_claim_totals(
    writeoffs: DataFrame,
    folder: str,
    settings: ClaimSettings = ClaimSettings(),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the `claim_totals` table with the line count and total cost per week and carrier."""
    totals = (
        prepare_claims(writeoffs, settings)
        .groupBy(week_start("reserved_at").alias("week_start"), "carrier")
        .agg(F.count("*").alias("line_count"), total("cost").alias("cost"))
    )

    def process_batch(updates_df: DataFrame, txn: StoreTransaction) -> None:
        txn.upsert("claim_totals", updates_df, ["week_start", "carrier"])

    return publish_batches(totals, folder, process_batch, every)


def start_duplicate_alerts(
    writeoffs: DataFrame,
    folder: str,
    settings: ClaimSettings = ClaimSettings(),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the `alerts` table of duplicate (folio, upc) pairs with at least one reserved line.

    Counts only increase, so an alert can be updated but is never deleted.
    """
    is_reserved = is_reserved_writeoff(settings)
    alerts = (
        writeoffs.groupBy("folio", "upc")
        .agg(
            F.count("*").alias("pair_count"),
            F.count_if(is_reserved).alias("reserved_count"),
            total(parse_money("cost"), is_reserved).alias("reserved_cost"),
        )
        .filter((F.col("pair_count") > 1) & (F.col("reserved_count") > 0))
    )

    def process_batch(updates_df: DataFrame, txn: StoreTransaction) -> None:
        txn.upsert("alerts", updates_df, ["folio", "upc"])

    return publish_batches(alerts, folder, process_batch, every)
