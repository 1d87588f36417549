"""Read source tables as streams and commit each micro-batch to a store exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from claimtrail.plans.claims import CLAIM_COLUMN_ROLES
from claimtrail.plans.reconciliation import POSTING_FIELDS, TRACKING_FIELDS
from claimtrail.session import STREAM_DEFAULTS, set_missing_configs
from claimtrail.sources.store import StoreTransaction, Store, publishing


def _string_columns_ddl(*names: str) -> str:
    return ", ".join(f"{name} string" for name in names)


_SOURCE_COLUMNS_DDL = "source_file string, source_row long"

# Read schema for each source table, limited to the columns that the streaming jobs use.
SCHEMAS = {
    "writeoff_lines": _string_columns_ddl(*CLAIM_COLUMN_ROLES),
    "tracking_rows": f"{_string_columns_ddl('folio', *TRACKING_FIELDS)}, {_SOURCE_COLUMNS_DDL}",
    "tracking_history": f"cut date, {_string_columns_ddl('folio', *TRACKING_FIELDS)}, {_SOURCE_COLUMNS_DDL}",
    "ledger_postings": f"{_string_columns_ddl('ledger_ref', *POSTING_FIELDS)}, {_SOURCE_COLUMNS_DDL}",
    "cut_files": "path string, cut date, kind string, content binary",
}


def read_arrivals(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from `folder` and its subfolders, using the schema for `table`."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Include late-arriving files. By default, Spark ignores files over a week older than the newest.
    return reader.option("maxFileAge", "36500d").parquet(folder)


def publish_batches(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, StoreTransaction], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` to write each micro-batch's new or updated rows.

    `every` is the trigger interval, such as '5 minutes'. If omitted, the query processes all
    available data and stops. The checkpoint is kept in the store's folder, so a restart resumes
    from it. Each batch ID is committed together with its rows, making batch replays idempotent.
    """
    spark = stream.sparkSession
    set_missing_configs(spark, STREAM_DEFAULTS)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = Store(spark, folder).notes.get("last_batch", -1)
        if batch_id not in (last_batch_id, last_batch_id + 1):
            raise RuntimeError(
                f"The checkpoint in {folder} does not belong to its tables."
            )
        if batch_id == last_batch_id:
            # Consume the replayed batch, since Spark only saves state as its rows are processed.
            batch_df.write.format("noop").mode("append").save()
            return
        with publishing(spark, folder, keep=True) as store:
            process_batch(batch_df, store)
            store.notes["last_batch"] = batch_id

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder.rstrip('/')}/_checkpoint")
        .foreachBatch(commit_batch)
        .trigger(**trigger)
        .start()
    )
