"""Update tables incrementally as new cuts and exports arrive.

Each step commits its data and its progress marker atomically, so a job can be interrupted at
any point and safely rerun.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtrail.jobs.intake import filter_by_cut
from claimtrail.operators.joins import having_match, lacking_match
from claimtrail.operators.rows import union_by_name
from claimtrail.plans import history, ledger
from claimtrail.session import materialize
from claimtrail.sources.store import Store, publishing


def merge_tracking_cuts(snapshots_df: DataFrame, store_dir: str) -> Store:
    """Upsert each cut's tracking sheet snapshot into `tracking`, skipping cuts already merged.

    Rows with a null folio are appended to `quarantine`.
    """
    spark = snapshots_df.sparkSession
    merged_cuts = set(
        map(date.fromisoformat, Store(spark, store_dir).notes.get("merged_cuts", []))
    )
    for cut in sorted(set(history.collect_cut_dates(snapshots_df)) - merged_cuts):
        merged_cuts.add(cut)
        snapshot_df = filter_by_cut(snapshots_df, cut)
        with publishing(spark, store_dir, keep=True) as store:
            current_df = store.read("tracking") if "tracking" in store.tables else None
            store.write(
                "tracking",
                history.upsert_tracking_entries(
                    current_df, snapshot_df, max(merged_cuts)
                ),
            )
            store.append("quarantine", snapshot_df.filter(F.isnull("folio")))
            store.notes["merged_cuts"] = sorted(map(date.isoformat, merged_cuts))
    if not merged_cuts:
        # No cuts yet: publish an empty table so readers don't have to handle a missing one.
        with publishing(spark, store_dir) as store:
            store.write(
                "tracking",
                history.upsert_tracking_entries(None, snapshots_df, date.min),
            )
    return Store(spark, store_dir)


def extend_status_history(snapshots_df: DataFrame, store_dir: str) -> DataFrame:
    """Add unprocessed cuts to the stored status history and return all of its periods.

    Ended periods go to the append-only `closed_periods`; only `open_periods` is rewritten. A new
    cut older than the last processed one is rejected because it would change closed periods.
    """
    spark = snapshots_df.sparkSession
    store = Store(spark, store_dir)
    processed_cuts = [date.fromisoformat(cut) for cut in store.notes.get("cuts", [])]
    new_cuts = [
        cut
        for cut in history.collect_cut_dates(snapshots_df)
        if cut not in processed_cuts
    ]
    if processed_cuts and new_cuts and new_cuts[0] < processed_cuts[-1]:
        raise ValueError(
            f"Cut {new_cuts[0]} is older than the history, which ends at {processed_cuts[-1]}."
        )
    if new_cuts or not store.version:
        with publishing(spark, store_dir, keep=True) as store:
            open_periods_df = store.read("open_periods") if processed_cuts else None
            periods_df = materialize(
                history.status_periods(snapshots_df, new_cuts, open_periods_df)
            )
            store.append("closed_periods", periods_df.filter(F.isnotnull("valid_to")))
            store.write("open_periods", periods_df.filter(F.isnull("valid_to")))
            store.notes["cuts"] = [cut.isoformat() for cut in processed_cuts + new_cuts]
    return union_by_name(store.read("closed_periods"), store.read("open_periods"))


def merge_ledger_exports(
    postings_df: DataFrame, store_dir: str, batches: int = 1
) -> Store:
    """Upsert the export files not yet listed in `loaded_files` into the `entries` table.

    Files are loaded in up to `batches` batches, each of which writes only the affected entries.
    Rows with a null entry ID are appended to `quarantine`.
    """
    spark = postings_df.sparkSession
    store = Store(spark, store_dir)
    files_df = postings_df.select("source_file").distinct()
    if store.version:
        files_df = lacking_match(files_df, store.read("loaded_files"), ["source_file"])
    batch_id_col = F.pmod(F.hash("source_file"), F.lit(batches))
    files_df = materialize(files_df)
    pending_batches = files_df.agg(F.sort_array(F.collect_set(batch_id_col))).first()[0]
    if not pending_batches and not store.version:
        # Run one empty batch to create the tables so readers don't have to handle missing ones.
        pending_batches = [0]

    for batch_id in pending_batches:
        in_batch = batch_id_col == batch_id
        batch_df = having_match(postings_df.filter(in_batch), files_df, ["source_file"])
        with publishing(spark, store_dir, keep=True) as store:
            entries_df = ledger.merge_versions(ledger.entry_versions(batch_df))
            if "entries" in store.tables:
                entries_df = ledger.merge_versions(
                    union_by_name(entries_df, store.read("entries", among=batch_df))
                )
            store.upsert("entries", entries_df, ["entry_id"])
            store.append("quarantine", batch_df.filter(F.isnull("entry_id")))
            store.append("loaded_files", files_df.filter(in_batch))
    return store
