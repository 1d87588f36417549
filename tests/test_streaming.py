"""Test that streaming results match batch results despite restarts, failures and batch replays."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from claimtrail.functions.dates import week_start
from claimtrail.functions.money import parse_money, total
from claimtrail.plans import history, losses
from claimtrail.plans.claims import folio_costs
from claimtrail.queries.books import ReconciliationPipeline
from claimtrail.sources.store import StoreTransaction, Store, publishing
from claimtrail.streaming import ledger, tracking, writeoffs
from claimtrail.streaming.sink import read_arrivals
from tests.support import example, odd_tables
from tests.support.files import CUTOFF_DATE
from tests.support.frames import collect_multiset, collect_rows, create_source_df


@pytest.fixture
def books(spark, odd_dir):
    return ReconciliationPipeline(spark, odd_dir)


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch, stop_before_commit):
    """Provide a function that streams tables to a job in three random batches and returns its store.

    The job is restarted for each batch. A failure is injected just after the second batch commits
    and just before the third commits. The job is retried after each failure.
    """
    store_dir = str(tmp_path / "store")

    def stop_after_commit():
        original_commit = StoreTransaction.commit

        def commit_then_fail(txn):
            monkeypatch.setattr(StoreTransaction, "commit", original_commit)
            original_commit(txn)
            raise InterruptedError

        monkeypatch.setattr(StoreTransaction, "commit", commit_then_fail)

    def run_batches(start_query, **tables):
        def process_available():
            streams = [
                read_arrivals(spark, str(tmp_path / name), name) for name in tables
            ]
            start_query(*streams, store_dir).awaitTermination()

        fault_injectors = [
            None,
            stop_after_commit,
            lambda: stop_before_commit(lambda txn: True),
        ]
        for batch_index, inject_fault in enumerate(fault_injectors):
            for name, rows in tables.items():
                batch_rows = random.Random(0).sample(rows, len(rows))[
                    batch_index :: len(fault_injectors)
                ]
                (tmp_path / name).mkdir(exist_ok=True)
                batch_table = pa.Table.from_pylist(batch_rows, odd_tables.SCHEMAS[name])
                pq.write_table(batch_table, tmp_path / name / f"{batch_index}.parquet")
            if inject_fault:
                inject_fault()
                with pytest.raises(StreamingQueryException, match="InterruptedError"):
                    process_available()
            process_available()
        return Store(spark, store_dir)

    return run_batches


def collect_dicts(df):
    return df.toArrow().to_pylist()


def test_claim_totals(books, deliver):
    store = deliver(
        writeoffs.start_claim_totals, writeoff_lines=collect_dicts(books.writeoff_lines)
    )
    weekly_groups = books.claims.groupBy(week_start("reserved_at"), "carrier")
    assert collect_multiset(store.read("claim_totals")) == collect_multiset(
        weekly_groups.agg(F.count("*"), total("cost"))
    )


def test_duplicate_alerts(books, deliver):
    store = deliver(
        writeoffs.start_duplicate_alerts,
        writeoff_lines=collect_dicts(books.writeoff_lines),
    )
    duplicate_groups = losses.duplicate_lines(books.writeoff_lines).groupBy(
        "folio", "upc", "pair_count"
    )
    assert collect_multiset(store.read("alerts")) == collect_multiset(
        duplicate_groups.agg(F.count("*"), total(parse_money("cost")))
    )


def test_first_postings(books, deliver):
    postings = collect_dicts(books.ledger_postings)
    first_postings_df = deliver(
        ledger.start_first_postings, ledger_postings=postings
    ).read("first_postings")
    assert collect_multiset(
        first_postings_df, *first_postings_df.columns[:-1]
    ) == collect_multiset(books.ledger, *first_postings_df.columns[:-1])
    posting_counts = Counter(
        p["ledger_ref"].replace("-", "")
        for p in postings
        if p["ledger_ref"] is not None
    )
    discarded_counts = dict(
        collect_rows(first_postings_df, "ledger_ref", "discarded_count")
    )
    assert discarded_counts == {
        reference: count - 1 for reference, count in posting_counts.items()
    }


def test_reference_matches(books, deliver):
    tracking_rows = collect_dicts(books.tracking_rows)
    postings = collect_dicts(books.ledger_postings)
    store = deliver(
        tracking.start_reference_matches,
        tracking_rows=tracking_rows,
        ledger_postings=postings,
    )
    expected = {
        (row["folio"], posting["source_file"], posting["source_row"])
        for row in tracking_rows
        for posting in postings
        if None not in (row["folio"], row["ledger_ref"], posting["ledger_ref"])
        and row["ledger_ref"].replace("-", "") == posting["ledger_ref"].replace("-", "")
    }
    assert collect_multiset(
        store.read("matches"), "folio", "source_file", "source_row"
    ) == Counter(expected)


def test_folio_states(books, deliver):
    def start_query(snapshots_df, store_dir):
        return tracking.start_folio_states(
            snapshots_df, books.claims, books.ledger, store_dir
        )

    store = deliver(start_query, tracking_history=collect_dicts(books.tracking_history))
    merged_df = history.upsert_tracking_entries(
        None, books.tracking_history, odd_tables.CUTOFF_DATES[-1]
    )
    latest_rows = collect_rows(
        merged_df, "folio", "last_cut", "tracking_status", "ledger_ref"
    )
    entries = {folio: entry for folio, *entry in latest_rows}
    posted_refs = {
        row["ledger_ref"]
        for row in collect_dicts(books.ledger)
        if row["amount"] is not None
    }
    expected = [
        (
            (
                folio,
                cost,
                *entries[folio],
                "found" if entries[folio][2] in posted_refs else "open",
            )
            if folio in entries
            else (folio, cost, None, None, None, "untracked")
        )
        for folio, cost in collect_rows(folio_costs(books.claims))
    ]
    assert {row[-1] for row in expected} == {"found", "open", "untracked"}
    assert collect_multiset(store.read("folio_states")) == Counter(expected)


def test_ledger_landing_is_exactly_once_and_quarantines_corrupt_files(deliver):
    _, valid_workbook = example.RAW_FILES["partidas/acreedores.xlsx"]
    files = [
        dict(path=f"{n}.xlsx", cut=CUTOFF_DATE, kind="ledger", content=valid_workbook)
        for n in range(6)
    ]
    # Add a deliberately truncated workbook and a non-ledger file.
    files += [
        files[0] | dict(path="broken", content=valid_workbook[:99]),
        files[0] | dict(kind="tracking"),
    ]
    store = deliver(ledger.start_ledger_landing, cut_files=files)
    assert set(collect_rows(ledger.landed_totals(store.read("postings")))) == {
        (CUTOFF_DATE, "DR", 6, 18, 6 * 2_601_004),
        (CUTOFF_DATE, "KG", 6, 12, 6 * 1_800_000),
    }
    assert collect_rows(store.read("rejected_files"), "path", "status") == [
        ("broken", "unreadable")
    ]


def test_rejects_new_checkpoint_when_store_has_committed_batches(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    with publishing(spark, store_dir) as txn:
        txn.notes["last_batch"] = 7
    source_df = create_source_df(spark, "writeoff_lines", example.WRITEOFFS)
    source_df.write.parquet(str(tmp_path / "lines"))
    stream_df = read_arrivals(spark, str(tmp_path / "lines"), "writeoff_lines")
    with pytest.raises(StreamingQueryException, match="does not belong"):
        writeoffs.start_claim_totals(stream_df, store_dir).awaitTermination()
