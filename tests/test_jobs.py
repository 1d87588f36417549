"""Tests for job outputs and job behavior on reruns, interruptions and invalid input.

The malformed files and values are synthetic test data.
"""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimtrail.jobs import audit, exchange, incremental, intake, listings, reconcile
from claimtrail.operators.columns import SchemaError, get_expanded_columns
from claimtrail.plans.product_lines import lines_with_states
from claimtrail.plans.reconciliation import reconcile_lines
from claimtrail.queries import sql
from claimtrail.queries.books import ReconciliationPipeline
from claimtrail.settings import ClaimSettings
from claimtrail.sources.store import Store
from tests.support import example
from tests.support.files import encode, create_raw_files_df
from tests.support.frames import (
    assert_matches_sql,
    collect_multiset,
    with_read_counter,
    create_df,
    collect_rows,
    create_source_df,
)
from tests.support.odd_tables import CUTOFF_DATES


def test_cut_publishes_report_exceptions_and_input_tables(spark, run):
    invalid_files = {
        "bajas_2.csv": ("writeoffs", encode("writeoffs", []) + b";" * 30),
        "partidas/~$lock.xlsx": ("ledger", b"\x07clerk"),
    }
    report = reconcile.reconcile_cut(
        create_raw_files_df(spark, example.RAW_FILES | invalid_files), run
    )
    assert {name: report.read(name).count() for name in report.tables} == {
        "detail": 10,
        "folios": 9,
        "documents": 8,
        "claims_without_closure": 7,
        "closures_without_claim": 1,
        "claims_without_tracking": 3,
        "tracking_without_claim": 1,
        "input_writeoffs": 13,
        "input_tracking": 8,
        "input_closures": 4,
        "input_ledger": 5,
        "rejected_files": 1,
        "overlong_records": 1,
        "unreadable_values": 1,
    }

    next_day_run = replace(run, run_date=date(2022, 11, 6))
    audited_df = audit.audit_cut(
        create_raw_files_df(spark, example.RAW_FILES), next_day_run
    ).read("audited")
    recovery_report = audit.publish_recovery_report(audited_df, next_day_run)
    assert recovery_report.tables == [
        "cost_by_status",
        "matrix",
        "matrix_totals",
        "month_by_month",
        "reference_balances",
    ]
    assert (
        recovery_report.read("cost_by_status").first().audit_status
        == "FELE encontrada en SAP"
    )
    stored_df = next_day_run.report("audit").read("audited")
    assert ("6", "Apr-22") in collect_rows(stored_df, "folio", "ledger_month")


def create_loaded_lines_df(spark, lines, others_expr="map()"):
    """Create write-off lines in the format returned by `intake.load_extract`."""
    lineage_cols = {"source_file": F.lit("bajas.csv"), "source_row": F.lit(2)}
    others_col = F.expr(others_expr).cast("map<string,string>")
    return create_source_df(spark, "writeoff_lines", lines).withColumns(
        lineage_cols | {"others": others_col}
    )


def test_reconciliation_reads_writeoffs_twice_and_skips_detail_for_closures(
    spark, run, monkeypatch
):
    input_paths = []
    original_fn = reconcile.reconciliation.closures_without_claim

    def record_input_paths(closures_df, claims_df):
        input_paths.extend(claims_df.inputFiles())
        return original_fn(closures_df, claims_df)

    monkeypatch.setattr(
        reconcile.reconciliation, "closures_without_claim", record_input_paths
    )
    loaded_df, read_counter = with_read_counter(
        create_loaded_lines_df(spark, example.WRITEOFFS)
    )
    report = reconcile.reconcile_cut(
        create_raw_files_df(spark, example.RAW_FILES), run, loaded=loaded_df
    )
    assert read_counter.value == 2 * len(example.WRITEOFFS)
    assert not [path for path in input_paths if "/detail/" in path]
    assert collect_rows(report.read("closures_without_claim"), "folio") == [("21",)]


@pytest.mark.parametrize("folio", ["folio", "notes"])
def test_reconciliation_counts_null_folios_duplicates_and_malformed_lines(
    spark, run, folio
):
    claim = example.WRITEOFFS[0] | {"folio": None}
    malformed = claim | {
        folio: "1",
        "upc": "damaged",
        "cost": "1,5",
        "registered_at": "ayer",
    }
    non_claim = claim | {folio: "21", "upc": "other", "cause": None, "cost": "1,5"}
    lines = [claim, claim, claim | {folio: "1"}, malformed, malformed, non_claim, {}]
    others_expr = """CASE upc
        WHEN 'damaged' THEN map('a', '1', 'b', '2', 'void', NULL)
        WHEN 'other' THEN map('rare', '3') END"""
    closures = [*example.CLOSURES, example.CLOSURES[0] | {"folio": None}]
    files = example.RAW_FILES | {
        "cierres.xlsx": ("closures", encode("closures", closures))
    }
    settings = ClaimSettings(columns={"folio": folio})
    report = reconcile.reconcile_cut(
        create_raw_files_df(spark, files),
        run,
        settings,
        loaded=create_loaded_lines_df(spark, lines, others_expr),
    )
    assert sorted(collect_rows(report.read("unreadable_values"))) == [
        ("writeoff_lines", "cost", "1,5", 3),
        ("writeoff_lines", "registered_at", "ayer", 2),
    ]
    detail_df = report.read("detail")
    assert list(get_expanded_columns(detail_df)) == ["a", "b", "rare"]
    assert collect_multiset(detail_df.dropna(subset="upc"), "folio") == {
        (None,): 2,
        ("1",): 3,
    }
    assert collect_multiset(report.read("tracking_without_claim"), "folio") == {
        (n,): 1 for n in "236789"
    }
    assert collect_rows(report.read("closures_without_claim"), "folio") == [("21",)]


def test_empty_writeoffs_leave_all_charged_closures_unmatched(spark, run):
    files_df = create_raw_files_df(spark, example.RAW_FILES)
    report = reconcile.reconcile_cut(
        files_df, run, loaded=create_loaded_lines_df(spark, [])
    )
    assert collect_multiset(report.read("closures_without_claim"), "folio") == {
        ("1",): 2,
        ("21",): 1,
    }
    assert report.read("unreadable_values").isEmpty()


def test_audit_requires_prior_reconciliation(spark, run):
    with pytest.raises(LookupError, match="no table 'folios'"):
        audit.audit_cut(create_raw_files_df(spark, example.RAW_FILES), run)


def test_rerun_drops_stale_exceptions_and_preserves_other_runs(spark, run):
    closures_df = create_source_df(spark, "closure_rows", example.CLOSURES)
    other_run = replace(run, run_date=date(2022, 11, 4))
    for job_run in (other_run, run):
        reconcile.publish_closure_comparison(
            create_df(spark, [("2",)], "folio string"), closures_df, job_run
        )
    reconcile.publish_closure_comparison(
        create_df(spark, [("1",), ("21",)], "folio string"), closures_df, run
    )
    assert run.report("closure_comparison").tables == ["compared"]
    assert (
        other_run.report("closure_comparison").read("closures_without_claim").count()
        == 3
    )


def test_backfill_reprocesses_only_incomplete_cut(spark, run, stop_before_commit):
    writeoff_files = {"old/bajas.csv": example.RAW_FILES["bajas.csv"]}
    files_df = create_raw_files_df(spark, example.RAW_FILES).union(
        create_raw_files_df(spark, writeoff_files, date(2022, 10, 7))
    )
    stop_before_commit(lambda draft: "cut=2022-11-04" in draft.root)
    with pytest.raises(InterruptedError):
        reconcile.backfill(files_df, run.output, date(2022, 11, 5))
    assert run.last_complete(reconcile.REPORT) is None

    runs = reconcile.backfill(files_df, run.output, date(2022, 11, 6))
    assert [job_run.run_date.day for job_run in runs] == [5, 6]
    assert sorted(collect_rows(reconcile.read_published_totals(spark, runs))) == [
        (date(2022, 10, 7), "No encontrado en SAP", 8, 8, 6_700_000),
        (date(2022, 11, 4), "Encontrado en SAP", 5, 5, 4_400_000),
        (date(2022, 11, 4), "No encontrado en SAP", 4, 4, 2_300_000),
    ]


def test_control_total_check_fails_on_one_cent_difference(spark):
    costs = dict.fromkeys(reconcile.BALANCED_STAGES, Decimal(5)) | {
        "audited": Decimal(9)
    }
    schema = "stage string, cost decimal(28,2)"
    reconcile.check_balance(create_df(spark, costs.items(), schema))
    with pytest.raises(reconcile.ControlTotalError, match="4.99"):
        reconcile.check_balance(
            create_df(spark, (costs | {"folios": Decimal("4.99")}).items(), schema)
        )


def test_strict_validation_fails_after_quarantining_rows(spark, run):
    lines_df = create_source_df(spark, "writeoff_lines", example.WRITEOFFS)
    with pytest.raises(
        intake.UnreadableValuesError, match="writeoff_lines.cost holds '1,5'"
    ):
        intake.validate_values({"writeoff_lines": lines_df}, run, strict=True)
    (row,) = run.report("validation").read("quarantined_writeoff_lines").collect()
    assert (row.folio, row.problems[0].reason) == ("22", "unreadable money")

    intake.validate_values(
        {"writeoff_lines": lines_df.filter("folio <> '22'")}, run, strict=True
    )
    with pytest.raises(SchemaError, match="writeoff_lines lacks .*reserved_at"):
        intake.validate_values({"writeoff_lines": lines_df.drop("reserved_at")}, run)


def test_pruning_derives_location_before_dropping_source_columns(spark, run):
    lines_df = create_source_df(spark, "writeoff_lines", example.WRITEOFFS)
    pruned_df = intake.prune_writeoffs(lines_df, run).read("lines")
    assert pruned_df.columns == [
        "folio",
        "type_code",
        "state_code",
        "cause",
        "destination",
        "reserved_at",
        "upc",
        "cost",
        "product_line",
        "location",
    ]
    assert collect_multiset(pruned_df, "location") == {
        ("101 - Norte",): 10,
        ("9951 - Centro",): 2,
        (None,): 1,
    }


def test_returns_are_counted_by_location_type(spark, run):
    counts_df = listings.check_returns_cut(
        create_raw_files_df(spark, example.RAW_FILES), run
    ).read("filled_counts")
    columns = ["location_type", "line_count", "location_id_count", "cost_count"]
    assert sorted(collect_rows(counts_df, *columns)) == [
        ("CD", 1, 1, 0),
        ("OTROS", 2, 1, 2),
        ("TIENDA", 1, 1, 1),
    ]


def test_product_line_report_does_not_duplicate_lines(spark, odd_dir, run):
    pipeline = ReconciliationPipeline(spark, odd_dir)
    detail_df = reconcile_lines(pipeline.claims, pipeline.followups)
    lines_df = lines_with_states(
        detail_df.filter("product_line = 'j11'"), pipeline.cases
    )
    report = audit.publish_product_line_report(pipeline.claims, lines_df, "j11", run)
    totals_df = report.read("cost_by_product_line").filter("product_line = 'j11'")
    assert collect_rows(
        report.read("lines").agg(F.count("*"), F.sum("cost"))
    ) == collect_rows(totals_df, "line_count", "cost")
    for table_name in ("cost_by_state", "cost_by_status"):
        costs = collect_rows(report.read(table_name).orderBy("position"), "cost")
        assert len(costs) > 1 and costs == sorted(costs, reverse=True)


def test_read_filled_table_ignores_column_name_case(spark, run):
    with run.publishing("earlier") as report:
        report.write(
            "detail",
            create_df(spark, [("nan", 0), ("NaN", 1)], "FOLIO string, Cost int"),
        )
    restored_df = exchange.read_filled_table(run, "earlier", "detail")
    assert set(collect_rows(restored_df, "folio", "cost")) == {(None, 0), ("NaN", 1)}


def test_tracking_merge_is_order_independent_and_resumable(
    spark, odd_dir, tmp_path, stop_before_commit
):
    snapshots_df = ReconciliationPipeline(spark, odd_dir).tracking_history
    store_dir = str(tmp_path)
    incremental.merge_tracking_cuts(
        intake.filter_by_cut(snapshots_df, CUTOFF_DATES[-1]), store_dir
    )
    stop_before_commit(lambda draft: draft.version == 3)
    with pytest.raises(InterruptedError):
        incremental.merge_tracking_cuts(snapshots_df, store_dir)
    incremental.merge_tracking_cuts(snapshots_df, store_dir)

    store = incremental.merge_tracking_cuts(snapshots_df, store_dir)
    assert store.version == len(CUTOFF_DATES)
    assert_matches_sql(
        store.read("tracking"), odd_dir, sql.load_statement("upsert_tracking_cuts")
    )
    assert collect_multiset(store.read("quarantine")) == collect_multiset(
        snapshots_df.filter("folio IS NULL")
    )


def test_ledger_merge_is_order_independent_and_idempotent(
    spark, odd_dir, tmp_path, stop_before_commit
):
    postings_df = ReconciliationPipeline(spark, odd_dir).ledger_postings
    store_dir = str(tmp_path)
    incremental.merge_ledger_exports(postings_df.filter("source_file = 'a'"), store_dir)
    stop_before_commit(lambda draft: True)
    with pytest.raises(InterruptedError):
        incremental.merge_ledger_exports(postings_df, store_dir)
    incremental.merge_ledger_exports(postings_df, store_dir)

    store = incremental.merge_ledger_exports(postings_df, store_dir, batches=5)
    assert store.version == 2
    entries_df = store.read("entries").drop("source_row")
    assert_matches_sql(entries_df, odd_dir, sql.load_statement("merge_ledger_exports"))
    assert collect_multiset(store.read("quarantine")) == collect_multiset(
        postings_df.filter("entry_id IS NULL")
    )


def test_status_history_extends_without_rewriting_closed_periods(
    spark, odd_dir, tmp_path
):
    snapshots_df = ReconciliationPipeline(spark, odd_dir).tracking_history
    store_dir = str(tmp_path)
    incremental.extend_status_history(
        snapshots_df.filter(F.col("cut").isin(CUTOFF_DATES[:2])), store_dir
    )
    closed_paths = Store(spark, store_dir).paths("closed_periods")
    incremental.extend_status_history(
        intake.filter_by_cut(snapshots_df, CUTOFF_DATES[2]), store_dir
    )

    periods_df = incremental.extend_status_history(snapshots_df, store_dir)
    assert_matches_sql(
        periods_df, odd_dir, sql.load_statement("tracking_status_periods")
    )
    assert Store(spark, store_dir).paths("closed_periods")[:1] == closed_paths
    with pytest.raises(ValueError, match="older than the history"):
        incremental.extend_status_history(
            snapshots_df.withColumn("cut", F.lit(date(2022, 1, 1))), store_dir
        )
