"""Test queries on the raw sample files against a reference parser and SQL over the parsed rows."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from claimtrail.plans.claims import CLAIM_COLUMN_ROLES
from claimtrail.queries import audit, intake, reconciliation, returns, sql
from claimtrail.sources.layouts import LAYOUTS
from tests.support import odd_tables
from tests.support.files import CUTOFF_DATE, parse_sample_file
from tests.support.frames import assert_matches_sql, collect_multiset, connect_duckdb


@pytest.fixture(scope="module")
def files(sample_dir):
    return [
        file
        | dict(
            zip(
                ("status", "headers", "records"),
                parse_sample_file(file["kind"], file["content"]),
            )
        )
        for file in pq.read_table(f"{sample_dir}/cut_files.parquet").to_pylist()
    ]


def records(files, kind, cutoff_date=None):
    for file in files:
        if file["kind"] == kind and cutoff_date in (None, file["cut"]):
            headers = LAYOUTS[kind].headers
            if file["headers"].get(1) == "Cliente":
                headers |= {"party_id": "Cliente", "party_name": "Nombre de deudor"}
            for row_num, cells in file["records"].items():
                values = {
                    file["headers"].get(column): value
                    for column, value in cells.items()
                }
                lineage = dict(
                    path=file["path"],
                    source_file=file["path"],
                    cut=file["cut"],
                    source_row=row_num,
                )
                yield lineage | {
                    name: values.get(header) for name, header in headers.items()
                }


def write_source_tables(files, cutoff_date, tmp_path):
    kind_by_table = {
        "writeoff_lines": "writeoffs",
        "tracking_rows": "tracking",
        "ledger_postings": "ledger",
        "case_lines": "cases",
        "return_lines": "returns",
        "unsupported_returns": "unsupported",
    }
    tables = {
        name: list(records(files, kind, cutoff_date))
        for name, kind in kind_by_table.items()
    }
    return odd_tables.write(tmp_path / str(cutoff_date), tables)


def assert_matches_rows(result_df, expected_rows):
    expected = Counter(
        tuple(row[name] for name in result_df.columns) for row in expected_rows
    )
    assert expected
    assert collect_multiset(result_df) == expected


def test_file_statuses(spark, sample_dir, files, run):
    assert_matches_rows(intake.check_cut_files(spark, sample_dir, run), files)
    rejected_df = run.report("file_check").read("rejected_files")
    assert_matches_rows(
        rejected_df.dropna().drop("reason"), [f for f in files if f["status"] != "ok"]
    )


def test_landed_writeoffs(spark, sample_dir, files):
    landed_df = intake.land_writeoff_extracts(spark, sample_dir)
    assert landed_df.columns == ["path", "cut", "source_row", *CLAIM_COLUMN_ROLES]
    assert_matches_rows(landed_df, records(files, "writeoffs"))
    assert all("/cut=" in path for path in landed_df.inputFiles())


def test_landed_ledger(spark, sample_dir, files):
    assert_matches_rows(
        intake.land_ledger_folder(spark, sample_dir), records(files, "ledger")
    )


def test_landed_cells(spark, sample_dir, files):
    expected_cells = [
        file
        | dict(
            source_row=row,
            column_number=column,
            header=file["headers"].get(column),
            value=value,
        )
        for file in files
        if LAYOUTS[file["kind"]].workbook
        for row, values in file["records"].items()
        for column, value in values.items()
    ]
    assert_matches_rows(intake.land_workbook_cells(spark, sample_dir), expected_cells)


def test_preview_returns_first_five_rows_per_extract(spark, sample_dir, files):
    expected_rows = [
        row
        | {
            "position": position,
            "destination": row["destination"] and row["destination"].lower(),
        }
        for file in files
        for position, row in zip(range(1, 6), records([file], "writeoffs"))
    ]
    assert_matches_rows(intake.preview_extracts(spark, sample_dir), expected_rows)


def test_header_inventory(spark, sample_dir, files):
    accepted_counts = Counter(
        (file["cut"], file["kind"]) for file in files if file["status"] == "ok"
    )
    paths = defaultdict(set)
    non_null_counts = Counter()
    for file in files:
        for column, header in file["headers"].items():
            name = (
                f"F11_{header.upper()}" if file["kind"] == "cases" else header.lower()
            )
            paths[file["cut"], file["kind"], name].add(file["path"])
            non_null_counts[file["cut"], file["kind"], name] += sum(
                column in r for r in file["records"].values()
            )
    expected = [
        (*key, len(p), non_null_counts[key], len(p) == accepted_counts[key[:2]])
        for key, p in paths.items()
    ]
    assert collect_multiset(intake.header_inventory(spark, sample_dir)) == Counter(
        expected
    )


def test_reconciliation_and_audit_match_sql_for_cutoff(
    spark, sample_dir, files, run, tmp_path
):
    tables_dir = write_source_tables(files, CUTOFF_DATE, tmp_path)
    folios_df = reconciliation.reconcile_cut_folder(spark, sample_dir, run)
    assert_matches_sql(folios_df, tables_dir, sql.load_statement("reconcile_folios"))

    totals_df = audit.audit_cut_folder(spark, sample_dir, run)
    assert_matches_sql(totals_df, tables_dir, sql.load_statement("audit_totals"))
    for table, statement_name in {
        "audited": "audit_recovery",
        "repeated_cases": "repeated_case_numbers",
        "unclassified_statuses": "unclassified_statuses",
    }.items():
        assert_matches_sql(
            run.report("audit").read(table),
            tables_dir,
            sql.load_statement(statement_name),
        )


def test_return_counts_match_sql_for_cutoff(spark, sample_dir, files, tmp_path):
    counts_df = returns.returns_cut_folder(spark, sample_dir)
    assert_matches_sql(
        counts_df,
        write_source_tables(files, CUTOFF_DATE, tmp_path),
        sql.load_statement("unsupported_return_counts"),
    )


def test_backfill_matches_sql_for_all_cutoffs(spark, sample_dir, files, tmp_path):
    statement = sql.load_statement("folio_totals")
    expected = [
        (cutoff_date, *row)
        for cutoff_date in {file["cut"] for file in files}
        for row in connect_duckdb(write_source_tables(files, cutoff_date, tmp_path))
        .sql(statement)
        .fetchall()
    ]
    assert collect_multiset(reconciliation.backfill_cuts(spark, sample_dir)) == Counter(
        expected
    )
