"""Tests for reports across cutoff dates and for pass-through columns. All files are synthetic."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from claimtrail.jobs import audit, cuts
from claimtrail.operators.columns import get_expanded_columns
from claimtrail.queries.audit import (
    backfill_audits,
    product_line_matrix,
    report_changes,
)
from claimtrail.queries.reconciliation import carry_extra_columns
from claimtrail.sources import landing
from claimtrail.sources.reports import Run
from claimtrail.vocabulary import (
    AUDIT_AFTER_CUTOFF,
    AUDIT_PENDING,
    AUDIT_UNTRACKED,
    FOUND,
    NOT_FOUND,
    REMARK_OVERDUE,
)
from tests.support import example, odd_tables
from tests.support.files import CUTOFF_DATE, encode, create_raw_files_df
from tests.support.frames import (
    collect_multiset,
    with_read_counter,
    create_df,
    collect_rows,
)

EARLIER_CUTOFF_DATE = date(2022, 10, 7)


def build_raw_file_rows(files, cutoff_date):
    return [
        dict(path=f"{cutoff_date}/{path}", cut=cutoff_date, kind=kind, content=content)
        for path, (kind, content) in files.items()
    ]


def test_backfill_resumes_after_interruption_and_detects_changes(
    spark, tmp_path, stop_before_commit
):
    # At the earlier cutoff, folio 8 is absent, folio 30 is present and folio 7 has a lower cost.
    lines = [line for line in example.WRITEOFFS if line["folio"] not in ("7", "8")]
    lines += [
        example.WRITEOFFS[8] | {"cost": "5"},
        example.WRITEOFFS[0] | {"folio": "30"},
    ]
    earlier_files = {
        "bajas.csv": ("writeoffs", encode("writeoffs", lines)),
        "seguimiento.xlsx": ("tracking", encode("tracking", example.TRACKING[:6])),
        "partidas/a.xlsx": example.RAW_FILES["partidas/acreedores.xlsx"],
    }
    conflicting_cases = [*example.CASES, example.CASES[0] | {"case_state": "open"}]
    late_files = {
        "casos.csv": ("cases", encode("cases", conflicting_cases)),
        "bajas.csv": ("writeoffs", b""),
    }
    tables = {
        "cut_files": build_raw_file_rows(example.RAW_FILES, CUTOFF_DATE)
        + build_raw_file_rows(earlier_files, EARLIER_CUTOFF_DATE),
        "earlier_cut_files": build_raw_file_rows(late_files, EARLIER_CUTOFF_DATE),
    }
    data_dir = odd_tables.write(tmp_path / "data", tables)
    output_dir = str(tmp_path / "output")

    stop_before_commit(lambda draft: f"/audit/cut={CUTOFF_DATE}" in draft.root)
    with pytest.raises(InterruptedError):
        backfill_audits(spark, data_dir, output_dir)
    with pytest.raises(LookupError, match="no table 'audited'"):
        cuts.compare_reports(spark, output_dir, EARLIER_CUTOFF_DATE, CUTOFF_DATE)

    assert sorted(collect_rows(backfill_audits(spark, data_dir, output_dir))) == [
        (EARLIER_CUTOFF_DATE, 9, 5_400_005, 3_100_000, 0, 0, 1, 0),
        (CUTOFF_DATE, 9, 3_700_000, 3_000_000, 1, 0, 0, 4),
    ]
    assert sorted(collect_rows(report_changes(spark, data_dir, output_dir))) == [
        (
            CUTOFF_DATE,
            EARLIER_CUTOFF_DATE,
            "30",
            "removed",
            NOT_FOUND,
            None,
            AUDIT_UNTRACKED + REMARK_OVERDUE,
            None,
        )
        + (1_000_000, None),
        (
            CUTOFF_DATE,
            EARLIER_CUTOFF_DATE,
            "4",
            "changed",
            NOT_FOUND,
            NOT_FOUND,
            AUDIT_AFTER_CUTOFF,
            AUDIT_UNTRACKED,
        )
        + (500_000, 500_000),
        (
            CUTOFF_DATE,
            EARLIER_CUTOFF_DATE,
            "8",
            "added",
            None,
            NOT_FOUND,
            None,
            AUDIT_PENDING,
            None,
            900_000,
        ),
        (
            CUTOFF_DATE,
            EARLIER_CUTOFF_DATE,
            "9",
            "added",
            None,
            FOUND,
            None,
            None,
            None,
            0,
        ),
    ]

    run = Run(spark, output_dir, CUTOFF_DATE).last_complete("audit")
    assert run.report_or_newest("reconciliation").version == 1
    tables_before = run.report("audit").tables
    audit.publish_audit(run.report("audit").read("audited"), run)
    assert run.report("audit").tables == tables_before
    assert collect_rows(run.report("audit").read("shrinkage"), "folio") == [("9",)]


def test_backfill_decodes_files_for_missing_reports_in_one_pass(
    spark, run, monkeypatch, stop_before_commit
):
    kinds_per_call = []
    original_decode = landing.decode_files

    def decode_spy(files_df):
        kinds_per_call.append({kind for (kind,) in collect_rows(files_df, "kind")})
        return original_decode(files_df)

    monkeypatch.setattr(landing, "decode_files", decode_spy)
    malformed_files = {
        "bajas_2.csv": ("writeoffs", b""),
        "casos_2.csv": ("cases", encode("cases", []) + b";" * 30),
        "devoluciones_2.csv": ("returns", None),
    }
    no_cutoff_df = create_raw_files_df(
        spark, {"casos_3.csv": example.RAW_FILES["casos.csv"]}, cut=None
    )
    files_df = create_raw_files_df(spark, example.RAW_FILES | malformed_files).union(
        no_cutoff_df
    )

    stop_before_commit(lambda draft: "/unsupported_returns/" in draft.root)
    with pytest.raises(InterruptedError):
        cuts.backfill_audits(files_df, run.output, run.run_date)
    for _ in range(2):
        assert cuts.backfill_audits(files_df, run.output, run.run_date) == [CUTOFF_DATE]

    def get_quarantined_paths(report_name):
        tables = map(
            run.report(report_name).read, ("rejected_files", "overlong_records")
        )
        return [collect_rows(table, "path") for table in tables]

    assert get_quarantined_paths("reconciliation") == [[("bajas_2.csv",)], []]
    assert get_quarantined_paths("audit") == [[("casos_3.csv",)], [("casos_2.csv",)]]
    assert get_quarantined_paths("unsupported_returns") == [
        [("devoluciones_2.csv",)],
        [],
    ]
    assert kinds_per_call == [
        {kind for kind, _ in example.RAW_FILES.values()},
        {"returns", "unsupported"},
    ]


def test_backfill_aggregates_cases_audited_rows_and_returns_once(
    spark, run, monkeypatch
):
    read_counters = []
    original_case_totals = audit.audit.case_totals

    def case_totals_spy(case_lines_df):
        case_lines_df, counter = with_read_counter(case_lines_df)
        read_counters.append(counter)
        return original_case_totals(case_lines_df)

    monkeypatch.setattr(audit.audit, "case_totals", case_totals_spy)
    first_case = example.CASES[0]
    cases = [
        *example.CASES,
        first_case,
        first_case | {"case_state": "open"},
        first_case | {"case_id": None},
    ]
    returns = [*example.RETURNS, example.RETURNS[0], {"location_id": "101"}]
    files = example.RAW_FILES | {
        "casos.csv": ("cases", encode("cases", cases)),
        "devoluciones.csv": ("returns", encode("returns", returns)),
    }
    rejected_only_df = create_raw_files_df(
        spark, {"vacio.csv": ("cases", b"")}, EARLIER_CUTOFF_DATE
    )
    files = create_raw_files_df(spark, files).union(rejected_only_df)

    backfilled_dates = cuts.backfill_audits(files, run.output, run.run_date)
    totals_df = cuts.audit_totals(spark, run.output, backfilled_dates)
    assert sorted(collect_rows(totals_df)) == [
        (EARLIER_CUTOFF_DATE, 0, 0, 0, 0, 0, 0, 0),
        (CUTOFF_DATE, 10, 6_200_000, 3_000_000, 1, 0, 1, 5),
    ]
    assert sum(counter.value for counter in read_counters) == len(cases)
    assert not {"audited", "lines"} & {
        Path(path).parent.name for path in totals_df.inputFiles()
    }


@pytest.fixture
def stored_cuts(spark, run):
    """Publish reports for four cutoff dates and return the dates.

    Rows are given as (folio, ledger status, audit status). The last snapshot is empty.
    """
    unchanged_rows = [("same", FOUND, "a"), (None, FOUND, "a")]
    snapshots = [
        [
            *unchanged_rows,
            ("gap", FOUND, None),
            ("set", FOUND, "b"),
            ("set", FOUND, "a"),
        ],
        [
            *unchanged_rows,
            *unchanged_rows,
            ("set", FOUND, "a"),
            ("set", FOUND, None),
            ("new", NOT_FOUND, None),
        ],
        [
            *unchanged_rows,
            ("gap", FOUND, None),
            ("set", FOUND, "a"),
            ("new", FOUND, None),
        ],
        [],
    ]
    cutoff_dates = [date(2022, month, 1) for month in (1, 2, 3, 4)]
    schema = (
        "folio string, ledger_status string, audit_status string, cost decimal(28,2)"
    )
    for cutoff_date, rows in zip(cutoff_dates, snapshots):
        df = create_df(spark, [(*row, Decimal(1)) for row in rows], schema)
        for report_name, table_name in (
            ("reconciliation", "folios"),
            ("audit", "audited"),
        ):
            with Run(spark, run.output, cutoff_date).publishing(report_name) as draft:
                draft.write(table_name, df)
    return cutoff_dates


def test_report_changes_scans_each_table_once(spark, run, stored_cuts, capsys):
    cuts.report_changes(spark, run.output, stored_cuts).explain()
    assert capsys.readouterr().out.count("FileScan") == 2 * len(stored_cuts)


def test_report_changes_handles_gaps_duplicates_and_empty_reports(
    spark, run, stored_cuts
):
    first, second, third, fourth = stored_cuts
    assert sorted(
        collect_rows(cuts.report_changes(spark, run.output, stored_cuts[::-1]))
    ) == [
        (second, first, "gap", "removed", FOUND, None, None, None, 1, None),
        (second, first, "new", "added", None, NOT_FOUND, None, None, None, 1),
        (second, first, "set", "changed", FOUND, FOUND, "a; b", "a", 2, 2),
        (third, second, "gap", "added", None, FOUND, None, None, None, 1),
        (third, second, "new", "changed", NOT_FOUND, FOUND, None, None, 1, 1),
        (fourth, third, "gap", "removed", FOUND, None, None, None, 1, None),
        (fourth, third, "new", "removed", FOUND, None, None, None, 1, None),
        (fourth, third, "same", "removed", FOUND, None, "a", None, 1, None),
        (fourth, third, "set", "removed", FOUND, None, "a", None, 1, None),
    ]
    reverse_diff_df = cuts.compare_reports(spark, run.output, third, first)
    assert sorted(collect_rows(reverse_diff_df, "cut", "folio", "change")) == [
        (first, "new", "removed"),
        (first, "set", "changed"),
    ]
    assert cuts.compare_reports(spark, run.output, first, first).isEmpty()
    assert cuts.report_changes(spark, run.output, [first]).isEmpty()


def test_extra_columns_pass_through_to_detail_and_returns(spark, tmp_path, run):
    def encode_with_extra_columns(kind, rows, *line_suffixes):
        lines = encode(kind, rows).decode().splitlines()
        return (
            kind,
            "".join(
                f"{line};{suffix}\n"
                for line, suffix in zip(lines, line_suffixes, strict=True)
            ).encode(),
        )

    claim = example.WRITEOFFS[0]
    non_claim = example.WRITEOFFS[-1]
    headers = "Nº `int.`;COST;void;TNOTAS;rare;"
    files = {
        "a": encode_with_extra_columns(
            "writeoffs", [claim, non_claim], headers, "1;2;;n;;x", ";;;;r;"
        ),
        "b": encode_with_extra_columns(
            "writeoffs", [claim | {"quantity": "3"}], "cost", "NA "
        ),
        "c": encode_with_extra_columns(
            "returns", example.RETURNS[::4], "Nota;nota;void", "é;;NA", "no;no;"
        ),
        "d": example.RAW_FILES["sin_documentos.xlsx"],
    }
    data_dir = odd_tables.write(
        tmp_path / "data", {"cut_files": build_raw_file_rows(files, CUTOFF_DATE)}
    )
    assert sorted(collect_rows(carry_extra_columns(spark, data_dir, run))) == [
        ("detail", f"{CUTOFF_DATE}/a", 2, "COST", "2"),
        ("detail", f"{CUTOFF_DATE}/a", 2, "Nº `int.`", "1"),
        ("detail", f"{CUTOFF_DATE}/b", 2, "QF04_SHIP", "3"),
        ("detail", f"{CUTOFF_DATE}/b", 2, "cost", "NA "),
        ("returns", f"{CUTOFF_DATE}/c", 2, "Nota", "é"),
    ]
    extra_columns = get_expanded_columns(run.report("reconciliation").read("detail"))
    assert list(extra_columns) == ["COST_", "Nº `int.`", "QF04_SHIP", "cost__", "rare"]
    assert collect_multiset(
        run.report("unsupported_returns").read("other_filled_counts")
    ) == {
        ("TIENDA", "Nota", 1): 1,
        ("TIENDA", "nota", 0): 1,
        ("TIENDA", "void", 0): 1,
    }


def test_wide_matrix_is_published_in_three_variants(spark, tmp_path, run):
    data_dir = odd_tables.write(tmp_path / "data", example.TABLES)
    wide_df = product_line_matrix(spark, data_dir, run=run)
    assert collect_rows(
        wide_df, "position", "claim_label", "cost_feb", "cost_waiting", "cost_total"
    ) == [
        (1, "Jan $2M", 2_500_000, None, 2_500_000),
        (2, "Nov $0M", None, 500_000, 500_000),
        (3, "Total", 2_500_000, 500_000, 3_000_000),
    ]
    report = run.report("product_line_j11")
    without_totals_df = report.read("wide_matrix_without_totals")
    display_df = report.read("wide_matrix_display")
    assert (without_totals_df.count(), without_totals_df.columns) == (
        2,
        wide_df.columns[:-1],
    )
    assert display_df.columns[3:] == ["Feb $2M", "En espera $0M", "Total"]
    assert ("Nov", 2, "Nov $0M", None, "$ 500,000", "$ 500,000") in collect_rows(
        display_df
    )
