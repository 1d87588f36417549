"""End-to-end tests for the CLI commands, run against the local filesystem."""

import csv
from datetime import date

import pytest

from claimtrail.cli import main
from claimtrail.sources.store import Store
from claimtrail.vocabulary import AUDIT_AFTER_CUTOFF, AUDIT_UNTRACKED
from tests.support import example, odd_tables
from tests.support.files import encode
from tests.support.frames import collect_rows


@pytest.fixture
def command(spark, monkeypatch, capsys):
    """Run a CLI command with the test SparkSession and return its stdout and stderr."""
    monkeypatch.setattr("claimtrail.cli.build_session", lambda: spark)

    def run_command(*args):
        main([str(arg) for arg in args])
        return "".join(capsys.readouterr())

    return run_command


@pytest.fixture
def inputs(tmp_path):
    for path, (_, content) in example.RAW_FILES.items():
        file = tmp_path / "input" / "221104" / path.replace("bajas", "extract")
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content)
    (tmp_path / "input" / "221104" / "casos_vacio.csv").touch()
    return ["--input", tmp_path / "input", "--pattern", "writeoffs=extract"]


@pytest.fixture
def dated(run):
    return ["--output", run.output, "--cut", run.cut, "--run-date", run.run_date]


def test_pipeline_from_raw_files_to_exported_matrix(
    command, inputs, dated, run, tmp_path
):
    assert "folios\t" in command("reconcile", *inputs, *dated)
    assert "4400000.00" in command("backfill", *inputs, "--output", run.output)
    command("audit", *inputs, *dated)
    later_run_args = [*dated, "--run-date", "2022-11-09"]
    command(
        "export",
        "recovery",
        "matrix",
        *later_run_args,
        "--fill",
        "--to",
        tmp_path / "export",
    )

    (file,) = (tmp_path / "export").glob("*.csv")
    header, january_row, *_ = csv.reader(file.read_text().splitlines(), delimiter=";")
    assert header == [
        "claim_month",
        "position",
        "claim_label",
        "feb_22",
        "apr_22",
        "pending",
    ]
    assert january_row == ["Jan", "1", "Jan $2M", "2500000.00", "0.00", "0.00"]

    command("product-line", "j11", *dated)
    totals_df = (
        run.report("product_line_j11").read("matrix").filter("claim_month = 'Total'")
    )
    assert dict(collect_rows(totals_df, "ledger_label", "display")) == {
        "Feb $2M": "$ 2,500,000",
        "En espera $0M": "$ 500,000",
        "Total": "$ 3,000,000",
    }


def test_check_and_returns_commands(command, inputs, dated, run):
    assert "rejected_files lists 1 finding" in command("check", *inputs, *dated)
    rejected_df = run.report("file_check").read("rejected_files")
    assert collect_rows(rejected_df, "path", "status") == [
        ("221104/casos_vacio.csv", "unreadable")
    ]
    command("returns", *inputs, *dated)
    assert run.report("unsupported_returns").read("lines").count() == 4


def test_unknown_cutoff_date_exits_without_output(command, inputs, tmp_path):
    with pytest.raises(SystemExit, match="no files for the cut 2022-11-05"):
        command(
            "reconcile", *inputs, "--output", tmp_path / "output", "--cut", "2022-11-05"
        )
    assert not (tmp_path / "output").exists()


def test_watch_ingests_only_new_workbooks(spark, command, inputs, tmp_path):
    command("watch", *inputs, "--output", tmp_path / "ledger")
    exports_dir = tmp_path / "input" / "221104" / "partidas"
    (exports_dir / "late.xlsx").write_bytes(
        (exports_dir / "acreedores.xlsx").read_bytes()
    )
    command("watch", *inputs, "--output", tmp_path / "ledger")
    postings_df = Store(spark, str(tmp_path / "ledger")).read("postings")
    assert postings_df.count() == 2 * len(example.LEDGER)


def test_query_and_copy_commands(spark, command, sample_dir, tmp_path):
    assert "Servientrega" in command(
        "query", "carrier_rule_coverage", "--data", sample_dir
    )
    command(
        "query",
        "carrier_rule_coverage",
        "--data",
        sample_dir,
        "--to",
        tmp_path / "rules",
    )
    path_option = f"path={tmp_path}/rules"
    command(
        "copy",
        "parquet",
        "rules",
        "--option",
        path_option,
        "--output",
        tmp_path / "copy",
    )
    assert Store(spark, str(tmp_path / "copy")).read("rules").count() == 15


def test_query_persists_tables_in_output_dir(spark, command, odd_dir, tmp_path):
    for _ in range(2):
        command(
            "query", "tracking_status_periods", "--data", odd_dir, "--output", tmp_path
        )
    store = Store(spark, str(tmp_path))
    assert (store.version, store.tables) == (1, ["closed_periods", "open_periods"])


def test_reconcile_accepts_raw_or_preloaded_extract(
    command, inputs, dated, run, tmp_path
):
    extract_path = tmp_path / "large.csv"
    table_path = tmp_path / "writeoff_lines.parquet"
    extract_path.write_bytes(encode("writeoffs", example.WRITEOFFS[4:6]) + b";" * 30)
    assert "overlong_records lists 1" in command(
        "load", "writeoffs", extract_path, "--to", table_path
    )
    assert "Agil cargo" in command("query", "prepare_claims", "--data", tmp_path)
    for source_args in (["--extract", extract_path], ["--loaded", table_path]):
        command("reconcile", *inputs, *dated, *source_args)
        claims_df = (
            run.report("reconciliation").read("detail").dropna(subset="source_row")
        )
        assert sorted(collect_rows(claims_df, "folio", "source_row")) == [
            ("3", 2),
            ("4", 3),
        ]


def test_audit_query_uses_cut_option_as_cutoff_date(command, tmp_path):
    cutoff_date = date(2022, 10, 7)
    files = [
        dict(path=p, cut=cutoff_date, kind=k, content=c)
        for p, (k, c) in example.RAW_FILES.items()
    ]
    data_dir = odd_tables.write(tmp_path / "data", {"cut_files": files})
    output = command(
        "query", "audit_cut_folder", "--data", data_dir, "--cut", cutoff_date
    )
    assert AUDIT_AFTER_CUTOFF in output and AUDIT_UNTRACKED not in output
