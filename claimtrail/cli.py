"""The command line: one command for each job that is run on a schedule."""

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimtrail import queries
from claimtrail.jobs import audit, cuts, exchange, intake, listings, reconcile
from claimtrail.operators.columns import get_expanded_columns
from claimtrail.plans.audit import case_totals
from claimtrail.plans.product_lines import lines_with_states
from claimtrail.session import build_session, new_scratch_path, working_files
from claimtrail.settings import CAMPAIGN_CUT, AuditSettings, ClaimSettings
from claimtrail.sources import delimited, external, folders
from claimtrail.sources.layouts import LAYOUTS
from claimtrail.sources.reports import Run
from claimtrail.sources.store import Store
from claimtrail.streaming.ledger import start_ledger_landing


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in `argv`."""
    args = _build_parser().parse_args(argv)
    spark = build_session()
    with working_files(spark):
        args.command(spark, args)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of `claimtrail.queries`, by name."""
    modules = [
        importlib.import_module(f"{queries.__name__}.{found.name}")
        for found in pkgutil.iter_modules(queries.__path__)
        if not found.ispkg
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check that a cut's files are readable and have their sheets and headers."""
    _print_report_warnings(
        intake.check_files(_read_cut_files(spark, args), _run(spark, args))
    )


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Match a cut's claims with closures, tracking sheet and ledger."""
    files = _read_cut_files(spark, args)
    run = _run(spark, args)
    loaded = spark.read.parquet(args.loaded) if args.loaded else None
    _print_report_warnings(
        reconcile.reconcile_cut(
            files, run, _build_claim_settings(args), args.extract, loaded
        )
    )


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Audit a reconciled cut, and report on its recovery."""
    run = _run(spark, args)
    report = audit.audit_cut(
        _read_cut_files(spark, args), run, _build_audit_settings(args)
    )
    _print_report_warnings(report)
    _print_report_warnings(audit.publish_recovery_report(report.read("audited"), run))


def _product_line(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report on the recovery of one product line of an audited cut."""
    run = _run(spark, args)
    detail = run.report_or_newest(reconcile.REPORT).read("detail")
    cases = case_totals(run.report_or_newest(audit.REPORT).read("input_cases"))
    own = detail.filter(detail.product_line == args.name).drop(
        *get_expanded_columns(detail)
    )
    lines = lines_with_states(own, cases, _build_audit_settings(args))
    report = audit.publish_product_line_report(detail, lines, args.name, run)
    _print_report_warnings(
        audit.publish_product_line_matrix(report.read("lines"), args.name, run)
    )


def _returns(spark: SparkSession, args: argparse.Namespace) -> None:
    """List a cut's merchandise returns that lack supporting documents."""
    _print_report_warnings(
        listings.check_returns_cut(_read_cut_files(spark, args), _run(spark, args))
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reconcile every cut that has no report yet."""
    files = _read_all_files(spark, args)
    runs = reconcile.backfill(
        files, args.output, args.run_date, _build_claim_settings(args)
    )
    totals = reconcile.read_published_totals(spark, runs).orderBy(
        "cut", "ledger_status"
    )
    totals.show(2 * len(runs), truncate=False)


def _backfill_audits(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish every cut's missing reconciliation, audit, recovery report and returns check."""
    settings = _build_claim_settings(args), AuditSettings(aged_until=args.aged_until)
    done = cuts.backfill_audits(
        _read_all_files(spark, args), args.output, args.run_date, *settings
    )
    cuts.audit_totals(spark, args.output, done).orderBy("cut").show(
        len(done), truncate=False
    )


def _changes(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folios whose status differs between the stored reports of two cuts."""
    _write_or_show(
        cuts.compare_reports(spark, args.output, args.previous_cut, args.cut), args
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land ledger workbooks as they are dropped into the input folders."""
    files = folders.watch_cut_folders(spark, args.input, _get_file_patterns(args))
    start_ledger_landing(files, args.output, args.every).awaitTermination()


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a table of a report as delimited text that spreadsheets open."""
    rows = _run(spark, args).report_or_newest(args.report).read(args.table)
    (exchange.export_filled if args.fill else delimited.write_export)(rows, args.to)


def _copy(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy a whole table from any source that Spark can read."""
    external.copy_table(spark, args.source, dict(args.option), args.output, args.table)
    _print_report_warnings(Store(spark, args.output))


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn a text extract of any size into a source table."""
    for name, folder in intake.load_extract(
        spark, args.path, args.kind, args.to
    ).items():
        print(name, folder, sep="\t")
        _warn_on_findings(name, spark.read.parquet(folder))


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of source tables."""
    query = get_named_queries()[args.name]
    args.output = args.output or new_scratch_path(spark)
    places = {"run": _run(spark, args), "folder": args.output}
    taken = inspect.signature(query).parameters
    result = query(
        spark, args.data, **{name: places[name] for name in places if name in taken}
    )
    _write_or_show(result, args)


def _build_parser() -> argparse.ArgumentParser:
    day = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    pairs = {"type": _pair, "action": "append", "default": []}
    options = {
        "--input": {
            "required": True,
            "help": "folder with one subfolder per cut, like 221104",
        },
        "--pattern": {
            **pairs,
            "metavar": "KIND=REGEX",
            "help": "how paths of that kind start",
        },
        "--output": {"required": True, "help": "folder that holds the results"},
        "--cut": {**day, "required": True, "help": "date of the snapshot"},
        "--run-date": {**day, "default": date.today(), "help": "default: today"},
        "--since": {
            **day,
            "default": ClaimSettings.since,
            "help": "first day of claims",
        },
        "--cutoff": {**day, "help": "last day that the sheet covers; default: the cut"},
        "--aged-until": {
            **day,
            "default": AuditSettings.aged_until,
            "help": "last overdue day",
        },
        "--to": {"help": "new folder for the result as Parquet; default: print it"},
        "--rows": {"type": int, "default": 50, "help": "how many rows to print"},
    }
    dated = ("--output", "--cut", "--run-date")
    on_files = ("--input", "--pattern")

    parser = argparse.ArgumentParser(prog="claimtrail")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, *shared: str) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_").replace("_", "-")
        summary = command.__doc__
        added = commands.add_parser(name, help=summary, description=summary)
        added.set_defaults(command=command)
        for option in shared:
            added.add_argument(option, **options[option])
        return added

    add(_check, *on_files, *dated)
    writeoffs = add(
        _reconcile, *on_files, *dated, "--since"
    ).add_mutually_exclusive_group()
    writeoffs.add_argument(
        "--extract", help="take the write-offs from this text file of any size"
    )
    writeoffs.add_argument(
        "--loaded", help="take them from this table that `load` wrote"
    )
    add(_audit, *on_files, *dated, "--cutoff", "--aged-until")
    add(_product_line, *dated, "--cutoff", "--aged-until").add_argument(
        "name", help="like j11"
    )
    add(_returns, *on_files, *dated)
    add(_backfill, *on_files, "--output", "--run-date", "--since")
    add(
        _backfill_audits, *on_files, "--output", "--run-date", "--since", "--aged-until"
    )
    comparing = add(_changes, "--output", "--cut", "--to", "--rows")
    comparing.add_argument(
        "--previous-cut", **day, required=True, help="the cut to compare with"
    )
    watching = add(_watch, *on_files, "--output")
    watching.add_argument(
        "--every", help="like '5 minutes'; default: catch up, then stop"
    )

    exporting = add(_export, *dated)
    exporting.add_argument("report")
    exporting.add_argument("table")
    exporting.add_argument("--to", required=True, help="new folder for the text files")
    exporting.add_argument(
        "--fill", action="store_true", help="write placeholders for nulls"
    )

    copying = add(_copy, "--output")
    copying.add_argument("source", help="name of a Spark data source, like jdbc or orc")
    copying.add_argument("table", help="name of the copy")
    copying.add_argument(
        "--option", **pairs, metavar="KEY=VALUE", help="option of the source"
    )

    loading = add(_load)
    loading.add_argument(
        "kind", choices=[kind for kind in LAYOUTS if not LAYOUTS[kind].workbook]
    )
    loading.add_argument("path", help="a file, or a folder of files")
    loading.add_argument("--to", required=True, help="new folder for the Parquet table")

    querying = add(_query, "--run-date", "--to", "--rows")
    querying.add_argument("name", choices=sorted(get_named_queries()), metavar="NAME")
    querying.add_argument("--data", required=True, help="folder with the source tables")
    querying.add_argument(
        "--output", help="folder for the tables that the query publishes"
    )
    querying.add_argument(
        "--cut", **day, default=CAMPAIGN_CUT, help="date of the snapshot"
    )
    return parser


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _build_claim_settings(args: argparse.Namespace) -> ClaimSettings:
    return ClaimSettings(since=args.since)


def _build_audit_settings(args: argparse.Namespace) -> AuditSettings:
    return AuditSettings(cutoff=args.cutoff or args.cut, aged_until=args.aged_until)


def _get_file_patterns(args: argparse.Namespace) -> dict[str, str]:
    return {**folders.KIND_PATTERNS, **dict(args.pattern)}


def _read_all_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return folders.read_cut_folders(spark, args.input, _get_file_patterns(args))


def _read_cut_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    files = folders.read_cut_folders(
        spark, args.input, _get_file_patterns(args), args.cut
    )
    if files.dropna(subset="cut").isEmpty():
        raise SystemExit(f"{args.input} holds no files for the cut {args.cut}.")
    return files


def _run(spark: SparkSession, args: argparse.Namespace) -> Run:
    return Run(spark, args.output, args.cut, args.run_date)


def _print_report_warnings(store: Store) -> None:
    for name in store.tables:
        print(name, *store.paths(name), sep="\t")
    for name in ("rejected_files", "overlong_records", "unreadable_values"):
        if name in store.tables:
            _warn_on_findings(name, store.read(name))


def _warn_on_findings(name: str, findings: DataFrame) -> None:
    if count := findings.count():
        print(f"Warning: {name} lists {count} finding(s).", file=sys.stderr)


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.to:
        result.write.parquet(args.to)
    else:
        result.show(args.rows, truncate=False)
