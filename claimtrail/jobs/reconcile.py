"""Reconcile a cut, publish its exception tables and control totals, and backfill multiple cuts."""

import operator
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtrail import vocabulary
from claimtrail.functions.dates import day_literal
from claimtrail.functions.money import TOTAL, total
from claimtrail.jobs.intake import decode_cut, land_blocks
from claimtrail.operators.columns import collect_map_keys, expand_map
from claimtrail.operators.rows import union_by_name
from claimtrail.plans import audit, controls, quality, reconciliation
from claimtrail.plans.claims import prepare_claims
from claimtrail.plans.history import collect_cut_dates
from claimtrail.session import run_concurrently, materialize
from claimtrail.settings import ClaimSettings
from claimtrail.sources.extracts import decode_extract
from claimtrail.sources.reports import Run
from claimtrail.sources.store import StoreTransaction, Store

REPORT = "reconciliation"
KINDS = ("tracking", "closures", "ledger", "writeoffs")

# Control table stages whose total cost must match.
BALANCED_STAGES = ("claims", "detail", "folios", "documents")


class ControlTotalError(RuntimeError):
    """Raised when the total cost differs between the claims and a report table."""


def reconcile_cut(
    files: DataFrame,
    run: Run,
    settings: ClaimSettings = ClaimSettings(),
    extract: str | None = None,
    loaded: DataFrame | None = None,
    decoded: DataFrame | None = None,
) -> Store:
    """Reconcile the run's cut from its raw files and publish the `reconciliation` report.

    Besides the tables from `publish_reconciliation`, the report contains the inputs as read
    (`input_ledger` is not deduplicated by reference), the reject tables and `unreadable_values`.
    Each claim in the detail table also has its source `path` and `source_row`, and any extra
    columns of the extract that are not entirely empty.

    To replace the cut's write-off files, pass `extract`, the path to a text extract of any size, or
    `loaded`, a table written by `intake.load_extract`. For `decoded`, see `intake.decode_cut`.
    """
    other_kinds = [kind for kind in KINDS if kind != "writeoffs"]
    kinds = other_kinds if loaded is not None else KINDS
    blocks = decode_cut(files, run.cut, other_kinds if extract else kinds, decoded)
    if extract:
        blocks = union_by_name(
            blocks, decode_extract(run.spark, extract, "writeoffs", run.cut)
        )
    with run.publishing(REPORT) as report:
        tracking_rows, closures, postings, *landed_writeoffs = land_blocks(
            blocks, kinds, report
        )
        writeoffs = landed_writeoffs[0] if landed_writeoffs else loaded
        _reconcile_landed(
            report, writeoffs, tracking_rows, closures, postings, settings
        )
    return report


def reconcile_extract(
    extract: str,
    tracking_rows: DataFrame,
    closures: DataFrame,
    postings: DataFrame,
    run: Run,
    settings: ClaimSettings = ClaimSettings(),
) -> Store:
    """Like `reconcile_cut`, but take a write-off extract of any size and other inputs as tables."""
    blocks = decode_extract(run.spark, extract, "writeoffs", run.cut)
    with run.publishing(REPORT) as report:
        (writeoffs,) = land_blocks(blocks, ["writeoffs"], report)
        _reconcile_landed(
            report, writeoffs, tracking_rows, closures, postings, settings
        )
    return report


def publish_reconciliation(
    claims: DataFrame, followups: DataFrame, closures: DataFrame, run: Run
) -> Store:
    """Publish the `reconciliation` report: `detail`, `folios`, `documents` and any exceptions."""
    lines = reconciliation.reconcile_lines(claims, followups, closures)
    with run.publishing(REPORT) as report:
        _write_reconciliation(report, lines, closures)
    return report


def publish_closure_comparison(
    claims: DataFrame, closures: DataFrame, run: Run
) -> Store:
    """Publish the `closure_comparison` report: all `compared` rows and any exceptions."""
    with run.publishing("closure_comparison") as report:
        compared = report.write(
            "compared", reconciliation.compare_closures(claims, closures)
        )
        unmatched_closures = compared.filter(
            F.col("closure_match") == vocabulary.CLOSURE_WITHOUT_CLAIM
        )
        report.write_all(
            if_any={
                "claims_without_closure": _filter_claims_without_closure(
                    compared
                ).select(*claims.columns),
                "closures_without_claim": unmatched_closures.select(*closures.columns),
            }
        )
    return report


def publish_tracking_comparison(
    claims: DataFrame, tracking: DataFrame, run: Run
) -> Store:
    """Publish the `tracking_comparison` report: all `compared` rows and any exceptions."""
    with run.publishing("tracking_comparison") as report:
        compared = report.write(
            "compared", reconciliation.compare_tracking(claims, tracking)
        )
        report.write_all(if_any=_get_tracking_exceptions(compared))
    return report


def publish_controls(
    writeoffs: DataFrame,
    followups: DataFrame,
    case_totals: DataFrame,
    run: Run,
    settings: ClaimSettings = ClaimSettings(),
) -> Store:
    """Publish the `controls` report with row counts and costs for all `stages`, then validate it.

    The claims, detail and folio totals are each derived from the write-offs by a separate code
    path, so they cross-check each other instead of matching by construction.
    """
    claims = prepare_claims(writeoffs, settings)
    folios = materialize(reconciliation.reconcile_folios(claims, followups))
    tables = {
        "detail": reconciliation.reconcile_lines(claims, followups),
        "folios": folios,
        "documents": reconciliation.summarize_documents(folios),
        "audited": audit.audit(folios, case_totals),
    }
    stages = union_by_name(
        controls.filter_stage_totals(writeoffs, settings), controls.table_totals(tables)
    )
    with run.publishing("controls") as report:
        report.write("stages", stages)
    check_balance(report.read("stages"))
    return report


def check_balance(stages: DataFrame) -> None:
    """Raise `ControlTotalError` unless all `BALANCED_STAGES` have the same total cost."""
    stage_totals = stages.filter(F.col("stage").isin(*BALANCED_STAGES))
    costs = {row.stage: row.cost for row in stage_totals.collect()}
    if len({costs.get(stage) for stage in BALANCED_STAGES}) > 1:
        raise ControlTotalError(f"Cost differs between stages: {costs}")


def backfill(
    files: DataFrame,
    output: str,
    run_date: date,
    settings: ClaimSettings = ClaimSettings(),
    parallel_cuts: int = 3,
) -> list[Run]:
    """Reconcile every cut of `files` that has no published report yet; return a run for each cut.

    A report's manifest marks its cut as complete. After an interruption, the next call skips
    completed cuts regardless of their run date and reprocesses the rest from scratch.
    """
    spark = files.sparkSession

    def ensure_reconciled(cut: date) -> Run:
        run = Run(spark, output, cut, run_date)
        if completed_run := run.last_complete(REPORT):
            return completed_run
        reconcile_cut(files, run, settings)
        return run

    return run_concurrently(
        spark, ensure_reconciled, collect_cut_dates(files), parallel_cuts
    )


def read_published_totals(spark: SparkSession, runs: Sequence[Run]) -> DataFrame:
    """Aggregate the runs' published folios into counts and total cost per cut and ledger status."""
    schema = f"cut date, ledger_status string, folio string, cost {TOTAL}"
    tables = [
        run.report(REPORT).read("folios").withColumn("cut", day_literal(run.cut))
        for run in runs
    ]
    return (
        union_by_name(spark.createDataFrame([], schema).limit(0), *tables)
        .groupBy("cut", "ledger_status")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("folio").alias("folio_count"),
            total("cost").alias("cost"),
        )
    )


def _reconcile_landed(
    report: StoreTransaction,
    writeoffs: DataFrame,
    tracking_rows: DataFrame,
    closures: DataFrame,
    postings: DataFrame,
    settings: ClaimSettings,
) -> None:
    # Write-offs are scanned twice, for the profile and the detail. Other steps reuse the profile.
    records = writeoffs.withColumnRenamed("source_file", "path")
    profile = materialize(quality.profile_writeoffs(records, settings))

    def write_unreadable_values() -> None:
        weighted_postings = postings.withColumn("count", F.lit(1))
        tables = {"writeoff_lines": profile, "ledger_postings": weighted_postings}
        invalid_rows = {
            name: quality.unreadable_rows(df, name) for name, df in tables.items()
        }
        report.write(
            "unreadable_values", quality.unreadable_values(invalid_rows, "count")
        )

    def write_results() -> None:
        followups = reconciliation.join_tracking_to_ledger(
            reconciliation.prepare_tracking(tracking_rows),
            reconciliation.prepare_ledger(postings),
        )
        passthrough_columns = (*settings.extra_columns, "path", "source_row", "others")
        claims = prepare_claims(
            records, replace(settings, extra_columns=passthrough_columns)
        )
        populated_headers = collect_map_keys(
            profile.filter(F.isnotnull("header")), F.create_map("header", "count")
        )
        claim_counts = (
            profile.filter("is_claim")
            .groupBy("folio")
            .agg(F.sum("count").alias("count"))
        )
        lines = reconciliation.reconcile_lines(
            claims, followups, closures, claim_counts
        )
        _write_reconciliation(
            report,
            expand_map(lines, "others", populated_headers),
            closures,
            claim_counts,
        )

    run_concurrently(
        report.spark, operator.call, [write_results, write_unreadable_values]
    )


def _write_reconciliation(
    report: StoreTransaction,
    lines: DataFrame,
    closures: DataFrame,
    claimed: DataFrame | None = None,
) -> None:
    # Only the detail table needs the joins. The rest come from narrow scans of written tables.
    detail = report.write("detail", lines)
    if claimed is None:
        claimed = detail.filter(F.col("closure_match") == vocabulary.CLAIM_WITH_CLOSURE)

    def write_summaries() -> None:
        folios = report.write("folios", reconciliation.summarize_folios(detail))
        report.write("documents", reconciliation.summarize_documents(folios))

    def write_exceptions() -> None:
        exceptions = {
            "claims_without_closure": _filter_claims_without_closure(detail).drop(
                *reconciliation.MATCH_COLUMNS
            ),
            "closures_without_claim": reconciliation.closures_without_claim(
                closures, claimed
            ),
        }
        report.write_all(if_any=exceptions | _get_tracking_exceptions(detail))

    run_concurrently(report.spark, operator.call, [write_summaries, write_exceptions])


def _filter_claims_without_closure(compared: DataFrame) -> DataFrame:
    return compared.filter(F.col("closure_match") == vocabulary.CLAIM_WITHOUT_CLOSURE)


def _get_tracking_exceptions(compared: DataFrame) -> dict[str, DataFrame]:
    match_status = F.col("tracking_match")
    return {
        "claims_without_tracking": compared.filter(
            match_status == vocabulary.CLAIM_WITHOUT_TRACKING
        ),
        "tracking_without_claim": compared.filter(
            match_status == vocabulary.TRACKING_WITHOUT_CLAIM
        ),
    }
