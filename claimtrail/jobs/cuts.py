"""Backfill the reports for every cut and compare stored reports across cuts."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimtrail import vocabulary
from claimtrail.functions.dates import day_literal
from claimtrail.functions.money import TOTAL, zero_if_null, total
from claimtrail.jobs import audit, listings, reconcile
from claimtrail.jobs.intake import decode_cut
from claimtrail.operators.rows import union_by_name
from claimtrail.plans.history import collect_cut_dates
from claimtrail.session import run_concurrently
from claimtrail.settings import AuditSettings, ClaimSettings
from claimtrail.sources.reports import Run
from claimtrail.sources.store import Store

_TOTALS_SCHEMA = f"cut date, origin string, audit_status string, case_id string, row_count bigint, cost {TOTAL}"
_CHANGES_SCHEMA = (
    "cut date, previous_cut date, folio string, change string, old_ledger_status string, "
    "new_ledger_status string, old_audit_status string, new_audit_status string, "
    f"old_cost {TOTAL}, new_cost {TOTAL}"
)


def backfill_audits(
    files_df: DataFrame,
    output_dir: str,
    run_date: date,
    claim_settings: ClaimSettings = ClaimSettings(),
    audit_settings: AuditSettings = AuditSettings(),
    parallel_cuts: int = 3,
) -> list[date]:
    """Publish any missing reports for each cut in `files_df` and return the cut dates.

    The four reports are the reconciliation, the audit (with the cut as its cutoff), the recovery
    report and the returns check. Each is published atomically, so a rerun resumes with the report
    that was interrupted. The input files for a cut's missing reports are decoded together.
    """
    spark = files_df.sparkSession
    cuts = collect_cut_dates(files_df)

    def backfill_cut(cut: date) -> None:
        run = Run(spark, output_dir, cut, run_date)
        pending_jobs = [
            job
            for job in (reconcile, audit, listings)
            if not run.last_complete(job.REPORT)
        ]
        kinds = [kind for job in pending_jobs for kind in job.KINDS]
        decoded_df = decode_cut(files_df, cut, kinds) if pending_jobs else None
        if reconcile in pending_jobs:
            reconcile.reconcile_cut(files_df, run, claim_settings, decoded=decoded_df)
        if audit in pending_jobs:
            audit.audit_cut(
                files_df, run, replace(audit_settings, cutoff=cut), decoded_df
            )
        if not run.last_complete(audit.RECOVERY_REPORT):
            audit.publish_recovery_report(
                run.report_or_newest(audit.REPORT).read("audited"), run
            )
        if listings in pending_jobs:
            listings.check_returns_cut(files_df, run, decoded_df)

    run_concurrently(spark, backfill_cut, cuts, parallel_cuts)
    return cuts


def audit_totals(
    spark: SparkSession, output_dir: str, cuts: Sequence[date]
) -> DataFrame:
    """Return one row per cut with summary metrics from its latest audit and returns check.

    Uses the totals stored in the reports to avoid rescanning the audited rows and return lines.
    """

    def read_cut_metrics(cut: date) -> DataFrame:
        audit_report = _get_latest_report(spark, output_dir, cut, audit.REPORT)
        returns_report = _get_latest_report(spark, output_dir, cut, listings.REPORT)
        tables = {
            "audited": audit_report.read("totals").select(
                "audit_status", "row_count", "cost"
            ),
            "shrinkage": audit_report.read("shrinkage").select("cost"),
            "repeated_cases": audit_report.read("repeated_cases").select("case_id"),
            "returns": returns_report.read("filled_counts").select(
                F.col("line_count").alias("row_count")
            ),
            "cut": spark.range(1).select(),
        }
        tagged_dfs = [
            df.withColumn("origin", F.lit(name)) for name, df in tables.items()
        ]
        return union_by_name(*tagged_dfs).withColumn("cut", day_literal(cut))

    def sum_row_counts(condition: Column) -> Column:
        return zero_if_null(F.sum(F.when(condition, F.col("row_count"))))

    is_audited = F.col("origin") == "audited"
    is_shrinkage = F.col("origin") == "shrinkage"
    is_recovered = (
        F.col("audit_status").isin(*vocabulary.RECOVERED_STATUSES).eqNullSafe(True)
    )
    return (
        union_by_name(
            spark.createDataFrame([], _TOTALS_SCHEMA).limit(0),
            *map(read_cut_metrics, cuts),
        )
        .groupBy("cut")
        .agg(
            sum_row_counts(is_audited).alias("audited_rows"),
            total("cost", where=is_recovered).alias("recovered_cost"),
            total("cost", where=is_audited & ~is_recovered).alias("pending_cost"),
            F.count_if(is_shrinkage).alias("shrinkage_rows"),
            total("cost", where=is_shrinkage).alias("shrinkage_cost"),
            F.count_distinct("case_id").alias("repeated_cases"),
            sum_row_counts(F.col("origin") == "returns").alias("unsupported_lines"),
        )
    )


def compare_reports(
    spark: SparkSession,
    output_dir: str,
    previous_cut: date,
    cut: date,
    *later_cuts: date,
) -> DataFrame:
    """Return the folios 'added', 'removed' or 'changed' between the latest reports of two cuts.

    A folio has changed if its ledger status or its set of audit statuses differs; cost is included
    but not compared. Rows with a null folio are excluded. Each cut in `later_cuts` is compared
    with the cut passed before it, and every report is read only once.
    """
    cut_dates = [previous_cut, cut, *later_cuts]

    def read_folio_statuses(cut_index: int, cut_date: date) -> DataFrame:
        folios_df = _get_latest_report(
            spark, output_dir, cut_date, reconcile.REPORT
        ).read("folios")
        audited_df = _get_latest_report(spark, output_dir, cut_date, audit.REPORT).read(
            "audited"
        )
        return union_by_name(
            folios_df.select("folio", "ledger_status", "cost"),
            audited_df.select("folio", "audit_status"),
        ).withColumn("position", F.lit(cut_index))

    def concat_distinct(status_col: str) -> Column:
        return F.nullif(
            F.array_join(F.sort_array(F.collect_set(status_col)), "; "), F.lit("")
        )

    def has_changed(name: str) -> Column:
        return ~F.col(f"old_{name}").eqNullSafe(F.col(f"new_{name}"))

    aggregates = {
        "ledger_status": F.max,
        "audit_status": concat_distinct,
        "cost": F.sum,
    }
    state = F.struct(
        *[agg_func(name).alias(name) for name, agg_func in aggregates.items()]
    )
    states_df = (
        union_by_name(
            *[
                read_folio_statuses(cut_index, cut_date)
                for cut_index, cut_date in enumerate(cut_dates)
            ]
        )
        .filter(F.isnotnull("folio"))
        .groupBy("folio", "position")
        .agg(state.alias("state"))
    )

    flattened_cols = {
        f"{side}_{name}": F.col(side)[name]
        for name in aggregates
        for side in ("old", "new")
    }
    dates = F.array(*map(day_literal, cut_dates))
    position = F.col("position")
    change_type = (
        F.when(F.isnull("old_cost"), "added")
        .when(F.isnull("new_cost"), "removed")
        .when(has_changed("ledger_status") | has_changed("audit_status"), "changed")
    )
    return (
        _get_state_transitions(states_df)
        .filter(position.between(1, len(cut_dates) - 1))
        .withColumns(
            {"cut": F.get(dates, position), "previous_cut": F.get(dates, position - 1)}
        )
        .withColumns(flattened_cols)
        .withColumn("change", change_type)
        .filter(F.isnotnull("change"))
        .to(StructType.fromDDL(_CHANGES_SCHEMA))
    )


def report_changes(
    spark: SparkSession, output_dir: str, cuts: Sequence[date]
) -> DataFrame:
    """Compare consecutive cuts in date order using `compare_reports`."""
    change_dfs = (
        [compare_reports(spark, output_dir, *sorted(cuts))] if len(cuts) > 1 else []
    )
    return union_by_name(
        spark.createDataFrame([], _CHANGES_SCHEMA).limit(0), *change_dfs
    )


def _get_state_transitions(states_df: DataFrame) -> DataFrame:
    """Pair each folio's `new` state at a `position` with its previous `old` state, if either exists.

    The input has at most one row per folio and cut, so window partitions stay small regardless
    of how many lines a folio has.
    """
    folio_window = Window.partitionBy("folio").orderBy("position")
    adjacent_states = {
        "before": F.first("state").over(folio_window.rangeBetween(-1, -1)),
        "after": F.first("state").over(folio_window.rangeBetween(1, 1)),
    }

    def build_transition(position: Column, old: Column, new: Column) -> Column:
        return F.struct(position.alias("position"), old.alias("old"), new.alias("new"))

    current = build_transition(F.col("position"), F.col("before"), F.col("state"))
    removal = F.when(
        F.isnull("after"),
        build_transition(F.col("position") + 1, F.col("state"), F.col("after")),
    )
    transitions_df = states_df.withColumns(adjacent_states).select(
        "folio", F.inline(F.array(current, removal))
    )
    return transitions_df.filter(F.isnotnull("position"))


def _get_latest_report(
    spark: SparkSession, output_dir: str, cut: date, report_name: str
) -> Store:
    run = Run(spark, output_dir, cut)
    return (run.last_complete(report_name) or run).report(report_name)
