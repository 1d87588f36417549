"""Audit a reconciled cut and publish the downstream management reports."""

import operator
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtrail.jobs import reconcile
from claimtrail.jobs.intake import land_cut
from claimtrail.operators.columns import lowercase_column_names
from claimtrail.plans import audit, product_lines, recovery
from claimtrail.session import run_concurrently, materialize
from claimtrail.settings import AuditSettings
from claimtrail.sources.reports import Run
from claimtrail.sources.store import StoreTransaction, Store
from claimtrail.vocabulary import TOTAL_LABEL

REPORT = "audit"
RECOVERY_REPORT = "recovery"
KINDS = ("cases",)


def audit_cut(
    files_df: DataFrame,
    run: Run,
    settings: AuditSettings = AuditSettings(),
    decoded: DataFrame | None = None,
) -> Store:
    """Audit a reconciled cut against its raw case extracts and publish the `audit` report.

    Folios are read from the reconciliation with the same run date, falling back to the cut's latest.
    The report contains the `audited` table, its `totals`, the `repeated_cases` that inflate them,
    the `unclassified_statuses`, the rows attributed to `shrinkage`, and the ingested case lines
    along with any rejected input. For `decoded`, see `intake.decode_cut`.
    """
    folios_df = lowercase_column_names(
        run.report_or_newest(reconcile.REPORT).read("folios")
    )
    with run.publishing(REPORT) as report:
        (case_lines_df,) = land_cut(files_df, run.cut, KINDS, report, decoded)
        cases_df = materialize(audit.case_totals(case_lines_df))
        report.write_all(
            {
                "audited": audit.audit(folios_df, cases_df, settings),
                "repeated_cases": audit.repeated_cases(cases_df),
            }
        )
        audited = report.read("audited")
        report.write_all(
            {
                "totals": audit.audit_totals(audited),
                "unclassified_statuses": audit.unclassified_statuses(audited),
                "shrinkage": audit.shrinkage_rows(audited),
            }
        )
    return report


def publish_audit(audited: DataFrame, run: Run) -> Store:
    """Publish the `audited` table as the `audited_folios` report, leaving `audit` unchanged."""
    with run.publishing("audited_folios") as report:
        report.write("audited", audited)
    return report


def publish_recovery_report(audited: DataFrame, run: Run) -> Store:
    """Publish the `recovery` report from a stored audited table, leaving that table unchanged.

    The report contains `month_by_month`, its `matrix` and `matrix_totals`, `cost_by_status` and
    `reference_balances`.
    """

    def write_monthly_tables() -> None:
        totals_df = materialize(recovery.status_and_month_totals(audited))
        monthly_df = report.write(
            "month_by_month", recovery.monthly_recovery_from_totals(totals_df)
        )
        report.write_all(
            {
                "matrix": recovery.month_matrix(monthly_df),
                "matrix_totals": recovery.month_matrix_totals(monthly_df),
                "cost_by_status": recovery.cost_by_status(
                    totals_df, "audit_status", "row_count"
                ),
            }
        )

    def write_balances() -> None:
        report.write("reference_balances", recovery.reference_balances(audited))

    with run.publishing(RECOVERY_REPORT) as report:
        run_concurrently(
            run.spark, operator.call, [write_monthly_tables, write_balances]
        )
    return report


def publish_product_line_report(
    claims: DataFrame, lines: DataFrame, product_line: str, run: Run
) -> Store:
    """Publish the `product_line_<name>` report from a product line's `lines` and recovery states.

    The report contains the `lines`, their `cost_by_state`, `cost_by_status` and month `matrix`,
    plus the `cost_by_product_line` of all `claims` for comparison.
    """
    with run.publishing(_product_line_report_name(product_line), keep=True) as report:
        product_line_costs_df = product_lines.cost_by_product_line(claims)
        report.write_all(
            {"lines": lines, "cost_by_product_line": product_line_costs_df}
        )
        lines = report.read("lines")
        report.write_all(
            {
                "matrix": product_lines.line_month_matrix(lines),
                "cost_by_state": recovery.cost_by_status(lines, "recovery_state"),
                "cost_by_status": recovery.cost_by_status(lines, "audit_status"),
            }
        )
        if "wide_matrix" in report.tables:
            _write_wide_matrices(report)
    return report


def publish_product_line_matrix(lines: DataFrame, product_line: str, run: Run) -> Store:
    """Add pivoted versions of the month `matrix` to the `product_line_<name>` report.

    These are `wide_matrix` with totals, `wide_matrix_without_totals`, and `wide_matrix_display`,
    which shows whole currency units with each ledger month's total in millions in the header.
    """
    with run.publishing(_product_line_report_name(product_line), keep=True) as report:
        report.write("matrix", product_lines.line_month_matrix(lines))
        _write_wide_matrices(report)
    return report


def _product_line_report_name(product_line: str) -> str:
    return f"product_line_{quote(product_line, safe='')}"


def _write_wide_matrices(report: StoreTransaction) -> None:
    matrix_df = report.read("matrix")
    wide_df = product_lines.wide_line_matrix(matrix_df)
    without_totals_df = wide_df.filter(F.col("claim_month") != TOTAL_LABEL).drop(
        "cost_total"
    )
    display_df = product_lines.wide_line_display(matrix_df)
    report.write_all(
        {
            "wide_matrix": wide_df,
            "wide_matrix_without_totals": without_totals_df,
            "wide_matrix_display": display_df,
        }
    )
