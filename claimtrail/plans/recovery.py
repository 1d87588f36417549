"""Reports on audited rows: cost by status, balances, and month-by-month matrices.

Window functions here run over statuses and month labels, whose cardinality is bounded by the rules
and the calendar.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimtrail import vocabulary
from claimtrail.functions.dates import month_label, month_order
from claimtrail.functions.money import (
    difference,
    format_millions,
    label_with_millions,
    total,
)
from claimtrail.operators.joins import having_match
from claimtrail.operators.matrix import (
    full_grid,
    margin_total,
    wide_matrix,
    with_margins,
)


def posting_count_and_cost() -> tuple[Column, Column]:
    """Return the aggregates most reports use: the count of rows with a posting, and total cost."""
    return F.count("posting_type").alias("posting_count"), total("cost").alias("cost")


def axis_label(axis: str, across: str) -> Column:
    """Label each month on `axis` with its total cost. Requires margins; 'Total' is unchanged."""
    label = label_with_millions(axis, margin_total(axis, across, "cost"))
    return F.when(
        F.col(axis) == vocabulary.TOTAL_LABEL, vocabulary.TOTAL_LABEL
    ).otherwise(label)


def cost_by_status(
    rows: DataFrame, status_col: str, count_col: str | None = None
) -> DataFrame:
    """Aggregate row count and cost per non-null, rule-assigned status, by descending cost.

    If `rows` is pre-aggregated, `count_col` names the column holding the source row counts.
    """
    row_count = (
        F.sum(F.when(F.isnotnull(status_col), F.col(count_col)))
        if count_col
        else F.count(status_col)
    )
    position = F.row_number().over(Window.orderBy(F.desc("cost"), status_col))
    return (
        rows.groupBy(status_col)
        .agg(row_count.alias("row_count"), total("cost").alias("cost"))
        .filter(F.col("row_count") > 0)
        .withColumn("position", position)
        .orderBy("position")
    )


def reference_balances(audited: DataFrame) -> DataFrame:
    """Compute each reference's balance: its ledger amount, counted once, minus its claimed cost."""
    return (
        audited.filter(F.isnotnull("ledger_ref"))
        .groupBy("ledger_ref", "amount")
        .agg(*posting_count_and_cost())
        .withColumn("balance", difference("amount", "cost"))
    )


def reference_month_totals(audited: DataFrame) -> DataFrame:
    """Aggregate totals by posted reference and claim month, regardless of audit status."""
    group_cols = ("ledger_ref", "claim_month", "ledger_month")
    is_posted = (
        F.isnotnull("ledger_ref")
        & F.isnotnull("reserved_at")
        & F.isnotnull("posted_at")
    )
    return (
        audited.filter(is_posted)
        .groupBy(*group_cols, "amount")
        .agg(*posting_count_and_cost())
    )


def ledger_amount_by_month(ledger: DataFrame, tracking: DataFrame) -> DataFrame:
    """Sum the amounts of tracked references by posting month, counting each reference once."""
    return (
        having_match(ledger, tracking, ["ledger_ref"])
        .filter(F.isnotnull("posted_at"))
        .groupBy(month_label("posted_at", with_year=True).alias("ledger_month"))
        .agg(F.count("*").alias("reference_count"), total("amount").alias("amount"))
    )


def month_by_month(
    audited: DataFrame,
    recovered_statuses: Sequence[str] = vocabulary.RECOVERED_STATUSES,
) -> DataFrame:
    """Sum cost by claim month and ledger month of recovery, labelling unrecovered cost pending."""
    return monthly_recovery_from_totals(
        status_and_month_totals(audited), recovered_statuses
    )


def status_and_month_totals(audited: DataFrame) -> DataFrame:
    """Build the small intermediate aggregate shared by the status and monthly reports."""
    return audited.groupBy("audit_status", "claim_month", "ledger_month").agg(
        F.count("*").alias("row_count"), *posting_count_and_cost()
    )


def monthly_recovery_from_totals(
    totals: DataFrame, recovered_statuses: Sequence[str] = vocabulary.RECOVERED_STATUSES
) -> DataFrame:
    """Compute the `month_by_month` report from the output of `status_and_month_totals`."""
    recovery_month = F.when(
        F.col("audit_status").isin(*recovered_statuses), F.col("ledger_month")
    ).otherwise(vocabulary.MONTH_PENDING)
    month_cost = F.sum("cost").over(Window.partitionBy("claim_month"))
    return (
        totals.filter(F.isnotnull("claim_month"))
        .groupBy("claim_month", recovery_month.alias("ledger_month"))
        .agg(F.sum("posting_count").alias("posting_count"), total("cost").alias("cost"))
        .filter(F.isnotnull("ledger_month"))
        .select(
            "claim_month",
            "ledger_month",
            label_with_millions("claim_month", month_cost).alias("claim_label"),
            "posting_count",
            "cost",
        )
    )


def month_matrix(
    monthly: DataFrame,
    claim_months: Sequence[str] | None = None,
    ledger_months: Sequence[str] | None = None,
) -> DataFrame:
    """Pivot `month_by_month` to a row per claim month and a column per ledger month, e.g. `feb_22`.

    An omitted axis is inferred from the data and sorted chronologically.
    """
    if claim_months is None or ledger_months is None:
        claim_labels, ledger_labels = monthly.agg(
            _sorted_month_labels("claim_month"), _sorted_month_labels("ledger_month")
        ).first()
        claim_months = claim_labels if claim_months is None else claim_months
        ledger_months = ledger_labels if ledger_months is None else ledger_months
    column_names = _column_names(ledger_months)
    matrix = wide_matrix(
        monthly,
        "claim_month",
        "ledger_month",
        "cost",
        claim_months,
        column_names,
        ["claim_label"],
    )
    return matrix.orderBy("position")


def month_matrix_totals(monthly: DataFrame) -> DataFrame:
    """Return the full month matrix in long format, with totals, positions and display values."""
    cells = with_margins(
        monthly, "claim_month", "ledger_month", total("cost").alias("cost")
    )
    return full_grid(cells, "claim_month", "ledger_month", "cost", month_order).select(
        axis_label("claim_month", across="ledger_month").alias("claim_label"),
        "ledger_month",
        "row_position",
        "column_position",
        "cost",
        format_millions("cost").alias("display"),
    )


def month_matrix_display(
    monthly: DataFrame, claim_months: Sequence[str], ledger_months: Sequence[str]
) -> DataFrame:
    """Format the wide matrix for display in millions, with a 'Total' row and `total` column.

    Totals cover all months, including those not listed on the axes.
    """
    cells = with_margins(
        monthly, "claim_month", "ledger_month", total("cost").alias("cost")
    )
    formatted = cells.withColumns(
        {
            "claim_label": axis_label("claim_month", across="ledger_month"),
            "display": format_millions("cost"),
        }
    )
    row_labels = [*claim_months, vocabulary.TOTAL_LABEL]
    column_names = _column_names([*ledger_months, vocabulary.TOTAL_LABEL])
    matrix = wide_matrix(
        formatted,
        "claim_month",
        "ledger_month",
        "display",
        row_labels,
        column_names,
        ["claim_label"],
    )
    return matrix.orderBy("position")


def _column_names(ledger_months: Sequence[str]) -> dict[str, str]:
    return {
        label: (
            "pending"
            if label == vocabulary.MONTH_PENDING
            else label.lower().replace("-", "_")
        )
        for label in ledger_months
    }


def _sorted_month_labels(axis: str) -> Column:
    return F.sort_array(F.collect_set(month_order(axis)))["label"]
