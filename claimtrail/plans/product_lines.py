"""Recovery reporting by product line."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimtrail import vocabulary
from claimtrail.functions.dates import month_label, month_order
from claimtrail.functions.money import TOTAL, format_units, total
from claimtrail.functions.rules import recovery_state
from claimtrail.functions.text import strip_text
from claimtrail.operators.columns import named
from claimtrail.operators.joins import salted_lookup
from claimtrail.operators.matrix import with_margins
from claimtrail.plans import audit
from claimtrail.plans.reconciliation import join_on_folio, with_ledger_status
from claimtrail.plans.recovery import axis_label, posting_count_and_cost
from claimtrail.settings import AuditSettings


def cost_by_product_line(claims: DataFrame) -> DataFrame:
    """Aggregate line count and claimed cost per non-null product line."""
    return (
        claims.filter(F.isnotnull("product_line"))
        .groupBy("product_line")
        .agg(F.count("*").alias("line_count"), total("cost").alias("cost"))
    )


def states_by_product_line(claims: DataFrame, tracking: DataFrame) -> DataFrame:
    """Rank recovery states by cost within each product line and include the product line total."""
    costs = (
        claims.filter(F.isnotnull("product_line"))
        .groupBy("folio", "product_line")
        .agg(total("cost").alias("cost"))
    )
    state = recovery_state(strip_text("tracking_status")).alias("recovery_state")
    product_line_window = Window.partitionBy("product_line")
    position = F.row_number().over(
        product_line_window.orderBy(F.desc("cost"), "recovery_state")
    )
    return (
        join_on_folio(costs, tracking)
        .groupBy("product_line", state)
        .agg(total("cost").alias("cost"))
        .withColumn("line_total", F.sum("cost").over(product_line_window).cast(TOTAL))
        .filter(F.isnotnull("recovery_state"))
        .select(
            "product_line",
            "recovery_state",
            "cost",
            position.alias("position"),
            "line_total",
        )
    )


def build_product_line_detail(
    claims: DataFrame, followups: DataFrame, product_line: str
) -> DataFrame:
    """Join the claim lines of one product line to `followups` on folio and add the ledger status."""
    lines = claims.filter(F.col("product_line") == product_line)
    return with_ledger_status(
        salted_lookup(lines, followups, ["folio"], match_nulls=True)
    )


def product_line_detail_with_states(
    claims: DataFrame,
    followups: DataFrame,
    case_totals: DataFrame,
    product_line: str,
    settings: AuditSettings = AuditSettings(),
) -> DataFrame:
    """Compute `lines_with_states` for one product line, joining cases per folio, not per line."""
    folios = audit.followups_with_cases(followups, _merge_case_versions(case_totals))
    lines_with_cases = audit.normalize_audit_columns(
        build_product_line_detail(claims, folios, product_line), settings
    )
    return _with_states(lines_with_cases, settings)


def lines_with_states(
    stored_detail: DataFrame,
    case_totals: DataFrame,
    settings: AuditSettings = AuditSettings(),
) -> DataFrame:
    """Add `recovery_state` and `audit_status` to stored detail rows."""
    return _with_states(
        audit.attach_cases(stored_detail, _merge_case_versions(case_totals), settings),
        settings,
    )


def line_month_matrix(
    lines: DataFrame, waiting_statuses: Sequence[str] = ()
) -> DataFrame:
    """Aggregate cost by claim month and posting month, with totals and labels on both axes.

    Lines count as waiting if they have no posting date or an audit status in `waiting_statuses`.
    """
    is_waiting = F.isnull("posted_at")
    if waiting_statuses:
        is_waiting = is_waiting | F.col("audit_status").isin(*waiting_statuses)
    ledger_month = F.when(is_waiting, vocabulary.MONTH_WAITING).otherwise(
        month_label("posted_at")
    )
    cells = lines.groupBy(
        month_label("reserved_at").alias("claim_month"),
        ledger_month.alias("ledger_month"),
    ).agg(*posting_count_and_cost())
    sums = F.sum("posting_count").alias("posting_count"), total("cost").alias("cost")
    return with_margins(cells, "claim_month", "ledger_month", *sums).select(
        "claim_month",
        "ledger_month",
        axis_label("claim_month", across="ledger_month").alias("claim_label"),
        axis_label("ledger_month", across="claim_month").alias("ledger_label"),
        "posting_count",
        "cost",
        format_units("cost").alias("display"),
    )


def wide_line_matrix(cells: DataFrame) -> DataFrame:
    """Pivot `line_month_matrix` to a row per claim month and a column per ledger month, in order."""
    column_names = {month: f"cost_{month.lower()}" for month in vocabulary.MONTHS}
    column_names |= {
        vocabulary.MONTH_WAITING: "cost_waiting",
        vocabulary.TOTAL_LABEL: "cost_total",
    }
    return _spread(cells, "cost", column_names)


def wide_line_display(cells: DataFrame) -> DataFrame:
    """Pivot costs formatted in whole units, with a labeled column per ledger month in the data."""
    month_struct = F.struct(month_order("ledger_month"), "ledger_month", "ledger_label")
    months = cells.agg(F.sort_array(F.collect_set(month_struct))).first()[0]
    return _spread(
        cells, "display", {month.ledger_month: month.ledger_label for month in months}
    )


def _spread(
    cells: DataFrame, value_column: str, column_names: Mapping[str, str]
) -> DataFrame:
    pivot_columns = [
        F.max(F.when(F.col("ledger_month") == month, F.col(value_column))).alias(name)
        for month, name in column_names.items()
    ]
    position = (
        F.row_number()
        .over(Window.orderBy(month_order("claim_month")))
        .alias("position")
    )
    pivoted = cells.groupBy("claim_month").agg(
        F.max("claim_label").alias("claim_label"), *pivot_columns
    )
    return pivoted.select(
        "claim_month", position, "claim_label", *map(named, column_names.values())
    )


def _merge_case_versions(case_totals: DataFrame) -> DataFrame:
    """Deduplicate cases to avoid join fan-out; statuses only depend on whether a case exists."""
    return case_totals.groupBy("case_id").agg(
        F.min("case_created_at").alias("case_created_at")
    )


def _with_states(lines_with_cases: DataFrame, settings: AuditSettings) -> DataFrame:
    audited = audit.with_audit_status(lines_with_cases, settings)
    return audited.withColumn("recovery_state", recovery_state("tracking_status"))
