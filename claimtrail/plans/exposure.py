"""Carrier exposure reports: outstanding cost, claim aging and time to recovery.

Each report pre-aggregates claim lines by folio before joining. Window partitions and collected
lists hold at most one entry per calendar day or month.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimtrail.functions.dates import day_literal, day_of, days_between, month_start
from claimtrail.functions.money import TOTAL, zero_if_null, share, total
from claimtrail.functions.rules import is_in_ledger, location_type
from claimtrail.plans.reconciliation import reconcile_totals
from claimtrail.settings import CAMPAIGN_CUT, CAMPAIGN_START


def carrier_summary(claims: DataFrame, followups: DataFrame) -> DataFrame:
    """Summarize each carrier's written-off cost by ledger status."""
    carrier_cost = F.sum("cost").over(Window.partitionBy("carrier"))
    return (
        reconcile_totals(claims, followups, "carrier")
        .groupBy("carrier", "ledger_status")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.count("folio").alias("folio_count"),
            total("cost").alias("cost"),
        )
        .withColumn("cost_share", share("cost", carrier_cost))
    )


def open_claim_aging(
    claims: DataFrame,
    followups: DataFrame,
    cutoff: date = CAMPAIGN_CUT,
    band_ends: Sequence[int] = (30, 60, 90, 180),
) -> DataFrame:
    """Summarize claims that are not in the ledger by carrier and age band (days at the cutoff)."""
    age = F.col("age")
    age_band = F.when(age < 0, "after cutoff")
    for start, end in zip((-1, *band_ends), band_ends):
        age_band = age_band.when(age <= end, f"{start + 1}-{end}")
    age_band = age_band.otherwise(f"over {band_ends[-1]}")
    line_age = days_between("reserved_at", day_literal(cutoff)).alias("age")
    return (
        reconcile_totals(claims, followups, "carrier", line_age)
        .filter(~is_in_ledger())
        .groupBy("carrier", age_band.alias("age_band"))
        .agg(
            F.sum("line_count").alias("line_count"),
            F.count_distinct("folio").alias("folio_count"),
            total("cost").alias("cost"),
            F.max(age).alias("oldest_days"),
        )
    )


def recovery_lag(folios: DataFrame) -> DataFrame:
    """Summarize days from reservation to posting per carrier.

    Exact percentiles are computed from a histogram.
    """
    lag, frequency = F.col("lag"), F.col("rows")
    carrier_window = Window.partitionBy("carrier")
    histogram = (
        folios.filter(
            is_in_ledger() & F.isnotnull("reserved_at") & F.isnotnull("posted_at")
        )
        .groupBy("carrier", days_between("reserved_at", "posted_at").alias("lag"))
        .agg(F.count("*").alias("rows"))
        .withColumn("reached", F.sum(frequency).over(carrier_window.orderBy(lag)))
        .withColumn("row_count", F.sum(frequency).over(carrier_window))
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("reached") * 100 >= F.col("row_count") * percent, lag)
        )

    return histogram.groupBy("carrier", "row_count").agg(
        F.sum(F.when(lag < 0, frequency).otherwise(0)).alias("negative_count"),
        (F.sum(lag * frequency) / F.sum(frequency)).alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        F.max(lag).alias("max_days"),
    )


def recovery_cohorts(
    claims: DataFrame, followups: DataFrame, months: int = 12
) -> DataFrame:
    """Return each monthly claim cohort's cumulative recovered cost after 0 to `months` months."""
    delay_months = F.months_between(month_start("posted_at"), "cohort").cast("int")
    cost_by_delay = (
        reconcile_totals(claims, followups, month_start("reserved_at").alias("cohort"))
        .groupBy("cohort", F.when(is_in_ledger(), delay_months).alias("delay"))
        .agg(total("cost").alias("cost"))
    )
    cumulative_recovered = F.array(
        *[total("cost", F.col("delay") <= month) for month in range(months + 1)]
    )
    return (
        cost_by_delay.groupBy("cohort")
        .agg(
            total("cost").alias("cohort_cost"), cumulative_recovered.alias("recovered")
        )
        .select("*", F.posexplode("recovered").alias("months_after", "recovered_cost"))
        .select("cohort", "months_after", "cohort_cost", "recovered_cost")
        .withColumn("recovered_share", share("recovered_cost", "cohort_cost"))
    )


def daily_open_exposure(
    claims: DataFrame,
    followups: DataFrame,
    start: date = CAMPAIGN_START,
    end: date = CAMPAIGN_CUT,
) -> DataFrame:
    """Return each carrier's opened, closed and outstanding cost for every day from `start` to `end`.

    A line closes on its posting date or its opening date, whichever is later.
    """
    start_day = day_literal(start)
    end_day = day_literal(end)
    closed_on = F.when(
        is_in_ledger() & F.isnotnull("posted_at"),
        F.greatest("opened_on", day_of("posted_at")),
    )

    def build_event(day: Column, opened_cost: Column, closed_cost: Column) -> Column:
        # Clamp out-of-range dates to the day before or the day after the period.
        clamped = F.greatest(start_day - 1, F.least(day, end_day + 1))
        return F.struct(
            clamped.alias("day"),
            opened_cost.alias("opened"),
            closed_cost.alias("closed"),
        )

    cost = F.col("cost")
    null_cost = F.lit(None).cast(TOTAL)
    events = F.array(
        build_event(F.col("opened_on"), cost, null_cost),
        build_event(closed_on, null_cost, cost),
    )
    totals_by_day = F.map_from_entries(
        F.collect_list(F.struct("day", F.struct("opened", "closed")))
    )
    day_totals = F.try_element_at("calendar", "day")
    cumulative_window = Window.partitionBy("carrier").orderBy("day")
    open_cost = F.sum(F.col("opened_cost") - F.col("closed_cost")).over(
        cumulative_window
    )
    return (
        reconcile_totals(
            claims, followups, "carrier", day_of("reserved_at").alias("opened_on")
        )
        .select("carrier", F.inline(events))
        .groupBy("carrier", "day")
        .agg(total("opened").alias("opened"), total("closed").alias("closed"))
        .groupBy("carrier")
        .agg(totals_by_day.alias("calendar"))
        .withColumn("day", F.explode(F.sequence(start_day - 1, end_day)))
        .select(
            "carrier",
            "day",
            zero_if_null(day_totals["opened"]).alias("opened_cost"),
            zero_if_null(day_totals["closed"]).alias("closed_cost"),
        )
        .withColumn("open_cost", open_cost.cast(TOTAL))
        .filter(F.col("day") >= start_day)
    )


def location_subtotals(claims: DataFrame, followups: DataFrame) -> DataFrame:
    """Roll up claimed and recovered cost by location type, location and carrier.

    `level` identifies the subtotal level of each row.
    """
    rollup_keys = ("location_type", "location_id", "carrier")
    base_totals = (
        reconcile_totals(claims, followups, "location_id", "carrier")
        .groupBy("location_id", "carrier", "ledger_status")
        .agg(F.sum("line_count").alias("line_count"), total("cost").alias("cost"))
        .withColumn("location_type", location_type("location_id"))
    )
    level = (
        F.when(F.grouping("location_type") == 1, "all")
        .when(F.grouping("location_id") == 1, "type")
        .when(F.grouping("carrier") == 1, "location")
        .otherwise("carrier")
    )
    return (
        base_totals.rollup(*rollup_keys)
        .agg(
            level.alias("level"),
            F.sum("line_count").alias("line_count"),
            total("cost").alias("cost"),
            total("cost", is_in_ledger()).alias("found_cost"),
        )
        .select("level", *rollup_keys, "line_count", "cost", "found_cost")
    )
