"""Write-off statistics and anomaly checks that flag lines for review before a carrier is billed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimtrail.functions.dates import day_of, month_start, parse_day
from claimtrail.functions.money import TOTAL, parse_money, total
from claimtrail.operators.joins import salted_lookup
from claimtrail.operators.ordered import with_previous, with_running_totals
from claimtrail.operators.rows import find_duplicate_rows, union_by_name, top_per_group
from claimtrail.plans.claims import folio_costs, is_reserved_writeoff
from claimtrail.session import materialize
from claimtrail.settings import ClaimSettings

# 2^14 HyperLogLog registers give a distinct count with a standard error of 0.8% in at most 16 KiB.
SKETCH_LOG_REGISTERS = 14

# A quantile's relative rank error within its group is at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def duplicate_lines(
    writeoffs: DataFrame, settings: ClaimSettings = ClaimSettings()
) -> DataFrame:
    """Return reserved write-off lines that share a folio and UPC with another line in any state."""
    return find_duplicate_rows(
        writeoffs, ["folio", "upc"], "pair_count", is_reserved_writeoff(settings)
    )


def top_products(claims: DataFrame, limit: int = 10) -> DataFrame:
    """Return each carrier's top `limit` products by claimed cost."""
    products = (
        claims.filter(F.isnotnull("upc"))
        .groupBy("carrier", "upc")
        .agg(
            total("cost").alias("cost"),
            F.count("*").alias("line_count"),
            F.count_distinct("folio").alias("folio_count"),
        )
    )
    return top_per_group(products, ["carrier"], [F.desc("cost"), "upc"], limit).select(
        "carrier", "position", "upc", "cost", "line_count", "folio_count"
    )


def repeat_writeoffs(claims: DataFrame, max_days: int = 7) -> DataFrame:
    """Find products claimed again at the same site, under another folio, within `max_days`.

    The previous folio is the next lower one on the same day. Each day's lowest folio falls back to
    earlier days, where only the two highest folios per day are needed: the second highest is used
    when the highest is the current folio.
    """
    day_keys = ["location_id", "upc", "reserved_on"]
    events = (
        claims.filter(
            F.isnotnull("location_id") & F.isnotnull("upc") & F.isnotnull("folio")
        )
        .groupBy(
            "location_id", "upc", "folio", day_of("reserved_at").alias("reserved_on")
        )
        .agg(total("cost").alias("cost"))
    )
    lagged_events = with_previous(events, day_keys, "folio", "previous_folio")
    same_day_repeats = lagged_events.filter(F.isnotnull("previous_folio")).withColumn(
        "days_between", F.lit(0)
    )

    def build_dated_folio(folio: Column) -> Column:
        return F.struct("reserved_on", folio.alias("folio"))

    daily_summary = lagged_events.groupBy(*day_keys).agg(
        F.min("folio").alias("folio"),
        F.min_by("cost", "folio").alias("cost"),
        F.array(
            build_dated_folio(F.max("folio")),
            build_dated_folio(F.max("previous_folio")),
        ).alias("highest"),
    )
    lookback_window = (
        Window.partitionBy("location_id", "upc")
        .orderBy(F.unix_date("reserved_on"))
        .rangeBetween(-max_days, -1)
    )
    latest_other_folio = F.array_max(
        F.filter(F.flatten("recent"), lambda x: x["folio"] != F.col("folio"))
    )
    cross_day_repeats = (
        daily_summary.withColumn(
            "recent", F.collect_list("highest").over(lookback_window)
        )
        .withColumn("latest", latest_other_folio)
        .filter(F.isnotnull("latest"))
        .select(
            *events.columns,
            F.col("latest.folio").alias("previous_folio"),
            F.datediff("reserved_on", "latest.reserved_on").alias("days_between"),
        )
    )
    return union_by_name(same_day_repeats, cross_day_repeats)


def unit_cost_outliers(
    writeoffs: DataFrame, factor: int = 5, min_lines: int = 5
) -> DataFrame:
    """Find lines with a unit cost at least `factor` times above or below the product's exact median."""
    unit_cost = F.col("unit_cost")
    median = F.col("median_cost")
    lines = writeoffs.select(
        "folio", "location_id", "upc", parse_money("unit_cost").alias("unit_cost")
    ).filter(F.isnotnull("upc") & (unit_cost > 0))

    histogram = lines.groupBy("upc", "unit_cost").agg(F.count("*").alias("lines"))
    cumulative_histogram = with_running_totals(
        histogram, ["upc"], ["unit_cost"], {"reached": "lines"}, {"peer_count": "lines"}
    )
    running_count = F.col("reached")
    peer_count = F.col("peer_count")
    is_median_bin = (2 * running_count >= peer_count) & (
        2 * (running_count - F.col("lines")) < peer_count
    )
    median_bins = cumulative_histogram.filter(is_median_bin & (peer_count >= min_lines))
    medians = materialize(
        median_bins.select("upc", unit_cost.alias("median_cost"), peer_count)
    )
    key_counts = medians.select("upc", peer_count.alias("count"))

    is_high = unit_cost >= median * factor
    is_low = unit_cost * factor <= median
    return (
        salted_lookup(lines, medians, ["upc"], "inner", sizes=key_counts)
        .withColumn("direction", F.when(is_high, "high").when(is_low, "low"))
        .filter(F.isnotnull("direction"))
    )


def distinct_count_estimates(writeoffs: DataFrame) -> DataFrame:
    """Estimate distinct folio and product counts by site and month, with totals across both.

    HyperLogLog sketches are built once per site and month, then merged to compute the totals.
    """

    def estimate_distinct(sketch_column: str) -> Column:
        # A sketch's estimate depends on the order of its updates until it is merged with another
        # full one. Merging it with itself makes the estimate depend on the set of values alone.
        merged = F.hll_union_agg(sketch_column)
        return F.hll_sketch_estimate(F.hll_union(merged, merged))

    month = month_start(parse_day("reserved_at")).alias("month")
    sketches = (
        writeoffs.groupBy("location_id", month)
        .agg(
            F.count("*").alias("line_count"),
            *[
                # The sketch ignores empty strings, which are valid here; hash first to count them.
                F.hll_sketch_agg(
                    F.when(F.isnotnull(name), F.xxhash64(name)), SKETCH_LOG_REGISTERS
                ).alias(name)
                for name in ("folio", "upc")
            ],
        )
        .filter(F.isnotnull("month"))
    )
    levels = F.lit(["location_month", "location", "month", "all"])
    level = F.get(levels, F.grouping_id().cast("int"))
    return (
        sketches.cube("location_id", "month")
        .agg(
            level.alias("level"),
            F.sum("line_count").alias("line_count"),
            estimate_distinct("folio").alias("folio_estimate"),
            estimate_distinct("upc").alias("upc_estimate"),
        )
        .select(
            "level",
            "location_id",
            "month",
            "line_count",
            "folio_estimate",
            "upc_estimate",
        )
    )


def cost_quantile_estimates(claims: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the maximum of line cost per carrier and product line.

    The sketch stores doubles, so up to a dozen very large costs can round to the same value. A
    second pass picks, among the actual costs that round to each estimate, the one nearest its rank.
    """
    group_keys = ["carrier", "product_line"]
    cost = F.col("cost")
    costs = claims.select(*group_keys, cost).filter(cost.isNotNull())
    cost_as_double = cost.cast("double")
    quantiles = list(QUANTILES.values())
    estimates = F.percentile_approx(cost_as_double, quantiles, QUANTILE_ACCURACY)
    group_stats = materialize(
        costs.groupBy(*group_keys).agg(
            F.count("*").alias("count"),
            F.max(cost).alias("max_cost"),
            F.map_from_arrays(F.lit(quantiles), estimates).alias("estimates"),
        )
    )
    candidate_window = Window.partitionBy(*group_keys, "share").orderBy("candidate")
    candidates = (
        salted_lookup(
            costs, group_stats, group_keys, "inner", match_nulls=True, sizes=group_stats
        )
        .select("*", F.explode("estimates").alias("share", "estimate"))
        .filter(cost_as_double <= F.col("estimate"))
        .withColumn("candidate", F.when(cost_as_double == F.col("estimate"), cost))
        .groupBy(*group_keys, "count", "max_cost", "share", "candidate")
        .agg(F.count("*").alias("lines"))
        .withColumn("reached", F.sum("lines").over(candidate_window) / F.col("count"))
    )

    def select_nearest_rank(quantile: float) -> Column:
        candidate = F.when(F.col("share") == quantile, F.col("candidate"))
        return F.coalesce(
            F.min(F.when(F.col("reached") >= quantile, candidate)), F.max(candidate)
        )

    return candidates.groupBy(*group_keys).agg(
        F.max("count").alias("line_count"),
        *[
            select_nearest_rank(quantile).alias(name)
            for name, quantile in QUANTILES.items()
        ],
        F.max("max_cost").alias("max_cost"),
    )


def monetary_unit_sample(claims: DataFrame, sample_size: int = 200) -> DataFrame:
    """Sample folios at `sample_size` evenly spaced points of cumulative cost, in folio order."""
    folios = folio_costs(claims).filter(F.col("cost") > 0)
    running_totals = with_running_totals(
        folios, [], ["folio"], {"reached": "cost"}, {"claimed": "cost"}
    )
    running_cost = F.col("reached").cast(TOTAL)
    total_cost = F.col("claimed").cast(TOTAL)

    def count_points_up_to(amount: Column) -> Column:
        # Point k lies at (k - 1/2) * total_cost / sample_size; solve for k without rounding error.
        return F.call_function(
            "div", amount * (2 * sample_size) + total_cost, total_cost * 2
        )

    hits = count_points_up_to(running_cost) - count_points_up_to(
        running_cost - F.col("cost")
    )
    return running_totals.select(
        "folio", "cost", running_cost.alias("running_cost"), hits.alias("hits")
    ).filter(F.col("hits") > 0)
