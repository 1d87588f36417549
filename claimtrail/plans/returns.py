"""Identify merchandise returns that lack supporting documents or that became claims."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtrail.functions.dates import day_of, parse_day
from claimtrail.functions.rules import location_type
from claimtrail.operators.joins import lookup, salted_lookup


def unsupported_lines(
    return_lines: DataFrame, unsupported_returns: DataFrame
) -> DataFrame:
    """Filter to the lines of unsupported returns and add their `location_type`."""
    unsupported_ids = unsupported_returns.select("return_id").distinct()
    lines = salted_lookup(
        return_lines, unsupported_ids, ["return_id"], "left_semi", match_nulls=True
    )
    return lines.withColumn("location_type", location_type("location_id"))


def claims_after_returns(
    claims: DataFrame,
    return_lines: DataFrame,
    unsupported_returns: DataFrame,
    max_days: int = 30,
) -> DataFrame:
    """As-of join claims to the latest return by product and location, up to `max_days` earlier.

    Returns are deduplicated to one per day, bucketed into periods of `max_days + 1` days and
    replicated into the next period. All candidates for a claim are then in one small array for its
    period, which avoids join fan-out even for high-volume products.
    """
    join_keys = ["location_id", "upc", "period"]
    day = F.col("day")
    period = F.floor(day / (max_days + 1))
    daily_returns = (
        return_lines.filter(F.isnotnull("return_id"))
        .groupBy(
            "location_id", "upc", F.unix_date(parse_day("returned_at")).alias("day")
        )
        .agg(F.min("return_id").alias("return_id"))
    )
    unsupported_ids = (
        unsupported_returns.select("return_id")
        .distinct()
        .withColumn("listed", F.lit(True))
    )
    candidate = F.struct("day", "return_id", F.isnotnull("listed").alias("unsupported"))
    returns_by_period = (
        lookup(daily_returns, unsupported_ids, ["return_id"])
        .withColumn("period", F.explode(F.sequence(period, period + 1)))
        .groupBy(*join_keys)
        .agg(F.sort_array(F.collect_list(candidate), asc=False).alias("latest_first"))
    )

    claim_columns = ["folio", "location_id", "upc", "reserved_at", "cost"]
    dated_claims = claims.select(
        *claim_columns, F.unix_date(day_of("reserved_at")).alias("day")
    )
    returns_in_window = F.filter(
        "latest_first", lambda x: x["day"].between(day - max_days, day)
    )
    days_between = (day - F.col("latest.day")).alias("days_between")
    return (
        salted_lookup(
            dated_claims.withColumn("period", period),
            returns_by_period,
            join_keys,
            "inner",
        )
        .withColumn("latest", F.explode(F.slice(returns_in_window, 1, 1)))
        .select(*claim_columns, "latest.return_id", days_between, "latest.unsupported")
    )
