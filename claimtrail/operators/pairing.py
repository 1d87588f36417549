"""One-to-one matching by nearest date, without enumerating all candidate pairs."""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtrail.operators.joins import lookup
from claimtrail.operators.ordered import with_rank
from claimtrail.operators.rows import union_by_name

_QUOTAS_SCHEMA = "array<struct<day: int, gap: int, earlier_used: long, later_used: long, pairs: long>>"


def pair_by_nearest_day(
    earlier_df: DataFrame, later_df: DataFrame, keys: Sequence[str], max_days: int
) -> DataFrame:
    """Match rows one-to-one on `keys` where their `day` values are 0 to `max_days` apart.

    Both inputs must have a unique `id`. The result is equivalent to greedy matching over all
    candidate pairs ordered by gap, earlier ID and later ID. It contains the keys, `earlier_id`,
    `earlier_day`, `later_id` and `days_between`.

    Rows with the same key and day are matched in ID order, so only their count matters. Matching
    runs on each key's daily counts, whose size is bounded by the date range, and the individual
    rows are then joined by rank.
    """
    combined_df = union_by_name(
        earlier_df.select(*keys, "id", "day", F.lit(False).alias("is_later")),
        later_df.select(*keys, "id", "day", F.lit(True).alias("is_later")),
    ).withColumn("day", F.unix_date("day"))
    ranked_df = with_rank(combined_df, [*keys, "is_later", "day"], ["id"], "rank")

    @F.pandas_udf(_QUOTAS_SCHEMA)
    def compute_quotas(daily_counts: pd.Series) -> pd.Series:
        return daily_counts.map(lambda counts: _daily_quotas(counts, max_days))

    quotas = (
        ranked_df.groupBy(*keys, "is_later", "day")
        .count()
        .groupBy(*keys)
        .agg(F.collect_list(F.struct("is_later", "day", "count")).alias("calendar"))
        .where(F.size(F.array_distinct("calendar.is_later")) == 2)
        .select(*keys, F.inline(compute_quotas("calendar")))
    )
    rank_in_quota = F.col("rank") - F.col("earlier_used")
    match_targets = (
        lookup(ranked_df.where(~F.col("is_later")), quotas, [*keys, "day"], "inner")
        .where(rank_in_quota.between(1, F.col("pairs")))
        .select(
            *keys,
            F.col("id").alias("earlier_id"),
            F.date_from_unix_date("day").alias("earlier_day"),
            F.col("gap").alias("days_between"),
            (F.col("day") + F.col("gap")).alias("day"),
            (F.col("later_used") + rank_in_quota).alias("rank"),
        )
    )
    return lookup(
        match_targets, ranked_df.where("is_later"), [*keys, "day", "rank"], "inner"
    ).select(
        *keys,
        "earlier_id",
        "earlier_day",
        F.col("id").alias("later_id"),
        "days_between",
    )


def _daily_quotas(daily_counts: Sequence[dict], max_days: int) -> list[tuple[int, ...]]:
    """Compute the number of matches between each earlier and later day, smallest gap first."""
    row_counts = {
        (entry["is_later"], entry["day"]): entry["count"] for entry in daily_counts
    }
    later_days = sorted(day for is_later, day in row_counts if is_later)

    def get_candidate_days(day: int) -> list[int]:
        return later_days[
            bisect_left(later_days, day) : bisect_right(later_days, day + max_days)
        ]

    earlier_days = [day for is_later, day in row_counts if not is_later]
    candidates = sorted(
        (later_day - day, day)
        for day in earlier_days
        for later_day in get_candidate_days(day)
    )
    quotas, used = [], dict.fromkeys(row_counts, 0)
    for gap, day in candidates:
        earlier_key = (False, day)
        later_key = (True, day + gap)
        if pair_count := min(
            row_counts[earlier_key] - used[earlier_key],
            row_counts[later_key] - used[later_key],
        ):
            quotas.append((day, gap, used[earlier_key], used[later_key], pair_count))
            used[earlier_key] += pair_count
            used[later_key] += pair_count
    return quotas
