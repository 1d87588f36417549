"""Skew-aware equi-joins against a lookup table, which split hot keys across tasks.

Use `salted_lookup` for source lines and stored tables, which are large and cheap to count. It
counts rows per key and salts the hot keys explicitly.

Use `lookup` for derived tables, where counting would recompute the upstream plan. It relies on
adaptive query execution (AQE), which only splits the left side of a left, semi, anti or inner join,
and only if both inputs come directly from a shuffle. A table just aggregated by the join key is not
reshuffled, so the usual "deduplicate, then join" pattern silently disables skew handling. `lookup`
therefore uses null-safe equality even where nulls must not match: Spark then partitions by an
expression of the key, which forces a shuffle on each side.

If both sides have one row per key there is no skew, and a plain join is cheaper.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtrail.operators.columns import named

# Target rows per salt bucket. Each key gets at most MAX_PIECES buckets.
ROWS_PER_PIECE = 20_000
MAX_PIECES = 10_000

# Caps the broadcast list of hot keys. Any remaining key holds under 0.1% of the rows and is
# joined unsalted, as in `lookup`.
MAX_HOT_KEYS = 1_000


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join `rows`, which may be skewed on `keys`, to the lookup `table`.

    Null join keys match only if `match_nulls` is set. Otherwise, to avoid skew, null-key rows are
    distributed by the `spread_by` columns, or by their input partition ID if none are given.
    """
    if not match_nulls:
        keys_not_null = reduce(operator.and_, map(F.isnotnull, keys))
        table = table.filter(keys_not_null)
        if how in ("inner", "left_semi"):
            return lookup(
                rows.filter(keys_not_null), table, keys, how, match_nulls=True
            )
        null_key_salt = F.xxhash64(*spread_by or [F.spark_partition_id()])
        rows = rows.withColumn(
            "_spread", F.when(keys_not_null, 0).otherwise(null_key_salt)
        )
        # A literal 0 would be constant-folded into a filter and dropped from the shuffle key.
        table = table.withColumn("_spread", F.xxhash64(*keys) * 0)
        return lookup(rows, table, [*keys, "_spread"], how, match_nulls=True).drop(
            "_spread"
        )
    aliases = {key: f"_table_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return rows.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Run `lookup` with hot keys salted and their `table` rows replicated to each salt bucket.

    Pass `sizes` to reuse a `count_rows_per_key` result for `rows` or a superset of it. Filter and
    project `rows` first, since Spark cannot push filters or column pruning past the salt.
    """
    count = F.col("count")
    hot_keys = (
        (count_rows_per_key(rows, keys) if sizes is None else sizes)
        .filter(count > ROWS_PER_PIECE)
        .orderBy(count.desc(), *keys)
        .limit(MAX_HOT_KEYS)
        .select(
            *keys,
            F.least(F.ceil(count / ROWS_PER_PIECE), F.lit(MAX_PIECES)).alias("_pieces"),
        )
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = lookup(df, F.broadcast(hot_keys), keys, match_nulls=True)
        return joined_df.withColumn("_salt", salt).drop("_pieces")

    # Unlike a random salt, a hash is stable across task retries. Including the partition ID
    # distributes duplicate rows as well.
    hashable_cols = [named(name) for name, dtype in rows.dtypes if "map<" not in dtype]
    salt_bucket = F.pmod(F.xxhash64(F.spark_partition_id(), *hashable_cols), "_pieces")
    row_salt = F.when(F.isnull("_pieces"), 0).otherwise(salt_bucket)
    all_salts = F.explode(F.sequence(F.lit(0), F.coalesce("_pieces", F.lit(1)) - 1))
    rows, table = add_salt(rows, row_salt), add_salt(table, all_salts)
    return lookup(rows, table, [*keys, "_salt"], how, match_nulls).drop("_salt")


def count_rows_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row `count` for each key."""
    return rows.groupBy(*keys).count()


def having_match(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], match_nulls: bool = False
) -> DataFrame:
    """Return rows whose key is in `others` (left semi join). Duplicates in `others` are ignored."""
    return lookup(rows, others.select(*keys).distinct(), keys, "left_semi", match_nulls)


def lacking_match(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], match_nulls: bool = False
) -> DataFrame:
    """Return rows whose key is not in `others` (left anti join)."""
    return lookup(rows, others.select(*keys).distinct(), keys, "left_anti", match_nulls)
