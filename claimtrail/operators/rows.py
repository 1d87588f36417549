"""Row selection and union operators. Selections are reduced map-side before any shuffle."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimtrail.functions import ColumnLike
from claimtrail.operators.joins import count_rows_per_key, salted_lookup

SOURCE_ORDER = ("source_file", "source_row")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike] = SOURCE_ORDER
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row in ascending `order`. Null keys compare equal.

    Uses an aggregate rather than a window function, so it also supports streaming DataFrames.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    first_row = F.min_by(F.struct(*value_cols), F.struct(*order))
    deduplicated_df = rows.groupBy(*keys).agg(first_row.alias("_first"))
    return deduplicated_df.select(
        *[name if name in keys else f"_first.{name}" for name in rows.columns]
    )


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based `position`.

    Spark applies the limit both before and after the shuffle, so a group's task receives at most
    `limit` rows from each partition.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", position).filter(F.col("position") <= limit)


def find_duplicate_rows(
    rows: DataFrame,
    keys: Sequence[str],
    count_col: str,
    output_filter: Column | None = None,
) -> DataFrame:
    """Return all rows with a duplicate key, along with the key's count. Null keys compare equal.

    `output_filter` restricts which rows are returned but does not affect the counts.
    """
    key_counts = count_rows_per_key(rows, keys)
    duplicate_keys = key_counts.filter(F.col("count") > 1).withColumnRenamed(
        "count", count_col
    )
    filtered_df = rows if output_filter is None else rows.filter(output_filter)
    return salted_lookup(
        filtered_df, duplicate_keys, keys, "inner", match_nulls=True, sizes=key_counts
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_if_underutilized(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan by `keys` before expensive per-row work, only if cores would be idle."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if rows.rdd.getNumPartitions() > parallelism
        else rows.repartition(parallelism, *keys)
    )
