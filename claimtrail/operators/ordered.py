"""Running totals, ranks and lag values for groups that are too large for a single task.

A window function sends each group to one task. These operators instead range-partition the rows
evenly, apply the window within each partition, and join in a summary of the preceding partitions.
Only a partition's first and last groups can cross its boundaries, so there are at most two
summaries per shuffle partition regardless of data size, which makes them safe to broadcast.

`order` must be unique within each group. Each operator eagerly materializes its input.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimtrail.functions import ColumnLike
from claimtrail.operators.joins import lookup
from claimtrail.session import materialize


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnLike],
    running: Mapping[str, ColumnLike],
    overall: Mapping[str, ColumnLike] | None = None,
) -> DataFrame:
    """Add running and group totals, given mappings of output column name to non-null amount.

    `running` sums cover the group up to and including the current row; `overall` sums cover the
    entire group.
    """
    overall = overall or {}
    partitioned_df = _range_partition(df, keys, order)
    partition_keys = [*keys, "_slice"]

    summary_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_partitions = summary_window.rowsBetween(Window.unboundedPreceding, -1)
    all_partitions = summary_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    summaries = (
        _filter_boundary_groups(partitioned_df, keys)
        .groupBy(*partition_keys)
        .agg(
            *[
                F.sum(amount).alias(name)
                for name, amount in {**running, **overall}.items()
            ]
        )
        .select(
            *partition_keys,
            *[
                F.sum(name).over(preceding_partitions).alias(f"_{name}")
                for name in running
            ],
            *[F.sum(name).over(all_partitions).alias(f"_{name}") for name in overall],
        )
    )

    local_window = Window.partitionBy(*partition_keys).orderBy(*order)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return lookup(
        partitioned_df, F.broadcast(summaries), partition_keys, match_nulls=True
    ).select(
        *df.columns,
        *[
            (
                F.coalesce(f"_{name}", F.lit(0)) + F.sum(amount).over(running_window)
            ).alias(name)
            for name, amount in running.items()
        ],
        *[
            F.coalesce(f"_{name}", F.sum(amount).over(full_window)).alias(name)
            for name, amount in overall.items()
        ],
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike], output_col: str
) -> DataFrame:
    """Add the 1-based row number within each group as `output_col`."""
    return with_running_totals(df, keys, order, {output_col: F.lit(1)})


def with_previous(
    df: DataFrame, keys: Sequence[str], column: str, output_col: str
) -> DataFrame:
    """Add the group's previous `column` value in ascending order, or null for the first row."""
    partitioned_df = _range_partition(df, keys, [column])
    partition_keys = [*keys, "_slice"]
    previous_partition_max = F.lag("_last").over(
        Window.partitionBy(*keys).orderBy("_slice")
    )
    summaries = (
        _filter_boundary_groups(partitioned_df, keys)
        .groupBy(*partition_keys)
        .agg(F.max(column).alias("_last"))
        .select(*partition_keys, previous_partition_max.alias("_carried"))
    )
    previous_value = F.lag(column).over(
        Window.partitionBy(*partition_keys).orderBy(column)
    )
    joined_df = lookup(
        partitioned_df, F.broadcast(summaries), partition_keys, match_nulls=True
    )
    return joined_df.select(
        *df.columns, F.coalesce(previous_value, "_carried").alias(output_col)
    )


def _range_partition(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike]
) -> DataFrame:
    # Range boundaries are sampled, so materialize to give both consumers the same partitions.
    partitioned_df = df.repartitionByRange(*keys, *order)
    return materialize(partitioned_df.withColumn("_slice", F.spark_partition_id()))


def _filter_boundary_groups(
    partitioned_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows in the first and last group of each partition."""
    if not keys:
        return partitioned_df
    group_key = F.struct(*keys)
    bounds = partitioned_df.groupBy("_slice").agg(
        F.min(group_key).alias("_low"), F.max(group_key).alias("_high")
    )
    is_boundary = (group_key == F.col("_low")) | (group_key == F.col("_high"))
    return partitioned_df.join(F.broadcast(bounds), "_slice").filter(is_boundary)
