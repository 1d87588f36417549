"""Crosstabs over two low-cardinality axes, such as months: margins, dense grids and pivots.

Inputs are aggregated first, so window functions only process the resulting cells. Both axes must
therefore have a bounded number of labels.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimtrail.vocabulary import TOTAL_LABEL


def with_margins(
    df: DataFrame, row: str, column: str, *aggregates: Column
) -> DataFrame:
    """Aggregate by two non-null axes, adding row, column and grand totals labelled 'Total'."""
    cube = df.cube(row, column).agg(*aggregates)
    return cube.fillna(TOTAL_LABEL, subset=[row, column])


def margin_total(axis: str, other_axis: str, value_col: str) -> Column:
    """Return the total of `value_col` for each cell's `axis` label. Requires cells with margins."""
    margin_value = F.when(F.col(other_axis) == TOTAL_LABEL, F.col(value_col))
    return F.max(margin_value).over(Window.partitionBy(axis))


def full_grid(
    cells: DataFrame,
    row: str,
    column: str,
    value_col: str,
    order: Callable[[str], Column],
) -> DataFrame:
    """Return the cross product of observed row and column labels, with nulls for missing cells.

    `row_position` and `column_position` are the 1-based label positions when sorted by `order`.
    """

    def collect_labels(name: str) -> Column:
        labels = F.collect_set(F.struct(order(name).alias("key"), F.col(name)))
        return F.sort_array(labels)[name]

    values = F.map_from_entries(
        F.collect_list(F.struct(F.array(row, column), value_col))
    )
    return (
        cells.agg(
            collect_labels(row).alias("_rows"),
            collect_labels(column).alias("_columns"),
            values.alias("_values"),
        )
        .select("*", F.posexplode("_rows").alias("_row", row))
        .select("*", F.posexplode("_columns").alias("_column", column))
        .select(
            row,
            column,
            (F.col("_row") + 1).alias("row_position"),
            (F.col("_column") + 1).alias("column_position"),
            F.try_element_at("_values", F.array(row, column)).alias(value_col),
        )
    )


def wide_matrix(
    cells: DataFrame,
    row: str,
    column: str,
    value_col: str,
    row_labels: Sequence[str],
    column_names: Mapping[str, str],
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Pivot to one row per `row_labels` entry and one column per `column_names` entry.

    Each row includes its `position`. Unlisted labels are dropped, and missing cells are null.
    `passthrough_cols` must be constant across the cells of a row.
    """
    pivoted_df = cells.groupBy(row).agg(
        *[F.max(name).alias(name) for name in passthrough_cols],
        *[
            F.max(F.when(F.col(column) == label, F.col(value_col))).alias(name)
            for label, name in column_names.items()
        ],
    )
    labels = F.lit(list(row_labels)).cast("array<string>")
    axis_df = cells.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(labels).alias("_", row)
    )
    return axis_df.select(row, (F.col("_") + 1).alias("position")).join(
        pivoted_df, row, "left"
    )
