"""Control totals that verify the reconciliation preserves total cost."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtrail.functions.money import parse_money, total
from claimtrail.operators.rows import union_by_name
from claimtrail.plans.claims import select_claim_columns, build_claim_filters
from claimtrail.settings import ClaimSettings


def filter_stage_totals(
    writeoffs: DataFrame, settings: ClaimSettings = ClaimSettings()
) -> DataFrame:
    """Compute row count and cost for all write-offs and after each claim filter, in a single scan."""
    filters = build_claim_filters(settings)
    # Number of filters a line passes before its first failure.
    passed_count = F.lit(len(filters))
    for index, predicate in reversed(list(enumerate(filters.values()))):
        passed_count = F.when(predicate, passed_count).otherwise(index)

    def aggregate_stage(name: str, min_passed: int) -> Column:
        in_stage = F.col("passed") >= min_passed
        return F.struct(
            F.lit(name).alias("stage"),
            F.coalesce(F.sum(F.when(in_stage, F.col("rows"))), F.lit(0)).alias(
                "row_count"
            ),
            total("cost", in_stage).alias("cost"),
        )

    stages = [
        aggregate_stage(name, min_passed)
        for min_passed, name in enumerate(["writeoffs", *filters])
    ]
    return (
        select_claim_columns(writeoffs, settings)
        .groupBy(passed_count.alias("passed"))
        .agg(F.count("*").alias("rows"), total(parse_money("cost")).alias("cost"))
        .agg(F.array(*stages).alias("stages"))
        .select(F.inline("stages"))
    )


def table_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and total cost of each table, with its name as `stage`."""
    measures = F.count("*").alias("row_count"), total("cost").alias("cost")
    totals = [
        df.agg(F.lit(stage).alias("stage"), *measures) for stage, df in tables.items()
    ]
    return union_by_name(*totals)
