"""Data quality checks on source extracts: unparseable values, empty columns and schema drift."""

import operator
from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtrail.functions.dates import parse_day
from claimtrail.functions.money import parse_money, total
from claimtrail.operators.columns import profile_columns, require_columns
from claimtrail.operators.joins import count_rows_per_key, lookup
from claimtrail.operators.rows import union_by_name, top_per_group
from claimtrail.plans.claims import select_claim_columns, is_claim
from claimtrail.session import materialize
from claimtrail.settings import ClaimSettings
from claimtrail.sources import landing
from claimtrail.sources.layouts import UNUSED_WRITEOFF_COLUMNS

PARSERS: Mapping[str, Callable[[str], Column]] = {
    "money": parse_money,
    "date": parse_day,
}

# String columns parsed by the reconciliation and the audit, by table.
CONVERTED_COLUMNS = {
    "writeoff_lines": {"cost": "money", "reserved_at": "date", "registered_at": "date"},
    "ledger_postings": {"amount": "money", "posted_at": "date"},
    "case_lines": {"case_cost": "money", "case_created_at": "date"},
}

# Case extracts share header names with write-offs, so their headers are prefixed with the form code.
CASE_HEADER_PREFIX = "F11_"


def unreadable_rows(df: DataFrame, table: str) -> DataFrame:
    """Return the rows with an unparseable value, listing the parse errors in `problems`.

    Nulls count as missing values, not parse errors. Raises if a column to be parsed is absent.
    """
    column_types = CONVERTED_COLUMNS[table]
    failure_conditions = _parse_failure_conditions(df, table)
    parse_errors = [
        F.when(
            failure_conditions[name],
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(name).alias("raw_value"),
                F.lit(f"unreadable {kind}").alias("reason"),
            ),
        )
        for name, kind in column_types.items()
    ]
    return df.filter(reduce(operator.or_, failure_conditions.values())).withColumn(
        "problems", F.array_compact(F.array(*parse_errors))
    )


def unreadable_values(
    invalid_rows_by_table: Mapping[str, DataFrame], count_column: str | None = None
) -> DataFrame:
    """Count each distinct unparseable value per table and column, given `unreadable_rows` output.

    For pre-aggregated input, `count_column` names the column holding the source row count.
    """
    weight = (F.col(count_column) if count_column else F.lit(1)).alias("row_count")
    parse_errors = [
        df.select(F.lit(table).alias("table_name"), F.inline("problems"), weight)
        for table, df in invalid_rows_by_table.items()
    ]
    return (
        union_by_name(*parse_errors)
        .groupBy("table_name", "column_name", "raw_value")
        .agg(F.sum("row_count").alias("row_count"))
    )


def profile_writeoffs(
    writeoffs: DataFrame, settings: ClaimSettings = ClaimSettings()
) -> DataFrame:
    """Build a single compact profile of populated headers, unparseable values and claimed folios.

    Rows with a `header` hold the `count` of landed lines with a non-null value for that key of
    `others`. The remaining rows count each line once, grouped by `is_claim`, `folio` (claims only)
    and the raw values of the parsed columns, which are null unless parsing fails.
    """
    failure_conditions = _parse_failure_conditions(writeoffs, "writeoff_lines")
    invalid_values = F.struct(
        *[
            F.when(condition, F.col(name)).alias(name)
            for name, condition in failure_conditions.items()
        ]
    )
    profile_settings = replace(settings, extra_columns=("texts", "others"))
    lines = (
        select_claim_columns(
            writeoffs.withColumn("texts", invalid_values), profile_settings
        )
        .withColumn("is_claim", is_claim(settings))
        .withColumn("folio", F.when(F.col("is_claim"), F.col("folio")))
        .select("is_claim", "folio", "texts.*", "others")
    )
    populated_headers = F.map_keys(
        F.map_filter("others", lambda _, value: value.isNotNull())
    )
    headers = F.array_append(
        F.coalesce(populated_headers, F.array()), F.lit(None).cast("string")
    )
    # Count headers separately from the line-level keys to avoid multiplying the number of groups.
    line_keys = {
        name: F.when(F.isnull("header"), F.col(name))
        for name in ("is_claim", "folio", *failure_conditions)
    }
    exploded = lines.withColumn("header", F.explode(headers)).withColumns(line_keys)
    return count_rows_per_key(exploded, ["header", *line_keys])


def classify_columns(writeoffs: DataFrame) -> DataFrame:
    """Classify each column of the extract as 'unused', entirely 'empty' or 'kept'."""
    outcome = (
        F.when(F.col("column_name").isin(*UNUSED_WRITEOFF_COLUMNS), "unused")
        .when(F.col("filled_count") == 0, "empty")
        .otherwise("kept")
    )
    return profile_columns(writeoffs).withColumn("outcome", outcome)


def code_totals(writeoffs: DataFrame) -> DataFrame:
    """Aggregate line count and cost by type and state code, with a grand total even for empty input."""
    subtotals = writeoffs.groupBy("type_code", "state_code").agg(
        F.count("*").alias("line_count"), total(parse_money("cost")).alias("cost")
    )
    grand_total = subtotals.agg(
        F.coalesce(F.sum("line_count"), F.lit(0)).alias("line_count"),
        total("cost").alias("cost"),
    )
    return union_by_name(
        subtotals.select(F.lit(False).alias("is_total"), "*"),
        grand_total.withColumn("is_total", F.lit(True)),
    )


def preview_writeoffs(landed: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first `limit` records of each landed write-off file, lowercasing `destination`."""
    first_records = top_per_group(landed, ["path"], ["source_row"], limit)
    return first_records.withColumn("destination", F.lower("destination"))


def header_inventory(blocks: DataFrame) -> DataFrame:
    """Count accepted files and populated values per cut, kind and normalized header."""
    header = F.col("header")
    normalized_header = F.when(
        F.col("kind") == "cases", F.concat(F.lit(CASE_HEADER_PREFIX), F.upper(header))
    ).otherwise(F.lower(header))
    # The (cut, kind) grouping set counts all accepted files, regardless of header.
    counts = materialize(
        landing.count_filled_values(blocks)
        .withColumn("header", normalized_header)
        .groupingSets(
            [("cut", "kind", "header"), ("cut", "kind")], "cut", "kind", "header"
        )
        .agg(
            F.count_distinct("path").alias("file_count"),
            F.sum("filled_count").alias("filled_count"),
            (F.grouping("header") == 1).alias("is_all"),
        )
    )
    file_totals = counts.filter("is_all").select(
        "cut", "kind", F.col("file_count").alias("files")
    )
    header_counts = counts.filter(F.isnotnull("header")).drop("is_all")
    return lookup(header_counts, file_totals, ["cut", "kind"]).select(
        *header_counts.columns,
        (F.col("file_count") == F.col("files")).alias("in_all_files"),
    )


def _parse_failure_conditions(df: DataFrame, table: str) -> dict[str, Column]:
    column_types = CONVERTED_COLUMNS[table]
    require_columns(df, column_types, table)
    return {
        name: F.isnotnull(name) & PARSERS[kind](name).isNull()
        for name, kind in column_types.items()
    }
