"""Exchange tables with systems that do not support nulls."""

from pyspark.sql import DataFrame

from claimtrail.operators.columns import (
    fill_placeholders,
    lowercase_column_names,
    restore_nulls,
)
from claimtrail.sources.delimited import read_export, write_export
from claimtrail.sources.reports import Run


def export_filled(rows: DataFrame, path: str) -> DataFrame:
    """Export rows as delimited text with placeholders for nulls, then read the export back."""
    write_export(fill_placeholders(rows), path)
    return read_export(rows.sparkSession, path, rows.schema)


def read_filled_table(run: Run, report_name: str, table_name: str) -> DataFrame:
    """Read a published table, lowercasing column names and converting placeholders to nulls."""
    return restore_nulls(
        lowercase_column_names(run.report(report_name).read(table_name))
    )
