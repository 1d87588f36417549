"""Queries for validating and ingesting raw file deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtrail.jobs import intake
from claimtrail.plans import quality
from claimtrail.plans.claims import CLAIM_COLUMN_ROLES
from claimtrail.sources import landing
from claimtrail.sources.layouts import LAYOUTS
from claimtrail.sources.reports import Run
from claimtrail.sources.tables import TableFolder


def check_cut_files(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Validate each raw file's readability, sheet and headers, and quarantine rejected files."""
    report = intake.check_files(
        TableFolder(spark, data_dir).cut_files, run or Run.scratch(spark)
    )
    return report.read("files").drop("reason")


def land_writeoff_extracts(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Ingest all write-off extracts into one string-typed table with source file and row number."""
    files = TableFolder(spark, data_dir).cut_files
    report = intake.land_kind(files, "writeoffs", run or Run.scratch(spark))
    return report.read("records").select(
        "path", "cut", "source_row", *CLAIM_COLUMN_ROLES
    )


def land_ledger_folder(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Ingest and union the customer and vendor ledger workbooks under one 22-column schema."""
    files = TableFolder(spark, data_dir).cut_files
    report = intake.land_kind(files, "ledger", run or Run.scratch(spark))
    return report.read("records").select(
        "path", "cut", "source_row", *LAYOUTS["ledger"].headers
    )


def land_workbook_cells(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Ingest the non-empty cells of each workbook's target sheet, with row, column and header."""
    files = TableFolder(spark, data_dir).cut_files
    cells = intake.land_workbooks(files, run or Run.scratch(spark)).read("cells")
    return cells.select(
        "path", "kind", "source_row", "column_number", "header", "value"
    )


def preview_extracts(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first `count` records of each write-off extract for manual inspection."""
    files = TableFolder(spark, data_dir).cut_files.filter(F.col("kind") == "writeoffs")
    records = landing.land_records(landing.decode_files(files), "writeoffs")
    return quality.preview_writeoffs(records, count).select(
        "path",
        "position",
        "source_row",
        "folio",
        "type_code",
        "state_code",
        "destination",
        "reserved_at",
        "cost",
    )


def header_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the file headers in each cut to detect added, dropped or empty columns."""
    return quality.header_inventory(
        landing.decode_files(TableFolder(spark, data_dir).cut_files)
    )


def validate_values(
    spark: SparkSession, data_dir: str, run: Run | None = None, strict: bool = False
) -> DataFrame:
    """Return unparseable money and date values, and quarantine their rows for correction."""
    folder = TableFolder(spark, data_dir)
    tables = {name: folder.read(name) for name in quality.CONVERTED_COLUMNS}
    report = intake.validate_values(tables, run or Run.scratch(spark), strict)
    return report.read("unreadable_values")


def prune_writeoff_columns(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Store the write-offs without unused or empty columns, and return each column's outcome."""
    writeoffs = TableFolder(spark, data_dir).writeoff_lines
    return intake.prune_writeoffs(writeoffs, run or Run.scratch(spark)).read("columns")


def writeoff_code_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate write-off cost by type and state code, including a grand total."""
    return quality.code_totals(TableFolder(spark, data_dir).writeoff_lines)
