"""Read landed source tables from a folder, each stored as `<name>.parquet`."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession


class TableFolder:
    """Lazily loaded source tables. Columns are strings unless noted otherwise."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def read(self, name: str) -> DataFrame:
        """Read a table by name."""
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @cached_property
    def writeoff_lines(self) -> DataFrame:
        """Line items from write-off forms (folios)."""
        return self.read("writeoff_lines")

    @cached_property
    def tracking_rows(self) -> DataFrame:
        """The manually maintained sheet that maps folios to cases and accounting references."""
        return self.read("tracking_rows")

    @cached_property
    def tracking_history(self) -> DataFrame:
        """Full snapshots of the tracking sheet, one per `cut` (a date column)."""
        return self.read("tracking_history")

    @cached_property
    def closure_rows(self) -> DataFrame:
        """The closure status of each case."""
        return self.read("closure_rows")

    @cached_property
    def ledger_postings(self) -> DataFrame:
        """Customer and vendor postings exported from the ledger."""
        return self.read("ledger_postings")

    @cached_property
    def treasury_postings(self) -> DataFrame:
        """Additional ledger postings from the shorter treasury exports, many of them lump sums."""
        return self.read("treasury_postings")

    @cached_property
    def case_lines(self) -> DataFrame:
        """Line items from case forms."""
        return self.read("case_lines")

    @cached_property
    def return_lines(self) -> DataFrame:
        """Line items from merchandise returns."""
        return self.read("return_lines")

    @cached_property
    def unsupported_returns(self) -> DataFrame:
        """IDs of returns that lack supporting documents."""
        return self.read("unsupported_returns")

    @cached_property
    def cut_files(self) -> DataFrame:
        """Raw input files: `path`, `cut`, `kind`, `modified_at` and binary `content`."""
        return self.read("cut_files")

    @cached_property
    def all_cut_files(self) -> DataFrame:
        """The union of `cut_files` and `earlier_cut_files`, preferring `cut_files` for each path."""
        earlier_only_df = self.read("earlier_cut_files").join(
            self.cut_files, "path", "left_anti"
        )
        return self.cut_files.unionByName(earlier_only_df)
