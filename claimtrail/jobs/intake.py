"""Validate and ingest delivered files, quarantining invalid files and records."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtrail.functions.dates import day_literal
from claimtrail.functions.text import location_label
from claimtrail.operators.columns import named, require_columns
from claimtrail.plans import quality
from claimtrail.session import run_concurrently, materialize_pass
from claimtrail.sources import extracts, landing
from claimtrail.sources.reports import Run
from claimtrail.sources.store import StoreTransaction, Store


class UnreadableValuesError(ValueError):
    """Raised when strict validation finds amounts or dates that cannot be parsed."""


def filter_by_cut(files: DataFrame, cut: date) -> DataFrame:
    """Return the files for `cut`, plus files with a null cut, since they may belong to it."""
    return files.filter((F.col("cut") == day_literal(cut)) | F.isnull("cut"))


def check_files(files: DataFrame, run: Run) -> Store:
    """Publish the `file_check` report: all `files` with their status, and the `rejected_files`."""
    with run.publishing("file_check") as report:
        blocks = landing.decode_files(files, with_records=False)
        statuses = report.write("files", landing.file_statuses(blocks))
        report.write(
            "rejected_files", statuses.filter(F.col("status") != landing.ACCEPTED)
        )
    return report


def land_kind(files: DataFrame, kind: str, run: Run) -> Store:
    """Publish the `landed_<kind>` report: `records` partitioned by cut, and the reject tables."""
    blocks = _decode_and_store(files.filter(F.col("kind") == kind))
    with run.publishing(f"landed_{kind}") as report:
        report.write_all(
            {
                "records": landing.land_records(blocks, kind),
                **_get_reject_tables(blocks),
            },
            partition_by={"records": ["cut"]},
        )
    return report


def land_workbooks(files: DataFrame, run: Run) -> Store:
    """Publish the `landed_workbooks` report: the workbook `cells` and the `rejected_files`."""
    blocks = _decode_and_store(files.filter(landing.is_workbook()))
    with run.publishing("landed_workbooks") as report:
        report.write_all(
            {
                "cells": landing.land_cells(blocks),
                "rejected_files": landing.rejected_files(blocks),
            },
            partition_by={"cells": ["cut", "kind"]},
        )
    return report


def decode_cut(
    files: DataFrame, cut: date, kinds: Sequence[str], decoded: DataFrame | None = None
) -> DataFrame:
    """Decode one cut's files of the given kinds and return the materialized blocks.

    Jobs on the same cut can share a single scan of `files`: decode every kind they need up front
    and pass the result to each job as `decoded`, which is then only filtered by `kinds`.
    """
    kind_filter = F.col("kind").isin(*kinds)
    return (
        _decode_and_store(filter_by_cut(files, cut).filter(kind_filter))
        if decoded is None
        else decoded.filter(kind_filter)
    )


def land_cut(
    files: DataFrame,
    cut: date,
    kinds: Sequence[str],
    report: StoreTransaction,
    decoded: DataFrame | None = None,
) -> list[DataFrame]:
    """Decode one cut's files of the given kinds and write them with `land_blocks`."""
    return land_blocks(decode_cut(files, cut, kinds, decoded), kinds, report)


def land_blocks(
    blocks: DataFrame, kinds: Sequence[str], report: StoreTransaction
) -> list[DataFrame]:
    """Write the decoded files of each kind to `report` as `input_<kind>` and return those tables.

    Downstream steps then read columns from Parquet, and the report retains its inputs as an audit
    trail, along with the `rejected_files` and `overlong_records`.
    """
    inputs = {f"input_{kind}": _build_source_table(blocks, kind) for kind in kinds}
    report.write_all({**inputs, **_get_reject_tables(blocks)})
    return [report.read(name) for name in inputs]


def load_extract(
    spark: SparkSession, path: str, kind: str, table_path: str
) -> dict[str, str]:
    """Load text files of any size into a new Parquet source table at `table_path`.

    The two reject tables are written to sibling folders. Return their paths, keyed by table name.
    """
    blocks = extracts.decode_extract(spark, path, kind, date.today())
    rejects = _get_reject_tables(blocks)
    reject_paths = {name: f"{table_path.rstrip('/')}.{name}" for name in rejects}
    outputs = {table_path: _build_source_table(blocks, kind)} | {
        reject_paths[n]: rejects[n] for n in rejects
    }
    run_concurrently(
        spark, lambda folder: outputs[folder].write.parquet(folder), outputs
    )
    return reject_paths


def validate_values(
    tables: Mapping[str, DataFrame], run: Run, strict: bool = False
) -> Store:
    """Publish the `validation` report: `quarantined_<table>` rows and their `unreadable_values`.

    With `strict`, any unreadable value raises `UnreadableValuesError` once the report is published.
    """
    invalid_rows = {
        name: quality.unreadable_rows(df, name) for name, df in tables.items()
    }
    with run.publishing("validation") as report:
        report.write_all(
            {f"quarantined_{name}": df for name, df in invalid_rows.items()}
        )
        quarantined = {name: report.read(f"quarantined_{name}") for name in tables}
        invalid_values = report.write(
            "unreadable_values", quality.unreadable_values(quarantined)
        )
    if strict and (example := invalid_values.first()):
        raise UnreadableValuesError(
            f"{example.table_name}.{example.column_name} holds {example.raw_value!r}; "
            f"all unreadable values are listed in {report.root}"
        )
    return report


def prune_writeoffs(writeoffs: DataFrame, run: Run) -> Store:
    """Publish the `pruned_writeoffs` report: column outcomes in `columns`, and pruned `lines`."""
    require_columns(
        writeoffs, ["location_id", "location_name"], "The write-off extract"
    )
    with run.publishing("pruned_writeoffs") as report:
        outcomes = report.write("columns", quality.classify_columns(writeoffs))
        kept_columns = {
            row.column_name
            for row in outcomes.filter(F.col("outcome") == "kept").collect()
        }
        pruned = writeoffs.select(
            *[named(name) for name in writeoffs.columns if name in kept_columns],
            location_label("location_id", "location_name").alias("location"),
        )
        report.write("lines", pruned)
    return report


def _decode_and_store(files: DataFrame) -> DataFrame:
    """Decode files and materialize them by kind, so each input reads only its own blocks."""
    blocks = landing.decode_files(files)
    return materialize_pass(blocks, "kind", rows_per_group=landing.BLOCKS_PER_GROUP)


def _build_source_table(blocks: DataFrame, kind: str) -> DataFrame:
    return (
        landing.land_records(blocks, kind)
        .withColumnRenamed("path", "source_file")
        .drop("cut")
    )


def _get_reject_tables(blocks: DataFrame) -> dict[str, DataFrame]:
    return {
        "rejected_files": landing.rejected_files(blocks),
        "overlong_records": landing.overlong_records(blocks),
    }
