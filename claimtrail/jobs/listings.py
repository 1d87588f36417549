"""Listings for store control: returns without supporting documents, and duplicate write-offs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtrail.jobs.intake import land_cut
from claimtrail.operators.columns import (
    filled_counts,
    collect_map_keys,
    get_expanded_columns,
    profile_expanded_columns,
    expand_map,
)
from claimtrail.plans.losses import duplicate_lines
from claimtrail.plans.returns import unsupported_lines
from claimtrail.sources.reports import Run
from claimtrail.sources.store import Store

REPORT = "unsupported_returns"
KINDS = ("returns", "unsupported")


def check_returns_cut(
    files: DataFrame, run: Run, decoded: DataFrame | None = None
) -> Store:
    """Publish the `unsupported_returns` report from the raw files of the run's cut.

    In addition to the output of `publish_unsupported_returns`, each line has its source `path`,
    `source_row` and the files' extra columns. `other_filled_counts` counts the populated values in
    those extra columns per site type and header. For `decoded`, see `intake.decode_cut`.
    """
    with run.publishing(REPORT) as report:
        return_lines, unsupported = land_cut(files, run.cut, KINDS, report, decoded)
        extra_headers = collect_map_keys(return_lines, F.col("others"))
        unsupported_returns = unsupported_lines(return_lines, unsupported)
        lines = expand_map(
            unsupported_returns.withColumnRenamed("source_file", "path"),
            "others",
            extra_headers,
        )
        lines = report.write("lines", lines)
        base_lines = lines.drop("path", "source_row", *get_expanded_columns(lines))
        report.write_all(
            {
                "filled_counts": filled_counts(base_lines, ["location_type"]),
                "other_filled_counts": profile_expanded_columns(
                    lines, ["location_type"]
                ),
            }
        )
    return report


def publish_unsupported_returns(
    return_lines: DataFrame, unsupported: DataFrame, run: Run
) -> Store:
    """Publish the `unsupported_returns` report: the `lines`, and `filled_counts` per site type."""
    with run.publishing(REPORT) as report:
        lines = report.write("lines", unsupported_lines(return_lines, unsupported))
        report.write("filled_counts", filled_counts(lines, ["location_type"]))
    return report


def publish_duplicate_lines(writeoffs: DataFrame, run: Run) -> Store:
    """Publish the `duplicate_writeoffs` report: duplicate `lines` with all their source columns."""
    with run.publishing("duplicate_writeoffs") as report:
        report.write("lines", duplicate_lines(writeoffs))
    return report
