"""Parse and validate raw files into tables of string columns.

The input has one row per file: `path`, `cut`, `kind` and `content`. Files of the same kind vary in
delimiter and column order, and some are corrupt, so no single Spark reader can load them all.
`decode_files` parses each file on the executors into records of positional fields, with null for
missing values. Everything else, from file validation to resolving columns by header, uses native
Spark expressions.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from claimtrail.functions.text import NULL_STRINGS
from claimtrail.operators.rows import repartition_if_underutilized
from claimtrail.session import use_small_batches
from claimtrail.sources.delimited import decode_records
from claimtrail.sources.layouts import LAYOUTS, Layout
from claimtrail.sources.workbook import SheetNotFound, open_sheet

ACCEPTED = "ok"
UNREADABLE = "unreadable"
RECORDS_PER_BLOCK = 2_000

# Batch size for writing and reading persisted blocks.
BLOCKS_PER_GROUP = 32

BLOCK_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "cut": pa.date32(),
        "kind": pa.string(),
        "status": pa.string(),
        "reason": pa.string(),
        "headers": pa.list_(pa.string()),
        "is_first": pa.bool_(),
        "records": pa.list_(
            pa.struct({"source_row": pa.int64(), "fields": pa.list_(pa.string())})
        ),
    }
)


def decode_files(files: DataFrame, with_records: bool = True) -> DataFrame:
    """Decode each file into one or more record blocks, each with the file's `headers` and `status`.

    The status is the first match among 'misplaced' (the file has no cut), 'unreadable',
    'no_sheet', 'repeated_header', 'missing_header' and 'ok'; `reason` holds the details. Pass
    `with_records=False` for checks that only need file metadata.

    A Python worker holds a few megabytes of files in memory, or a single file if that is larger.
    Files are decoded incrementally; only a workbook's shared strings are fully loaded.
    """
    use_small_batches(files.sparkSession)
    decode = partial(_decode_batches, with_records=with_records)
    blocks = repartition_if_underutilized(
        files.select("path", "cut", "kind", "content"), "path"
    ).mapInArrow(decode, from_arrow_schema(BLOCK_SCHEMA))
    return with_validation_status(blocks)


def with_validation_status(blocks: DataFrame) -> DataFrame:
    """Validate each decoded file's location and headers, and set its `status` and `reason`."""
    duplicates = _duplicate_headers()
    missing = _missing_headers()
    validation_result = (
        F.when(
            F.isnull("cut"), F.lit(["misplaced", "its folder is not named after a cut"])
        )
        .when(F.isnotnull("status"), F.array("status", "reason"))
        .when(
            F.size(duplicates) > 0,
            F.array(F.lit("repeated_header"), F.array_join(duplicates, ", ")),
        )
        .when(
            F.size(missing) > 0,
            F.array(F.lit("missing_header"), F.array_join(missing, ", ")),
        )
        .otherwise(F.array(F.lit(ACCEPTED), F.lit(None)))
    )
    return blocks.withColumns(
        {"status": validation_result[0], "reason": validation_result[1]}
    )


def file_statuses(blocks: DataFrame) -> DataFrame:
    """Return one row per file with its validation `status` and `reason`."""
    return blocks.where("is_first").select("path", "cut", "kind", "status", "reason")


def rejected_files(blocks: DataFrame) -> DataFrame:
    """Return the files that failed validation."""
    return file_statuses(blocks).where(F.col("status") != ACCEPTED)


def land_records(blocks: DataFrame, kind: str) -> DataFrame:
    """Return records from accepted `kind` files: `path`, `cut`, `source_row` and layout columns.

    If the layout allows pass-through columns, `others` maps their headers to their values. Header
    indices are resolved once per block rather than once per record.
    """
    layout = LAYOUTS[kind]
    expected_headers = F.lit(list(layout.headers.values()))
    for first_header, overrides in layout.variants.items():
        variant = F.lit(list({**layout.headers, **overrides}.values()))
        expected_headers = F.when(
            F.get("headers", 0) == first_header, variant
        ).otherwise(expected_headers)
    select_exprs = [
        f"get(fields, places[{i}]) AS {column}"
        for i, column in enumerate(layout.headers)
    ]
    if layout.withheld is not None:
        select_exprs.append(
            "transform_values(passed, (_, place) -> get(fields, place)) AS others"
        )
    passthrough_headers = F.array_except(
        F.array_compact("headers"), F.lit(["", *(layout.withheld or ())])
    )
    return (
        _filter_accepted(blocks)
        .where(F.col("kind") == kind)
        .withColumn("places", _header_indices(expected_headers))
        .withColumn(
            "passed",
            F.map_from_arrays(
                passthrough_headers, _header_indices(passthrough_headers)
            ),
        )
        .select("path", "cut", "width", "places", "passed", F.inline("records"))
        .where(_has_value() if layout.workbook else ~_has_extra_fields())
        .selectExpr("path", "cut", "source_row", *select_exprs)
    )


def overlong_records(blocks: DataFrame) -> DataFrame:
    """Return delimited records with more fields than headers; these are too unreliable to land."""
    return (
        _filter_accepted(blocks)
        .where(~is_workbook())
        .select("path", "cut", "kind", "width", F.inline("records"))
        .where(_has_extra_fields())
        .drop("width")
    )


def land_cells(blocks: DataFrame) -> DataFrame:
    """Return one row per non-null cell in accepted workbooks, with its position and `header`."""
    return (
        _filter_accepted(blocks)
        .where(is_workbook())
        .select("path", "cut", "kind", "headers", F.inline("records"))
        .select("path", "cut", "kind", "headers", "source_row", F.posexplode("fields"))
        .select(
            "path",
            "cut",
            "kind",
            "source_row",
            (F.col("pos") + 1).alias("column_number"),
            F.nullif(F.get("headers", "pos"), F.lit("")).alias("header"),
            F.col("col").alias("value"),
        )
        .where(F.isnotnull("value"))
    )


def count_filled_values(blocks: DataFrame) -> DataFrame:
    """Count non-null values per accepted block and column, as `header` and `filled_count`.

    Unnamed columns have a null header. A file with no headers yields one row with a null header.
    """

    def build_column_stats(header: Column, index: Column) -> Column:
        non_null_rows = F.filter(
            "rows", lambda fields: F.get(fields, index).isNotNull()
        )
        return F.struct(
            F.when(header != "", header).alias("header"),
            F.size(non_null_rows).alias("filled_count"),
        )

    valid_rows = F.filter(
        "records.fields",
        lambda fields: is_workbook() | (F.size(fields) <= F.col("width")),
    )
    return (
        _filter_accepted(blocks)
        .withColumn("rows", valid_rows)
        .select(
            "path",
            "cut",
            "kind",
            F.inline_outer(F.transform("headers", build_column_stats)),
        )
    )


def is_workbook() -> Column:
    """Return a predicate that is true when the file's `kind` uses the workbook format."""
    return F.col("kind").isin(
        [kind for kind, layout in LAYOUTS.items() if layout.workbook]
    )


def batch_records(
    records: Iterator[tuple[int, list]],
) -> Iterator[list[tuple[int, list]]]:
    """Yield blocks of up to `RECORDS_PER_BLOCK` numbered records, with missing values as None."""
    while block := list(map(_normalize_nulls, islice(records, RECORDS_PER_BLOCK))):
        yield block


def _header_indices(headers: Column) -> Column:
    return F.transform(
        headers, lambda header: F.array_position("headers", header).cast("int") - 1
    )


def _duplicate_headers() -> Column:
    names = F.sort_array(F.filter("headers", lambda header: header != ""))
    duplicates = F.zip_with(
        names, F.array_prepend(names, ""), lambda a, b: F.when(a == b, a)
    )
    return F.array_distinct(F.array_compact(duplicates))


def _missing_headers() -> Column:
    required = [
        F.when(F.col("kind") == kind, F.lit(list(layout.required.values())))
        for kind, layout in LAYOUTS.items()
    ]
    return F.array_except(F.coalesce(*required), "headers")


def _filter_accepted(blocks: DataFrame) -> DataFrame:
    return blocks.where(F.col("status") == ACCEPTED).withColumn(
        "width", F.size("headers")
    )


def _has_extra_fields() -> Column:
    return F.size("fields") > F.col("width")


def _has_value() -> Column:
    return F.array_max("fields").isNotNull()


def _decode_batches(
    batches: Iterator[pa.RecordBatch], with_records: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buffer, buffer_size = [], 0
        for file in batch.to_pylist():
            for block in _decode_file_blocks(
                file, LAYOUTS.get(file["kind"]), with_records
            ):
                buffer.append(block)
                buffer_size += 1 + len(block["records"])
                if buffer_size >= RECORDS_PER_BLOCK:
                    yield pa.RecordBatch.from_pylist(buffer, BLOCK_SCHEMA)
                    buffer, buffer_size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, BLOCK_SCHEMA)


def _decode_file_blocks(
    file: dict, layout: Layout | None, with_records: bool
) -> Iterator[dict]:
    headers, records, error_info = [], iter(()), {}
    try:
        headers, records = _open(file.pop("content"), layout)
    except SheetNotFound as error:
        error_info = {"status": "no_sheet", "reason": str(error)}
    except MemoryError:
        raise
    except Exception as error:
        # Corrupt files raise many different exceptions from the zip, zlib, XML and text decoders.
        error_info = {
            "status": UNREADABLE,
            "reason": f"{type(error).__name__}: {error}",
        }

    blocks = batch_records(records if with_records else iter(()))
    file_metadata = {**file, **error_info, "headers": headers}
    yield {**file_metadata, "is_first": True, "records": next(blocks, [])}
    for block in blocks:
        yield {**file_metadata, "is_first": False, "records": block}


def _normalize_nulls(record: tuple[int, list]) -> tuple[int, list]:
    row_number, fields = record
    return row_number, [None if field in NULL_STRINGS else field for field in fields]


def _open(
    content: bytes | None, layout: Layout | None
) -> tuple[list, Iterator[tuple[int, list]]]:
    """Return a file's headers and numbered records, raising eagerly if any part is corrupt."""
    if layout is None:
        raise ValueError("unknown kind of file")
    if not content:
        raise ValueError("the file is empty")
    if layout.workbook:
        return open_sheet(content, layout.sheet)
    records = decode_records(content)
    return next(records, []), enumerate(records, 2)
