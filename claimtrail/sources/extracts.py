"""Decode delimited files of any size in parallel, using the same parsing rules as small files.

Spark can split a text file at any line break, but only the preceding text determines whether that
break is inside a quoted field. Each chunk of lines is therefore scanned for both initial quote
states. A cumulative pass over the scan summaries (one row per few megabytes) resolves the actual
state and numbers the records. Chunks are then aligned to record boundaries and decoded like small
files. Only chunks whose boundaries need adjusting are shuffled.
"""

import re
from collections.abc import Iterator
from datetime import date
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from claimtrail.functions.dates import day_literal
from claimtrail.operators.joins import lookup
from claimtrail.session import materialize_pass, use_small_batches
from claimtrail.sources import filesystem, landing
from claimtrail.sources.delimited import detect_separator, split_records

CHUNK_BYTES = 4 << 20

# Chunks per Parquet row group, which limits how many are written or read at a time.
CHUNKS_PER_GROUP = 4

# Per-separator patterns for a line that starts a record and ends inside a quoted field. A quote
# opens a field only as its first character, and anything after the closing quote is literal text.
_QUOTED = '"(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERNS = {
    sep: re.compile(f'(?:(?:{_QUOTED}"|(?!"))[^{sep}]*+{sep})*+{_QUOTED}')
    for sep in ";,"
}

# `head` is the number of leading characters that continue a record from an earlier chunk.
_CHUNK_SCAN_TYPE = pa.struct(
    {"head": pa.int32(), "records": pa.int64(), "ends_quoted": pa.bool_()}
)
_CHUNK_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "place": pa.list_(pa.int64()),
        "text": pa.string(),
        "size": pa.int64(),
        "file_size": pa.int64(),
        "fault": pa.string(),
        "separator": pa.string(),
        "skims": pa.map_(
            pa.string(),
            pa.struct({"plain": _CHUNK_SCAN_TYPE, "quoted": _CHUNK_SCAN_TYPE}),
        ),
    }
)


def decode_extract(
    spark: SparkSession,
    path: str,
    kind: str,
    cut: date,
    stretch_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Decode a text file or directory into blocks equivalent to those of `landing.decode_files`.

    Each task holds a few chunks of `stretch_bytes` in memory, or one record if that is larger.
    """
    use_small_batches(spark)
    scan = spark.read.text(path, lineSep="\n")
    lines = scan.select(
        _normalize_uri(F.col("_metadata.file_path")),
        "_metadata.file_size",
        "_metadata.file_block_start",
        F.col("value").cast("binary"),
    )
    split_chunks = partial(_split_into_chunks, stretch_bytes=stretch_bytes)
    chunks = lines.mapInArrow(split_chunks, from_arrow_schema(_CHUNK_SCHEMA))
    chunks = materialize_pass(chunks, rows_per_group=CHUNKS_PER_GROUP)
    blocks = _align_to_record_boundaries(chunks).mapInArrow(
        _decode_batches, from_arrow_schema(landing.BLOCK_SCHEMA)
    )
    blocks = materialize_pass(blocks, rows_per_group=landing.BLOCKS_PER_GROUP)

    file_stats = chunks.groupBy("path").agg(
        F.min("fault").alias("fault"), F.count("*").alias("n")
    )
    reason = F.when(F.isnull("n"), "the file is empty").otherwise(F.col("fault"))
    status = F.when(reason.isNotNull(), landing.UNREADABLE)
    files = (
        filesystem.listing(scan)
        .select(_normalize_uri(F.col("uri")))
        .join(file_stats, "path", "left")
        .join(blocks.where("is_first"), "path", "left")
        .select("path", "headers", status.alias("status"), reason.alias("reason"))
        .withColumn("headers", F.coalesce("headers", F.array()))
        .withColumns({"cut": day_literal(cut), "kind": F.lit(kind)})
    )
    files = materialize_pass(landing.with_validation_status(files))
    record_blocks = lookup(blocks.select("path", "records"), files, ["path"], "inner")
    return files.withColumn("is_first", F.lit(True)).unionByName(
        record_blocks.withColumn("is_first", F.lit(False)), allowMissingColumns=True
    )


def _normalize_uri(uri: Column) -> Column:
    """Normalize hostless URIs, for which Spark uses three slashes in listings but one in scans."""
    return F.replace(uri, F.lit(":///"), F.lit(":/")).alias("path")


def _align_to_record_boundaries(chunks: DataFrame) -> DataFrame:
    """Realign chunks so each starts at record number `first_row` and has its file's `separator`.

    An aligned chunk is returned as consecutive rows, with one `part` per input chunk it spans.
    """
    chunk_window = Window.partitionBy("path").orderBy("place")
    preceding_window = chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    file_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    # A chunk either preserves the incoming quote state, toggles it, or resets it to a fixed value.
    toggles_state = F.col("skims.plain.ends_quoted")
    resets_state = toggles_state == F.col("skims.quoted.ends_quoted")
    toggles_before_reset = F.coalesce(
        F.max(F.when(resets_state, F.col("flips"))).over(preceding_window), F.lit(0)
    )
    starts_quoted = (F.col("flips") - toggles_before_reset) % 2 == 1
    scan_result = F.when(starts_quoted, F.col("skims.quoted")).otherwise(
        F.col("skims.plain")
    )
    # An LF was appended to every line, even if the last had none; a byte-order mark is 3 bytes.
    has_extra_newline = (F.sum("size").over(file_window) - F.col("file_size")).isin(
        1, -2
    )
    boundaries = (
        chunks.drop("text")
        .withColumn(
            "separator", F.first("separator", ignorenulls=True).over(file_window)
        )
        .withColumn("skims", F.try_element_at("skims", F.col("separator")))
        .withColumn("flips", F.count_if(toggles_state).over(preceding_window))
        .withColumn("skim", scan_result)
        .select(
            "path",
            "place",
            "separator",
            "skim.head",
            "skim.records",
            (
                F.coalesce(F.sum("skim.records").over(preceding_window), F.lit(0)) + 1
            ).alias("own"),
            (has_extra_newline & F.lead("place").over(chunk_window).isNull()).alias(
                "surplus"
            ),
            (F.lead("skim.head", 1, 0).over(chunk_window) > 0).alias("runs_on"),
        )
        .withColumn(
            "earlier",
            F.max(F.when(F.col("records") > 0, F.col("own"))).over(preceding_window),
        )
    )

    def build_part_struct(first_row_col: str, part: Column, is_split: Column) -> Column:
        return F.struct(
            F.col(first_row_col).alias("first_row"),
            part.alias("part"),
            is_split.alias("is_split"),
        )

    text = F.when(F.col("surplus"), F.left("text", F.length("text") - 1)).otherwise(
        F.col("text")
    )
    head = build_part_struct("earlier", F.left(text, F.col("head")), F.lit(True))
    tail = build_part_struct("own", F.substr(text, F.col("head") + 1), F.col("runs_on"))
    parts = (
        chunks.select("path", "place", "text")
        .join(F.broadcast(boundaries), ["path", "place"])
        .select("path", "place", "separator", F.inline(F.array(head, tail)))
        .where(F.isnotnull("first_row") & (F.col("part") != ""))
    )
    # A sort spills under memory pressure, whereas an aggregate keeps its first 128 groups in memory.
    split_parts = (
        parts.where("is_split")
        .repartition("path", "first_row")
        .sortWithinPartitions("path", "first_row", "place")
    )
    unsplit_parts = parts.where(~F.col("is_split"))
    return unsplit_parts.unionByName(split_parts).select(
        "path", "separator", "first_row", "part"
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        columns = [
            column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns
        ]
        yield from zip(*columns)


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], stretch_bytes: int
) -> Iterator[pa.RecordBatch]:
    for (path, file_size, split_offset), lines in groupby(
        _rows(batches), itemgetter(0, 1, 2)
    ):
        for chunk_index, content in enumerate(
            _concat_lines(map(itemgetter(3), lines), stretch_bytes)
        ):
            metadata = {
                "path": path,
                "place": [split_offset, chunk_index],
                "file_size": file_size,
            }
            yield pa.RecordBatch.from_pylist(
                [metadata | _summarize_chunk(content)], _CHUNK_SCHEMA
            )


def _concat_lines(lines: Iterator[bytes], target_bytes: int) -> Iterator[bytearray]:
    buffer = bytearray()
    for line in lines:
        buffer += line + b"\n"
        if len(buffer) >= target_bytes:
            yield buffer
            buffer = bytearray()
    if buffer:
        yield buffer


def _summarize_chunk(content: bytearray) -> dict:
    try:
        text, error_message = content.decode(), None
    except UnicodeDecodeError as error:
        text, error_message = (
            content.decode(errors="replace"),
            f"UnicodeDecodeError: {error.reason}",
        )
    lines = text.split("\n")[:-1]
    scan_results = {
        sep: {
            "plain": _scan_record_boundaries(lines, pattern, False),
            "quoted": _scan_record_boundaries(lines, pattern, True),
        }
        for sep, pattern in _UNCLOSED_QUOTE_PATTERNS.items()
    }
    summary = {
        "fault": error_message,
        "separator": detect_separator(text),
        "skims": scan_results,
    }
    return {"text": text, "size": len(content), **summary}


def _scan_record_boundaries(
    lines: list[str], unclosed_quote_pattern: re.Pattern, in_quotes: bool
) -> dict:
    head_length = record_count = 0
    for line in lines:
        record_count += not in_quotes and line not in ("", "\r")
        if not record_count:
            head_length += len(line) + 1
        if '"' in line:
            in_quotes = bool(
                unclosed_quote_pattern.fullmatch('"' + line if in_quotes else line)
            )
    return {"head": head_length, "records": record_count, "ends_quoted": in_quotes}


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (path, separator, first_row), parts in groupby(
        _rows(batches), itemgetter(0, 1, 2)
    ):
        text = "".join(map(itemgetter(3), parts))
        records = enumerate(split_records(text, separator), first_row)
        if first_row == 1:
            header = {"path": path, "is_first": True, "headers": next(records)[1]}
            yield pa.RecordBatch.from_pylist([header], landing.BLOCK_SCHEMA)
        for block in landing.batch_records(records):
            yield pa.RecordBatch.from_pylist(
                [{"path": path, "records": block}], landing.BLOCK_SCHEMA
            )
