"""Delimited text parsing, shared by the small- and large-file readers, and CSV exports."""

import codecs
import csv
import io
import re
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_EXPORT_OPTIONS = {
    "header": "true",
    "sep": ";",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# Stay below the spreadsheet row limit. This also bounds the size of read tasks, since files
# with multiline fields are not splittable.
ROWS_PER_EXPORT_FILE = 1_000_000

# Decoding UTF-8 never produces a surrogate, so it is safe to use as a placeholder.
_CR_PLACEHOLDER = chr(0xD800)

_FIRST_LINE = re.compile(r"(?:\r?\n)*+(.*)")

_BYTES_PER_PIECE = 1 << 18


def detect_separator(text: str) -> str | None:
    """Return ';' if the first non-empty line contains one, else ','; None if there is no such line."""
    first_line = _FIRST_LINE.match(text)[1]
    return (";" if ";" in first_line else ",") if first_line else None


def decode_records(content: bytes) -> Iterator[list[str]]:
    """Parse a UTF-8 file into records, header first. Runs inside Spark tasks, once per file.

    The encoding is validated eagerly; records are then parsed lazily.
    """
    separators = [detect_separator(chunk) for chunk in _pieces(content)]
    return _parse_records(
        _pieces(content), next(filter(None, separators), ","), len(content)
    )


def split_records(text: str, separator: str) -> Iterator[list[str]]:
    """Parse records from text that starts at a record boundary, skipping empty lines."""
    return _parse_records([text], separator, len(text))


def write_export(rows: DataFrame, path: str) -> None:
    """Write ';'-delimited files with a header to a new directory, preserving text verbatim."""
    options = {
        **_EXPORT_OPTIONS,
        "quoteAll": "true",
        "maxRecordsPerFile": ROWS_PER_EXPORT_FILE,
    }
    rows.write.options(**options).csv(path)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export with `schema`. The format has no null strings, so they are read as empty."""
    options = {**_EXPORT_OPTIONS, "multiLine": "true", "mode": "FAILFAST"}
    return spark.read.schema(schema).options(**options).csv(path).fillna("")


def _pieces(content: bytes) -> Iterator[str]:
    """Decode a UTF-8 file in small line-aligned chunks, since decoding can quadruple its size."""
    bom_length = len(codecs.BOM_UTF8) if content.startswith(codecs.BOM_UTF8) else 0
    stream = io.BytesIO(content)
    stream.seek(bom_length)
    while chunk := stream.read(_BYTES_PER_PIECE) + stream.readline():
        try:
            yield chunk.decode()
        except UnicodeDecodeError as error:
            # Report the error offset relative to the file rather than the chunk.
            chunk_offset = stream.tell() - len(chunk) - bom_length
            error.object = content[bom_length:]
            error.start, error.end = (
                chunk_offset + error.start,
                chunk_offset + error.end,
            )
            raise


def _parse_records(
    chunks: Iterable[str], separator: str, max_field_size: int
) -> Iterator[list[str]]:
    bare_cr_count = 0

    def iter_lines() -> Iterator[str]:
        nonlocal bare_cr_count
        for chunk in chunks:
            # Only LF and CRLF end a record, but the csv module would also stop at a bare CR.
            text, count = re.subn(r"\r(?!\n)", _CR_PLACEHOLDER, chunk)
            bare_cr_count += count
            for line_match in re.finditer(r".*\n|.+", text):
                yield line_match[0]

    csv.field_size_limit(max(csv.field_size_limit(), max_field_size))
    for record in filter(None, csv.reader(iter_lines(), delimiter=separator)):
        yield (
            [field.replace(_CR_PLACEHOLDER, "\r") for field in record]
            if bare_cr_count
            else record
        )
