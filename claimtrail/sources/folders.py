"""Input folders on disk or in object storage, one per cut: `<root>/221104/...`."""

import re
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtrail.operators.joins import lacking_match
from claimtrail.operators.rows import union_by_name
from claimtrail.sources import filesystem

# File kind -> regex matching the start of the file's path, relative to its cut folder.
KIND_PATTERNS = {
    "writeoffs": "bajas",
    "tracking": "seguimiento",
    "closures": "cierres",
    "ledger": "partidas/",
    "cases": "casos",
    "returns": "devoluciones",
    "unsupported": "sin_documentos",
}

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_SCHEME = r"^[^/]+:/+"
_GLOB_METACHARACTERS = re.compile(r"[\\*?\[\]{}]")

# Supported cut folder names: YYMMDD and YYYY-MM-DD.
_SHORT_DATE_PATTERN = r"^([0-9]{2})([0-9]{2})([0-9]{2})$"
_ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def read_cut_folders(
    spark: SparkSession,
    root: str,
    patterns: Mapping[str, str] = KIND_PATTERNS,
    cut: date | None = None,
) -> DataFrame:
    """Return one row per file: root-relative `path`, `cut`, `kind`, `modified_at` and `content`.

    If `cut` is set, other cuts' folders are not listed. Cut and kind are derived from the path, so
    filtering on them prunes files without opening them. Files that match no pattern get the kind
    'unknown'. Files outside a cut folder have a null cut and content, and are rejected downstream.
    """
    names = [name for name in filesystem.list_names(spark, root) if name[0] not in "._"]
    cuts = {name: _parse_cut_date(name) for name in names}

    def read_binary_files(selected_names: list[str]) -> DataFrame:
        paths = [
            _GLOB_METACHARACTERS.sub(r"\\\g<0>", f"{root.rstrip('/')}/{name}")
            for name in selected_names
        ]
        reader = spark.read.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        return reader.option("recursiveFileLookup", True).load(paths)

    selected_df = read_binary_files(
        [name for name, day in cuts.items() if day and cut in (None, day)]
    )
    misplaced_df = read_binary_files(
        [name for name, day in cuts.items() if day is None]
    )
    files = _select_file_columns(selected_df, root)
    # Spark lists empty files but never scans them. Add them from the listing so they get reported.
    listing_df = union_by_name(
        filesystem.listing(selected_df), filesystem.listing(misplaced_df)
    )
    paths_df = listing_df.select(
        _relative_path(spark, F.col("uri"), root).alias("path")
    )
    return _with_cut_and_kind(
        union_by_name(files, lacking_match(paths_df, files, ["path"])), patterns
    )


def watch_cut_folders(
    spark: SparkSession,
    root: str,
    patterns: Mapping[str, str] = KIND_PATTERNS,
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Stream newly discovered non-empty files, with the same schema as `read_cut_folders`."""
    raw_df = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=files_per_batch,
            maxFileAge="36500d",
        )
        .load(root)
    )
    return _with_cut_and_kind(_select_file_columns(raw_df, root), patterns)


def _select_file_columns(raw_df: DataFrame, root: str) -> DataFrame:
    return raw_df.select(
        _relative_path(raw_df.sparkSession, F.col("_metadata.file_path"), root).alias(
            "path"
        ),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        "content",
    )


def _relative_path(spark: SparkSession, uri: Column, root: str) -> Column:
    # Escape '+' first: `url_decode` treats it as a space (form encoding), but it is literal in paths.
    path = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    prefix = re.sub(_SCHEME, "", filesystem.qualify_path(spark, root)).rstrip("/")
    return F.substr(F.regexp_replace(path, _SCHEME, ""), F.lit(len(prefix) + 2))


def _with_cut_and_kind(files: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    path = F.col("path")
    kind_exprs = [
        F.when(path.rlike(f"^[^/]+/(?:{pattern})"), kind)
        for kind, pattern in patterns.items()
    ]
    date_str = F.regexp_replace(
        F.substring_index(path, "/", 1), _SHORT_DATE_PATTERN, "20$1-$2-$3"
    )
    return files.select(
        "path",
        F.when(date_str.rlike(_ISO_DATE_PATTERN), date_str.try_cast("date")).alias(
            "cut"
        ),
        F.coalesce(*kind_exprs, F.lit("unknown")).alias("kind"),
        "modified_at",
        "content",
    )


def _parse_cut_date(folder: str) -> date | None:
    date_str = re.sub(_SHORT_DATE_PATTERN, r"20\1-\2-\3", folder)
    try:
        return (
            date.fromisoformat(date_str)
            if re.match(_ISO_DATE_PATTERN, date_str)
            else None
        )
    except ValueError:
        return None
