"""Helpers for keying documents, preserving input columns and materializing intermediate results."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtrail.session import new_scratch_path, get_checkpoint_dir
from claimtrail.sources.filesystem import temporary_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def wrapped(rows: DataFrame) -> DataFrame:
    """Pack all columns into a `row` struct to avoid name collisions with intermediate columns."""
    return rows.select(F.struct("*").alias("row"))


def wrap_with_doc_key(documents: DataFrame) -> DataFrame:
    """Return the `row` struct, its non-null `text`, and a `doc` key that sorts in corpus order."""
    text = F.coalesce("row.text", F.lit(""))
    # Use nullable fields to match the materialized schema; a cast in a join would add a shuffle.
    key_type = f"struct<doc_id {documents.select('doc_id').dtypes[0][1]}, variant long>"
    doc_key = F.struct("row.doc_id", F.xxhash64(text)).cast(key_type)
    return wrapped(documents).select(doc_key.alias("doc"), text.alias("text"), "row")


def unwrap_rows(rows: DataFrame, **result_columns: Column) -> DataFrame:
    """Unpack the `row` struct and append `result_columns`, replacing columns of the same name."""
    names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    # Assign names last; otherwise a result could resolve an input column as a lateral alias.
    columns = [*[F.col("row")[name] for name in names], *result_columns.values()]
    aliased_columns = [
        column.alias(f"_{index}") for index, column in enumerate(columns)
    ]
    return rows.select(*aliased_columns).toDF(*names, *result_columns)


def materialize_table(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to shared scratch storage, clean up its shuffle files and reload it."""
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession))


@contextmanager
def briefly_stored(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` like `materialize_table`, but delete the data when the context exits.

    Any DataFrame derived from it must be materialized before then.
    """
    spark = rows.sparkSession
    with temporary_folder(spark, get_checkpoint_dir(spark)) as temp_dir:
        yield _write_and_reload(rows, f"{temp_dir}/rows")


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return spark.read.schema(rows.schema).parquet(path)
