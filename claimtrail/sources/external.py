"""Ingest tables from external systems through any Spark data source."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from claimtrail.sources.store import publishing


def copy_table(
    spark: SparkSession,
    source_format: str,
    options: Mapping[str, str],
    folder: str,
    name: str,
) -> DataFrame:
    """Copy a full table with its source schema into the store at `folder`, and return the copy.

    `source_format` and `options` are passed to Spark's reader unchanged, so read parallelism
    depends on the source; for 'jdbc', pass the `partitionColumn` options. Any previous copy
    under `name` is superseded, and the store's other tables are preserved.
    """
    source_df = spark.read.format(source_format).options(**options).load()
    with publishing(spark, folder, keep=True) as store:
        return store.write(name, source_df)
