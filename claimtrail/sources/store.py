"""A versioned store of named Parquet tables that are committed atomically.

Each run writes to its own subfolder and commits by creating a numbered manifest that lists the
tables. Readers use the latest manifest, so they never see partial writes. A rerun supersedes the
previous run's output, and no files are ever overwritten or deleted.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimtrail.operators.joins import having_match
from claimtrail.operators.rows import first_per_key
from claimtrail.session import run_concurrently
from claimtrail.sources import filesystem

# Once a keyed table has this many parts, the next upsert compacts it into one.
MAX_KEYED_PARTS = 16

# Tiered compaction: appended parts are merged whenever a generation reaches this many. This keeps
# both the part count and the number of rewrites per row logarithmic.
PARTS_PER_MERGE = 4

# Maximum number of values in a pushdown filter. Longer lists would match most Parquet pages anyway.
MAX_PUSHED_VALUES = 1_000


class Store:
    """The latest committed snapshot of the tables in `root`, with writer metadata in `notes`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.version = self._newest_version()
        self.notes: dict[str, Any] = {}
        self._tables: dict[str, dict[str, Any]] = {}
        if self.version:
            manifest = json.loads(
                filesystem.read_text(spark, self._manifest_path(self.version))
            )
            self.notes = manifest["notes"]
            self._tables = manifest["tables"]

    @property
    def tables(self) -> list[str]:
        """The sorted table names."""
        return sorted(self._tables)

    def paths(self, name: str) -> list[str]:
        """Return the paths of the Parquet folders that make up a table."""
        if name not in self._tables:
            raise LookupError(
                f"{self.root} has no table '{name}'; it has {self.tables}"
            )
        return [f"{self.root}/{part}" for part in self._tables[name]["parts"]]

    def read(self, name: str, among: DataFrame | None = None) -> DataFrame:
        """Read a table's current rows, optionally filtering a keyed table to the keys in `among`."""
        paths = self.paths(name)
        metadata = self._tables[name]
        df = self.spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(
            *paths
        )
        keys = metadata.get("keys")
        if among is not None:
            df = having_match(df, among, keys, match_nulls=True)
        if keys and len(paths) > 1:
            df = first_per_key(df, keys, [-F.col("_version")])
        return df.drop("_version") if keys else df

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_manifests/{version:08d}.json"

    def _newest_version(self) -> int:
        """Find the latest version. Versions are contiguous, so exponential search avoids a listing."""

        def is_missing(version: int) -> bool:
            return not filesystem.exists(self.spark, self._manifest_path(version))

        if is_missing(1):
            # The store is new, or its oldest manifests have expired.
            names = filesystem.list_names(self.spark, f"{self.root}/_manifests")
            return max(
                (int(name[:8]) for name in names if name.endswith(".json")), default=0
            )
        upper_bound = 2
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


class StoreTransaction(Store):
    """A write transaction that stages the next version of a store. See `publishing`."""

    def __init__(self, spark: SparkSession, root: str, keep: bool):
        super().__init__(spark, root)
        self.version += 1
        self._folder = f"v{self.version:08d}-{uuid.uuid4().hex[:8]}"
        if not keep:
            self.notes, self._tables = {}, {}

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a full table and return the persisted rows to avoid downstream recomputation."""
        self._add_part(name, rows, [])
        return self.read(name)

    def write_all(
        self,
        tables: Mapping[str, DataFrame] | None = None,
        if_any: Mapping[str, DataFrame] | None = None,
        partition_by: Mapping[str, Sequence[str]] | None = None,
    ) -> None:
        """Write full tables concurrently. Empty tables in `if_any` are omitted from the manifest."""
        tables, if_any, partition_by = tables or {}, if_any or {}, partition_by or {}

        def write_table(name: str) -> None:
            df = tables[name] if name in tables else if_any[name]
            self._add_part(name, df, [], partition_by.get(name, ()))
            if name in if_any and self.read(name).isEmpty():
                del self._tables[name]

        run_concurrently(self.spark, write_table, [*tables, *if_any])

    def append(
        self, name: str, rows: DataFrame, cluster_by: str | None = None
    ) -> DataFrame:
        """Append rows to a table and return them as persisted, periodically compacting older parts.

        If `cluster_by` is set, each part is sorted by that column; see `build_pushdown_filter`.
        """

        def apply_clustering(df: DataFrame) -> DataFrame:
            if cluster_by is None:
                return df
            return df.repartitionByRange(cluster_by).sortWithinPartitions(cluster_by)

        existing_parts = self._parts(name)
        generations = self._tables.get(name, {}).get(
            "generations", [0] * len(existing_parts)
        )
        self._add_part(name, apply_clustering(rows), existing_parts)
        reader = self.spark.read.schema(rows.schema)
        appended_df = reader.parquet(self.paths(name)[-1])

        merge_start = len(existing_parts)
        generation = 0
        tier_capacity = PARTS_PER_MERGE - 1
        while (
            generations[:merge_start][-tier_capacity:] == [generation] * tier_capacity
        ):
            merge_start = merge_start - tier_capacity
            generation = generation + 1
        if generation:
            self._add_part(
                name,
                apply_clustering(reader.parquet(*self.paths(name)[merge_start:])),
                existing_parts[:merge_start],
            )
        self._tables[name]["generations"] = [*generations[:merge_start], generation]
        return appended_df

    def upsert(self, name: str, rows: DataFrame, keys: Sequence[str]) -> None:
        """Upsert rows by key using merge-on-read. Keys must be unique within `rows`."""
        version = F.lit(self.version)
        existing_parts = self._parts(name)
        rows = rows.withColumn("_version", version)
        if len(existing_parts) >= MAX_KEYED_PARTS:
            existing_df = self.read(name).withColumn("_version", version - 1)
            rows = first_per_key(
                rows.unionByName(existing_df), keys, [-F.col("_version")]
            )
            existing_parts = []
        self._add_part(name, rows, existing_parts)
        self._tables[name]["keys"] = list(keys)

    def commit(self) -> None:
        """Write the manifest, making this version visible to readers."""
        manifest = json.dumps({"notes": self.notes, "tables": self._tables})
        filesystem.create_text(self.spark, self._manifest_path(self.version), manifest)

    def _parts(self, name: str) -> list[str]:
        return self._tables[name]["parts"] if name in self._tables else []

    def _add_part(
        self,
        name: str,
        rows: DataFrame,
        existing_parts: list[str],
        partition_by: Sequence[str] = (),
    ) -> None:
        part = f"{self._folder}/{name}"
        if part in self._parts(name):
            part += "-merged"
        rows.write.partitionBy(*partition_by).parquet(f"{self.root}/{part}")
        self._tables[name] = {
            "parts": [*existing_parts, part],
            "schema": rows.schema.jsonValue(),
        }


def build_pushdown_filter(rows: DataFrame, column: str) -> Column:
    """Build a pushdown predicate that matches every non-null value of `column` in `rows`.

    Scans of a table clustered by `column` can use it to skip files and pages. With more than
    `MAX_PUSHED_VALUES` distinct values, the predicate is always true.
    """
    values = rows.select(column).distinct().limit(MAX_PUSHED_VALUES + 1).collect()
    if len(values) > MAX_PUSHED_VALUES:
        return F.lit(True)
    return F.col(column).isin([value for (value,) in values])


@contextmanager
def publishing(
    spark: SparkSession, root: str, keep: bool = False
) -> Iterator[StoreTransaction]:
    """Open a transaction on the store in `root` and commit it if the block succeeds.

    If `keep` is set, the new version inherits the previous version's tables and notes; otherwise
    it starts empty. Concurrent writers are not supported.
    """
    transaction = StoreTransaction(spark, root, keep)
    yield transaction
    transaction.commit()
