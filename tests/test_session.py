"""Test session configuration, the checkpoint directory, and intermediate result handling."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from claimtrail.session import (
    apply_defaults,
    cached,
    run_concurrently,
    materialize,
    materialize_pass,
    get_checkpoint_dir,
    working_files,
)
from claimtrail.streaming.sink import publish_batches
from tests.support.frames import collect_multiset


def test_defaults_do_not_override_explicit_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
    apply_defaults(session)
    assert session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "128m"
    assert "RocksDB" in session.conf.get("spark.sql.streaming.stateStore.providerClass")


def test_checkpoint_dir_is_read_from_session(spark):
    assert get_checkpoint_dir(spark) in spark.sparkContext.getCheckpointDir()


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("keep", [materialize, materialize_pass])
def test_materialized_df_is_independent_of_source_and_cache(spark, tmp_path, keep):
    source = tmp_path / "source.txt"
    source.write_text("before")
    materialized_df = keep(
        spark.read.text(str(source)).select(F.upper("value").alias("value"))
    )
    source.write_text("after!")
    assert (
        not materialized_df.storageLevel.useMemory
        and not materialized_df.storageLevel.useDisk
    )
    assert collect_multiset(materialized_df) == {("BEFORE",): 1}


def test_cached_unpersists_on_error(spark):
    with pytest.raises(ZeroDivisionError), cached(spark.range(3)) as df:
        assert df.storageLevel.useMemory
        raise ZeroDivisionError
    assert not df.storageLevel.useMemory


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: 1 / n, [1, 0])


def test_working_files_deletes_only_its_own_files_on_exit(spark):
    outer_df = materialize_pass(spark.range(2))
    with working_files(spark) as temp_dir:
        assert all(
            temp_dir in path for path in materialize_pass(spark.range(3)).inputFiles()
        )
    assert not Path(temp_dir).exists()
    assert outer_df.count() == materialize_pass(outer_df).count() == 2
    assert not Path(temp_dir).exists()


def test_stream_uses_rocksdb_state_store_by_default(spark, tmp_path):
    session = spark.newSession()
    session.range(3).write.parquet(str(tmp_path / "in"))
    counts_df = (
        session.readStream.schema("id long")
        .parquet(str(tmp_path / "in"))
        .groupBy()
        .count()
    )
    query = publish_batches(
        counts_df, str(tmp_path / "out"), lambda df, txn: txn.write("n", df)
    )
    query.awaitTermination()
    assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics
