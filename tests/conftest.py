"""Shared fixtures for the Spark session and test data directories."""

import os
from datetime import date
from pathlib import Path

import pytest

from claimtrail.session import build_session
from claimtrail.sources.reports import Run
from claimtrail.sources.store import StoreTransaction
from tests.support import odd_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # DST skips midnight in this zone, which exposes results that depend on the time zone.
            "spark.sql.session.timeZone": "America/Santiago",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key)
        if value is not None:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so small inputs are partitioned like large ones."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def run(spark, tmp_path):
    return Run(spark, str(tmp_path / "output"), date(2022, 11, 4), date(2022, 11, 5))


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Fail the first transaction matching a predicate, after its writes but before it commits."""

    def inject_failure(should_fail):
        original_commit = StoreTransaction.commit

        def failing_commit(txn):
            if should_fail(txn):
                monkeypatch.setattr(StoreTransaction, "commit", original_commit)
                raise InterruptedError
            original_commit(txn)

        monkeypatch.setattr(StoreTransaction, "commit", failing_commit)

    return inject_failure


def sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_source_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})
