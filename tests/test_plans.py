"""Tests for the physical plan properties that the library relies on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from claimtrail.operators import graph
from claimtrail.operators.joins import MAX_HOT_KEYS, lookup
from claimtrail.plans import audit, history, reconciliation
from claimtrail.queries import carriers
from claimtrail.queries.audit import product_line_detail
from claimtrail.queries.books import ReconciliationPipeline
from claimtrail.sources.store import publishing
from claimtrail.streaming import tracking
from tests.support.files import CUTOFF_DATE


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_claim_scan_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir, plan_of
):
    plan = plan_of(carriers.carrier_recovery_summary(spark, sample_dir))
    (scan,) = [line for line in plan.splitlines() if "writeoff_lines" in line]
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", scan
    ).groups()
    for predicate in (
        "EqualTo(type_code,4)",
        "EqualTo(cause,",
        "GreaterThanOrEqual(reserved_at,2022-01-01)",
    ):
        assert predicate in pushed_filters
    assert set(re.findall(r"(\w+):string", read_schema)) == {
        "folio",
        "type_code",
        "state_code",
        "cause",
        "destination",
        "reserved_at",
        "cost",
    }


def test_audit_avoids_python_udfs_and_broadcasts_only_hot_keys(
    books, plan_of, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = plan_of(books.audited)
    assert not re.search(
        "Python|Cartesian|NestedLoop|FullOuter|SinglePartition|Window", plan
    )
    broadcast_inputs = re.findall(r"BroadcastExchange.*\n(.*)", plan)
    assert broadcast_inputs and all(
        f"TakeOrderedAndProject(limit={MAX_HOT_KEYS}," in node
        for node in broadcast_inputs
    )


@pytest.fixture
def books(spark, sample_dir):
    return ReconciliationPipeline(spark, sample_dir)


@pytest.fixture
def hot_claims(spark, books, monkeypatch):
    # The folio must not be a literal, or Spark would constant-fold it and join without a shuffle.
    folio_col = F.when(F.col("id") >= 0, books.tracking.dropna().first().folio)
    monkeypatch.setattr("claimtrail.operators.joins.ROWS_PER_PIECE", 1_000)
    return spark.range(100_000, numPartitions=16).select(
        folio_col.alias("folio"),
        F.col("id").cast("string").alias("location"),
        F.lit("2022-05-01").cast("timestamp_ntz").alias("reserved_at"),
        F.lit("Tcc").alias("carrier"),
        F.lit(1).cast("decimal(18,2)").alias("cost"),
    )


def get_max_partition_share(df):
    """Return the fraction of rows in the largest output partition."""
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def test_hot_keys_are_split_without_adaptive_execution(books, hot_claims, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    detail_df = reconciliation.reconcile_lines(
        hot_claims, books.followups, books.closure_rows
    )
    assert get_max_partition_share(detail_df) < 1 / 3
    assert get_max_partition_share(audit.audit(detail_df, books.cases)) < 1 / 3
    assert (
        get_max_partition_share(
            audit.folios_with_cases(hot_claims, books.followups, books.cases)
        )
        < 1 / 3
    )
    assert get_max_partition_share(books.followups) < 1 / 5


def test_adaptive_execution_splits_skewed_join_with_deduplicated_table(
    books, hot_claims, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        }
    )
    assert (
        get_max_partition_share(hot_claims.join(books.tracking, "folio", "left")) == 1
    )
    assert (
        get_max_partition_share(lookup(hot_claims, books.tracking, ["folio"])) < 1 / 8
    )


def test_detail_scans_writeoffs_once_for_lines_and_once_for_counts(
    books, plan_of, configure
):
    # Disable AQE: it decides on exchange reuse at runtime and hides pruned stages from the plan.
    configure({"spark.sql.adaptive.enabled": "false"})
    detail_df = reconciliation.reconcile_lines(
        books.claims, books.followups, books.closure_rows
    )
    assert plan_of(detail_df).count("writeoff_lines") == 2


def test_summaries_avoid_redundant_writeoff_scans(spark, books, plan_of, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    documents_df = reconciliation.reconcile_documents(books.claims, books.followups)
    assert plan_of(documents_df).count("writeoff_lines") == 1
    detail_plan = plan_of(product_line_detail(spark, books.folder))
    assert (
        detail_plan.count("writeoff_lines"),
        detail_plan.count("ledger_postings"),
    ) == (2, 1)


@pytest.mark.parametrize("module", [graph, history, tracking])
def test_null_join_keys_are_distributed_without_adaptive_execution(
    spark, books, configure, monkeypatch, tmp_path, module
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    joined_dfs = []

    def record_lookup(*args, **kwargs):
        joined_dfs.append(lookup(*args, **kwargs))
        return joined_dfs[-1]

    monkeypatch.setattr(module, "lookup", record_lookup)
    entries_df = spark.range(20_000, numPartitions=2).selectExpr(
        "string(id) AS folio",
        "IF(id % 4 = 0, 'r' || id, NULL) AS ledger_ref",
        f"DATE '{CUTOFF_DATE}' AS cut",
        "'' AS source_file",
        "id AS source_row",
    )
    if module is graph:
        graph.find_chain_roots(
            entries_df.selectExpr("folio AS node", "ledger_ref AS parent")
        )
    elif module is history:
        history.recovery_movement(books.claims, entries_df, books.ledger, [CUTOFF_DATE])
    else:
        with publishing(spark, str(tmp_path)) as store:
            amounts_df = books.ledger.select("ledger_ref", "amount")
            store.write_all(
                {"amounts": amounts_df, "claimed_folios": entries_df.select("folio")}
            )
            tracking._update_states(store, entries_df, "inner")
    assert get_max_partition_share(joined_dfs[0]) < 1 / 6
