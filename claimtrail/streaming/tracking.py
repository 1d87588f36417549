"""Streaming queries over the tracking sheet: ledger matches and the state of each claimed folio."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimtrail.operators.joins import lacking_match, lookup
from claimtrail.operators.rows import SOURCE_ORDER, first_per_key, union_by_name
from claimtrail.plans.claims import folio_costs
from claimtrail.plans.reconciliation import (
    filter_with_reference,
    parse_postings,
    with_clean_reference,
)
from claimtrail.sources.store import (
    StoreTransaction,
    Store,
    publishing,
    build_pushdown_filter,
)
from claimtrail.streaming.sink import publish_batches


def start_reference_matches(
    tracking_rows: DataFrame, postings: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally join folios to postings on `ledger_ref` and append the pairs to `matches`.

    Either side can arrive arbitrarily late, so both are persisted in the `links` and `postings`
    tables. A stream-stream join would put all state for a hot key in a single partition.
    The tables are sorted by `ledger_ref`, so a small micro-batch reads only the relevant pages.
    """
    posting_columns = ("ledger_ref", *SOURCE_ORDER, "posted_at", "amount")
    input_stream = union_by_name(
        filter_with_reference(tracking_rows)
        .filter(F.isnotnull("folio"))
        .select("folio", "ledger_ref"),
        parse_postings(filter_with_reference(postings)).select(*posting_columns),
    )

    def process_batch(batch_df: DataFrame, txn: StoreTransaction) -> None:
        staged_df = txn.write("last_arrivals", batch_df)
        new_links = (
            staged_df.filter(F.isnotnull("folio"))
            .select("folio", "ledger_ref")
            .distinct()
        )
        new_postings = staged_df.filter(F.isnull("folio")).select(*posting_columns)
        stored_links = new_links.limit(0)
        stored_postings = new_postings.limit(0)
        if "matches" in txn.tables:
            pushdown_filter = build_pushdown_filter(staged_df, "ledger_ref")
            stored_links = txn.read("links").filter(pushdown_filter)
            stored_postings = txn.read("postings").filter(pushdown_filter)

        # Semi-join the stored links to this batch first, so Spark can scan them without a shuffle.
        duplicate_links = lookup(
            stored_links, new_links, new_links.columns, "left_semi"
        )
        links_to_insert = lacking_match(new_links, duplicate_links, new_links.columns)
        new_links = txn.append("links", links_to_insert, cluster_by="ledger_ref")
        txn.append("postings", new_postings, cluster_by="ledger_ref")
        matches = union_by_name(
            lookup(
                union_by_name(stored_links, new_links),
                new_postings,
                ["ledger_ref"],
                "inner",
            ),
            lookup(new_links, stored_postings, ["ledger_ref"], "inner"),
        )
        txn.append("matches", matches)

    return publish_batches(input_stream, folder, process_batch, every)


def start_folio_states(
    history: DataFrame,
    claims: DataFrame,
    ledger: DataFrame,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the `folio_states` table, marking each claimed folio 'untracked', 'open' or 'found'.

    The latest sheet snapshot (by `cut`) sets the state, regardless of arrival order. Claims and
    ledger are persisted on the first start, so a restart uses the same reference data.
    """
    spark = claims.sparkSession
    tracking_df = with_clean_reference(history.filter(F.isnotnull("folio"))).select(
        "folio", "cut", "tracking_status", "ledger_ref", *SOURCE_ORDER
    )
    latest_first = [-F.unix_date("cut"), *SOURCE_ORDER]
    latest_df = first_per_key(tracking_df, ["folio"], latest_first).drop(*SOURCE_ORDER)

    if not Store(spark, folder).version:
        with publishing(spark, folder) as init_txn:
            amounts = ledger.select("ledger_ref", "amount")
            init_txn.write_all(
                {"claimed_folios": folio_costs(claims), "amounts": amounts}
            )
            _update_states(
                init_txn, spark.createDataFrame([], latest_df.schema).limit(0), "left"
            )

    def process_batch(updates_df: DataFrame, txn: StoreTransaction) -> None:
        # Materialize first: Spark does not apply skew handling to joins on a stateful micro-batch.
        _update_states(txn, txn.write("last_changes", updates_df), "inner")

    return publish_batches(latest_df, folder, process_batch, every)


def _update_states(txn: StoreTransaction, tracking_df: DataFrame, how: str) -> None:
    """Upsert the states of claimed folios: those in `tracking_df` ('inner'), or all ('left')."""
    state = (
        F.when(F.isnull("cut"), "untracked")
        .when(F.isnull("amount"), "open")
        .otherwise("found")
    )
    enriched_df = lookup(
        tracking_df, txn.read("amounts"), ["ledger_ref"], spread_by=["folio"]
    )
    folios = txn.read("claimed_folios").join(enriched_df, "folio", how)
    txn.upsert(
        "folio_states", folios.withColumn("state", state).drop("amount"), ["folio"]
    )
