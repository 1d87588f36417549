"""Apply ledger postings to claims: instalment balances, allocation and settlement groups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtrail.functions.dates import day_of
from claimtrail.functions.money import (
    MONEY,
    TOTAL,
    difference,
    from_cents,
    zero_if_null,
    parse_money,
    to_cents,
    total,
)
from claimtrail.operators.graph import find_chain_roots, connected_components
from claimtrail.operators.joins import having_match, lookup
from claimtrail.operators.ordered import with_rank, with_running_totals
from claimtrail.operators.rows import SOURCE_ORDER, first_per_key, union_by_name
from claimtrail.plans.claims import folio_costs
from claimtrail.plans.reconciliation import (
    join_on_folio,
    prepare_ledger,
    filter_with_reference,
    parse_postings,
)


def deduplicate_entries(postings: DataFrame) -> DataFrame:
    """Keep the first export of each ledger entry, drop null references and parse the rest.

    Rows with a null `entry_id` cannot be identified as duplicates, so they are not deduplicated.
    """
    rows = postings.select(
        "entry_id", "ledger_ref", "posted_at", "amount", *SOURCE_ORDER
    )
    fallback_key = F.when(F.isnull("entry_id"), F.struct(*SOURCE_ORDER))
    deduplicated = first_per_key(
        rows.withColumn("own_key", fallback_key), ["entry_id", "own_key"]
    )
    return parse_postings(filter_with_reference(deduplicated.drop("own_key")))


def instalment_balances(
    claims: DataFrame, tracking: DataFrame, postings: DataFrame
) -> DataFrame:
    """Compute each claimed reference's balance across all of its postings.

    The first posting's amount, which the reports use, is included for comparison.
    """
    folios = claims.groupBy("folio").agg(total("cost").alias("cost"))
    costs_and_postings = union_by_name(
        join_on_folio(folios, tracking).select("ledger_ref", "cost"),
        deduplicate_entries(postings).select(
            "ledger_ref", zero_if_null("amount").alias("posted")
        ),
        prepare_ledger(postings).select(
            "ledger_ref", F.col("amount").alias("first_amount")
        ),
    )
    balance = F.col("balance")
    state = (
        F.when(F.col("posting_count") == 0, "unposted")
        .when(balance == 0, "settled")
        .when(balance < 0, "short")
        .otherwise("over")
    )
    return (
        costs_and_postings.filter(F.isnotnull("ledger_ref"))
        .groupBy("ledger_ref")
        .agg(
            F.sum("cost").cast(TOTAL).alias("cost"),
            F.count("posted").alias("posting_count"),
            zero_if_null(F.max("first_amount")).alias("first_amount"),
            total("posted").alias("posted_total"),
        )
        .filter(F.isnotnull("cost"))
        .withColumn("balance", difference("posted_total", "cost"))
        .withColumn("state", state)
    )


def allocate_amounts(claims: DataFrame, followups: DataFrame) -> DataFrame:
    """Allocate each posted amount to its folios pro rata by cost, preserving the exact total.

    Uses the largest-remainder method in integer cents: shares are rounded down, and the leftover
    cents go to the folios with the largest remainders.
    """
    posted = followups.filter(F.isnotnull("amount")).select(
        "folio", "ledger_ref", "amount"
    )
    folios = folio_costs(claims).filter(F.col("cost") > 0).join(posted, "folio")
    reference_costs = folios.groupBy("ledger_ref").agg(
        to_cents(total("cost")).alias("covered")
    )

    numerator = to_cents(F.abs("amount")) * to_cents("cost")
    shares = lookup(folios, reference_costs, ["ledger_ref"], "inner").withColumns(
        {
            "cents": F.call_function("div", numerator, F.col("covered")),
            "remainder": numerator % F.col("covered"),
        }
    )
    ranked = with_running_totals(
        shares,
        ["ledger_ref"],
        [F.desc("remainder"), "folio"],
        running={"rank": F.lit(1)},
        overall={"handed_out": "cents"},
    )
    gets_extra_cent = F.col("rank") <= to_cents(F.abs("amount")) - F.col("handed_out")
    share = from_cents(F.col("cents") + gets_extra_cent.cast("long"))
    allocated = F.when(F.col("amount") < 0, -share).otherwise(share)
    return ranked.select(
        "folio",
        "ledger_ref",
        "cost",
        "amount",
        allocated.alias("allocated"),
        difference("cost", allocated).alias("shortfall"),
    )


def settle_oldest_first(
    claims: DataFrame, tracking: DataFrame, postings: DataFrame
) -> DataFrame:
    """Allocate each reference's payments to its claims in FIFO order.

    Running totals turn debts and payments into consecutive intervals, and a payment is applied to
    the debts it overlaps. Every overlap ends at a debt or payment endpoint, so each interval only
    joins to the one interval on the opposite side that contains its end. Ranking the endpoints of
    both sides together gives that interval's sequence number.
    """
    daily_costs = (
        claims.groupBy("folio", day_of("reserved_at").alias("reserved_on"))
        .agg(total("cost").alias("amount"))
        .withColumn("is_payment", F.lit(False))
    )
    debts = lookup(
        daily_costs, tracking.select("folio", "ledger_ref"), ["folio"], "inner"
    )
    payments = (
        deduplicate_entries(postings)
        .filter(F.isnotnull("posted_at"))
        .select(
            "ledger_ref",
            "posted_at",
            *SOURCE_ORDER,
            "amount",
            F.lit(True).alias("is_payment"),
        )
    )
    sort_keys = ("reserved_on", "folio", "posted_at", *SOURCE_ORDER)
    intervals = with_running_totals(
        union_by_name(debts, payments).filter(
            F.isnotnull("ledger_ref") & (F.col("amount") > 0)
        ),
        ["ledger_ref", "is_payment"],
        sort_keys,
        running={"end": "amount", "number": F.lit(1)},
    )
    ranked = with_rank(
        intervals, ["ledger_ref"], ["end", "is_payment"], "merged_number"
    )

    join_keys = ["ledger_ref", "is_payment", "number"]
    interval = F.struct(*sort_keys, "end", difference("end", "amount").alias("start"))
    probe_rows = ranked.select(
        "ledger_ref",
        (~F.col("is_payment")).alias("is_payment"),
        (F.col("merged_number") - F.col("number") + 1).alias("number"),
        interval.alias("own"),
    )
    output_columns = ("folio", "reserved_on", *SOURCE_ORDER, "posted_at")
    applied = difference("own.end", F.greatest("own.start", "other.start"))
    return (
        lookup(
            probe_rows,
            ranked.select(*join_keys, interval.alias("other")),
            join_keys,
            "inner",
        )
        .filter(applied > 0)
        .select(
            "ledger_ref",
            *[
                F.coalesce(f"own.{name}", f"other.{name}").alias(name)
                for name in output_columns
            ],
            applied.cast(MONEY).alias("applied"),
        )
    )


def settlement_groups(tracking_rows: DataFrame, postings: DataFrame) -> DataFrame:
    """Group folios into connected components by shared case, posted reference or clearing entry.

    References missing from the ledger add no edges, so placeholders do not link unrelated folios.
    """

    def build_node_id(col_name: str) -> Column:
        return F.concat(F.lit(f"{col_name}:"), col_name)

    def build_edges(rows: DataFrame, src: Column, dst: Column) -> DataFrame:
        return rows.select(src.alias("a"), F.coalesce(dst, src).alias("b"))

    rows = tracking_rows.filter(F.isnotnull("folio"))
    tracked = filter_with_reference(rows)
    posted = filter_with_reference(postings)
    edges = union_by_name(
        build_edges(rows, build_node_id("folio"), build_node_id("case_id")),
        build_edges(
            having_match(tracked, posted, ["ledger_ref"]),
            build_node_id("folio"),
            build_node_id("ledger_ref"),
        ),
        build_edges(
            having_match(
                posted.filter(F.isnotnull("clearing_entry")), tracked, ["ledger_ref"]
            ),
            build_node_id("ledger_ref"),
            build_node_id("clearing_entry"),
        ),
    )
    folio_components = (
        connected_components(edges.distinct())
        .filter(F.col("node").startswith("folio:"))
        .select(F.regexp_replace("node", "^folio:", "").alias("folio"), "component")
    )
    groups = folio_components.groupBy("component").agg(
        F.min("folio").alias("group_id"), F.count("*").alias("folio_count")
    )
    return lookup(folio_components, groups, ["component"], "inner").drop("component")


def posting_chain_roots(postings: DataFrame) -> DataFrame:
    """Resolve each ledger entry's root via `invoice_ref` and compute each chain's net amount."""
    rows = postings.filter(F.isnotnull("entry_id")).select(
        "entry_id", "invoice_ref", "amount", *SOURCE_ORDER
    )
    entries = first_per_key(rows, ["entry_id"]).select(
        F.col("entry_id").alias("node"),
        F.col("invoice_ref").alias("parent"),
        parse_money("amount").alias("amount"),
    )
    entries_with_roots = find_chain_roots(entries)
    chain_totals = entries_with_roots.groupBy("root").agg(
        total("amount").alias("chain_amount")
    )
    return lookup(entries_with_roots, chain_totals, ["root"]).select(
        F.col("node").alias("entry_id"),
        F.col("root").alias("root_id"),
        F.col("depth").cast("int").alias("depth"),
        "chain_amount",
        F.isnull("root").alias("looped"),
    )
