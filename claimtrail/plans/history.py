"""Change history derived from snapshots of the tracking sheet.

Each cut is a full snapshot, and a folio's entry is its first row in that snapshot. Window functions
run over these deduplicated entries, so each partition has at most one row per cut.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from claimtrail.functions.dates import day_literal, day_of
from claimtrail.functions.money import total
from claimtrail.functions.text import differing_fields, strip_text
from claimtrail.operators.joins import lookup
from claimtrail.operators.rows import SOURCE_ORDER, first_per_key, union_by_name
from claimtrail.plans.discrepancies import normalized_tracking_fields
from claimtrail.plans.reconciliation import TRACKING_FIELDS, with_clean_reference
from claimtrail.session import materialize, materialize_pass
from claimtrail.vocabulary import STATUS_SENT


def collect_cut_dates(rows: DataFrame) -> list[date]:
    """Collect the distinct `cut` dates in ascending order. There is at most one per calendar day."""
    return (
        rows.select("cut")
        .distinct()
        .agg(F.sort_array(F.collect_list("cut")))
        .first()[0]
    )


def entries(history: DataFrame, fields: Sequence[str] = TRACKING_FIELDS) -> DataFrame:
    """Return `fields` from the first row per cut and folio, excluding null folios."""
    rows = history.filter(F.isnotnull("folio")).select(
        "cut", "folio", *fields, *SOURCE_ORDER
    )
    return first_per_key(rows, ["cut", "folio"]).drop(*SOURCE_ORDER)


def upsert_tracking_entries(
    current: DataFrame | None, copy: DataFrame, latest_cut: date
) -> DataFrame:
    """Upsert the sheet snapshot `copy` into the current tracking table.

    Each folio keeps the entry from its latest cut, so upserts are idempotent and order-independent.
    """
    merged = with_clean_reference(entries(copy)).select(
        "folio",
        *TRACKING_FIELDS,
        F.col("cut").alias("first_cut"),
        F.col("cut").alias("last_cut")
    )
    if current is not None:
        merged = union_by_name(current.drop("is_active"), merged)
    return (
        merged.groupBy("folio")
        .agg(
            F.max_by(F.struct(*TRACKING_FIELDS), "last_cut").alias("entry"),
            F.min("first_cut").alias("first_cut"),
            F.max("last_cut").alias("last_cut"),
        )
        .select("folio", "entry.*", "first_cut", "last_cut")
        .withColumn("is_active", F.col("last_cut") == day_literal(latest_cut))
    )


def status_periods(
    history: DataFrame, cuts: Sequence[date], open_periods: DataFrame | None = None
) -> DataFrame:
    """Build SCD Type 2 status periods per folio over consecutive `cuts`; `valid_to` is exclusive.

    `open_periods` holds the periods still open at the last cut before `cuts`. They are extended or
    closed, so incremental loads do not need to read or rewrite closed periods.
    """
    spans = entries(
        history.filter(F.col("cut").isin(cuts)), ["tracking_status"]
    ).select(
        "folio",
        _cut_index(cuts).alias("step"),
        F.col("cut").alias("valid_from"),
        strip_text("tracking_status").alias("tracking_status"),
        F.lit(1).cast("long").alias("cut_count"),
    )
    if open_periods is not None:
        spans = union_by_name(
            spans, open_periods.drop("valid_to").withColumn("step", F.lit(-1))
        )

    folio_window = _folio_history_window()
    is_same_period = (F.lag("step").over(folio_window) == F.col("step") - 1) & (
        F.lag("tracking_status").over(folio_window).eqNullSafe(F.col("tracking_status"))
    )
    return (
        spans.withColumn("starts", F.when(is_same_period, 0).otherwise(1))
        .withColumn("period", F.sum("starts").over(folio_window))
        .groupBy("folio", "period", "tracking_status")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.get(_cut_dates_array(cuts), F.max("step") + 1).alias("valid_to"),
            F.sum("cut_count").alias("cut_count"),
        )
        .select("folio", "valid_from", "valid_to", "tracking_status", "cut_count")
    )


def cut_changes(history: DataFrame, cuts: Sequence[date]) -> DataFrame:
    """Return the folios added, removed or changed between consecutive cuts."""
    folio_window = _folio_history_window()
    step = F.col("step")
    compared = (
        entries(history)
        .select(
            "folio",
            _cut_index(cuts).alias("step"),
            normalized_tracking_fields().alias("entry"),
        )
        .select(
            "folio",
            "step",
            "entry",
            F.lag("entry").over(folio_window).alias("before"),
            F.lag(step).over(folio_window).eqNullSafe(step - 1).alias("was_there"),
            F.lead(step).over(folio_window).eqNullSafe(step + 1).alias("stays"),
        )
        .withColumn("differing", differing_fields("entry", "before", TRACKING_FIELDS))
    )

    def build_change_event(cut_index: Column, change_type: str) -> Column:
        changed_fields = F.when(
            F.lit(change_type == "changed"), F.col("differing")
        ).alias("differing")
        return F.struct(
            cut_index.alias("step"), F.lit(change_type).alias("change"), changed_fields
        )

    events = F.array(
        F.when(~F.col("was_there"), build_change_event(step, "added")).when(
            F.col("differing") != "", build_change_event(step, "changed")
        ),
        F.when(~F.col("stays"), build_change_event(step + 1, "removed")),
    )
    cut_dates = _cut_dates_array(cuts)
    return (
        compared.select("folio", F.inline(events))
        .filter(step.between(1, len(cuts) - 1))
        .select(
            F.get(cut_dates, step).alias("cut"),
            "folio",
            F.get(cut_dates, step - 1).alias("previous_cut"),
            "change",
            "differing",
        )
    )


def recovery_movement(
    claims: DataFrame, history: DataFrame, ledger: DataFrame, cuts: Sequence[date]
) -> DataFrame:
    """Sum claimed cost per cut and transition between 'new', 'untracked', 'open' and 'found'.

    Lines are pre-aggregated by folio and the first cut on or after their reservation date, then
    joined to one row per folio holding a map from cut index to state.
    """
    cut_dates = _cut_dates_array(cuts)
    posted = ledger.filter(F.isnotnull("amount")).select("ledger_ref", "posted_at")
    state = F.when(day_of("posted_at") <= F.col("cut"), "found").otherwise("open")
    references = with_clean_reference(entries(history, ["ledger_ref"]))
    states = (
        lookup(references, posted, ["ledger_ref"], spread_by=["folio"])
        .groupBy("folio")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(_cut_index(cuts), state))).alias(
                "states"
            )
        )
    )
    first_cut_index = sum(
        ((day_of("reserved_at") > day_literal(cut)).cast("int") for cut in cuts),
        F.lit(0),
    )
    totals = claims.groupBy("folio", first_cut_index.alias("first_step")).agg(
        F.count("*").alias("line_count"), total("cost").alias("cost")
    )

    def get_state_at(cut_index: Column) -> Column:
        folio_state = F.coalesce(
            F.try_element_at("states", cut_index), F.lit("untracked")
        )
        return F.when(cut_index < F.col("first_step"), "new").otherwise(folio_state)

    step = F.col("step")
    return (
        lookup(totals, states, ["folio"])
        .select("*", F.posexplode(cut_dates).alias("step", "cut"))
        .filter(step >= F.col("first_step"))
        .groupBy(
            "cut",
            get_state_at(step - 1).alias("from_state"),
            get_state_at(step).alias("to_state"),
        )
        .agg(F.sum("line_count").alias("line_count"), total("cost").alias("cost"))
    )


def count_status_transitions(history: DataFrame, cuts: Sequence[date]) -> DataFrame:
    """Count folio transitions from `tracking_status` to `next_status` between consecutive cuts."""
    folio_window = _folio_history_window()
    is_in_next_cut = F.lead("step").over(folio_window) == F.col("step") + 1
    return (
        entries(history, ["tracking_status"])
        .withColumns(
            {"step": _cut_index(cuts), "tracking_status": strip_text("tracking_status")}
        )
        .withColumn(
            "next_status",
            F.when(is_in_next_cut, F.lead("tracking_status").over(folio_window)),
        )
        .dropna(subset=["tracking_status", "next_status"])
        .groupBy("tracking_status", "next_status")
        .agg(F.count("*").alias("move_count"))
    )


def status_outlook(
    transitions: DataFrame, target_status: str = STATUS_SENT, horizon: int = 12
) -> DataFrame:
    """Estimate the probability of reaching `target_status` within 1 to `horizon` cuts.

    Transitions are modeled as a Markov chain, kept as a DataFrame because statuses are free text.
    Each join looks one cut further ahead: the first-passage probability at n cuts combines one
    transition with the first-passage probability at n - 1.
    """
    transitions = materialize(
        transitions.filter(F.col("tracking_status") != target_status)
    )
    outgoing_counts = transitions.groupBy("tracking_status").agg(
        F.sum("move_count").alias("moves_out")
    )
    markov_chain = materialize_pass(
        lookup(transitions, outgoing_counts, ["tracking_status"])
    )

    def propagate_probabilities(next_probs: DataFrame) -> DataFrame:
        probability = F.sum(
            F.col("move_count") / F.col("moves_out") * F.coalesce("chance", F.lit(0.0))
        )
        by_status = next_probs.groupBy("tracking_status", "moves_out")
        return materialize(by_status.agg(probability.alias("chance")))

    target_indicator = (F.col("next_status") == target_status).cast("double")
    first_passage_probs = [
        propagate_probabilities(markov_chain.withColumn("chance", target_indicator))
    ]
    while len(first_passage_probs) < horizon:
        last_probs = first_passage_probs[-1].select(
            F.col("tracking_status").alias("next_status"), "chance"
        )
        first_passage_probs.append(
            propagate_probabilities(lookup(markov_chain, last_probs, ["next_status"]))
        )

    probs_by_step = [
        df.withColumn("cuts_ahead", F.lit(n))
        for n, df in enumerate(first_passage_probs, 1)
    ]
    cumulative_prob = F.sum("chance").over(
        Window.partitionBy("tracking_status").orderBy("cuts_ahead")
    )
    return union_by_name(*probs_by_step).select(
        "tracking_status",
        "cuts_ahead",
        F.col("moves_out").alias("move_count"),
        F.least(cumulative_prob, F.lit(1.0)).alias("chance"),
    )


def _cut_dates_array(cuts: Sequence[date]) -> Column:
    return F.lit([cut.isoformat() for cut in cuts]).cast("array<date>")


def _cut_index(cuts: Sequence[date]) -> Column:
    """Return the zero-based index of the row's cut in `cuts`."""
    return (F.array_position(_cut_dates_array(cuts), F.col("cut")) - 1).cast("int")


def _folio_history_window() -> WindowSpec:
    return Window.partitionBy("folio").orderBy("step")
