"""Match lump-sum postings to the exact sum of several open folios of the same carrier.

Among thousands of folios some subset adds up to almost any amount, so an exhaustive subset-sum
search yields false positives. Candidate sets are therefore limited to a billing *basis*: all of a
carrier's open folios for one case, one unposted reference, or a range of whole days at one site or
across all sites. Every such set is searched, regardless of size.

Set totals are aggregated and equi-joined to the postings on amount. Period totals are differences
of daily prefix sums, so the number of periods scales with the number of days, not folios.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimtrail.functions.money import to_cents
from claimtrail.operators.joins import (
    having_match,
    lacking_match,
    lookup,
    salted_lookup,
)
from claimtrail.operators.pairing import pair_by_nearest_day
from claimtrail.operators.rows import first_per_key, union_by_name
from claimtrail.plans.matching import MAX_POSTING_DAYS
from claimtrail.session import run_concurrently, materialize, materialize_pass

# In priority order, from the strongest evidence to the weakest.
BASES = ("case", "reference", "site_period", "period")

_SCOPE_KEYS = ["carrier", "basis", "basis_key"]
# Additive measures of a set. `members` sums the folio hashes as a fingerprint to detect equal sets.
_SUM_COLUMNS = ("cents", "folio_count", "members")


def match_lump_sums(
    folios: DataFrame,
    postings: DataFrame,
    posting_keys: Sequence[str],
    max_days: int = MAX_POSTING_DAYS,
) -> DataFrame:
    """Return one row per posting, identified by `posting_keys`, and open folio that it pays.

    A set has at least two folios, and its posting follows the latest within `max_days`. The result
    includes `basis`, `basis_key` (case, reference or site) and `folio_count`. `outcome` is
    'explained', 'no_set' if no set matches, or 'no_carrier' if the posting's carrier is null.

    No folio or posting is matched twice. Overlapping candidates are ranked by basis priority, then
    by descending size. Matching repeats until no set of unmatched folios fits a remaining posting.
    """
    keyed_postings = postings.withColumn("id", F.to_json(F.struct(*posting_keys)))
    folio_scopes, keyed_postings = run_concurrently(
        folios.sparkSession, materialize, [_explode_scopes(folios), keyed_postings]
    )
    unmatched_postings = keyed_postings.select(
        "carrier",
        "id",
        F.col("posted_on").alias("day"),
        to_cents("amount").alias("cents"),
    )
    daily_totals = materialize_pass(_daily_sums(folio_scopes))
    candidate_sets = _deduplicate_sets(
        _filter_payable_sets(
            union_by_name(
                _build_scope_sets(daily_totals), _build_period_sets(daily_totals)
            ),
            unmatched_postings,
            max_days,
        )
    )
    candidate_sets = materialize_pass(candidate_sets)
    members = materialize_pass(
        _expand_set_members(candidate_sets, daily_totals, folio_scopes)
    )

    matches = members.withColumn("posting", F.lit(None).cast("string")).limit(0)
    while not candidate_sets.isEmpty():
        candidate_members = having_match(members, candidate_sets, ["id"])
        pairs = pair_by_nearest_day(
            _select_non_overlapping_sets(candidate_sets, candidate_members),
            unmatched_postings,
            ["carrier", "cents"],
            max_days,
        ).select(F.col("earlier_id").alias("id"), F.col("later_id").alias("posting"))
        new_matches = materialize_pass(salted_lookup(members, pairs, ["id"], "inner"))
        matches = union_by_name(matches, new_matches)
        unmatched_postings = lacking_match(
            unmatched_postings, new_matches.select(F.col("posting").alias("id")), ["id"]
        )
        remaining_sets = lacking_match(
            candidate_sets, having_match(members, new_matches, ["folio"]), ["id"]
        )
        candidate_sets = materialize_pass(
            _filter_payable_sets(remaining_sets, unmatched_postings, max_days)
        )

    output_columns = (
        "basis",
        "basis_key",
        "folio_count",
        "folio",
        "reserved_on",
        "cost",
    )
    match_details = matches.select(F.col("posting").alias("id"), *output_columns)
    outcome = F.when(F.isnotnull("folio"), "explained").when(
        F.isnull("carrier"), "no_carrier"
    )
    result = keyed_postings.join(match_details, "id", "left").drop("id")
    return result.withColumn("outcome", outcome.otherwise("no_set"))


def _explode_scopes(folios: DataFrame) -> DataFrame:
    """Explode each folio into one row per scope that it belongs to.

    Within a case or reference, null carriers are filled if there is only one distinct carrier.
    """
    basis_keys = F.array(
        "case_id", F.nullif("ledger_ref", F.lit("")), "location_id", F.lit("")
    )
    scopes = F.explode(F.map_from_arrays(F.lit(list(BASES)), basis_keys)).alias(
        "basis", "basis_key"
    )
    folio_scopes = folios.select("carrier", scopes, "folio", "reserved_on", "cost")
    folio_scopes = materialize(folio_scopes.filter(F.isnotnull("basis_key")))
    document_scopes = folio_scopes.filter(~_is_period())
    inferred_carriers = document_scopes.groupBy("basis", "basis_key").agg(
        F.when(F.min("carrier") == F.max("carrier"), F.min("carrier")).alias("agreed")
    )
    imputed = salted_lookup(
        document_scopes, inferred_carriers, ["basis", "basis_key"], "inner"
    )
    imputed = imputed.withColumn("carrier", F.coalesce("carrier", "agreed")).drop(
        "agreed"
    )
    return union_by_name(imputed, folio_scopes.filter(_is_period())).filter(
        F.isnotnull("carrier")
    )


def _is_period() -> Column:
    return F.col("basis").endswith("period")


def _daily_sums(folio_scopes: DataFrame) -> DataFrame:
    return folio_scopes.groupBy(*_SCOPE_KEYS, "reserved_on").agg(
        F.sum(to_cents("cost")).alias("cents"),
        F.count("*").alias("folio_count"),
        F.sum(F.xxhash64("folio").cast("decimal(20,0)")).alias("members"),
    )


def _build_scope_sets(daily_totals: DataFrame) -> DataFrame:
    """Build a candidate set for each case and reference, spanning `first_day` through `day`."""
    date_bounds = F.min("reserved_on").alias("first_day"), F.max("reserved_on").alias(
        "day"
    )
    by_scope = daily_totals.filter(~_is_period()).groupBy(*_SCOPE_KEYS)
    return by_scope.agg(
        *date_bounds, *[F.sum(name).alias(name) for name in _SUM_COLUMNS]
    )


def _build_period_sets(daily_totals: DataFrame) -> DataFrame:
    """Build a candidate set for each date range whose first and last days both have a folio."""
    running_window = Window.partitionBy(*_SCOPE_KEYS).orderBy("reserved_on")
    daily_totals = daily_totals.filter(_is_period())
    starts = daily_totals.select(
        *_SCOPE_KEYS,
        F.col("reserved_on").alias("first_day"),
        *[
            (F.sum(name).over(running_window) - F.col(name)).alias(f"{name}_before")
            for name in _SUM_COLUMNS
        ],
    )
    ends = daily_totals.select(
        *_SCOPE_KEYS,
        F.col("reserved_on").alias("day"),
        *[F.sum(name).over(running_window).alias(name) for name in _SUM_COLUMNS],
    )
    ranges = starts.join(ends, _SCOPE_KEYS).filter(F.col("first_day") <= F.col("day"))
    sums = [
        (F.col(name) - F.col(f"{name}_before")).alias(name) for name in _SUM_COLUMNS
    ]
    return ranges.select(*_SCOPE_KEYS, "first_day", "day", *sums)


def _filter_payable_sets(
    candidate_sets: DataFrame, postings: DataFrame, max_days: int
) -> DataFrame:
    """Keep multi-folio sets that match a posting on carrier and amount 0 to `max_days` days later."""
    posting_days = postings.groupBy("carrier", "cents").agg(
        F.collect_set("day").alias("posting_days")
    )
    has_posting_in_range = F.exists(
        "posting_days", lambda day: F.datediff(day, "day").between(0, max_days)
    )
    amount_matches = lookup(
        candidate_sets.filter(F.col("folio_count") > 1),
        posting_days,
        ["carrier", "cents"],
        "inner",
    )
    return amount_matches.filter(has_posting_in_range).drop("posting_days")


def _deduplicate_sets(candidate_sets: DataFrame) -> DataFrame:
    """Deduplicate folio sets, keeping the highest-priority basis, and add `id` and `preference`."""
    basis_priority = F.array_position(F.lit(list(BASES)), F.col("basis"))
    # Break ties by hash. By date, a long chain of overlapping sets would resolve only one per pass.
    preference = F.struct(basis_priority, -F.col("folio_count"), F.xxhash64("members"))
    ranked = candidate_sets.withColumns(
        {"id": F.col("members").cast("string"), "preference": preference}
    )
    return first_per_key(ranked.drop("members"), ["id"], ["preference"])


def _expand_set_members(
    candidate_sets: DataFrame, daily_totals: DataFrame, folio_scopes: DataFrame
) -> DataFrame:
    """Expand each set into one row per member folio by joining on scope and reservation date."""
    scope_days = daily_totals.groupBy(*_SCOPE_KEYS).agg(
        F.collect_list("reserved_on").alias("calendar")
    )
    days_in_range = F.filter(
        "calendar", lambda day: day.between(F.col("first_day"), F.col("day"))
    )
    set_days = lookup(candidate_sets, scope_days, _SCOPE_KEYS, "inner").select(
        *_SCOPE_KEYS,
        "id",
        "preference",
        "folio_count",
        F.explode(days_in_range).alias("reserved_on"),
    )
    return salted_lookup(folio_scopes, set_days, [*_SCOPE_KEYS, "reserved_on"], "inner")


def _select_non_overlapping_sets(
    candidate_sets: DataFrame, members: DataFrame
) -> DataFrame:
    """Keep the sets that rank first for all of their folios, which guarantees they are disjoint."""
    best_set_per_folio = first_per_key(members, ["folio"], ["preference", "id"])
    top_rank_counts = best_set_per_folio.groupBy("id", "folio_count").count()
    return candidate_sets.join(
        top_rank_counts.filter(F.col("count") == F.col("folio_count")),
        "id",
        "left_semi",
    )
