"""Tests for matching open folios to unclaimed postings."""

import random
from datetime import date, timedelta
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from claimtrail.operators.rows import union_by_name
from claimtrail.plans.claims import folio_costs
from claimtrail.plans.discrepancies import orphan_postings
from claimtrail.plans.lump_sums import match_lump_sums
from claimtrail.plans.matching import eligible_orphan_postings, open_folios
from claimtrail.plans.settlement import allocate_amounts
from claimtrail.queries import settlement, sql
from claimtrail.queries.books import ReconciliationPipeline
from claimtrail.session import materialize
from tests.support import brute_force
from tests.support.frames import connect_duckdb, create_df, collect_rows

START_DATE = date(2022, 3, 1)
FOLIOS_SCHEMA = (
    "folio string, carrier string, reserved_on date, cost decimal(18,2), location_id string, "
    "case_id string, ledger_ref string"
)
POSTINGS_SCHEMA = (
    "ledger_ref string, carrier string, posted_on date, amount decimal(18,2)"
)


def folio(name, day_offset, cost, site=None, case=None, reference=None, carrier="Tcc"):
    return (
        name,
        carrier,
        START_DATE + timedelta(day_offset),
        Decimal(cost),
        site,
        case,
        reference,
    )


def posting(name, folios, wait=20, carrier="Tcc"):
    last_reserved_on = max(row[2] for row in folios)
    return (
        name,
        carrier,
        last_reserved_on + timedelta(wait),
        sum(row[3] for row in folios),
    )


def explained(spark, folios, postings):
    """Map each posting to its match basis (falling back to its outcome) and matched folios."""
    input_dfs = create_df(spark, folios, FOLIOS_SCHEMA), create_df(
        spark, postings, POSTINGS_SCHEMA
    )
    matches = {}
    for row in match_lump_sums(*input_dfs, ["ledger_ref"]).collect():
        _, folio_ids = matches.setdefault(
            row.ledger_ref, (row.basis or row.outcome, set())
        )
        folio_ids |= {row.folio} - {None}
    return matches


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_auto_match_by_amount_matches_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    items = connect_duckdb(data_dir).sql(sql.load_statement("open_items")).fetchall()
    folios, postings = [
        [item[1:] for item in items if item[0] == side] for side in ("folio", "posting")
    ]
    expected = brute_force.greedy_pairs(folios, postings, 120)
    matches_df = settlement.auto_match_by_amount(spark, data_dir)
    assert expected
    assert (
        sorted(collect_rows(matches_df, "days_between", "folio", "ledger_ref"))
        == expected
    )


def test_matches_known_lump_sums_of_any_size_among_unrelated_folios(spark):
    rng = random.Random(1)

    def make_folios(prefix, count, days, **kwargs):
        return [
            folio(f"{prefix} {n}", days[n % len(days)], rng.randrange(10**11), **kwargs)
            for n in range(count)
        ]

    folios_by_basis = {
        "case": make_folios("case", 50, range(0, 100, 2), case="C1"),
        "reference": make_folios("reference", 2, [1, 99], reference="R1"),
        "site_period": make_folios("site", 300, range(10, 40), site="101"),
        "period": make_folios("a", 9, range(120, 130), site="7")
        + make_folios("b", 9, range(120, 130)),
    }
    extra_folios = make_folios("spare", 2, [140, 141])
    noise_folios = make_folios("other", 500, range(110), site="102") + make_folios(
        "edge", 2, [9, 40], site="101"
    )
    noise_folios += (
        make_folios("theirs", 5, range(5), case="C1", carrier="Exxe") + extra_folios
    )
    unmatched_postings = [
        posting("other carrier", extra_folios, carrier="Exxe"),
        posting("too early", extra_folios, wait=-1),
        posting("too late", extra_folios, wait=121),
        posting("no reason", [noise_folios[3], noise_folios[77]]),
    ]
    postings = [
        posting(basis, folios, wait=120) for basis, folios in folios_by_basis.items()
    ]
    postings += [*unmatched_postings, posting("anonymous", extra_folios, carrier=None)]
    assert explained(spark, sum(folios_by_basis.values(), noise_folios), postings) == {
        **{
            basis: (basis, {row[0] for row in folios})
            for basis, folios in folios_by_basis.items()
        },
        **{row[0]: ("no_set", set()) for row in unmatched_postings},
        "anonymous": ("no_carrier", set()),
    }


def test_matches_lump_sums_when_ledger_references_differ(spark, large_sample_dir):
    pipeline = ReconciliationPipeline(spark, large_sample_dir)
    posted_df = pipeline.followups.dropna(subset="amount").join(
        folio_costs(pipeline.claims), "folio"
    )
    is_lump_sum = (F.count("*") > 1) & (F.sum("cost") == F.max("amount"))
    lump_sum_refs_df = (
        posted_df.groupBy("ledger_ref")
        .agg(is_lump_sum.alias("is_lump"))
        .filter("is_lump")
    )
    expected_df = materialize(
        posted_df.join(lump_sum_refs_df, "ledger_ref", "left_semi")
    )

    masked_pipeline = ReconciliationPipeline(spark, large_sample_dir)
    masked_pipeline.ledger = pipeline.ledger.join(
        expected_df, "ledger_ref", "left_anti"
    )
    folios_df = open_folios(masked_pipeline.claims, masked_pipeline.followups)
    orphans_df = orphan_postings(
        pipeline.claims, pipeline.tracking_rows, pipeline.ledger
    )
    lump_sums_df = pipeline.ledger.join(expected_df, "ledger_ref", "left_semi")
    result_df = match_lump_sums(
        folios_df,
        eligible_orphan_postings(union_by_name(lump_sums_df, orphans_df)),
        ["ledger_ref"],
    )

    # Exclude folios with no posting reference in the tracking sheet: they have no ground truth.
    expected = set(collect_rows(expected_df, "folio", "ledger_ref"))
    proposed = set(
        collect_rows(
            result_df.join(expected_df, "folio", "left_semi"), "folio", "ledger_ref"
        )
    )
    assert len(proposed & expected) >= max(
        200, 0.95 * len(proposed), 0.5 * len(expected)
    )


def test_competing_lump_sum_matches_are_disjoint_and_maximal(spark):
    rng = random.Random(5)
    costs = {f"f{n:02}": rng.choice([10, 10, 10, 20, 35]) for n in range(24)}
    amounts = {f"p{n}": Decimal(rng.choice([20, 20, 30, 45, 11])) for n in range(10)}
    folios = [
        folio(folio_id, day, cost) for day, (folio_id, cost) in enumerate(costs.items())
    ]
    postings = [
        (ref, "Tcc", START_DATE + timedelta(50), amount)
        for ref, amount in amounts.items()
    ]
    matches = {
        ref: folio_ids
        for ref, (_, folio_ids) in explained(spark, folios, postings).items()
    }

    matched_ids = [folio_id for folio_ids in matches.values() for folio_id in folio_ids]
    assert matched_ids and len(matched_ids) == len(set(matched_ids))
    assert all(
        sum(map(costs.get, folio_ids)) == amounts[ref]
        for ref, folio_ids in matches.items()
        if folio_ids
    )
    unmatched_amounts = {
        amounts[ref] for ref, folio_ids in matches.items() if not folio_ids
    }
    for first, last in combinations(range(len(costs)), 2):
        period_folios = list(costs)[first : last + 1]
        assert (
            set(period_folios) & set(matched_ids)
            or sum(map(costs.get, period_folios)) not in unmatched_amounts
        )


def test_allocation_is_exact_for_largest_amounts(spark):
    large_amount = Decimal("999999999999999.99")
    claims_df = create_df(
        spark,
        [(f, large_amount) for f in "aaabbbcccdd"],
        "folio string, cost decimal(18,2)",
    )
    followup_rows = [(folio_id, "R", -large_amount) for folio_id in "abcd"]
    followups_df = create_df(
        spark, followup_rows, "folio string, ledger_ref string, amount decimal(18,2)"
    )
    assert dict(
        collect_rows(allocate_amounts(claims_df, followups_df), "folio", "allocated")
    ) == {
        "a": Decimal("-272727272727272.73"),
        "b": Decimal("-272727272727272.72"),
        "c": Decimal("-272727272727272.72"),
        "d": Decimal("-181818181818181.82"),
    }
