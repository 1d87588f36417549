"""Test that approximate aggregates and fuzzy matches stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from claimtrail.plans.losses import distinct_count_estimates
from claimtrail.queries import carriers, losses, sql
from claimtrail.sources.tables import TableFolder
from tests.support import brute_force
from tests.support.frames import collect_multiset, connect_duckdb, collect_rows


def query_exact_rows(data_dir, query_name, *columns):
    return collect_rows(
        connect_duckdb(data_dir).sql(sql.load_statement(query_name)).to_arrow_table(),
        *columns
    )


@pytest.mark.parametrize("tables", ["large_sample_dir", "odd_dir"])
def test_distinct_counts_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_counts = {
        row[:4]: row[4:] for row in query_exact_rows(data_dir, "distinct_counts")
    }
    estimates = {
        row[:4]: row[4:]
        for row in collect_rows(losses.approx_distinct_counts(spark, data_dir))
    }
    assert estimates.keys() == exact_counts.keys()
    assert all(
        estimates[key] == pytest.approx(counts, rel=0.05)
        for key, counts in exact_counts.items()
    )


def test_distinct_counts_ignore_duplicates_and_row_order(spark, large_sample_dir):
    lines_df = TableFolder(spark, large_sample_dir).writeoff_lines
    columns = ["level", "location_id", "month", "folio_estimate", "upc_estimate"]
    baseline = collect_multiset(distinct_count_estimates(lines_df), *columns)
    assert (
        collect_multiset(
            distinct_count_estimates(lines_df.union(lines_df).repartition(5)), *columns
        )
        == baseline
    )


@pytest.mark.parametrize("tables", ["large_sample_dir", "odd_dir"])
def test_quantiles_are_observed_costs_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    costs_by_group = defaultdict(list)
    for carrier, product_line, cost in query_exact_rows(
        data_dir, "prepare_claims", "carrier", "product_line", "cost"
    ):
        if cost is not None:
            costs_by_group[carrier, product_line].append(cost)

    estimates = collect_rows(losses.approx_cost_quantiles(spark, data_dir))
    assert len(estimates) == len(costs_by_group)
    for carrier, product_line, count, *quantiles, max_cost in estimates:
        costs = sorted(costs_by_group[carrier, product_line])
        assert (count, max_cost) == (len(costs), costs[-1])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(costs, value) + 1
            max_rank = bisect_right(costs, value)
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_spelling_suggestions_have_at_least_ninety_percent_recall(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    carriers_by_spelling = defaultdict(set)
    for destination, carrier in query_exact_rows(
        data_dir, "classify_carriers", "destination", "carrier"
    ):
        carriers_by_spelling["".join(filter(str.isalpha, destination or ""))] |= {
            carrier
        } - {None}
    known_spellings = {
        spelling: min(names)
        for spelling, names in carriers_by_spelling.items()
        if names
    }
    expected = [
        spelling
        for spelling in carriers_by_spelling.keys() - known_spellings
        if any(
            brute_force.jaccard(spelling, candidate) >= 0.6
            for candidate in known_spellings
        )
    ]

    suggestions = collect_rows(carriers.suggest_carrier_spellings(spark, data_dir))
    assert len(suggestions) == len({row[0] for row in suggestions} & set(expected))
    assert len(suggestions) >= 0.9 * len(expected) > 0
    for spelling, candidate, carrier, similarity in suggestions:
        assert carrier == known_spellings[candidate]
        assert (
            0.6 <= similarity == pytest.approx(brute_force.jaccard(spelling, candidate))
        )
