"""Tests comparing the generic operators with brute force on skewed data across many partitions."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from claimtrail.operators import (
    columns,
    graph,
    joins,
    ordered,
    pairing,
    rows,
    similarity,
)
from tests.support import brute_force
from tests.support.frames import collect_multiset, create_df, collect_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed(spark):
    rng = random.Random(0)
    keys = ["hot"] * 400 + [None] * 150 + [f"k{rng.randrange(60)}" for _ in range(200)]
    rng.shuffle(keys)
    records = [
        (key, position, rng.randrange(-5, 50)) for position, key in enumerate(keys)
    ]
    return create_df(spark, records, "key string, place int, amount int")


def test_null_keys_match_only_in_null_safe_joins(spark):
    left_df = create_df(spark, [("a",), ("b",), (None,)], "key string")
    right_df = create_df(spark, [("a",), ("a",), (None,)], "key string")
    for join_fn, match_nulls, expected in [
        (joins.having_match, False, ["a"]),
        (joins.having_match, True, ["a", None]),
        (joins.lacking_match, False, ["b", None]),
        (joins.lacking_match, True, ["b"]),
    ]:
        assert collect_multiset(
            join_fn(left_df, right_df, ["key"], match_nulls)
        ) == Counter(zip(expected))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_salted_lookup_matches_unsalted_lookup(
    spark, skewed, monkeypatch, how, match_nulls
):
    monkeypatch.setattr(joins, "ROWS_PER_PIECE", 2)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 10)
    monkeypatch.setattr(joins, "MAX_PIECES", 50)
    keys = ["hot", "hot", None, *[f"k{n}" for n in range(30)]]
    lookup_df = create_df(spark, enumerate(keys), "value int, key string")
    salted_df = joins.salted_lookup(skewed, lookup_df, ["key"], how, match_nulls)
    assert collect_multiset(salted_df) == collect_multiset(
        joins.lookup(skewed, lookup_df, ["key"], how, match_nulls)
    )


def test_first_per_key_keeps_whole_row_and_orders_by_code_point(spark):
    records = [
        ("k", "late", "a", 2),
        ("k", None, "B", 9),
        (None, "x", "a", 10),
        (None, "y", "a", 9),
    ]
    df = create_df(
        spark, records, "key string, value string, source_file string, source_row long"
    )
    deduplicated_df = rows.first_per_key(df, ["key"])
    assert dict(collect_rows(deduplicated_df, "key", "value")) == {"k": None, None: "y"}


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_match_window_sum(skewed, keys):
    order_by = [F.desc("amount"), "place"]
    window = Window.partitionBy(*keys)
    expected_df = skewed.select(
        "*",
        F.sum("amount").over(window.orderBy(*order_by)),
        F.sum("place").over(window),
    )
    actual_df = ordered.with_running_totals(
        skewed, keys, order_by, {"run": "amount"}, {"all": "place"}
    )
    assert collect_multiset(actual_df) == collect_multiset(expected_df)


def test_ranking_splits_hot_key_across_partitions(skewed):
    ranked_df = ordered.with_rank(skewed, ["key"], ["place"], "rank").filter(
        "key = 'hot'"
    )
    ranks, partition_ids = zip(
        *collect_rows(ranked_df.select("rank", F.spark_partition_id()))
    )
    assert sorted(ranks) == list(range(1, 401))
    assert len(set(partition_ids)) > 2


def test_previous_values_match_window_lag(skewed):
    expected_df = skewed.select(
        "*", F.lag("place").over(Window.partitionBy("key").orderBy("place"))
    )
    assert collect_multiset(
        ordered.with_previous(skewed, ["key"], "place", "before")
    ) == collect_multiset(expected_df)


def test_connected_components_handles_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(f"c{n:04}", f"c{n + 1:04}") for n in range(600)]
    edges += [("hub", f"s{n}") for n in range(500)] + [("alone", "alone")]
    edges += [(f"r{rng.randrange(300)}", f"r{rng.randrange(300)}") for _ in range(150)]
    edges_df = create_df(spark, edges, "a string, b string").repartition(8)
    labels = dict(collect_rows(graph.connected_components(edges_df)))
    components = {
        frozenset(n for n in labels if labels[n] == label)
        for label in set(labels.values())
    }
    assert components == brute_force.components(edges)


def test_find_chain_roots_handles_long_chains_and_cycles(spark):
    parents = {f"c{n}": f"c{n - 1}" for n in range(70)} | {
        f"s{n}": "c3" for n in range(100)
    }
    parents |= {"root": None, "self": "self", "a": "b", "b": "c", "c": "a", "tail": "a"}
    roots_df = graph.find_chain_roots(
        create_df(spark, parents.items(), "node string, parent string")
    )
    expected = [(f"c{n}", "c0", n) for n in range(70)] + [
        (f"s{n}", "c0", 4) for n in range(100)
    ]
    expected += [("root", "root", 0)] + [
        (n, None, None) for n in ("self", "a", "b", "c", "tail")
    ]
    assert collect_multiset(roots_df, "node", "root", "depth") == Counter(expected)


def test_edit_distance_join_finds_each_pair_once(spark):
    rng = random.Random(2)
    texts, candidates = [
        {"".join(rng.choices("AB1", k=rng.randint(1, 5))) for _ in range(150)}
        for _ in range(2)
    ]
    pairs_df = similarity.find_pairs_within_one_edit(
        create_df(spark, zip(texts), "text string"),
        create_df(spark, zip(candidates), "partner string"),
    )
    distances = [
        (a, b, brute_force.edit_distance(a, b)) for a in texts for b in candidates
    ]
    assert collect_multiset(pairs_df, "text", "partner", "distance") == Counter(
        d for d in distances if d[2] <= 1
    )


def test_edit_distance_join_does_not_truncate_long_texts(spark):
    long_prefix = "AB1" * 1_000
    texts_df = create_df(
        spark, [(long_prefix + "A",), (long_prefix + "AAA",)], "text string"
    )
    pairs_df = similarity.find_pairs_within_one_edit(
        texts_df, create_df(spark, [(long_prefix + "B",)], "partner string")
    )
    assert collect_rows(pairs_df, "text", "distance") == [(long_prefix + "A", 1)]


def test_similarity_join_has_high_recall(spark):
    rng = random.Random(3)

    def generate_texts():
        near_duplicates = {
            "transportesdelnorte" + "".join(rng.choices("abcdef", k=3))
            for _ in range(60)
        }
        return near_duplicates | {
            "".join(rng.choices("abc", k=rng.randint(1, 12))) for _ in range(150)
        }

    texts = generate_texts()
    candidates = generate_texts()
    texts_df = create_df(spark, zip(texts), "text string")
    candidates_df = create_df(spark, zip(candidates), "partner string")
    matches = collect_rows(similarity.find_similar_texts(texts_df, candidates_df, 0.6))
    expected = [
        a for a in texts if any(brute_force.jaccard(a, b) >= 0.6 for b in candidates)
    ]
    assert len(matches) == len({text for text, _, _ in matches}) >= 0.9 * len(expected)
    assert all(
        0.6 <= score == round(brute_force.jaccard(a, b), 9) for a, b, score in matches
    )


def test_minhash_candidates_per_text_are_bounded(spark):
    near_duplicates = ["transportesdelnorte" + f"{n:04}" for n in range(3_000)]
    texts_df = create_df(spark, zip(near_duplicates[::30]), "text string")
    pairs_df = similarity.generate_minhash_candidates(
        texts_df, create_df(spark, zip(near_duplicates), "partner string")
    )
    assert max(collect_multiset(pairs_df, "text").values()) <= len(
        similarity.BAND_LENGTHS
    )


def generate_near_threshold_texts():
    """Generate synthetic texts and candidates with Jaccard similarity near the 0.6 threshold.

    Most texts have a match, mixed in with shorter candidates that score just below the threshold.
    """
    rng = random.Random(5)

    def random_string(alphabet, length):
        return "".join(rng.choices(alphabet, k=length))

    prefix = "transportesdelnorteylogisticaandina"
    texts = [
        prefix + chr(ord("Ā") + n) + random_string("abcdefghijklm", 18)
        for n in range(100)
    ]
    near_misses = {
        prefix + random_string("αβγδεζηθικλμνξοπρστυφχψω", 3) for _ in range(3_000)
    }
    return texts, sorted(
        near_misses | {text[: len(prefix) + 1] + "zyx" for text in texts[:80]}
    )


def test_similarity_join_finds_matches_among_many_near_misses(spark):
    texts, candidates = generate_near_threshold_texts()
    texts_df = create_df(spark, zip(texts), "text string")
    candidates_df = create_df(spark, zip(candidates), "partner string")
    matches = collect_rows(similarity.find_similar_texts(texts_df, candidates_df, 0.6))
    expected = [
        a for a in texts if any(brute_force.jaccard(a, b) >= 0.6 for b in candidates)
    ]
    assert 0 < len(expected) < len(texts)
    assert sorted(text for text, _, _ in matches) == expected
    assert all(
        0.6 <= score == round(brute_force.jaccard(a, b), 9) for a, b, score in matches
    )


def test_pair_by_nearest_day_matches_brute_force(spark):
    rng = random.Random(4)

    def generate_records(prefix, count):
        days = [date(2022, 1, 1) + timedelta(rng.randrange(30)) for _ in range(count)]
        return [
            (f"{prefix}{n}", rng.choice([0, 0, 0, 1, n]), day)
            for n, day in enumerate(days)
        ]

    earlier = generate_records("f", 300)
    later = generate_records("p", 250)
    schema = "id string, amount int, day date"
    pairs_df = pairing.pair_by_nearest_day(
        create_df(spark, earlier, schema),
        create_df(spark, later, schema),
        ["amount"],
        6,
    )
    expected = brute_force.greedy_pairs(earlier, later, 6)
    assert (
        sorted(collect_rows(pairs_df, "days_between", "earlier_id", "later_id"))
        == expected
    )


def test_null_placeholders_depend_on_column_type(spark):
    schema = "`Importe (mon.soc.)` decimal(18,2), note string, at timestamp_ntz, flag boolean"
    non_null_row = (Decimal("1.50"), " nan", datetime(2000, 1, 1, 0, 0, 1), True)
    filled_df = columns.fill_placeholders(
        create_df(spark, [(None,) * 4, non_null_row], schema)
    )
    assert set(collect_rows(filled_df)) == {
        (0, "nan", datetime(2000, 1, 1), None),
        non_null_row,
    }
    assert set(collect_rows(columns.restore_nulls(filled_df))) == {
        (0, None, None, None),
        non_null_row,
    }


def test_rejects_column_names_that_differ_only_in_case(spark):
    df = spark.range(1).selectExpr("id AS Folio", "id AS COST")
    assert columns.lowercase_column_names(df).columns == ["folio", "cost"]
    with pytest.raises(columns.SchemaError, match="folio"):
        columns.lowercase_column_names(df.toDF("Folio", "FOLIO"))
