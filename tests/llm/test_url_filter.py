"""Test the Shift-And automaton against regexes, plus host/path matching and rule precedence."""

import re

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from claimtrail.llm import queries
from claimtrail.llm.statements import URL_VERDICTS_SQL
from claimtrail.llm.url_filter import ALLOW, BLOCK, ShiftAnd, UrlRule, apply_url_rules
from tests.support.frames import collect_multiset, create_df, collect_rows


@given(
    st.lists(st.text("abé*?#", max_size=9), max_size=40),
    st.lists(st.text("abé😀#", max_size=8), min_size=1, max_size=10),
)
def test_automaton_agrees_with_regular_expressions(globs, texts):
    patterns = [
        re.compile(glob.replace("*", "[^#]*").replace("?", "[^#]")) for glob in globs
    ]
    expected = [
        next((n for n, p in enumerate(patterns) if p.fullmatch(t)), None) for t in texts
    ]
    automaton = ShiftAnd([glob.encode() for glob in globs])
    assert automaton.first_match(pa.array(texts)).to_pylist() == expected


def test_glob_can_span_multiple_machine_words():
    automaton = ShiftAnd([b"x" * 70, b"a" * 100 + b"*" + b"b" * 100])
    texts = ["a" * 150 + "b" * 100, "a" * 100 + "b" * 99, "x" * 70]
    assert automaton.first_match(pa.array(texts)).to_pylist() == [1, None, 0]


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "http://WWW.Example.ORG/es/a?x",
            "www.example.org",
            "/es/a",
            "example.org/es/",
            BLOCK,
        ),
        (
            "http://example.org/en/19#top",
            "example.org",
            "/en/19",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
        ("http://anexample.org/es/", "anexample.org", "/es/", "org/", ALLOW),
        ("http://example.org?/es/", "example.org", "", None, ALLOW),
        ("http://a.net/b.com/de/", "a.net", "/b.com/de/", None, ALLOW),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, ALLOW),
        ("x://É.com/de/\ny://z", "É.com", "/de/\ny://z", "com/de/", BLOCK),
        ("://com/de/" + "a" * 20_000, "com", "/de/" + "a" * 20_000, "com/de/", BLOCK),
        ("example.com/de/", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    schema = "url string, Host int, winner int, row int"
    pages_df = create_df(spark, [(case[0], 1, 2, 3) for case in cases], schema)
    verdicts_df = apply_url_rules(pages_df, queries.URL_RULES)
    assert verdicts_df.columns == [
        "url",
        "winner",
        "row",
        "host",
        "path",
        "rule",
        "verdict",
    ]
    assert collect_rows(verdicts_df, "url", "host", "path", "rule", "verdict") == cases
    assert apply_url_rules(pages_df.limit(0), queries.URL_RULES).collect() == []
    assert collect_multiset(
        apply_url_rules(pages_df, [], BLOCK), "rule", "verdict"
    ) == {(None, BLOCK): len(cases)}


def test_wildcards_stay_within_host_or_path_and_block_rules_win_ties(spark):
    rules = [
        UrlRule(ALLOW, "ad?.*/"),
        UrlRule(BLOCK, "ads.*/"),
        UrlRule(BLOCK, "*/*.exe$"),
    ]
    urls = [
        "a://ads.x/",
        "a://adé.x/",
        "a://x/y.ads.z/",
        "a://x/y/z.exe?1",
        "a://x/z.exe.txt",
    ]
    verdicts_df = apply_url_rules(
        create_df(spark, [(url,) for url in urls], "url string"), rules
    )
    assert [row.rule for row in verdicts_df.collect()] == [
        "ads.*/",
        "ad?.*/",
        None,
        "*/*.exe$",
        None,
    ]
    with pytest.raises(ValueError, match="verdict"):
        UrlRule("deny", "org/")


def test_query_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW pages AS FROM '{sample_dir}/pages.parquet'")
    expected = connection.sql(URL_VERDICTS_SQL).to_arrow_table()
    assert collect_multiset(
        queries.url_verdicts(spark, sample_dir)
    ) == collect_multiset(expected)
