"""Edge-case tests for column expressions. The malformed values are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimtrail.functions import dates, money, rules, text
from claimtrail.vocabulary import CarrierRule
from tests.support.frames import create_df, collect_rows


@pytest.fixture
def check(spark):
    """Assert that a column function maps each key to its value, and null to `null_result`."""

    def assert_mapping(column_func, expected, input_type="string", null_result=None):
        expected = {**expected, None: null_result}
        input_df = create_df(
            spark, [(value,) for value in expected], f"value {input_type}"
        )
        assert (
            dict(
                collect_rows(
                    input_df.select("value", column_func("value").alias("result"))
                )
            )
            == expected
        )

    return assert_mapping


def test_parse_money_rounds_half_away_from_zero(check):
    valid_amounts = {
        "80.125": "80.13",
        "-80.125": "-80.13",
        "0.004" + "9" * 50: "0",
        "007": "7",
        "999999999999999.995": "1000000000000000",
    }
    check(
        money.parse_money,
        {value: Decimal(rounded) for value, rounded in valid_amounts.items()},
    )


def test_parse_money_returns_null_for_malformed_input(check):
    invalid_amounts = [
        "",
        " 1",
        "1\n",
        "+1",
        "1.",
        ".5",
        "1e3",
        "1,5",
        "1.234,50",
        "١",
        "1" * 16,
        "NaN",
    ]
    check(money.parse_money, dict.fromkeys(invalid_amounts))


def test_date_parsers_accept_only_valid_well_formed_dates(check):
    valid_dates = {
        "1900-01-01": datetime(1900, 1, 1),
        "2024-02-29": datetime(2024, 2, 29),
        "2022-09-11 00:30:00": datetime(2022, 9, 11, 0, 30),
    }
    invalid_dates = [
        "",
        "1899-12-31",
        "2022-02-29",
        "2022-13-01",
        "2022-3-1",
        "31/03/2022",
        "2022-03-01 ",
        "2022-03-01\n",
        "2022-03-01T10:00:00",
        "2022-03-01 24:00:00",
        "2022-03-01 23:59:60",
    ]
    check(dates.parse_timestamp, valid_dates | dict.fromkeys(invalid_dates))
    expected_dates = {
        value: timestamp.date() for value, timestamp in valid_dates.items()
    }
    check(dates.parse_day, expected_dates | dict.fromkeys(invalid_dates))


def test_money_formatting_rounds_half_to_even_without_negative_zero(check):
    expected = {
        "2500000": "$ 2M",
        "2500000.01": "$ 3M",
        "3500000": "$ 4M",
        "-400000": "$ 0M",
        "-1500000": "$ -2M",
        "1234000000": "$ 1,234M",
    }
    check(
        money.format_millions,
        {Decimal(value): formatted for value, formatted in expected.items()},
        money.TOTAL,
    )
    check(
        money.format_units,
        {Decimal("1234.5"): "$ 1,234", Decimal("-0.5"): "$ 0"},
        money.TOTAL,
    )


def test_month_label_and_week_start(check):
    sunday_night = datetime(2022, 7, 31, 23, 59, 59)
    check(dates.month_label, {sunday_night: "Jul"}, dates.TIMESTAMP)
    check(
        lambda c: dates.month_label(c, with_year=True),
        {sunday_night: "Jul-22"},
        dates.TIMESTAMP,
    )
    check(dates.week_start, {sunday_night: date(2022, 7, 25)}, dates.TIMESTAMP)


def test_months_sort_chronologically_before_pending_and_total(spark):
    labels = ["Jan-00", "Dec-21", "Feb-22", "Apr-22", "Pendiente recobro", "Total"]
    labels_df = create_df(spark, [(label,) for label in sorted(labels)], "label string")
    assert [
        row.label for row in labels_df.orderBy(dates.month_order("label")).collect()
    ] == labels


def test_strip_text_removes_only_leading_and_trailing_whitespace(check):
    padded = "\N{NO-BREAK SPACE}\t a b\n\N{IDEOGRAPHIC SPACE}"
    zero_width_prefixed = "\N{ZERO WIDTH SPACE}a"
    check(
        text.strip_text,
        {padded: "a b", " ": "", zero_width_prefixed: zero_width_prefixed, "à": "à"},
    )


def test_clean_reference_removes_only_hyphens(check):
    check(text.clean_reference, {"FE-1-2": "FE12", "-": "", " fe–1": " fe–1"})


def test_words_and_trigrams_tokenize_entire_input(check):
    check(
        lambda c: text.words(c, 4),
        {"x " * 50_000 + "PÉRDIDA en-ruta2": ["pérdida", "ruta"]},
    )
    check(text.trigrams, {"ababa": ["aba", "bab"], "ab": [], "📦ñab": ["📦ña", "ñab"]})


def test_match_carrier_uses_last_matching_rule(check):
    expected = {
        "CORONA vía tcc": "Corona",
        "tcc vía Corona": "Corona",
        "Roterdan": "Rotterdan",
        "a\rcargo": "Agil cargo",
        "a\ncargo": None,
        "ágil cargo": None,
    }
    check(lambda c: rules.match_carrier(F.lower(c)), expected)


def test_match_carrier_accepts_custom_rules(check):
    custom_rules = [CarrierRule("Fletes", (r"^flet\w+",))]
    check(
        lambda c: rules.match_carrier(c, custom_rules),
        {"fletumbra": "Fletes", "tcc fletumbra": None},
    )


def test_location_type_compares_ids_as_strings(check):
    expected = {"5": "TIENDA", "9951": "CD", "05": "OTROS", "7": "OTROS"}
    check(rules.location_type, expected, null_result="OTROS")


def test_canonical_doc_type_normalizes_aliases(check):
    expected = {"NOTA CREDITO": "NC", "REXO": "RECIBO DE EXONERACION", "rexo": "rexo"}
    check(rules.canonical_doc_type, expected)
