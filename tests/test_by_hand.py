"""Test queries against hand-computed results on synthetic rows with ties, nulls and edge cases."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from claimtrail.cli import get_named_queries
from tests.support import odd_tables
from tests.support.frames import collect_multiset, parse_rows

QUERIES = get_named_queries()
CLAIM_DEFAULTS = {
    "type_code": "4",
    "state_code": "2",
    "cause": "Recobro a transportadora",
    "reserved_at": "2022-03-01",
    "destination": "tcc",
    "location_id": "101",
}
MARCH = date(2022, 3, 31)
APRIL = date(2022, 4, 30)
MAY = date(2022, 5, 31)


@pytest.fixture
def ask(spark, tmp_path):
    """Run a named query on tables given as delimited text. Write-off lines default to claims."""

    def run_query(query_name, **table_texts):
        tables = {name: parse_rows(text) for name, text in table_texts.items()}
        tables["writeoff_lines"] = [
            CLAIM_DEFAULTS | row for row in tables.get("writeoff_lines", [])
        ]
        for row in tables.get("tracking_history", []):
            row["cut"] = {"Mar": MARCH, "Apr": APRIL, "May": MAY}[row["cut"]]
        return QUERIES[query_name](spark, odd_tables.write(tmp_path, tables))

    return run_query


def assert_rows_equal(result, *expected):
    assert collect_multiset(result) == Counter(expected)


def test_settle_oldest_first(ask):
    result = ask(
        "settle_oldest_first",
        writeoff_lines="""
            folio;reserved_at;cost
            b;2022-03-01;30
            a;2022-03-01 23:00:00;50
            c;2022-03-02;-5
            d;2022-06-01;40
        """,
        tracking_rows="folio;ledger_ref\na;R-1\nb;R1\nc;R1\nd;R1",
        ledger_postings="""
            entry_id;ledger_ref;posted_at;amount
            e1;R1;2022-04-01;60
            e1;R1;2022-01-01;999
            ;R1-;2022-04-01;20
            ;R1;;7
            e2;R1;2022-04-02;-3
            e3;R1;2022-04-03;100
        """,
    )
    allocations_df = result.select("folio", "source_row", "applied")
    assert_rows_equal(
        allocations_df, ("a", 2, 50), ("b", 2, 10), ("b", 4, 20), ("d", 7, 40)
    )


def test_instalment_balances(ask):
    result = ask(
        "instalment_balances",
        writeoff_lines="folio;cost\na;60\na;40\nb;10\nc;\nd;5\ne;1",
        tracking_rows="folio;ledger_ref\na;A\nb;B\nc;C\nd;D\ne;\nunclaimed;E",
        ledger_postings="""
            entry_id;ledger_ref;amount
            1;A;70
            1;A;70
            2;A-;30
            ;B;
            ;B;4
            3;C;1
            4;E;1
        """,
    )
    assert_rows_equal(
        result,
        ("A", 100, 2, 70, 100, 0, "settled"),
        ("B", 10, 2, 0, 4, -6, "short"),
        ("C", 0, 1, 1, 1, 1, "over"),
        ("D", 5, 0, 0, 0, -5, "unposted"),
    )


def test_settlement_groups(ask):
    result = ask(
        "settlement_groups",
        tracking_rows="""
            folio;case_id;ledger_ref
            d;C1;
            c;C1;
            c;;R-1
            b;;R2
            e;;-
            f;;-
            ;C1;R3
            g;;R3
            1\0a;C2;
            1\0b;C3;
        """,
        ledger_postings="ledger_ref;clearing_entry\nR1;K\nR2;K\nR3;",
    )
    singletons = [(folio, folio, 1) for folio in ("e", "f", "g", "1\0a", "1\0b")]
    assert_rows_equal(result, ("b", "b", 3), ("c", "b", 3), ("d", "b", 3), *singletons)


def test_repeat_writeoffs(ask):
    result = ask(
        "repeat_writeoffs",
        writeoff_lines="""
            folio;upc;reserved_at;cost
            a;u;2022-03-01;1
            b;u;2022-03-01;2
            b;u;2022-03-01 09:00:00;
            b;u;2022-03-02;3
            c;u;2022-03-09;4
            d;u;2022-03-17;5
            ;u;2022-03-16;6
            e;;2022-03-17;7
        """,
    )
    assert_rows_equal(
        result.drop("location_id", "upc"),
        ("b", date(2022, 3, 1), 2, "a", 0),
        ("b", date(2022, 3, 2), 3, "a", 1),
        ("c", date(2022, 3, 9), 4, "b", 7),
    )


def test_returned_then_written_off(ask):
    result = ask(
        "returned_then_written_off",
        writeoff_lines="""
            folio;upc;reserved_at
            early;u;2022-02-28
            same day;u;2022-03-01
            last day;u;2022-03-31
            last day;u;2022-03-31
            late;u;2022-04-01
            other;v;2022-03-05
            none;;2022-03-05
        """,
        return_lines="""
            return_id;location_id;upc;returned_at
            r2;101;u;2022-03-01
            r1;101;u;2022-03-01 18:00:00
            ;101;u;2022-03-20
            r3;0101;u;2022-03-20
            r4;101;v;2022-03-01
            r5;101;v;2022-03-04
            r6;101;;2022-03-04
        """,
        unsupported_returns="return_id\nr1\nr1\nr4",
    )
    assert_rows_equal(
        result.select("folio", "return_id", "days_between", "unsupported"),
        ("same day", "r1", 0, True),
        *2 * [("last day", "r1", 30, True)],
        ("other", "r5", 1, False),
    )


def test_unit_cost_outliers(ask):
    costs = {
        "u": [2, 2.01, 10, 12, 49.99, 50, 0, "x"],
        "few": [1, 1, 1, 99],
        "": [1] * 5 + [99],
    }
    lines = "".join(
        f"\nf;{upc};{cost}" for upc, values in costs.items() for cost in values
    )
    result = ask("unit_cost_outliers", writeoff_lines="folio;upc;unit_cost" + lines)
    assert_rows_equal(
        result, ("f", "101", "u", 2, 10, 6, "low"), ("f", "101", "u", 50, 10, 6, "high")
    )


def test_monetary_unit_sample(ask):
    # The 200 sampling points are 5, 15, 25 and so on up to 1,995.
    lines = "folio;cost\na;5\nb;9\nc;0\nd;7\nd;-6\nd;\ne;1985\nf;-1\n;500"
    result = ask("monetary_unit_sample", writeoff_lines=lines)
    assert_rows_equal(result, ("a", 5, 5, 1), ("d", 1, 15, 1), ("e", 1985, 2000, 198))


def test_approx_cost_quantiles_preserve_precision_for_large_costs(ask):
    costs = [Decimal(f"999999999999999.9{digit}") for digit in range(10)]
    lines = "".join(f"\nten;{cost}" for cost in costs) + f"\none;{costs[9]}"
    assert_rows_equal(
        ask("approx_cost_quantiles", writeoff_lines="product_line;cost" + lines),
        ("Tcc", "ten", 10, costs[4], costs[8], costs[9], costs[9]),
        ("Tcc", "one", 1, *4 * [costs[9]]),
    )


def test_recovery_movement(ask):
    result = ask(
        "recovery_movement",
        writeoff_lines="""
            folio;reserved_at;cost
            a;2022-03-31 20:00:00;1
            b;2022-03-01;2
            c;2022-04-01;4
            ;2022-03-01;
        """,
        tracking_history="""
            cut;folio;ledger_ref
            Mar;a;A
            Mar;b;
            Mar;b;B
            Apr;a;A-
            Apr;c;C
            Apr;;A
        """,
        ledger_postings="""
            ledger_ref;posted_at;amount
            A;2022-04-30 23:00:00;1
            B;2022-01-01;2
            C;2022-04-02;
        """,
    )
    assert_rows_equal(
        result,
        (MARCH, "new", "open", 2, 3),
        (MARCH, "new", "untracked", 1, 0),
        (APRIL, "open", "found", 1, 1),
        (APRIL, "open", "untracked", 1, 2),
        (APRIL, "new", "open", 1, 4),
        (APRIL, "untracked", "untracked", 1, 0),
    )


def test_status_outlook(ask):
    result = ask(
        "status_outlook",
        tracking_history="""
            tracking_status;cut;folio
            new;Mar;a
            waiting;Apr;a
            OK ENVIADO A CONTABILIDAD;May;a
            waiting ;Mar;b
            waiting;Apr;b
            ;May;b
            skipped;Mar;c
            OK ENVIADO A CONTABILIDAD;May;c
            doomed;Mar;d
            stuck;Apr;d
        """,
    )
    assert result.count() == 36
    assert_rows_equal(
        result.filter("cuts_ahead IN (1, 3)"),
        ("waiting", 1, 2, 0.5),
        ("waiting", 3, 2, 0.875),
        ("new", 1, 1, 0),
        ("new", 3, 1, 0.75),
        ("doomed", 1, 1, 0),
        ("doomed", 3, 1, 0),
    )


def test_tracking_cut_changes(ask):
    result = ask(
        "tracking_cut_changes",
        tracking_history="""
            cut;folio;case_id;doc_type;ledger_ref
            Mar;a;;NC;R-1
            Apr;a;;NC ;R1
            Apr;a;ignored;NC;R1
            May;a;C;nc;R1
            Mar;b;;;
            May;b;;;
            Apr;;C;;
        """,
    )
    assert_rows_equal(
        result,
        (APRIL, "b", MARCH, "removed", None),
        (MAY, "b", APRIL, "added", None),
        (MAY, "a", APRIL, "changed", "case_id,doc_type"),
    )


def test_recovery_lag(ask):
    result = ask(
        "recovery_lag",
        writeoff_lines="folio;destination\na;tcc\na;tcc\nb;tcc\nc;tcc\nd;tcc\ne;tcc\nf;tcc\ng;",
        tracking_rows="folio;ledger_ref\na;A\nb;B\nc;B\nd;D\ne;E\nf;F\ng;B",
        ledger_postings="""
            ledger_ref;posted_at;amount
            A;2022-02-27;1
            B;2022-03-02 23:59:59;0
            D;2022-03-11;1
            E;2022-09-01;
            F;;1
        """,
    )
    assert_rows_equal(result, ("Tcc", 4, 1, 2.5, 1, 10, 10), (None, 1, 0, 1, 1, 1, 1))


def test_recovery_cohorts(ask):
    result = ask(
        "recovery_cohorts",
        writeoff_lines="""
            folio;reserved_at;cost
            a;2022-03-31;10
            b;2022-03-31;20
            c;2022-03-01;30
            d;2022-03-01;40
            e;2023-03-01;
        """,
        tracking_rows="folio;ledger_ref\na;A\nb;B\nc;C\nd;D",
        ledger_postings="""
            ledger_ref;posted_at;amount
            A;2022-01-05;1
            B;2022-04-01;1
            C;2023-03-31;1
            D;2023-04-01;1
        """,
    )
    recovered = enumerate([10, *11 * [30], 60])
    assert_rows_equal(
        result,
        *[
            (date(2022, 3, 1), months, 100, cost, cost / 100)
            for months, cost in recovered
        ],
        *[(date(2023, 3, 1), months, 0, 0, None) for months in range(13)],
    )


def test_open_claim_aging(ask):
    result = ask(
        "open_claim_aging",
        writeoff_lines="""
            folio;reserved_at;cost
            a;2022-11-05;1
            b;2022-11-04 10:00:00;2
            b;2022-10-05;4
            ;2022-10-05;
            c;2022-10-04;8
            d;2022-05-08;16
            e;2022-05-07;32
            paid;2022-05-07;64
        """,
        tracking_rows="folio;ledger_ref\npaid;R",
        ledger_postings="ledger_ref;amount\nR;0",
    )
    assert_rows_equal(
        result.drop("carrier"),
        ("after cutoff", 1, 1, 1, -1),
        ("0-30", 3, 1, 6, 30),
        ("31-60", 1, 1, 8, 31),
        ("91-180", 1, 1, 16, 180),
        ("over 180", 1, 1, 32, 181),
    )


def test_mangled_folios(ask):
    result = ask(
        "mangled_folios",
        writeoff_lines="folio;cost\n12;5\n012;6\n13;7\n14;8\n;9",
        tracking_rows="folio;case_id\n12.0;\n13 ;\n14;\n014;\n120;\n;C",
    )
    assert_rows_equal(
        result.drop("source_file"), (2, "12.0", "012", 6, 2), (3, "13 ", "13", 7, 1)
    )


MULTI_MONTH_TABLES = {
    "writeoff_lines": """
        folio;reserved_at;cost
        a;2022-03-01;1
        b;2023-03-01;2
        b;2022-04-01;4
        c;2022-03-01;8
        d;2022-03-01;16
    """,
    "tracking_rows": "folio;case_id;ledger_ref\na;C;A\nb;;A-\nc;;B\nd;;U\nd;;X\nunclaimed;;N",
    "ledger_postings": """
        ledger_ref;posted_at;posting_type;amount
        A;2022-05-31;DR;100
        A;2022-06-01;DR;999
        B;2021-05-01;;
        N;2022-05-01;DR;-30
        U;;DR;5
        X;2022-05-01;DR;7
    """,
    "case_lines": """
        case_id;case_created_at;case_owner;case_state;case_service;case_group
        C;2022-01-01;o;open;s;g
        C;2022-01-01;o;closed;s;g
    """,
}


def test_reference_month_totals(ask):
    assert_rows_equal(
        ask("reference_month_totals", **MULTI_MONTH_TABLES),
        ("A", "Mar", "May-22", 100, 3, 4),
        ("A", "Apr", "May-22", 100, 1, 4),
        ("B", "Mar", "May-21", 0, 0, 8),
    )


def test_ledger_amount_by_month(ask):
    assert_rows_equal(
        ask("ledger_amount_by_month", **MULTI_MONTH_TABLES),
        ("May-22", 2, 70),
        ("May-21", 1, 0),
    )


def test_tracked_cost_variance(ask):
    billed_costs = {
        "by line": [10, 20],
        "in all": [30],
        "half": [10],
        "twice": [10, 20, 20],
        "more": [10, 21],
        "less": [29],
        "foreign": [5],
        "unread": ["x"],
    }
    writeoff_text = "".join(
        f"\nf;{sku};{cost}"
        for sku in billed_costs.keys() - {"foreign"}
        for cost in (10, 20)
    )
    tracking_text = "".join(
        f"\nf;{sku};{cost}" for sku, costs in billed_costs.items() for cost in costs
    )
    result = ask(
        "tracked_cost_variance",
        writeoff_lines="folio;sku;cost" + writeoff_text,
        tracking_rows="folio;sku;tracked_cost\nunclaimed;half;1\nf;;1" + tracking_text,
    )
    assert_rows_equal(
        result.drop("folio"),
        ("half", 1, 2, 10, 30, -20, "line_not_billed"),
        ("twice", 3, 2, 50, 30, 20, "billed_again"),
        ("more", 2, 2, 31, 30, 1, "sheet_higher"),
        ("less", 1, 2, 29, 30, -1, "sheet_lower"),
        ("foreign", 1, 0, 5, 0, 5, "not_on_folio"),
    )


def test_closed_without_recovery(ask):
    closure_dates = {
        "later posting": "",
        "later row": "",
        "zero": "2022-11-04",
        "late": "2022-11-05",
    }
    closures = [
        *closure_dates.items(),
        ("untracked", "2022-11-03"),
        ("untracked", "2022-10-25"),
    ]
    result = ask(
        "closed_without_recovery",
        writeoff_lines="folio;cost"
        + "".join(f"\n{folio};5" for folio in [*closure_dates, "untracked", "open"]),
        tracking_rows="folio;ledger_ref\nlater posting;A\nlater row;\nlater row;B-\nzero;C\nlate;D",
        ledger_postings="ledger_ref;amount\nA;\nA;5\nB;5\nC;0",
        closure_rows="closure_status;folio;closed_at"
        + "".join(
            f"\nCierre x F4 cobrado a terceros;{folio};{day}" for folio, day in closures
        ),
    )
    assert_rows_equal(
        result,
        ("zero", 5, date(2022, 11, 4), False, 0),
        ("late", 5, date(2022, 11, 5), True, None),
        ("untracked", 5, date(2022, 10, 25), False, 10),
    )
