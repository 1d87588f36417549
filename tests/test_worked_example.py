"""Test reconciliation and audit results against manually calculated values."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from claimtrail.operators.columns import SchemaError
from claimtrail.plans import (
    audit,
    exposure,
    losses,
    product_lines,
    reconciliation,
    recovery,
)
from claimtrail.plans.claims import prepare_claims
from claimtrail.queries.books import ReconciliationPipeline
from claimtrail.session import materialize
from claimtrail.settings import AuditSettings, ClaimSettings
from tests.support import example, odd_tables
from tests.support.frames import collect_multiset, collect_rows, create_source_df

PENDING = "Pendiente recobro"


@pytest.fixture(scope="module")
def books(spark, tmp_path_factory):
    return ReconciliationPipeline(
        spark, odd_tables.write(tmp_path_factory.mktemp("example"), example.TABLES)
    )


@pytest.fixture(scope="module")
def detail(books):
    return materialize(
        reconciliation.reconcile_lines(
            books.claims, books.followups, books.closure_rows
        )
    )


@pytest.fixture(scope="module")
def audited(books):
    return materialize(books.audited)


def test_total_cost_is_preserved_across_stages(books, detail):
    stages = [
        books.claims,
        detail,
        books.folios,
        reconciliation.summarize_documents(detail),
    ]
    totals = [
        tuple(stage_df.agg(F.count("*"), F.sum("cost")).first()) for stage_df in stages
    ]
    assert totals == [(9, 6_700_000), (10, 6_700_000), (9, 6_700_000), (8, 6_700_000)]


def test_detail_summaries_match_direct_reconciliation(books, detail):
    documents_df = reconciliation.reconcile_documents(books.claims, books.followups)
    assert collect_multiset(
        reconciliation.summarize_folios(detail)
    ) == collect_multiset(books.folios)
    assert collect_multiset(
        reconciliation.summarize_documents(detail)
    ) == collect_multiset(documents_df)


def test_folio_table_audit_matches_direct_audit(books, audited):
    assert collect_multiset(audit.audit(books.folios, books.cases)) == collect_multiset(
        audited
    )


def test_match_indicators_per_folio(detail):
    assert set(
        collect_rows(detail, "folio", "carrier", "closure_match", "tracking_match")
    ) == {
        ("1", "Deprisa", "P-CF11", "yf4-ycd"),
        ("2", "Corona", "N-CF11", "yf4-ycd"),
        ("3", None, "N-CF11", "yf4-ncd"),
        ("4", "Agil cargo", "N-CF11", "yf4-ncd"),
        ("5", "Logysto", "N-CF11", "yf4-ncd"),
        ("6", "Rotterdan", "N-CF11", "yf4-ycd"),
        ("7", "Exxe", "N-CF11", "yf4-ycd"),
        ("8", "Linio", "N-CF11", "yf4-ycd"),
        ("9", None, None, "nf4-ycd"),
    }


def test_audit_status_per_folio(audited):
    assert sorted(collect_rows(audited, "folio", "audit_status", "early_posting")) == [
        ("1", "FELE encontrada en SAP", None),
        ("2", "REXO no encontrado en SAP + F4 con fecha reserva mayor a 60 días", None),
        ("3", "NC encontrada en SAP + Registro SAP anterior a F4", "y"),
        ("4", "No presentes en base de CD", None),
        ("5", "F4 realizados después de fecha de corte", None),
        ("6", "FELE encontrada en SAP + Registro SAP anterior a F4", "y"),
        ("7", "CXC encontrado en SAP", None),
        ("8", "Docuemento contable pendiente", None),
        ("9", None, None),
    ]


def test_cutoff_and_age_limit_are_separate_settings(books):
    settings = AuditSettings(cutoff=date(2022, 11, 5), aged_until=date(2022, 3, 30))
    statuses = dict(
        collect_rows(
            audit.audit(books.folios, books.cases, settings), "folio", "audit_status"
        )
    )
    assert statuses["5"] == "No presentes en base de CD"
    assert statuses["2"] == "REXO no encontrado en SAP"


def test_case_totals_skip_incomplete_lines_and_treat_missing_cost_as_zero(books):
    assert dict(collect_rows(books.cases, "case_id", "case_cost")) == {
        "C1": 30,
        "C6": 0,
    }


def test_case_with_two_versions_double_counts_folio(spark, books):
    case_lines = [*example.CASES, example.CASES[0] | {"case_state": "open"}]
    cases_df = audit.case_totals(create_source_df(spark, "case_lines", case_lines))
    assert (
        audit.audit(books.folios, cases_df).agg(F.sum("cost")).first()[0] == 9_200_000
    )
    assert (
        collect_rows(audit.repeated_cases(cases_df), "case_id", "version_count")
        == [("C1", 2)] * 2
    )


def test_reference_balances(audited):
    balances = collect_rows(
        recovery.reference_balances(audited), "ledger_ref", "posting_count", "balance"
    )
    assert sorted(balances) == [
        ("A1", 2, 100_000),
        ("B2", 3, -100_000),
        ("D3", 1, -900_000),
    ]


def test_matrix_derives_rows_and_columns_in_chronological_order(audited):
    matrix_df = recovery.month_matrix(recovery.month_by_month(audited))
    assert matrix_df.columns[3:] == ["feb_22", "apr_22", "pending"]
    assert collect_rows(matrix_df) == [
        ("Jan", 1, "Jan $2M", 2_500_000, None, None),
        ("Feb", 2, "Feb $1M", None, None, 900_000),
        ("Mar", 3, "Mar $0M", None, None, 300_000),
        ("May", 4, "May $2M", None, 1_200_000, 700_000),
        ("Nov", 5, "Nov $1M", None, None, 1_100_000),
    ]


def test_matrix_totals(audited):
    cells_df = recovery.month_matrix_totals(recovery.month_by_month(audited))
    totals_df = cells_df.filter("claim_label = 'Total'").orderBy("column_position")
    assert collect_rows(totals_df, "ledger_month", "cost", "display") == [
        ("Feb-22", 2_500_000, "$ 2M"),
        ("Apr-22", 1_200_000, "$ 1M"),
        (PENDING, 3_000_000, "$ 3M"),
        ("Total", 6_700_000, "$ 7M"),
    ]


def test_claim_month_labels_can_include_year(books):
    audited_df = audit.audit(
        books.folios, books.cases, AuditSettings(claim_month_with_year=True)
    )
    cells_df = recovery.month_matrix_totals(recovery.month_by_month(audited_df))
    assert ("Jan-22 $2M", 1) in collect_rows(cells_df, "claim_label", "row_position")


def test_recovery_states_and_waiting_statuses(books, detail):
    lines_df = product_lines.lines_with_states(
        detail.filter("folio IN ('1', '3', '4', '8')"), books.cases
    )
    assert dict(collect_rows(lines_df, "folio", "recovery_state")) == {
        "1": "Gestión CD finalizada",
        "3": "Gestión CD finalizada",
        "4": "Diferencia entre SRX y CD",
        "8": None,
    }
    early_posting_statuses = ["NC encontrada en SAP + Registro SAP anterior a F4"]
    waiting_filter = "ledger_month = 'En espera' AND claim_month = 'Total'"
    assert (
        product_lines.line_month_matrix(lines_df).filter(waiting_filter).first().cost
        == 500_000
    )
    assert (
        product_lines.line_month_matrix(lines_df, early_posting_statuses)
        .filter(waiting_filter)
        .first()
        .cost
        == 900_000
    )


def test_duplicate_is_reported_even_if_matching_line_is_not_reserved(books):
    duplicates = collect_rows(
        losses.duplicate_lines(books.writeoff_lines), "folio", "cost"
    )
    assert sorted(duplicates) == [("1", "1000000"), ("1", "1500000"), ("2", "300000")]


def test_exposure_carries_forward_prior_period_claims(books):
    daily_exposure_df = exposure.daily_open_exposure(
        books.claims, books.followups, date(2022, 2, 14), date(2022, 2, 15)
    )
    assert sorted(collect_rows(daily_exposure_df.filter("carrier = 'Deprisa'"))) == [
        ("Deprisa", date(2022, 2, 14), 0, 0, 2_500_000),
        ("Deprisa", date(2022, 2, 15), 0, 2_500_000, 0),
    ]


def test_prepare_claims_uses_configured_column_mapping_and_start_date(books):
    extract_df = books.writeoff_lines.withColumnsRenamed(
        {"folio": "Nº form.", "cost": "TOTAL"}
    )
    settings = ClaimSettings(
        since=date(2022, 11, 5),
        columns={"folio": "Nº form.", "cost": "TOTAL"},
        extra_columns=("quantity",),
    )
    claims = collect_rows(
        prepare_claims(extract_df, settings), "folio", "reserved_at", "cost", "quantity"
    )
    assert claims == [("5", datetime(2022, 11, 5), 600_000, None)]


def test_prepare_claims_reports_all_missing_columns(books):
    with pytest.raises(SchemaError, match="cause, cost"):
        prepare_claims(books.writeoff_lines.drop("cause", "cost"))
