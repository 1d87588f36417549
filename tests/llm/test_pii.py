"""Test PII detection against plain regexes, and term disclosure against hand-computed values.

All names, addresses and numbers here are synthetic.
"""

import hashlib
import random
import re

import pytest

from claimtrail.llm import queries
from claimtrail.llm.pii import DisclosurePolicy, find_disclosing_terms, sanitise
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    read_column_by_key,
)
from tests.support.frames import collect_multiset, create_df

NO_TERMS_POLICY = DisclosurePolicy(threshold=2)
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, match):
    digits = [int(digit) for digit in re.findall("[0-9]", match)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in match.split("."))
    if kind == "card":
        luhn_sum = sum(digits[-1::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def brute_force(text):
    spans = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_detected_entities_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        *"a@.-+ _(é😀\n1",
        "b@c.d",
        "10.0.0.255",
        "256.",
        "0000000000007.",
        "+34 600 12",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "4111-1111",
        "+1 (555) 010-0199",
        "+378282246310005",
    ]
    texts = [
        "".join(rng.choices(fragments, k=12)) for _ in range(1_500)
    ] + EDGE_CASE_TEXTS
    spans_by_id = collect_by_id(
        sanitise(documents(spark, texts), NO_TERMS_POLICY), "spans"
    )
    assert {
        doc_id: [span[:3] for span in spans] for doc_id, spans in spans_by_id.items()
    } == {doc_id: brute_force(text) for doc_id, text in enumerate(texts)}


def test_masking_handles_overlaps_long_runs_and_edge_cases(spark):
    long_runs = "a" * 500_000 + " " + "7" * 500_000 + " x" + " 7" * 100_000 + " x "
    cases = [
        (1, "é😀 ana@example.org, 10.0.0.1ñ", "é😀 [EMAIL], [IP]ñ"),
        (1, "é😀 ana@example.org, 10.0.0.1ñ", "é😀 [EMAIL], [IP]ñ"),
        (1, "+378282246310005", "[PHONE]"),
        (None, "a@1.2.3.4 or 4111 1111 1111 1111@b.c.", "[EMAIL] or [CARD][EMAIL]."),
        (2, long_runs + "b@c" + ".d" * 100_000, long_runs + "[EMAIL]"),
        (3, "é b@c.de" * 20_000, "é [EMAIL]" * 20_000),
        (4, None, None),
        (5, "", ""),
    ]
    schema = f"{DOCUMENT_SCHEMA}, bytes string, spans int"
    docs_df = create_df(spark, [(*case, 0) for case in cases], schema)
    result = sanitise(docs_df, NO_TERMS_POLICY).collect()
    assert len(result) == len(cases)
    assert [row.doc_id for row in result if row.sanitised_text != row.bytes] == []
    assert sanitise(docs_df.limit(0)).collect() == []


def test_disclosing_terms_are_generalised_or_redacted(spark):
    texts = [
        "Write to Marwick Zyxel at mz@example.org today",
        "MARWICK, that is zyxel, reads mz@example.org at home, says Marwick of Marwickshire",
        "Call Quibble at +1 555 010 0199",
        *[
            f"Write to the market at {hour} today, that is what she says"
            for hour in range(61)
        ],
    ]
    docs_df = documents(spark, texts)
    assert collect_multiset(find_disclosing_terms(docs_df)) == {
        ("email:mz@example.org", "marwick", 1.0, "mar*"): 1,
        ("email:mz@example.org", "zyxel", 1.0, "[REDACTED]"): 1,
    }
    assert collect_by_id(sanitise(docs_df), "sanitised_text") == dict(
        enumerate(texts)
    ) | {
        0: "Write to mar* [REDACTED] at [EMAIL] today",
        1: "mar*, that is [REDACTED], reads [EMAIL] at home, says mar* of Marwickshire",
        2: "Call Quibble at [PHONE]",
    }


def test_disclosing_terms_are_detected_anywhere_in_document(spark):
    body = " ".join(["the market is open today"] * 40)
    texts = [
        f"Dear Marwick, {body} mz@example.org",
        f"mz@example.org {body}, dear Marwick",
        f"Dear Zyxel, {body} zyxel@example.org",
        "zyxel@example.org",
        *[f"Dear all, {body}"] * 30,
    ]
    assert collect_by_id(sanitise(documents(spark, texts)), "sanitised_text") == dict(
        enumerate(texts)
    ) | {
        0: f"Dear mar*, {body} [EMAIL]",
        1: f"[EMAIL] {body}, dear mar*",
        2: f"Dear [REDACTED], {body} [EMAIL]",
        3: "[EMAIL]",
    }


def test_masks_names_and_numbers_cooccurring_with_card(spark):
    texts = [
        "Marwick, customer 88231, card 4111 1111 1111 1111",
        "card 4111-1111-1111-1111, customer 88231, Marwick",
        *["customer card 378282246310005x"] * 2,
        *["market customer 88200, card 3780"] * 28,
    ]
    assert collect_by_id(sanitise(documents(spark, texts)), "sanitised_text") == dict(
        enumerate(texts)
    ) | {
        0: "mar*, customer 882*, card [CARD]",
        1: "card [CARD], customer 882*, mar*",
        2: "customer card [CARD][REDACTED]",
        3: "customer card [CARD][REDACTED]",
    }


def test_term_case_folding_is_independent_of_following_characters(spark):
    texts = ["ΠΑΠΑΣ:a@b.cd one", "two Παπας, ΠΑΠΑΣ:a@b.cd", *["other one two"] * 30]
    assert collect_by_id(sanitise(documents(spark, texts)), "sanitised_text") == dict(
        enumerate(texts)
    ) | {
        0: "[REDACTED]:[EMAIL] one",
        1: "two [REDACTED], [REDACTED]:[EMAIL]",
    }


def test_scoring_single_document_entities_is_opt_in(spark):
    docs_df = documents(spark, ["Quibble " + "other " * 20 + "a@b.cd", *["other"] * 31])
    assert find_disclosing_terms(docs_df).collect() == []
    assert collect_multiset(
        find_disclosing_terms(docs_df, DisclosurePolicy(min_documents=1)), "term"
    ) == {("quibble",): 1}


def test_disclosure_is_fraction_of_information_content(spark):
    # The address is in 2 of 32 texts (4 bits of information content); the term discloses 3 bits.
    texts = ["ward a@b.cd", "a@b.cd ward", "ward", "ward x", *["other"] * 28]
    (row,) = find_disclosing_terms(
        documents(spark, texts), DisclosurePolicy(threshold=0.7)
    ).collect()
    assert (row.term, row.disclosure) == ("ward", pytest.approx(3 / 4))


def test_duplicate_rows_do_not_affect_disclosure(spark):
    rows = list(
        enumerate(["ward a@b.cd", "a@b.cd ward", "ward", "ward x", *["other"] * 28])
    )
    docs_df = create_df(spark, rows + rows[:1] * 2 + rows[2:9] * 6, DOCUMENT_SCHEMA)
    (row,) = find_disclosing_terms(docs_df, DisclosurePolicy(threshold=0.7)).collect()
    assert (row.term, row.disclosure) == ("ward", pytest.approx(3 / 4))


def test_query_matches_brute_force_without_python_udfs(spark, sample_dir, capsys):
    result_df = queries.personal_data(spark, sample_dir)
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    rows_by_id = collect_by_id(
        result_df, "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"
    )
    for doc_id, text in read_column_by_key(
        sample_dir, "documents", "doc_id", "text"
    ).items():
        spans = brute_force(text)
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        *counts, digest, all_spans = rows_by_id.pop(doc_id)
        assert counts == [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        assert digest == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        assert (
            re.findall("(?:email|ip|card|phone)[0-9:]+", all_spans) == formatted_spans
        )
        assert bool(all_spans) == bool(spans)
    assert not rows_by_id
