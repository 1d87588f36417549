"""Business rules for row-level classification."""

import operator
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimtrail import vocabulary
from claimtrail.functions import ColumnLike, as_column
from claimtrail.functions.text import translate_value
from claimtrail.vocabulary import CarrierRule


def matches_rule(lowercase_text: ColumnLike, rule: CarrierRule) -> Column:
    """Check whether any of the rule's patterns occurs in lowercase text. Nulls are preserved.

    Plain words use substring matching, which is much cheaper than a regular expression.
    In regex patterns, a dot matches any character except a line feed.
    """
    text = as_column(lowercase_text)
    conditions = [
        (
            text.contains(pattern)
            if re.fullmatch(r"[\w ]+", pattern)
            else text.rlike(f"(?d){pattern}")
        )
        for pattern in rule.patterns
    ]
    return reduce(operator.or_, conditions)


def match_carrier(
    lowercase_text: ColumnLike, rules: Sequence[CarrierRule] = vocabulary.CARRIER_RULES
) -> Column:
    """Return the carrier of the last rule that matches the lowercase text, or null if none does."""
    candidates = [
        F.when(matches_rule(lowercase_text, rule), rule.carrier)
        for rule in reversed(rules)
    ]
    return F.coalesce(*candidates, F.lit(None).cast("string"))


def location_type(
    location_id: ColumnLike,
    stores: Sequence[str] = vocabulary.STORE_IDS,
    centres: Sequence[str] = vocabulary.CENTRE_IDS,
) -> Column:
    """Classify a site as store, distribution centre or other. IDs are strings: '05' is not '5'."""
    site_id = as_column(location_id)
    return (
        F.when(site_id.isin(*stores), vocabulary.STORE)
        .when(site_id.isin(*centres), vocabulary.CENTRE)
        .otherwise(vocabulary.OTHER_SITE)
    )


def canonical_doc_type(doc_type: ColumnLike) -> Column:
    """Map a document type to its canonical spelling, leaving unknown types unchanged."""
    return F.coalesce(
        translate_value(doc_type, vocabulary.DOC_TYPE_SPELLINGS), doc_type
    )


def recovery_state(tracking_status: ColumnLike) -> Column:
    """Map a tracking status to its recovery state. Unmapped non-null statuses return null."""
    status = as_column(tracking_status)
    return F.when(status.isNull(), vocabulary.STATE_WITHOUT_STATUS).otherwise(
        translate_value(status, vocabulary.RECOVERY_STATES)
    )


def is_in_ledger(ledger_status: ColumnLike = "ledger_status") -> Column:
    """Check whether a reconciled row has an amount in the ledger."""
    return as_column(ledger_status) == vocabulary.FOUND


def is_charged(closure_status: ColumnLike = "closure_status") -> Column:
    """Check whether a case was closed by charging a third party."""
    return as_column(closure_status) == vocabulary.CHARGED_CLOSURE
