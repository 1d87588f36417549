"""Select and prepare claims: the write-off lines whose cost is to be recovered from a carrier."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtrail.functions.dates import TIMESTAMP, parse_day, parse_timestamp
from claimtrail.functions.money import parse_money, total
from claimtrail.functions.rules import match_carrier
from claimtrail.functions.text import location_label
from claimtrail.operators.columns import select_roles
from claimtrail.settings import ClaimSettings

CLAIM_COLUMN_ROLES = (
    "folio",
    "type_code",
    "state_code",
    "cause",
    "destination",
    "reserved_at",
    "registered_at",
    "location_id",
    "location_name",
    "upc",
    "cost",
    "product_line",
)


def select_claim_columns(
    writeoffs: DataFrame, settings: ClaimSettings = ClaimSettings()
) -> DataFrame:
    """Select the required claim columns, aliased to their role names. Raise if any is missing."""
    role_names = (*CLAIM_COLUMN_ROLES, *settings.extra_columns)
    column_mapping = {role: settings.columns.get(role, role) for role in role_names}
    return select_roles(writeoffs, column_mapping, "The write-off extract")


def build_claim_filters(settings: ClaimSettings = ClaimSettings()) -> dict[str, Column]:
    """Return the predicates that define a claim, keyed by the name of the stage each produces.

    Valid date strings sort chronologically, so the period filter compares the raw string. This
    allows all four predicates to be pushed down to the file scan.
    """
    return {
        "written_off": F.col("type_code") == settings.type_code,
        "reserved": F.col("state_code") == settings.state_code,
        "in_period": (F.col("reserved_at") >= settings.since.isoformat())
        & parse_day("reserved_at").isNotNull(),
        "claims": F.col("cause") == settings.cause,
    }


def is_claim(settings: ClaimSettings = ClaimSettings()) -> Column:
    """Return whether a line satisfies every predicate from `build_claim_filters`."""
    return reduce(operator.and_, build_claim_filters(settings).values())


def is_reserved_writeoff(settings: ClaimSettings = ClaimSettings()) -> Column:
    """Return whether a line is written off and reserved, regardless of its cause and date."""
    return (F.col("type_code") == settings.type_code) & (
        F.col("state_code") == settings.state_code
    )


def filter_claim_lines(
    writeoffs: DataFrame, settings: ClaimSettings = ClaimSettings()
) -> DataFrame:
    """Filter write-offs to claim lines and lower-case the destination. Columns remain strings."""
    return (
        select_claim_columns(writeoffs, settings)
        .filter(is_claim(settings))
        .withColumn("destination", F.lower("destination"))
    )


def prepare_claims(
    writeoffs: DataFrame, settings: ClaimSettings = ClaimSettings()
) -> DataFrame:
    """Return one typed row per claim line with its location label and carrier, keeping duplicates."""
    return filter_claim_lines(writeoffs, settings).select(
        "folio",
        "location_id",
        location_label("location_id", "location_name").alias("location"),
        F.col("reserved_at").try_cast(TIMESTAMP).alias("reserved_at"),
        parse_timestamp("registered_at").alias("registered_at"),
        "upc",
        "product_line",
        parse_money("cost").alias("cost"),
        match_carrier("destination", settings.carrier_rules).alias("carrier"),
        *settings.extra_columns,
    )


def folio_costs(claims: DataFrame) -> DataFrame:
    """Sum the claimed `cost` for each non-null `folio`."""
    return (
        claims.filter(F.isnotnull("folio"))
        .groupBy("folio")
        .agg(total("cost").alias("cost"))
    )
