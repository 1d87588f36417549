"""Business settings, with defaults from the 2022 recovery campaign."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from claimtrail import vocabulary
from claimtrail.vocabulary import CarrierRule

CAMPAIGN_START = date(2022, 1, 1)
CAMPAIGN_CUT = date(2022, 11, 4)


@dataclass(frozen=True)
class ClaimSettings:
    """Filters and column mappings for deriving claims from write-off lines.

    Attributes:
        since: Earliest reservation date to include.
        columns: Role -> physical column name, for roles that the extract names differently.
        extra_columns: Additional extract columns to pass through to claims and detail.
    """

    since: date = CAMPAIGN_START
    type_code: str = vocabulary.WRITTEN_OFF_TYPE
    state_code: str = vocabulary.RESERVED_STATE
    cause: str = vocabulary.CARRIER_CAUSE
    carrier_rules: tuple[CarrierRule, ...] = vocabulary.CARRIER_RULES
    columns: Mapping[str, str] = field(default_factory=dict)
    extra_columns: tuple[str, ...] = ()


@dataclass(frozen=True)
class AuditSettings:
    """Date thresholds for auditing folios.

    Attributes:
        cutoff: Claims reserved after 00:00 on this date cannot be in the tracking sheet yet.
        aged_until: Claims reserved up to 00:00 on this date are overdue unless in the ledger.
        early_days: A posting more than this many days before its claim is flagged.
        claim_month_with_year: Include the year in month labels ('Feb-22') to distinguish years.
    """

    cutoff: date = CAMPAIGN_CUT
    aged_until: date = date(2022, 3, 31)
    early_days: int = 30
    claim_month_with_year: bool = False
