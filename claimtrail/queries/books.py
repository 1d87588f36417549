"""Expose a folder's source tables and the pipeline stages shared by most queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from claimtrail.plans import audit, reconciliation
from claimtrail.plans.claims import prepare_claims
from claimtrail.settings import AuditSettings, ClaimSettings
from claimtrail.sources.tables import TableFolder


class ReconciliationPipeline(TableFolder):
    """Pipeline stages, evaluated lazily so a query reads only the tables and columns it needs."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        claim_settings: ClaimSettings = ClaimSettings(),
        audit_settings: AuditSettings = AuditSettings(),
    ):
        super().__init__(spark, folder)
        self.claim_settings = claim_settings
        self.audit_settings = audit_settings

    @cached_property
    def claims(self) -> DataFrame:
        """Claim lines with parsed column types."""
        return prepare_claims(self.writeoff_lines, self.claim_settings)

    @cached_property
    def tracking(self) -> DataFrame:
        """Tracking rows deduplicated to the first row per folio."""
        return reconciliation.prepare_tracking(self.tracking_rows)

    @cached_property
    def ledger(self) -> DataFrame:
        """Ledger postings deduplicated to the first posting per reference."""
        return reconciliation.prepare_ledger(self.ledger_postings)

    @cached_property
    def followups(self) -> DataFrame:
        """Tracked folios left joined to their ledger postings."""
        return reconciliation.join_tracking_to_ledger(self.tracking, self.ledger)

    @cached_property
    def folios(self) -> DataFrame:
        """The reconciled folio table."""
        return reconciliation.reconcile_folios(self.claims, self.followups)

    @cached_property
    def cases(self) -> DataFrame:
        """Total cost per case version."""
        return audit.case_totals(self.case_lines)

    @cached_property
    def audited(self) -> DataFrame:
        """The folio table with case data and audit status."""
        settings = self.audit_settings
        enriched_folios = audit.folios_with_cases(
            self.claims, self.followups, self.cases, settings
        )
        return audit.with_audit_status(enriched_folios, settings)
