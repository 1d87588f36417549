"""Report storage, with one versioned store per `<output>/<report>/cut=<day>/run_date=<day>`."""

from contextlib import AbstractContextManager
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import SparkSession

from claimtrail.session import new_scratch_path
from claimtrail.settings import CAMPAIGN_CUT
from claimtrail.sources import filesystem
from claimtrail.sources.store import StoreTransaction, Store, publishing


@dataclass(frozen=True)
class Run:
    """A pipeline run for one run date and one cut (a dated snapshot of the inputs)."""

    spark: SparkSession
    output: str
    cut: date
    run_date: date = field(default_factory=date.today)

    @classmethod
    def scratch(cls, spark: SparkSession, cut: date = CAMPAIGN_CUT) -> "Run":
        """A run that writes to a new folder under `spark.checkpoint.dir`."""
        return cls(spark, new_scratch_path(spark), cut)

    def publishing(
        self, report: str, keep: bool = False
    ) -> AbstractContextManager[StoreTransaction]:
        """Open a transaction that replaces this run's report, or updates it if `keep` is set."""
        return publishing(self.spark, self._folder(report), keep)

    def report(self, report: str) -> Store:
        """Return the store containing a report's published tables."""
        return Store(self.spark, self._folder(report))

    def report_or_newest(self, report: str) -> Store:
        """Return this run's report if published, falling back to the latest one for the cut."""
        store = self.report(report)
        return (
            store
            if store.version
            else (self.last_complete(report) or self).report(report)
        )

    def last_complete(self, report: str) -> "Run | None":
        """Return the latest run of any date that published this report for the cut, or None."""
        for name in reversed(
            filesystem.list_names(self.spark, self._cut_folder(report))
        ):
            if name.startswith("run_date="):
                run = replace(
                    self, run_date=date.fromisoformat(name.removeprefix("run_date="))
                )
                if run.report(report).version:
                    return run
        return None

    def _cut_folder(self, report: str) -> str:
        return f"{self.output.rstrip('/')}/{report}/cut={self.cut}"

    def _folder(self, report: str) -> str:
        return f"{self._cut_folder(report)}/run_date={self.run_date}"
