"""Queries that train a model on earlier folios and score later ones.

Each query publishes evaluation metrics for the scored folios alongside its predictions.
"""

from pyspark.sql import DataFrame, SparkSession

from claimtrail.jobs import scoring
from claimtrail.models.outcomes import build_claim_examples
from claimtrail.queries.books import ReconciliationPipeline
from claimtrail.sources.reports import Run


def predict_carrier(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Predict each new folio's carrier, even if its destination is misspelled or has no rule."""
    pipeline = ReconciliationPipeline(spark, data_dir)
    run = run or Run.scratch(spark)
    report = scoring.score_carriers(
        pipeline.writeoff_lines, pipeline.tracking_rows, run
    )
    return report.read("predictions")


def predict_cause(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Predict the probability of carrier fault per folio to find missing or incorrect causes."""
    pipeline = ReconciliationPipeline(spark, data_dir)
    run = run or Run.scratch(spark)
    return scoring.score_causes(pipeline.writeoff_lines, run).read("predictions")


def predict_recovery(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Predict the probability that each new claim is posted to the ledger within 90 days."""
    pipeline = ReconciliationPipeline(spark, data_dir)
    run = run or Run.scratch(spark)
    examples = build_claim_examples(pipeline.claims, pipeline.followups)
    return scoring.score_recovery(examples, run).read("predictions")


def predict_posting_delay(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Predict the number of days until each new claim is posted to the ledger."""
    pipeline = ReconciliationPipeline(spark, data_dir)
    run = run or Run.scratch(spark)
    examples = build_claim_examples(pipeline.claims, pipeline.followups)
    return scoring.score_delays(examples, run).read("predictions")
