"""Train each model and publish its `predictions` and its evaluation metrics (`quality`).

Classifier metrics also include the number of training `iterations` and whether it `converged`.
"""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtrail.functions.dates import day_literal
from claimtrail.models import destinations, evaluation, outcomes
from claimtrail.models.learners import FitSummary
from claimtrail.session import materialize
from claimtrail.sources.reports import Run
from claimtrail.sources.store import Store

# Claims reserved before this date have had the full 90 days to be posted to the ledger.
MATURED_BEFORE = date(2022, 9, 1)


def score_carriers(
    writeoffs: DataFrame,
    tracking_rows: DataFrame,
    run: Run,
    train_before: date = destinations.TRAIN_BEFORE,
) -> Store:
    """Publish the `carrier_model` report, evaluated by accuracy against the baseline."""
    fit_summary = FitSummary()
    folios = destinations.predict_carrier(
        writeoffs, tracking_rows, train_before, fit_summary
    )
    training, predictions = _split_train_test(folios)
    metrics = evaluation.accuracy(
        training, predictions, "actual_carrier", "predicted_carrier"
    )
    return _publish_model_report(
        run, "carrier_model", predictions, _with_fit_metrics(metrics, fit_summary)
    )


def score_causes(
    writeoffs: DataFrame, run: Run, train_before: date = destinations.TRAIN_BEFORE
) -> Store:
    """Publish the `cause_model` report, evaluated by AUC."""
    fit_summary = FitSummary()
    predictions = materialize(
        destinations.predict_cause(writeoffs, train_before, fit_summary)
    )
    metrics = evaluation.evaluate_auc(predictions, "is_carrier")
    return _publish_model_report(
        run, "cause_model", predictions, _with_fit_metrics(metrics, fit_summary)
    )


def score_recovery(
    examples: DataFrame,
    run: Run,
    train_before: date = outcomes.TRAIN_BEFORE,
    matured_before: date = MATURED_BEFORE,
) -> Store:
    """Publish the `recovery_model` report, evaluated by AUC on matured claims."""
    fit_summary = FitSummary()
    predictions = materialize(
        outcomes.predict_recovery(examples, train_before, fit=fit_summary)
    )
    matured = predictions.filter(F.col("reserved_on") < day_literal(matured_before))
    metrics = evaluation.evaluate_auc(matured, "recovered")
    return _publish_model_report(
        run, "recovery_model", predictions, _with_fit_metrics(metrics, fit_summary)
    )


def score_delays(
    examples: DataFrame, run: Run, train_before: date = outcomes.TRAIN_BEFORE
) -> Store:
    """Publish the `delay_model` report, evaluated by mean absolute error against the baseline."""
    training, predictions = _split_train_test(
        outcomes.predict_delay(examples, train_before)
    )
    metrics = evaluation.evaluate_mae(
        training, predictions, "actual_days", "predicted_days"
    )
    return _publish_model_report(run, "delay_model", predictions, metrics)


def _split_train_test(folios: DataFrame) -> tuple[DataFrame, DataFrame]:
    folios = materialize(folios)
    return folios.filter(~F.col("is_scored")), folios.filter("is_scored").drop(
        "is_scored"
    )


def _with_fit_metrics(metrics: DataFrame, fit_summary: FitSummary) -> DataFrame:
    return metrics.withColumns(
        {name: F.lit(value) for name, value in asdict(fit_summary).items()}
    )


def _publish_model_report(
    run: Run, name: str, predictions: DataFrame, metrics: DataFrame
) -> Store:
    with run.publishing(name) as report:
        report.write_all({"predictions": predictions, "quality": metrics})
    return report
