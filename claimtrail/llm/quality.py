"""Score document quality with positive-unlabelled (PU) learning from trusted examples.

There are no negative labels. The corpus is a mixture of positive (high-quality) and negative
documents, and the positive fraction is the class prior. The negative-class loss on the corpus,
minus the prior times the same loss on trusted documents, is an unbiased estimate of the loss on
actual negatives. Clipping that estimate at zero prevents overfitting to the trusted rows
(Kiryo et al., NeurIPS 2017):

    risk = prior * E_trusted[loss(+)] + max(0, E_corpus[loss(-)] - prior * E_trusted[loss(-)])

The model is a logistic regression on a few text statistics, so the risk is the maximum of two
convex functions and Newton's method converges in a few passes. Each pass aggregates over every
document, without sampling, and collects a few hundred values.
"""

import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtrail.llm.frames import wrap_with_doc_key, materialize_table, unwrap_rows
from claimtrail.llm.text_signals import SIGNALS, text_signals
from claimtrail.operators.joins import lookup

# L2 regularisation strength. It is divided by the square root of the trusted row count, so that it
# scales with the noise in the risk estimate.
RIDGE = 0.015

_NUM_WEIGHTS = len(SIGNALS) + 1
_RANKING_PRIOR = 0.5
_SCORE_BINS = 1_000
_TOLERANCE = 1e-4
_MAX_PASSES = 60


@dataclass(frozen=True)
class QualityModel:
    """Logistic weights for the square roots of `SIGNALS` (bias last), and the estimated prior."""

    weights: tuple[float, ...]
    prior: float

    def score(self, signals: Column) -> Column:
        """Return the probability that a text is high quality, or 0 if it has no words."""
        terms = (
            weight * F.sqrt(signals[idx])
            for idx, weight in enumerate(self.weights[:-1])
        )
        margin = sum(terms, F.lit(self.weights[-1]))
        return F.when(F.size(signals) > 0, 1 / (1 + F.exp(-margin))).otherwise(0.0)


def fit_quality(
    documents: DataFrame, trusted: DataFrame, ridge: float = RIDGE
) -> QualityModel:
    """Fit a quality model on `documents`, treating those with a `doc_id` in `trusted` as positive.

    Features come from the text only. Texts without words are ignored, duplicate rows each count,
    and a null id is never trusted. With no trusted text, the model predicts 0.5.
    """
    labels = trusted.select("doc_id", F.lit(True).alias("trusted")).distinct()
    features = documents.select("doc_id", text_signals("text").alias("signals"))
    labelled = lookup(features, labels, ["doc_id"])
    examples = materialize_table(
        labelled.select("signals", F.isnotnull("trusted").alias("trusted"))
    )
    examples = examples.filter(F.size("signals") > 0)
    model = QualityModel((0.0,) * _NUM_WEIGHTS, _RANKING_PRIOR)
    trusted_count = examples.filter("trusted").count()
    if not trusted_count:
        return model
    ridge /= trusted_count**0.5
    ranking_model = _minimise_risk(examples, model, ridge)
    warm_start = QualityModel(
        ranking_model.weights, _estimate_prior(examples, ranking_model)
    )
    return _minimise_risk(examples, warm_start, ridge)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` from 0 to 1 and a `predicted` label: 1 if the score is at least 0.5, else 0.

    Each row is scored independently on its full text. Null texts and texts without words score 0.
    """
    features = wrap_with_doc_key(documents).withColumn("signals", text_signals("text"))
    score = model.score(F.col("signals"))
    return unwrap_rows(features, score=score, predicted=(score >= 0.5).cast("int"))


def _estimate_prior(examples: DataFrame, ranking_model: QualityModel) -> float:
    """Estimate the class prior with best-bin estimation (Garg et al., NeurIPS 2021).

    Above a high enough score threshold all documents are positive, so the prior is the fraction of
    the corpus above it divided by the fraction of positives above it. The threshold is chosen to
    minimise the upper confidence bound of that ratio.
    """
    score_bin = F.floor((1 - ranking_model.score(F.col("signals"))) * _SCORE_BINS)
    counts = np.zeros((_SCORE_BINS + 1, 2))
    histogram = examples.groupBy(score_bin).agg(F.count("*"), F.count_if("trusted"))
    for bin_idx, *bin_counts in histogram.collect():
        counts[bin_idx] = bin_counts
    # In expectation, the top k of n trusted rows cover k / (n + 1) of all positives.
    totals = counts.sum(axis=0) + [0, 1]
    corpus_fraction, trusted_fraction = (counts.cumsum(axis=0) / totals)[
        counts[:, 1] > 0
    ].T
    best_idx = np.argmin(
        (corpus_fraction + np.sqrt(2 / totals).sum()) / trusted_fraction
    )
    return float(min(corpus_fraction[best_idx] / trusted_fraction[best_idx], 1))


@dataclass(frozen=True)
class _Parabola:
    """Local quadratic approximation of a convex function: its value, gradient and Hessian."""

    value: float
    gradient: np.ndarray
    curvature: np.ndarray

    @classmethod
    def from_flat(cls, values: np.ndarray) -> "_Parabola":
        return cls(
            values[0],
            values[1 : _NUM_WEIGHTS + 1],
            values[_NUM_WEIGHTS + 1 :].reshape(_NUM_WEIGHTS, -1),
        )

    def after(self, step: np.ndarray) -> float:
        return self.value + self.gradient @ step + step @ self.curvature @ step / 2


def _minimise_risk(
    examples: DataFrame, initial_model: QualityModel, ridge: float
) -> QualityModel:
    weights = np.array(initial_model.weights)
    step = np.zeros(_NUM_WEIGHTS)
    best_risk = np.inf
    for _ in range(_MAX_PASSES):
        clipped, unbiased = _compute_risks(
            examples, weights + step, initial_model.prior, ridge
        )
        risk = max(clipped.value, unbiased.value)
        if risk > best_risk:
            step = step / 4
            continue
        weights, best_risk = weights + step, risk
        step = _minimax_step(clipped, unbiased)
        if risk - max(clipped.after(step), unbiased.after(step)) < _TOLERANCE:
            break
    else:
        warnings.warn(
            f"The quality model has not converged in {_MAX_PASSES} passes.",
            stacklevel=2,
        )
    return QualityModel(tuple(weights.tolist()), initial_model.prior)


def _minimax_step(clipped: _Parabola, unbiased: _Parabola) -> np.ndarray:
    """Find the step that minimises the maximum of two quadratics by bisecting the mixing weight."""
    low, high = 0.0, 1.0
    for _ in range(30):
        alpha = (low + high) / 2
        gradient = alpha * unbiased.gradient + (1 - alpha) * clipped.gradient
        hessian = alpha * unbiased.curvature + (1 - alpha) * clipped.curvature
        step = -np.linalg.solve(hessian, gradient)
        low, high = (
            (alpha, high)
            if unbiased.after(step) > clipped.after(step)
            else (low, alpha)
        )
    return step


def _compute_risks(
    examples: DataFrame, weights: np.ndarray, prior: float, ridge: float
) -> tuple[_Parabola, _Parabola]:
    """Compute the regularised risk with the negative-class term clipped to zero, and unclipped."""
    partial_sums = examples.mapInArrow(
        partial(_loss_sums, weights=weights), "place long, total double"
    )
    sums = partial_sums.groupBy("place").sum("total").coalesce(1).collect()
    sums = np.array([total for _, total in sorted(sums)]).reshape(3, -1)
    trusted_positive_loss, trusted_negative_loss, corpus_negative_loss = (
        sums[:, 1:] / sums[:, :1]
    )
    penalty = ridge * np.concatenate(
        [[weights @ weights / 2], weights, np.eye(_NUM_WEIGHTS).ravel()]
    )
    clipped = prior * trusted_positive_loss + penalty
    unbiased = clipped + corpus_negative_loss - prior * trusted_negative_loss
    return _Parabola.from_flat(clipped), _Parabola.from_flat(unbiased)


def _loss_sums(
    batches: Iterator[pa.RecordBatch], weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((3, 2 + _NUM_WEIGHTS + _NUM_WEIGHTS**2))
    for batch in batches:
        signals = batch["signals"].flatten().to_numpy().astype(np.float64)
        features = np.column_stack(
            [np.sqrt(signals.reshape(len(batch), -1)), np.ones(len(batch))]
        )
        trusted = features[batch["trusted"].to_numpy(zero_copy_only=False)]
        totals += [
            _negative_class_loss(rows, weights)
            for rows in (-trusted, trusted, features)
        ]
    yield pa.record_batch({"place": np.arange(totals.size), "total": totals.ravel()})


def _negative_class_loss(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the row count and the summed logistic loss, gradient and Hessian as a flat array."""
    losses = np.logaddexp(0, features @ weights)
    probs = -np.expm1(-losses)
    hessian = features.T * (probs * (1 - probs)) @ features
    return np.concatenate(
        [[len(features), losses.sum()], probs @ features, hessian.ravel()]
    )
