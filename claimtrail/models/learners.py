"""Linear models over `tokens`, an array of text features, and optional numeric columns.

Models are fitted only on the training rows, which need a `label` and a `weight`. There is no
minimum token frequency. Tokens are hashed, so model size is bounded by the number of buckets
regardless of row count, and only buckets that occur are stored.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN_BUCKETS = 1 << 18

# Training stops when the relative improvement in loss falls below this value.
TOLERANCE = 1e-4

# Caps a fit that does not converge; `FitSummary.converged` is False if the limit is reached.
MAX_ITERATIONS = 5_000

# Limited because each label adds a coefficient per bucket and a probability per scored row.
MAX_LABELS = 200


class TooManyLabelsError(ValueError):
    """Label cardinality is too high, which suggests free text that needs cleaning first."""


@dataclass
class FitSummary:
    """Training convergence statistics. Pass an instance to `classify` to have it populated."""

    iterations: int = 0
    converged: bool = True


def token(name: str) -> Column:
    """Encode a categorical column as a token such as 'carrier=Tcc'. Null is its own category."""
    return F.concat_ws("=", F.lit(name), name)


def classify(
    train_df: DataFrame,
    inference_df: DataFrame,
    numeric_cols: Sequence[str] = (),
    fit: FitSummary | None = None,
) -> DataFrame:
    """Fit a classifier and add `chances`, a map of label to probability, to `inference_df`."""
    label_weights = dict(
        train_df.groupBy("label").sum("weight").limit(MAX_LABELS + 1).collect()
    )
    if len(label_weights) > MAX_LABELS:
        raise TooManyLabelsError(f"There are more than {MAX_LABELS} different labels.")
    label_type = train_df.schema["label"].dataType.simpleString()
    labels = F.lit(sorted(label_weights)).cast(f"array<{label_type}>")
    if len(label_weights) < 2:
        constant_probabilities = F.array_repeat(F.lit(1.0), len(label_weights))
        return inference_df.withColumn(
            "chances", F.map_from_arrays(labels, constant_probabilities)
        )

    indexed_df = train_df.withColumn(
        "target", F.array_position(labels, F.col("label")) - 1.0
    )
    estimator = LogisticRegression(
        labelCol="target",
        weightCol="weight",
        regParam=_l2_penalty(sum(label_weights.values())),
        tol=TOLERANCE,
        maxIter=MAX_ITERATIONS,
    )
    model = _fit_pipeline(estimator, indexed_df, numeric_cols)
    if fit is not None:
        fit.iterations = model.stages[-1].summary.totalIterations
        fit.converged = fit.iterations < MAX_ITERATIONS
    probabilities = F.map_from_arrays(labels, vector_to_array("probability"))
    return model.transform(_hash_tokens(inference_df)).select(
        *inference_df.columns, probabilities.alias("chances")
    )


def regress(
    train_df: DataFrame, inference_df: DataFrame, numeric_cols: Sequence[str] = ()
) -> DataFrame:
    """Fit a regression and add its `estimate` to `inference_df`; null if `train_df` is empty."""
    min_label, max_label, total_weight = train_df.agg(
        F.min("label"), F.max("label"), F.sum("weight")
    ).first()
    if min_label == max_label:
        return inference_df.withColumn("estimate", F.lit(min_label).cast("double"))
    estimator = LinearRegression(
        weightCol="weight", regParam=_l2_penalty(total_weight), predictionCol="estimate"
    )
    model = _fit_pipeline(estimator, train_df, numeric_cols)
    return model.transform(_hash_tokens(inference_df)).select(
        *inference_df.columns, "estimate"
    )


def _l2_penalty(total_weight: float) -> float:
    """Return the L2 penalty, which shrinks harder towards the mean on smaller training sets."""
    return 0.01 + 10 / total_weight


def _hash_tokens(df: DataFrame) -> DataFrame:
    buckets = F.transform(
        "tokens", lambda text: F.pmod(F.xxhash64(text), F.lit(TOKEN_BUCKETS))
    )
    return df.withColumn("buckets", buckets.cast("array<string>"))


def _fit_pipeline(
    estimator: Estimator, train_df: DataFrame, numeric_cols: Sequence[str]
) -> PipelineModel:
    stages = [
        CountVectorizer(
            inputCol="buckets", outputCol="seen", vocabSize=TOKEN_BUCKETS, binary=True
        ),
        VectorAssembler(inputCols=["seen", *numeric_cols], outputCol="features"),
        estimator,
    ]
    return Pipeline(stages=stages).fit(_hash_tokens(train_df))
