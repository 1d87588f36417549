"""Evaluation metrics for held-out folios. Each function returns a single-row DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtrail.operators.ordered import with_running_totals


def accuracy(
    train_df: DataFrame, scored_df: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Compute accuracy for the model and for a baseline of the most frequent training label."""
    majority_label = train_df.agg(F.mode(label_col, deterministic=True)).scalar()
    return (
        scored_df.filter(F.isnotnull(label_col))
        .withColumn("baseline", majority_label)
        .agg(
            F.count("*").alias("labelled_count"),
            F.avg((F.col(label_col) == F.col(prediction_col)).cast("int")).alias(
                "accuracy"
            ),
            F.avg((F.col(label_col) == F.col("baseline")).cast("int")).alias(
                "baseline_accuracy"
            ),
        )
    )


def evaluate_mae(
    train_df: DataFrame, scored_df: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Compute mean absolute error in days for the model and for a training-median baseline."""
    median = train_df.agg(F.median(label_col)).scalar()
    return (
        scored_df.filter(F.isnotnull(label_col))
        .withColumn("baseline", median)
        .agg(
            F.count("*").alias("labelled_count"),
            F.avg(F.abs(F.col(label_col) - F.col(prediction_col))).alias("error"),
            F.avg(F.abs(F.col(label_col) - F.col("baseline"))).alias("baseline_error"),
        )
    )


def evaluate_auc(
    scored_df: DataFrame, label_col: str, score_col: str = "score"
) -> DataFrame:
    """Compute ROC AUC: the probability that a positive outranks a negative, ties counting half."""
    positives = F.col("trues")
    negatives = F.col("falses")
    counts = scored_df.groupBy(F.col(score_col).alias("score")).agg(
        F.count_if(label_col).alias("trues"),
        F.count_if(~F.col(label_col)).alias("falses"),
    )
    u_statistic = F.sum(positives * (F.col("falses_so_far") - negatives / 2))
    pair_count = F.sum(positives).cast("double") * F.sum(negatives)
    return with_running_totals(counts, [], ["score"], {"falses_so_far": negatives}).agg(
        F.coalesce(F.sum(positives + negatives), F.lit(0)).alias("labelled_count"),
        F.try_divide(u_statistic, pair_count).alias("auc"),
    )
