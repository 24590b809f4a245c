"""Classification metrics for evaluating predictions against true labels."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlab.functions.labels import CLEAN, LABELS


def confusion_matrix(
    predictions_df: DataFrame, labels: Sequence = LABELS, label_col: str = "label"
) -> DataFrame:
    """Count rows per (true label, ``predicted``) pair as ``n_rows``, and per label as ``n_label``."""
    pairs = [
        {label_col: actual, "predicted": predicted, "n_rows": 0}
        for actual in labels
        for predicted in labels
    ]
    zero_counts_df = predictions_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(pairs)
    )
    observed_df = predictions_df.filter(F.col(label_col).isin(*labels)).select(
        label_col, "predicted", F.lit(1)
    )
    counts_df = (
        zero_counts_df.union(observed_df)
        .groupBy(label_col, "predicted")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    return counts_df.withColumn(
        "n_label", F.sum("n_rows").over(Window.partitionBy(label_col))
    )


def class_metrics(confusion_df: DataFrame) -> DataFrame:
    """Compute per-label precision, recall and F1 from a confusion matrix; null where undefined."""
    n_rows = F.col("n_rows")
    totals_df = confusion_df.withColumn(
        "n_predicted", F.sum(n_rows).over(Window.partitionBy("predicted"))
    )
    return totals_df.filter(F.col("label") == F.col("predicted")).select(
        "label",
        "n_label",
        "n_predicted",
        n_rows.alias("n_right"),
        F.try_divide(n_rows, "n_predicted").alias("precision"),
        F.try_divide(n_rows, "n_label").alias("recall"),
        F.try_divide(n_rows * 2, F.col("n_label") + F.col("n_predicted")).alias("f1"),
    )


def quality(label: Column, predicted: Column) -> Column:
    """Return an aggregate that averages exact-match accuracy on clean rows and on fraud rows.

    Overall accuracy would reward a model that always predicts clean. An empty group scores 0.
    """
    is_correct = (label == predicted).cast("double")
    clean_accuracy, fraud_accuracy = (
        F.coalesce(F.avg(F.when(in_group, is_correct)), F.lit(0.0))
        for in_group in (label == CLEAN, label != CLEAN)
    )
    return (clean_accuracy + fraud_accuracy) / 2
