"""Splitting rows into training and holdout sets for a classifier."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlab.functions.labels import LABELS
from txnlab.functions.values import column, floor_div
from txnlab.operators.balancing import ClassCounts
from txnlab.operators.labelling import class_index
from txnlab.operators.ordering import SEED
from txnlab.operators.sampling import assign_random_splits, stratum_sizes

TRAIN = "train"
UNUSED = "unused"
HELD_OUT = "held_out"
SET_ASIDE = "set_aside"

# Chosen so that the holdout set is exactly the last phase of the standard split.
_PERCENT_AVAILABLE = 70


def filter_by_usage(df: DataFrame, *usages: str) -> DataFrame:
    """Return the rows whose ``usage``, as assigned by :func:`with_usage`, is in ``usages``."""
    return df.filter(F.col("usage").isin(*usages))


def with_usage(
    df: DataFrame,
    key: Sequence[str],
    label_col: str = "label",
    labels: Sequence = LABELS,
    seed: int = SEED,
    strict: bool = False,
) -> DataFrame:
    """Add ``usage``. The first of ``labels`` is the negative class and the others are positive.

    Rows with an unknown label are ``set_aside``, and a random 30% of each class is ``held_out``.
    Of the rest, all positives and an equal number of random negatives are ``train``; the remaining
    negatives are ``unused``. If the classes cannot be balanced, ``strict`` raises ``ValueError``;
    otherwise all negatives are used. Both selections share one random ordering per class, computed
    in two narrow passes.
    """
    indexed_df = df.withColumn("_class", class_index(column(label_col), labels))
    sizes = stratum_sizes(indexed_df, ["_class"]).dropna().toArrow()
    available_counts = {
        row["_class"]: row["stratum_size"] * _PERCENT_AVAILABLE // 100
        for row in sizes.to_pylist()
    }
    n_clean = available_counts.pop(0, 0)
    n_fraud = sum(available_counts.values())
    if strict:
        ClassCounts(n_fraud, n_clean, 0).require_balanceable()

    def get_split_bounds(size: Column) -> list[Column]:
        n_available = floor_div(size * _PERCENT_AVAILABLE, 100)
        return [F.least(n_available, F.lit(n_fraud)), n_available]

    sizes_df = df.sparkSession.createDataFrame(sizes)
    split_df = assign_random_splits(
        indexed_df, get_split_bounds, key, ["_class"], seed, "_part", sizes_df
    )
    split_name = F.element_at(F.lit([TRAIN, UNUSED, HELD_OUT]), F.col("_part"))
    usage = F.when(F.isnull("_class"), SET_ASIDE).otherwise(split_name)
    return split_df.withColumn("usage", usage).drop("_class", "_part")
