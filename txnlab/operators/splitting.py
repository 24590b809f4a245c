"""Stratified splitting into training phases of exact sizes."""

import itertools
import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlab.functions.values import column, floor_div
from txnlab.operators.balancing import count_classes, mark_balanced
from txnlab.operators.ordering import SEED, with_sorted_position
from txnlab.operators.sampling import (
    SplitBoundariesFn,
    split_number,
    assign_random_splits,
)
from txnlab.schemas import TRANSACTION_KEY

DEFAULT_RATIOS = (0.4, 0.3, 0.3)

# Label for a report's total row. Real labels are upper case, so it cannot collide with them.
TOTAL = "total"

_MAX_SHARE_DENOMINATOR = 100_000


def phase_shares(ratios: Sequence[float]) -> list[Fraction]:
    """Normalize ratios to exact fractions per phase, so (4, 3, 3) equals (0.4, 0.3, 0.3)."""
    if not ratios or not all(0 < ratio < math.inf for ratio in ratios):
        raise ValueError(f"ratios must be positive numbers, not {list(ratios)}")
    exact_ratios = [Fraction(str(ratio)) for ratio in ratios]
    return [ratio / sum(exact_ratios) for ratio in exact_ratios]


def phase_numbers(ratios: Sequence[float]) -> range:
    """Return the 1-based phase numbers for ``ratios``."""
    return range(1, len(phase_shares(ratios)) + 1)


def _phase_boundaries(ratios: Sequence[float]) -> SplitBoundariesFn:
    # Use integer arithmetic to avoid rounding errors: with doubles, floor(90 * 0.7) is 62.
    cumulative_shares = itertools.accumulate(phase_shares(ratios)[:-1])
    shares = [
        share.limit_denominator(_MAX_SHARE_DENOMINATOR) for share in cumulative_shares
    ]
    return lambda size: [
        floor_div(size * share.numerator, share.denominator) for share in shares
    ]


def stratified_split(
    rows: DataFrame,
    key: Sequence[str],
    strata: Sequence[str] = ("label",),
    ratios: Sequence[float] = DEFAULT_RATIOS,
    seed: int = SEED,
) -> DataFrame:
    """Add a random ``phase``. Phases 1 to k get floor(n * cumulative share) of a stratum's n rows."""
    return assign_random_splits(
        rows, _phase_boundaries(ratios), key, strata, seed, name="phase"
    )


def balance_and_split(
    labelled: DataFrame, ratios: Sequence[float] = DEFAULT_RATIOS, seed: int = SEED
) -> DataFrame:
    """Balance and split transactions. ``phase`` is null for rows excluded by undersampling.

    Raises ``ValueError`` if there are no positives or too few negatives.
    """
    flag = F.col("is_fraud")
    counts = count_classes(labelled, flag)
    counts.require_balanceable()
    marked = mark_balanced(labelled, flag, counts, TRANSACTION_KEY, seed)
    split_df = stratified_split(
        marked, TRANSACTION_KEY, ["_kept", "label"], ratios, seed
    )
    return split_df.withColumn("phase", F.when(F.col("_kept"), F.col("phase"))).drop(
        "_kept"
    )


def sequential_split(
    rows: DataFrame,
    timestamp: Column,
    key: Sequence[str],
    strata: Sequence[str] = ("label",),
    ratios: Sequence[float] = DEFAULT_RATIOS,
) -> DataFrame:
    """Split each stratum chronologically, adding ``pos`` and ``phase``.

    Null timestamps sort last, and ties are broken by ``key``. The phases have the same sizes as
    in :func:`stratified_split`.
    """
    order = [F.asc_nulls_last("_instant"), *map(column, key)]
    numbered = with_sorted_position(
        rows.withColumn("_instant", timestamp), order, strata
    )
    boundaries = _phase_boundaries(ratios)(F.col("stratum_size"))
    phase = split_number(F.col("pos") >= boundary for boundary in boundaries)
    return numbered.withColumn("phase", phase).drop("_instant", "stratum_size")


def label_or_total() -> Column:
    """Return the label, or ``TOTAL`` for rollup rows, in an aggregation over grouping sets."""
    return F.when(F.grouping("label") == 1, TOTAL).otherwise(F.col("label"))


def counts_with_totals(rows: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return ``n_rows`` for each group and ``label``, with a ``TOTAL`` row for each group."""
    counts = rows.groupBy(*group_cols, "label").count()
    summary = counts.groupingSets(
        [[*group_cols, "label"], [*group_cols]], *group_cols, "label"
    ).agg(label_or_total().alias("shown"), F.sum("count").alias("n_rows"))
    return summary.select(*group_cols, F.col("shown").alias("label"), "n_rows")


def split_summary(rows: DataFrame) -> DataFrame:
    """Count rows per ``phase`` and ``label``, with a total for each phase."""
    return counts_with_totals(rows, ["phase"])
