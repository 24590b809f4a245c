"""Class balancing for binary labels: keep all positives and randomly undersample negatives."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlab.operators.ordering import RANDOM_HASH_BITS, SEED, random_hash
from txnlab.operators.sampling import mark_sample


class ClassCounts(NamedTuple):
    """Row counts for flag 1, flag 0, and any other value including null."""

    n_fraud: int
    n_clean: int
    n_other: int

    def require_balanceable(self) -> None:
        """Raise ``ValueError`` unless there are positives and at least as many negatives."""
        if self.n_fraud == 0:
            raise ValueError("cannot balance: there are no positive rows")
        if self.n_clean < self.n_fraud:
            raise ValueError(
                f"cannot balance: {self.n_fraud} positive rows but only {self.n_clean} negative"
            )


def filter_class(rows: DataFrame, flag: Column, value: int) -> DataFrame:
    """Return the rows whose flag equals ``value``. Null flags never match."""
    return rows.filter(flag == value)


def class_counts(
    rows: DataFrame, flag: Column, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the :class:`ClassCounts` fields and ``can_balance``, overall or per group."""
    counts_df = rows.groupBy(*group_cols).agg(
        F.count_if(flag == 1).alias("n_fraud"),
        F.count_if(flag == 0).alias("n_clean"),
        F.count("*").alias("n_other"),
    )
    n_fraud = F.col("n_fraud")
    n_clean = F.col("n_clean")
    return counts_df.withColumns(
        {
            "n_other": F.col("n_other") - n_fraud - n_clean,
            "can_balance": (n_fraud > 0) & (n_clean >= n_fraud),
        }
    )


def count_classes(rows: DataFrame, flag: Column) -> ClassCounts:
    """Collect the class counts for the whole table in one pass."""
    return ClassCounts(*class_counts(rows, flag).select(*ClassCounts._fields).first())


def mark_balanced(
    rows: DataFrame,
    flag: Column,
    counts: ClassCounts,
    key: Sequence[str],
    seed: int = SEED,
) -> DataFrame:
    """Add ``_kept``, true for all positives and an equal number of negatives (all, if fewer)."""
    sample_size = min(counts.n_fraud, counts.n_clean)
    marked_df = mark_sample(rows, flag == 0, sample_size, counts.n_clean, key, seed)
    return marked_df.withColumn("_kept", flag.eqNullSafe(1) | F.col("_sampled")).drop(
        "_sampled"
    )


def undersample(
    rows: DataFrame,
    flag: Column,
    counts: ClassCounts,
    key: Sequence[str],
    seed: int = SEED,
) -> DataFrame:
    """Keep the rows selected by :func:`mark_balanced`, reading both classes in a single scan."""
    return mark_balanced(rows, flag, counts, key, seed).filter("_kept").drop("_kept")


def balance_classes(
    rows: DataFrame, flag: Column, key: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Keep all P positives and exactly P negatives, dropping rows with any other flag.

    ``key`` must be unique; use ``with_row_key`` if the table has no unique key. Raises
    ``ValueError`` if there are no positives or too few negatives.
    """
    counts = count_classes(rows, flag)
    counts.require_balanceable()
    return undersample(rows, flag, counts, key, seed)


def balance_classes_approx(
    rows: DataFrame, flag: Column, key: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Approximate :func:`balance_classes` in one fewer pass, keeping P +/- sqrt(P) negatives."""
    counts = count_classes(rows, flag)
    counts.require_balanceable()
    max_hash = (counts.n_fraud << RANDOM_HASH_BITS) // counts.n_clean - 1
    return rows.filter(
        (flag == 1) | ((flag == 0) & (random_hash(key, seed, "sample") <= max_hash))
    )
