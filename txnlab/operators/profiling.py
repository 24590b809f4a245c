"""Data profiling: table shape, value counts, frequent values and cardinality."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlab.functions.values import column, value_or_null
from txnlab.operators.lookups import collect_if_small
from txnlab.operators.ordering import with_sorted_position

# 2**14 HyperLogLog registers give a standard error below 1% in 8 KB per column.
_SKETCH_BITS = 14

# Up to this many labels are ranked on the driver to avoid a distributed sort.
_FEW_LABELS = 10_000


def table_shape(rows: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows`` and ``n_columns``."""
    return rows.agg(
        F.count("*").alias("n_rows"), F.lit(len(rows.columns)).alias("n_columns")
    )


def label_counts(labelled: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count rows per ``label`` as ``n_rows``, overall or per group. Supports streaming input."""
    return labelled.groupBy(*group_cols, "label").agg(F.count("*").alias("n_rows"))


def label_distribution(labelled: DataFrame) -> DataFrame:
    """Return ``n_rows`` and a 1-based rank (``place``) per ``label``, largest class first."""
    counts = label_counts(labelled)
    collected = collect_if_small(counts, _FEW_LABELS)
    if collected is None:
        return _with_rank(counts, "label")
    order = [("n_rows", "descending"), ("label", "ascending")]
    ordered = collected.sort_by(order, null_placement="at_start")
    ranks = pa.array(range(1, len(collected) + 1), pa.int64())
    return labelled.sparkSession.createDataFrame(ordered.append_column("place", ranks))


def value_counts(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` and rank (``place``) per ``column_name`` and non-missing ``value``."""
    unpivoted = _unpivot(_cast_to_strings(rows, names)).dropna()
    counts = unpivoted.groupBy("column_name", "value").agg(F.count("*").alias("n_rows"))
    return _with_rank(counts, "value", ["column_name"])


def frequent_values(rows: DataFrame, names: Sequence[str], share: float) -> DataFrame:
    """Return ``column_name``, ``value`` and ``n_rows`` for values in at least ``share`` of rows.

    A Misra-Gries sketch finds at most 2 / ``share`` candidates per column and a second scan counts
    only those, so the long tail of rare values is never shuffled.
    """
    strings_df = _cast_to_strings(rows, names)
    freq_items = _unpivot(strings_df.freqItems(list(names), share / 2).toDF(*names))
    candidates = freq_items.withColumns(
        {"value": F.explode("value"), "candidate": F.lit(True)}
    )
    # Non-candidate values are grouped under null, so each column's counts sum to the row count.
    counts = (
        _unpivot(strings_df)
        .join(F.broadcast(candidates), ["column_name", "value"], "left")
        .groupBy(
            "column_name", F.when(F.col("candidate"), F.col("value")).alias("value")
        )
        .agg(F.count("*").alias("n_rows"))
    )
    is_frequent = (
        F.col("n_rows")
        >= F.sum("n_rows").over(Window.partitionBy("column_name")) * share
    )
    return (
        counts.withColumn("enough", is_frequent)
        .filter("enough AND value IS NOT NULL")
        .drop("enough")
    )


def field_cardinality(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the exact ``n_missing`` and the estimated ``approx_distinct`` per ``column_name``."""
    hashes = (
        F.when(F.isnotnull(col), F.xxhash64(col))
        for col in _normalize_missing_values(rows, names)
    )
    hashed = rows.select(*hashes).toDF(*names)
    profiles = (
        F.struct(
            F.lit(name),
            F.count("*") - F.count(column(name)),
            F.hll_sketch_estimate(F.hll_sketch_agg(column(name), _SKETCH_BITS)),
        )
        for name in names
    )
    profiles_df = hashed.agg(F.array(*profiles).alias("profiles")).select(
        F.inline("profiles")
    )
    return profiles_df.toDF("column_name", "n_missing", "approx_distinct")


def _normalize_missing_values(rows: DataFrame, names: Sequence[str]) -> list[Column]:
    types = dict(rows.dtypes)
    return [value_or_null(column(name), types[name]) for name in names]


def _cast_to_strings(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    values = _normalize_missing_values(rows, names)
    return rows.select(*(value.cast("string") for value in values)).toDF(*names)


def _unpivot(df: DataFrame) -> DataFrame:
    return df.unpivot([], list(map(column, df.columns)), "column_name", "value")


def _with_rank(
    counts: DataFrame, tiebreak: str, strata: Sequence[str] = ()
) -> DataFrame:
    numbered = with_sorted_position(counts, [F.desc("n_rows"), F.col(tiebreak)], strata)
    return numbered.select(*counts.columns, (F.col("pos") + 1).alias("place"))
