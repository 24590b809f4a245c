"""Joins against lookup tables, with a size check before broadcasting."""

import functools
import operator
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnlab.functions.values import column
from txnlab.session import shuffle_partitions

MAX_ROWS = 1_000_000
MAX_BYTES = 64 * 2**20

# Templates and label catalogues are embedded in the query plan, so they need a much lower limit.
MAX_SETTING_ROWS = 10_000

_FIXED_SIZE_TYPES = ("boolean", "int", "bigint", "double")


def collect_if_small(df: DataFrame, max_rows: int | None = None) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return ``None`` if it exceeds the row or byte limit.

    Variable-width values are measured on the executors and sent to the driver only if they fit.
    """
    limit = MAX_ROWS if max_rows is None else max_rows
    head = df.limit(limit + 1)
    var_width_cols = [
        name for name, dtype in df.dtypes if dtype not in _FIXED_SIZE_TYPES
    ]
    if var_width_cols:
        n_bytes = F.octet_length(
            F.concat_ws("", *(column(x).cast("string") for x in var_width_cols))
        )
        # The limit already yields one partition; a constant key avoids the unpartitioned window warning.
        fits = (
            F.sum(n_bytes).over(Window.partitionBy(F.spark_partition_id() * 0))
            <= MAX_BYTES
        )
        masked_cols = {
            name: F.when(F.col("_fits"), column(name)) for name in var_width_cols
        }
        head = head.withColumn("_fits", fits).withColumns(masked_cols)
    head = head.toArrow()
    too_large = head.num_rows > limit or (
        var_width_cols and False in head["_fits"][:1].to_pylist()
    )
    return None if too_large or head.nbytes > MAX_BYTES else head.select(df.columns)


def collect_settings(df: DataFrame, description: str) -> list[dict]:
    """Collect a configuration table as dicts. Raises ``ValueError`` if it is too large."""
    collected = collect_if_small(df, MAX_SETTING_ROWS)
    if collected is None:
        raise ValueError(
            f"{description} exceeds {MAX_SETTING_ROWS} rows or {MAX_BYTES} bytes"
        )
    return collected.to_pylist()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Return a broadcast copy of ``df`` if it is small enough, otherwise ``df`` itself.

    Checking the size first avoids shuffling the large side; adaptive execution would switch to a
    broadcast join only after the shuffle write. A large table is shuffle-joined, with skewed keys
    handled by adaptive execution.
    """
    collected = collect_if_small(df)
    if collected is None:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(collected, df.schema))


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be skewed on ``key``, to a lookup table with unique keys.

    A small lookup table is broadcast. Otherwise the join key is salted to spread each key over all
    tasks, and each lookup row is replicated only for the salts that occur with its key.
    """
    maybe_broadcast = broadcast_if_small(lookup_df)
    if maybe_broadcast is not lookup_df:
        return rows.join(maybe_broadcast, key, how)
    hashable_cols = (column(name) for name, dtype in rows.dtypes if "map<" not in dtype)
    salt = F.pmod(F.xxhash64(*hashable_cols), shuffle_partitions(rows.sparkSession))
    salted = rows.withColumn("_salt", salt)
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup_df, key)
    return salted.join(salted_lookup, [key, "_salt"], how).drop("_salt")


def join_groups(rows: DataFrame, groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join ``groups`` onto ``rows`` using null-safe equality on ``keys``."""
    aliases = {name: f"_group_key_{i}" for i, name in enumerate(keys)}
    conditions = (
        column(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    )
    joined = rows.join(
        groups.withColumnsRenamed(aliases),
        functools.reduce(operator.and_, conditions),
        "left",
    )
    return joined.drop(*aliases.values())
