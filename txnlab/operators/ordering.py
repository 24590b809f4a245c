"""Distributed, consecutive row numbering in random or sorted order.

A window partitioned by stratum would send the largest class to a single task. Instead, the sort
order is divided into blocks: each task numbers its own blocks, and a cumulative sum of block sizes
gives each block's offset.
"""

import math
from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlab.functions.values import column
from txnlab.operators.lookups import broadcast_if_small, collect_if_small, join_groups
from txnlab.session import shuffle_partitions
from txnlab.sources.workspace import checkpoint_eagerly

SEED = 42

RANDOM_HASH_BITS = 63

_BLOCKS_PER_TASK = 8

# Bounds on the number of rows per sort task.
_MIN_ROWS_PER_TASK = 2_000
_MAX_ROWS_PER_TASK = 5_000_000

# Heavily duplicated rows are exploded across many tasks, each generating a run of copies.
_DUPLICATE_SKEW_THRESHOLD = 8
_MIN_RUN_LENGTH = 1024


def random_hash(key: Sequence[str], seed: int, purpose: str) -> Column:
    """Return a uniform hash from 0 to 2**63 - 1 that depends only on the key, seed and purpose.

    Unlike ``rand``, it is stable across partitionings and task retries. Each step uses a different
    purpose to get independent hashes: sampled rows have the smallest hashes, so shuffling by the
    same hashes would cluster them at the start.
    """
    hashed = F.xxhash64(F.lit(f"{seed}:{purpose}"), *map(column, key))
    return F.shiftrightunsigned(hashed, 64 - RANDOM_HASH_BITS)


def hash_range_bucket(row_hash: Column, n_buckets: Column | int) -> Column:
    """Map a hash to the 0-based index of one of ``n_buckets`` equal-width ranges."""
    return F.shiftright(
        F.shiftright(row_hash, RANDOM_HASH_BITS - 32) * n_buckets, 32
    ).cast("int")


def number_rows(
    rows: DataFrame,
    block: Column,
    order: Sequence[Column],
    strata: Sequence[str] = (),
    name: str = "pos",
) -> DataFrame:
    """Add ``pos``, the 0-based position by ``block`` and then ``order``, and ``stratum_size``.

    Rows are numbered within each stratum. Each block must fit in one task, and the block count must
    be comparable to the task count. ``rows`` is scanned twice, first to compute the block sizes.
    """
    blocked = rows.withColumn("_block", block)
    sizes = blocked.groupBy("_block", *strata).agg(F.count("*").alias("_block_size"))
    pos_in_block = (
        F.row_number().over(Window.partitionBy("_block", *strata).orderBy(*order)) - 1
    )
    return _add_block_offsets(
        blocked.withColumn(name, pos_in_block), sizes, strata, name
    )


def hash_prefix_block(rows: DataFrame, row_hash: Column, known_bits: int = 0) -> Column:
    """Return a hash prefix as a block id, with enough bits past ``known_bits`` to use all tasks."""
    bits = (shuffle_partitions(rows.sparkSession) * _BLOCKS_PER_TASK).bit_length()
    return F.shiftright(row_hash, RANDOM_HASH_BITS - known_bits - bits)


def with_random_position(
    rows: DataFrame,
    key: Sequence[str],
    strata: Sequence[str] = (),
    seed: int = SEED,
    purpose: str = "shuffle",
    name: str = "pos",
) -> DataFrame:
    """Add ``pos`` in a reproducible random order within each stratum, and ``stratum_size``."""
    row_hash = random_hash(key, seed, purpose)
    return number_rows(
        rows,
        hash_prefix_block(rows, row_hash),
        [row_hash, *map(column, key)],
        strata,
        name,
    )


def shuffle_rows(rows: DataFrame, key: Sequence[str], seed: int = SEED) -> DataFrame:
    """Prepend a ``pos`` column that numbers rows from 0 to N - 1 in a reproducible random order."""
    return with_random_position(rows, key, seed=seed).select(
        "pos", *map(column, rows.columns)
    )


def sort_randomly(
    rows: DataFrame, key: Sequence[str], seed: int = SEED, n_rows: int | None = None
) -> DataFrame:
    """Sort rows in the order of :func:`shuffle_rows`, for writers that do not need ``pos``.

    Hashes are uniform, so range bounds are known without the extra scan that ``orderBy`` makes.
    Pass ``n_rows`` if it is known, to avoid undersized or oversized partitions.
    """
    row_hash = random_hash(key, seed, "shuffle")
    n_tasks = shuffle_partitions(rows.sparkSession)
    if n_rows:
        min_tasks, max_tasks = (
            math.ceil(n_rows / size)
            for size in (_MAX_ROWS_PER_TASK, _MIN_ROWS_PER_TASK)
        )
        n_tasks = min(max(n_tasks, min_tasks), max_tasks)
    partitioned = rows.repartitionById(n_tasks, hash_range_bucket(row_hash, n_tasks))
    return partitioned.sortWithinPartitions(row_hash, *map(column, key))


def with_sorted_position(
    rows: DataFrame, order: Sequence[Column], strata: Sequence[str] = ()
) -> DataFrame:
    """Add ``pos`` by ``order`` within each stratum, and ``stratum_size``.

    The blocks are range partitions, so a large stratum is spread over many tasks as long as
    ``order`` distinguishes its rows. Range bounds come from a sample, so the sorted rows are
    checkpointed: counting and numbering must see the same blocks.
    """
    sorted_df = rows.repartitionByRange(*strata, *order).sortWithinPartitions(
        *strata, *order
    )
    position_cols = {
        "_block": F.spark_partition_id(),
        "pos": F.monotonically_increasing_id(),
    }
    blocked = checkpoint_eagerly(sorted_df.withColumns(position_cols))
    sizes = blocked.groupBy("_block", *strata).agg(
        F.count("*").alias("_block_size"), F.min("pos").alias("_first_id")
    )
    numbered = _add_block_offsets(blocked, sizes, strata, "pos")
    return numbered.withColumn("pos", F.col("pos") - F.col("_first_id")).drop(
        "_first_id"
    )


def _add_block_offsets(
    blocked: DataFrame, sizes: DataFrame, strata: Sequence[str], name: str
) -> DataFrame:
    # Without strata there are few blocks per task, so summing them on the driver saves a Spark job.
    table = None if strata else collect_if_small(sizes)
    if table is None:
        stratum_window = Window.partitionBy(*strata)
        totals = {
            "_block_end": F.sum("_block_size").over(stratum_window.orderBy("_block")),
            "stratum_size": F.sum("_block_size").over(stratum_window),
        }
        blocks = broadcast_if_small(sizes.withColumns(totals))
    else:
        table = table.sort_by("_block")
        table = table.append_column(
            "_block_end", pc.cumulative_sum(table["_block_size"])
        )
        total = F.lit(pc.sum(table["_block_size"]).as_py()).cast("bigint")
        blocks = sizes.sparkSession.createDataFrame(table).withColumn(
            "stratum_size", total
        )
        blocks = F.broadcast(blocks)
    joined = join_groups(blocked, blocks, ["_block", *strata])
    offset = F.col("_block_end") - F.col("_block_size")
    return joined.withColumn(name, offset + F.col(name)).drop(
        "_block", "_block_size", "_block_end"
    )


def with_row_key(rows: DataFrame, name: str = "row_key") -> DataFrame:
    """Add a unique surrogate key that does not depend on row order.

    The key is a 128-bit hash of the row plus a sequence number that distinguishes duplicates.
    Duplicates are aggregated before the shuffle and exploded after it, so even a row that makes
    up a third of the table causes no skew.
    """
    # Grouping would normalize -0.0 to 0.0, so round-trip floating-point values as lossless strings.
    float_types = {
        col_name: dtype
        for col_name, dtype in rows.dtypes
        if dtype in ("double", "float")
    }
    cols = list(map(column, rows.columns))
    counts = (
        rows.withColumns(
            {col_name: column(col_name).cast("string") for col_name in float_types}
        )
        .groupBy(*cols)
        .agg(F.count("*").alias("_copies"))
    )
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = [*cols, *map(F.isnull, cols)]
    key = F.struct(
        F.xxhash64(F.lit(1), *hash_inputs).alias("high"),
        F.xxhash64(F.lit(2), *hash_inputs).alias("low"),
        F.col("_copy").alias("copy"),
    )
    keyed = _explode_duplicates(counts).select(*cols, key.alias(name))
    return keyed.withColumns(
        {
            col_name: column(col_name).cast(dtype)
            for col_name, dtype in float_types.items()
        }
    )


def _explode_duplicates(counts: DataFrame) -> DataFrame:
    copies = F.col("_copies")
    run_length = F.greatest(F.ceil(F.sqrt(copies)), F.lit(_MIN_RUN_LENGTH))
    runs = counts.withColumn(
        "_first", F.explode(F.sequence(F.lit(1), copies, run_length))
    )
    skewed = runs.filter(copies > _DUPLICATE_SKEW_THRESHOLD).repartition(
        shuffle_partitions(runs.sparkSession)
    )
    run_end = F.least(F.col("_first") + run_length - 1, copies)
    return (
        runs.filter(copies <= _DUPLICATE_SKEW_THRESHOLD)
        .unionByName(skewed)
        .withColumn("_copy", F.explode(F.sequence(F.col("_first"), run_end)))
    )
