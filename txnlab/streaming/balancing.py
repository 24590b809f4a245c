"""Incrementally maintain an exactly balanced training set from a stream of labelled transactions.

New positives require more negatives, so a negative excluded now may be needed later. Every
micro-batch is therefore written to ``pool/``, sorted by a random sampling hash (``_draw``). The
balanced dataset is defined by that pool and a cutoff in ``cuts/``: the last negative included.

An update only moves the cutoff. A running histogram of the hashes identifies the bucket containing
it, and only that bucket is read; previous batches are never rewritten. The sample matches the one
the batch job would select. It can also be materialized as a regular dataset after each micro-batch
for downstream jobs.
"""

from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnlab.functions.values import column
from txnlab.operators.ordering import (
    RANDOM_HASH_BITS,
    SEED,
    hash_prefix_block,
    number_rows,
    random_hash,
)
from txnlab.sources import filesystem
from txnlab.sources.datasets import read_dataset, write_dataset_parts
from txnlab.sources.outputs import overwrite_output, require_disjoint_paths
from txnlab.streaming.sinks import start_foreach_batch_sink

_BUCKET_BITS = 12
_BUCKET_SHIFT = RANDOM_HASH_BITS - _BUCKET_BITS

# Positives are always included, so they get a sentinel that sorts before every real hash.
_POSITIVE_DRAW = -1


def start_balancing(
    transactions: DataFrame,
    folder: str,
    flag: str = "is_fraud",
    key: str = "transaction_id",
    seed: int = SEED,
    every: str | None = None,
    dataset: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains the data :func:`read_balanced_dataset` reads from ``folder``.

    If ``dataset`` is set, each micro-batch also overwrites it with the full balanced dataset.
    """
    if dataset:
        require_disjoint_paths(transactions.sparkSession, dataset, folder)

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        _ingest_batch(batch_df, batch_number, folder, key)
        if dataset:
            balanced_df = read_balanced_dataset(batch_df.sparkSession, folder)
            overwrite_output(balanced_df, dataset, "parquet", warn=False)

    sample_hash = F.when(column(flag) == 1, _POSITIVE_DRAW).otherwise(
        random_hash([key], seed, "sample")
    )
    hashed_df = transactions.filter(column(flag).isin(0, 1)).withColumn(
        "_draw", sample_hash
    )
    return start_foreach_batch_sink(hashed_df, process_batch, folder, every)


def read_balanced_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Return all positives and an equal-sized random sample of negatives (all of them if fewer)."""
    file_names = filesystem.list_names(spark, f"{folder}/cuts")
    for batch_number in sorted(
        (int(name.removesuffix(".json")) for name in file_names), reverse=True
    ):
        cutoff = filesystem.read_json(spark, _cutoff_path(folder, batch_number))
        if cutoff:
            sample_hash = F.col("_draw")
            key = column(cutoff["key_column"]).cast("string")
            is_excluded_tie = (sample_hash == cutoff["draw"]) & (
                key > cutoff["key"]
            ).eqNullSafe(True)
            balanced_df = _read_candidate_pool(spark, folder, batch_number).filter(
                (sample_hash <= cutoff["draw"]) & ~is_excluded_tie
            )
            return balanced_df.drop("_draw", "delivery")
    raise FileNotFoundError(f"no delivery has been balanced into {folder} yet")


def _ingest_batch(
    batch_df: DataFrame, batch_number: int, folder: str, key: str
) -> None:
    spark = batch_df.sparkSession
    if filesystem.read_json(spark, _cutoff_path(folder, batch_number)):
        return
    sorted_df = batch_df.sortWithinPartitions("_draw").withColumn(
        "delivery", F.lit(batch_number)
    )
    write_dataset_parts(
        sorted_df, f"{folder}/pool", ["delivery"], [{"delivery": batch_number}]
    )
    pool_df = _read_candidate_pool(spark, folder, batch_number)

    previous_cutoff = filesystem.read_json(
        spark, _cutoff_path(folder, batch_number - 1)
    )
    bucket_counts = _count_rows_per_bucket(
        pool_df.filter(F.col("delivery") == batch_number)
    )
    if previous_cutoff:
        bucket_counts += previous_cutoff["range_sizes"]
    cutoff = _find_cutoff(pool_df, bucket_counts, key) | {
        "key_column": key,
        "range_sizes": bucket_counts.tolist(),
    }
    filesystem.write_json(spark, _cutoff_path(folder, batch_number), cutoff)


def _count_rows_per_bucket(df: DataFrame) -> np.ndarray:
    """Return the number of positives, followed by the number of negatives in each hash bucket."""
    bucket_counts = np.zeros(1 + 2**_BUCKET_BITS, np.int64)
    bucket = F.shiftright("_draw", _BUCKET_SHIFT) + 1
    counts_table = df.groupBy(bucket.alias("place")).count().toArrow()
    bucket_counts[counts_table["place"].to_numpy()] = counts_table["count"].to_numpy()
    return bucket_counts


def _find_cutoff(
    pool_df: DataFrame, bucket_counts: np.ndarray, key: str
) -> dict[str, Any]:
    cumulative_counts = np.cumsum(bucket_counts[1:])
    sample_size = int(min(bucket_counts[0], cumulative_counts[-1]))
    if sample_size == 0:
        return {"draw": _POSITIVE_DRAW, "key": None}
    bucket = int(np.searchsorted(cumulative_counts, sample_size))
    bucket_offset = int(cumulative_counts[bucket] - bucket_counts[1 + bucket])

    sample_hash = F.col("_draw")
    in_bucket = sample_hash.between(
        bucket << _BUCKET_SHIFT, ((bucket + 1) << _BUCKET_SHIFT) - 1
    )
    bucket_df = pool_df.filter(in_bucket).select(
        sample_hash, column(key).cast("string").alias("key")
    )
    numbered_df = number_rows(
        bucket_df,
        hash_prefix_block(bucket_df, sample_hash, _BUCKET_BITS),
        [sample_hash, F.col("key")],
    )
    cutoff_row = numbered_df.filter(
        F.col("pos") == sample_size - bucket_offset - 1
    ).first()
    return {"draw": cutoff_row["_draw"], "key": cutoff_row["key"]}


def _read_candidate_pool(
    spark: SparkSession, folder: str, max_batch_number: int
) -> DataFrame:
    pool_df = read_dataset(spark, f"{folder}/pool", required=())
    return pool_df.filter(F.col("delivery") <= max_batch_number)


def _cutoff_path(folder: str, batch_number: int) -> str:
    return f"{folder}/cuts/{batch_number}.json"
