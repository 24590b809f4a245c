"""Exact-size, reproducible random sampling and splitting without shuffling the full rows.

Every row has a uniform hash, and a sample of size n is the n rows with the smallest hashes. The
n-th smallest of N normalized hashes lies within a few standard deviations of n/N, so one pass over
the hashes finds it: rows below that band are only counted, and the O(sqrt(n)) rows inside it are
ranked. Sampling is then a filter. See Meng, "Scalable Simple Random Sampling and Stratified
Sampling", ICML 2013.

If no threshold is found, because two hashes tie or there are too many strata to broadcast, the
fallback is to number all rows. That requires a shuffle but selects the same rows.
"""

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlab.operators.lookups import collect_if_small, join_groups
from txnlab.operators.ordering import (
    RANDOM_HASH_BITS,
    SEED,
    random_hash,
    with_random_position,
)

SplitBoundariesFn = Callable[[Column], Sequence[Column]]

# Search margin on each side of a boundary: this many standard deviations plus this many rows.
_BAND_DEVIATIONS = 6
_BAND_ROWS = 32


def sample_exact(
    rows: DataFrame,
    n: int,
    key: Sequence[str],
    seed: int = SEED,
    population: int | None = None,
) -> DataFrame:
    """Sample exactly ``n`` rows uniformly, without replacement. ``key`` must be unique.

    Pass the number of rows as ``population`` if it is known, to avoid a count.
    """
    population = rows.count() if population is None else population
    marked = mark_sample(rows, F.lit(True), n, population, key, seed)
    return marked.filter("_sampled").drop("_sampled")


def mark_sample(
    rows: DataFrame,
    eligible: Column,
    n: int,
    population: int,
    key: Sequence[str],
    seed: int = SEED,
) -> DataFrame:
    """Add ``_sampled``, which is true on exactly ``n`` of the ``population`` eligible rows."""
    if not 0 <= n <= population:
        raise ValueError(f"cannot draw {n} of {population} rows without replacement")
    eligible = F.coalesce(eligible, F.lit(False))
    if n in (0, population):
        return rows.withColumn("_sampled", eligible & F.lit(n > 0))

    row_hash = random_hash(key, seed, "sample")
    candidates = rows.filter(eligible).select(
        row_hash.alias("_draw"),
        F.lit(0).alias("_stratum"),
        F.lit(population).alias("_size"),
        F.array(F.lit(n)).alias("_cuts"),
    )
    threshold = _find_boundary_hashes(candidates).get((0, n))
    if threshold is not None:
        return rows.withColumn("_sampled", eligible & (row_hash <= threshold))

    marked = rows.withColumn("_sampled", eligible)
    numbered = with_random_position(
        marked, key, ["_sampled"], seed, "sample", name="_pos"
    )
    is_sampled = F.col("_sampled") & (F.col("_pos") < n)
    return numbered.withColumn("_sampled", is_sampled).drop("_pos", "stratum_size")


def assign_random_splits(
    rows: DataFrame,
    boundaries_fn: SplitBoundariesFn,
    key: Sequence[str],
    strata: Sequence[str],
    seed: int = SEED,
    name: str = "part",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Randomly assign each stratum's rows to splits of exact sizes, numbered from 1.

    ``boundaries_fn`` maps a stratum's size to the cumulative row count at the end of each split;
    it may also use the strata columns. The last split takes the remaining rows. Pass the result of
    :func:`stratum_sizes` as ``sizes`` if it is available, to avoid recomputing it.
    """
    row_hash = random_hash(key, seed, "split")
    boundaries = boundaries_fn(F.col("stratum_size"))
    sizes = stratum_sizes(rows, strata) if sizes is None else sizes
    boundaries_df = sizes.select(
        *strata,
        F.col("stratum_size").alias("_size"),
        F.array(*boundaries).cast("array<bigint>").alias("_cuts"),
    )
    thresholds = _get_stratum_thresholds(
        rows.select(*strata, row_hash.alias("_draw")), boundaries_df, strata
    )
    if thresholds is None:
        numbered = with_random_position(rows, key, strata, seed, "split", name="_pos")
        split = split_number(F.col("_pos") >= boundary for boundary in boundaries)
        return numbered.withColumn(name, split).drop("_pos", "stratum_size")

    split = split_number(row_hash > F.col("_limits")[i] for i in range(len(boundaries)))
    return join_groups(rows, thresholds, strata).withColumn(name, split).drop("_limits")


def stratum_sizes(rows: DataFrame, strata: Sequence[str]) -> DataFrame:
    """Return the strata columns and ``stratum_size`` for each non-empty stratum."""
    return rows.groupBy(*strata).agg(F.count("*").alias("stratum_size"))


def split_number(past_boundary_flags: Iterable[Column]) -> Column:
    """Return a row's 1-based split number, given whether it is past each split boundary."""
    return sum((flag.cast("int") for flag in past_boundary_flags), F.lit(1))


def _get_stratum_thresholds(
    hashes_df: DataFrame, boundaries_df: DataFrame, strata: Sequence[str]
) -> DataFrame | None:
    """Return a broadcast table of inclusive hash thresholds per stratum, or ``None`` if unresolved."""
    boundaries = collect_if_small(boundaries_df)
    if boundaries is None:
        return None

    def broadcast(table: pa.Table) -> DataFrame:
        return F.broadcast(hashes_df.sparkSession.createDataFrame(table))

    numbered = boundaries.append_column(
        "_stratum", pa.array(range(boundaries.num_rows), pa.int32())
    )
    boundary_hashes = _find_boundary_hashes(
        join_groups(hashes_df, broadcast(numbered), strata)
    )
    thresholds = [
        [
            boundary_hashes.get((stratum, boundary)) if boundary else -1
            for boundary in stratum_boundaries
        ]
        for stratum, stratum_boundaries in enumerate(boundaries["_cuts"].to_pylist())
    ]
    if any(None in stratum_thresholds for stratum_thresholds in thresholds):
        return None
    threshold_lists = pa.array(thresholds, pa.list_(pa.int64()))
    return broadcast(
        boundaries.select(strata).append_column("_limits", threshold_lists)
    )


def _find_boundary_hashes(hashes_df: DataFrame) -> dict[tuple[int, int], int]:
    """For each ``_stratum`` and n in ``_cuts``, find a hash with exactly n rows at or below it."""
    boundary, row_hash = F.col("_cut"), F.col("_draw")
    expected_rank = row_hash / 2.0**RANDOM_HASH_BITS * F.col("_size")
    margin = F.sqrt(boundary) * _BAND_DEVIATIONS + _BAND_ROWS
    band = (
        hashes_df.withColumn("_cut", F.explode(F.array_distinct("_cuts")))
        .filter(expected_rank <= boundary + margin)
        .groupBy(
            "_stratum",
            "_cut",
            F.when(expected_rank >= boundary - margin, row_hash).alias("_draw"),
        )
        .count()
    )
    rank = F.sum("count").over(Window.partitionBy("_stratum", "_cut").orderBy("_draw"))
    boundary_rows = band.withColumn("_rank", rank).filter(F.col("_rank") == boundary)
    return {
        (row["_stratum"], row["_cut"]): row["_draw"] for row in boundary_rows.collect()
    }
