"""Distribute model lookup tables of any size to the tasks that score documents.

Most lookups hit a small part of a model, so the most frequent rows are broadcast, up to a fixed
limit. Each document shard uses a join to fetch only the rare rows it needs.
"""

import functools
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlab.llm.frames import (
    prepare_for_sharding,
    materialize,
    get_column_type,
    valid_utf8_text,
)
from txnlab.llm.texts import BYTES_AT_ONCE, rebatch_by_bytes

# With a few numeric columns per row, this is about 100 MB and at most 180 MB.
MAX_BROADCAST_ROWS = 8_000_000

_SHARD_BYTES = 2**23

# A subset of a table's rows as a mapping of column name to array, sorted by ``key``.
Rows = dict[str, np.ndarray]

# A task-local view of a table, stored as segments with disjoint keys.
Table = list[Rows]


def look_up(table: Table, keys: np.ndarray, *columns: str) -> np.ndarray:
    """Return the values of ``columns`` for ``keys``, defaulting to 0 for missing keys."""
    result = np.zeros((len(columns), len(keys)), np.int64)
    for segment in (segment for segment in table if len(segment["key"])):
        indices = np.searchsorted(segment["key"][:-1], keys)
        found = segment["key"][indices] == keys
        for values, column in zip(result, columns, strict=True):
            values += segment[column][indices].astype(np.int64) * found
    return result


def map_with_tables(
    docs: DataFrame,
    tables: Mapping[str, DataFrame],
    find_missing_keys: Callable[
        [pa.Array, Mapping[str, Table]], Iterable[tuple[str, np.ndarray]]
    ],
    compute: Callable[[pa.Array, Mapping[str, Table]], Mapping[str, np.ndarray]],
    result_schema: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Apply ``compute`` to each text and return ``doc_id`` with the resulting columns.

    Each table has a unique long ``key`` followed by count columns, starting with the key's
    frequency. At most ``max_broadcast_rows`` rows are broadcast across all tables. Given texts and
    the broadcast rows, ``find_missing_keys`` yields the remaining keys that ``compute`` may look
    up in each table. The broadcast limit does not affect the result.
    """
    docs = docs.select("doc_id", valid_utf8_text().alias("text"))
    schema = f"doc_id {get_column_type(docs, 'doc_id')}, {result_schema}"
    broadcasts, rare_rows = {}, {}
    for name, threshold in _compute_broadcast_thresholds(
        tables, max_broadcast_rows
    ).items():
        is_frequent = _frequency_level(tables[name]) >= threshold
        frequent_rows = _to_sorted_columns(tables[name].filter(is_frequent).toArrow())
        broadcasts[name] = docs.sparkSession.sparkContext.broadcast(frequent_rows)
        if threshold:
            rare_rows[name] = tables[name].filter(~is_frequent)

    def get_local_tables(**fetched: Table) -> dict[str, Table]:
        return {
            name: [broadcast.value, *fetched.get(name, ())]
            for name, broadcast in broadcasts.items()
        }

    def get_keys_to_fetch(texts: pa.Array) -> Iterable[tuple[str, np.ndarray]]:
        return find_missing_keys(texts, get_local_tables())

    def score_batches(
        batches: Iterable[pa.RecordBatch], **fetched: Table
    ) -> Iterator[pa.RecordBatch]:
        local_tables = get_local_tables(**fetched)
        for batch in rebatch_by_bytes(batches, BYTES_AT_ONCE // 2):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **compute(batch["text"], local_tables)}
            )

    try:
        if rare_rows:
            return materialize(
                _map_shards(docs, rare_rows, get_keys_to_fetch, score_batches, schema),
                "scores",
            )
        return materialize(docs.mapInArrow(score_batches, schema), "scores")
    finally:
        for broadcast in broadcasts.values():
            broadcast.destroy()


def _frequency_level(table: DataFrame) -> Column:
    """Bucket the first count column on a log scale from 0 to 252, with four levels per doubling."""
    return F.floor(4 * F.log2(F.greatest(table.columns[1], F.lit(1))))


def _compute_broadcast_thresholds(
    tables: Mapping[str, DataFrame], row_budget: int
) -> dict[str, int]:
    """Return each table's minimum frequency level to broadcast, or 0 if all its rows fit.

    ``row_budget`` is split evenly, and quota unused by smaller tables goes to the larger ones.
    """
    levels = (
        table.select(F.lit(name), _frequency_level(table))
        for name, table in tables.items()
    )
    levels = functools.reduce(DataFrame.union, levels).toDF("name", "level")
    counts = {name: Counter() for name in tables}
    for name, level, n_rows in levels.groupBy("name", "level").count().collect():
        counts[name][level] = n_rows

    thresholds = {}
    for name in sorted(counts, key=lambda name: counts[name].total()):
        quota = max(row_budget, 0) // (len(counts) - len(thresholds))
        level = 0
        n_rows = counts[name].total()
        while n_rows > quota:
            level, n_rows = level + 1, n_rows - counts[name][level]
        thresholds[name], row_budget = level, row_budget - n_rows
    return thresholds


def _map_shards(
    docs: DataFrame,
    tables: Mapping[str, DataFrame],
    get_keys_to_fetch: Callable[[pa.Array], Iterable[tuple[str, np.ndarray]]],
    score_batches: Callable[..., Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Fetch model rows and score each shard, deduplicating keys per shard to avoid join skew."""
    columns = {name: table.columns for name, table in tables.items()}

    def build_requests(shard: pa.Table) -> pa.Table:
        batches = rebatch_by_bytes(shard.to_batches())
        missing_keys = [
            pair for batch in batches for pair in get_keys_to_fetch(batch["text"])
        ]
        keys_by_table = (
            [keys for name, keys in missing_keys if name == table_name]
            for table_name in columns
        )
        unique_keys = [
            pa.chunked_array(chunks, pa.int64()).unique() for chunks in keys_by_table
        ]
        table_ids = np.repeat(np.arange(len(unique_keys)), list(map(len, unique_keys)))
        shard_ids = pa.repeat(shard["shard"][0], len(table_ids))
        return pa.table(
            {
                "shard": shard_ids,
                "table_no": table_ids,
                "key": pa.concat_arrays(unique_keys),
            }
        )

    def score_shard(shard: pa.Table, rows: pa.Table) -> pa.Table:
        fetched = {
            name: [
                _to_sorted_columns(
                    rows.select(table_columns).filter(pc.equal(rows["table_no"], i))
                )
            ]
            for i, (name, table_columns) in enumerate(columns.items())
        }
        return pa.Table.from_batches(score_batches(shard.to_batches(), **fetched))

    docs, n_shards = prepare_for_sharding(docs, _SHARD_BYTES)
    shard_id = F.pmod(F.xxhash64("doc_id", "text", "copy"), F.lit(n_shards))
    shards = docs.select("doc_id", "text", shard_id.alias("shard")).groupBy("shard")
    tagged_tables = (
        table.withColumn("table_no", F.lit(i))
        for i, table in enumerate(tables.values())
    )
    entries = functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_tables
    )
    requests = shards.applyInArrow(
        build_requests, "shard long, table_no long, key long"
    )
    fetched = requests.join(entries, ["table_no", "key"])
    return shards.cogroup(fetched.groupBy("shard")).applyInArrow(score_shard, schema)


def _to_sorted_columns(rows: pa.Table) -> Rows:
    """Convert to NumPy columns sorted by key, downcasting counts to the smallest dtype that fits."""
    order = np.argsort(rows["key"].to_numpy())
    columns = {"key": rows["key"].to_numpy()[order]}
    for name in rows.drop_columns("key").column_names:
        counts = rows[name].to_numpy()
        columns[name] = counts.astype(np.min_scalar_type(counts.max(initial=0)))[order]
    return columns
