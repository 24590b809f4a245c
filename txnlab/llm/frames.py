"""DataFrame helpers shared by the corpus operators."""

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlab.llm.texts import BYTES_AT_ONCE, slice_by_bytes
from txnlab.operators.ordering import with_row_key
from txnlab.session import shuffle_partitions, override_conf
from txnlab.sources import filesystem
from txnlab.sources.workspace import get_shared_dir, materialize_to_parquet

_ROWS_PER_SALT = 256

# Only the N most frequent keys are salted. Any key beyond those has less than 1/N of the rows.
_MAX_HOT_KEYS = 100_000


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return :func:`text_or_empty` with invalid UTF-8 replaced so that Python can decode it."""
    return F.make_valid_utf8(text_or_empty())


def document_key() -> Column:
    """Build a document key that tolerates null or duplicate IDs and sorts by ID, nulls last."""
    is_null_id = F.isnull("doc_id").alias("unnamed")
    return F.struct(
        is_null_id, "doc_id", F.xxhash64(text_or_empty()).alias("text_hash")
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often it is referenced."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def get_column_type(df: DataFrame, column: str) -> str:
    """Return a column's data type for use in a schema string."""
    return df.schema[column].dataType.simpleString()


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    temp_name = unique_column_name(df, "record")
    df = df.withColumn(temp_name, struct_col)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: F.col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def map_texts(
    mapper_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
    batch_bytes: int = BYTES_AT_ONCE,
) -> Column:
    """Map ``text`` with an Arrow UDF in evenly sized batches, creating one mapper per task."""

    @F.arrow_udf(result_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = mapper_factory()
        for texts in batches:
            for batch_slice in slice_by_bytes(texts, batch_bytes):
                yield mapper(texts[batch_slice])

    return map_batches(valid_utf8_text())


def prepare_for_sharding(docs: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Return a DataFrame of ``doc_id``, ``text`` and ``copy``, and the number of shards needed.

    Duplicate rows that would overflow a shard get distinct ``copy`` numbers, so hash partitioning
    on the three columns avoids skew. Sizes are aggregated first, so only those rows are shuffled.
    """
    docs = docs.select("doc_id", "text")
    row_hash = F.xxhash64("doc_id", "text")
    size = F.octet_length(text_or_empty()).cast("long") + 64
    sizes = docs.groupBy(row_hash.alias("row")).agg(
        F.sum(size).alias("n_bytes"),
        (F.sum(size) - F.max(size) > shard_bytes).alias("overfills"),
    )
    n_bytes, has_overflow = sizes.agg(F.sum("n_bytes"), F.bool_or("overfills")).first()
    n_shards = math.ceil((n_bytes or 1) / shard_bytes)
    numbered = docs.withColumn("copy", F.lit(0))
    if has_overflow:
        hot_keys = materialize(sizes.filter("overfills"), "repeated-rows")
        is_hot = row_hash == F.col("row")
        duplicates = with_row_key(docs.join(hot_keys, is_hot, "left_semi"))
        duplicates = duplicates.select("doc_id", "text", "row_key.copy")
        numbered = numbered.join(hot_keys, is_hot, "left_anti").union(duplicates)
    return numbered, n_shards


def materialize(df: DataFrame, label: str, folder: str | None = None) -> DataFrame:
    """Materialize ``df`` to Parquet so it survives executor loss, and clean up its shuffle files.

    Output is written under ``folder``, which defaults to the session's shared directory. Arrow
    batches are capped at the size that Python workers process at a time.
    """
    spark = df.sparkSession
    path = filesystem.unique_path(folder or get_shared_dir(spark), label)
    with (
        override_conf(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ),
        override_conf(
            spark, "spark.sql.execution.arrow.maxBytesPerBatch", BYTES_AT_ONCE
        ),
    ):
        return materialize_to_parquet(df, path)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    count_col: str,
    salt_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup table, salting hot keys to mitigate skew.

    ``count_col`` names the lookup column holding each key's approximate row count. ``salt_by`` must
    vary among rows with the same key. At most 100,000 (key hash, salt count) pairs are broadcast.
    """
    key_hash, n_salts, salt = (
        unique_column_name(df, name) for name in ("key_hash", "n_salts", "salt")
    )
    max_salts = F.lit(4 * shuffle_partitions(df.sparkSession))
    hot_keys = (
        lookup_df.filter(F.col(count_col) > _ROWS_PER_SALT)
        .select(F.xxhash64(key).alias(key_hash), count_col)
        .orderBy(F.desc(count_col), key_hash)
        .limit(_MAX_HOT_KEYS)
        .groupBy(key_hash)
        .agg(
            F.least(F.ceil(F.max(count_col) / _ROWS_PER_SALT), max_salts).alias(n_salts)
        )
    )

    def add_salt(side: DataFrame, salt_func: Callable[[Column], Column]) -> DataFrame:
        side = side.join(
            F.broadcast(hot_keys), F.xxhash64(key) == F.col(key_hash), "left"
        )
        return side.withColumn(salt, salt_func(F.coalesce(n_salts, F.lit(1)))).drop(
            key_hash, n_salts
        )

    salted_df = add_salt(df, lambda n: F.pmod(F.xxhash64(salt_by), n))
    replicated_lookup = add_salt(
        lookup_df, lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    )
    return salted_df.join(replicated_lookup, [key, salt], how).drop(salt)
