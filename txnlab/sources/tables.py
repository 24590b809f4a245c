"""Batch and streaming readers for named Parquet tables in a data directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from txnlab.schemas import to_ddl


def table_path(data_dir: str, name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table by name."""
    return spark.read.parquet(table_path(data_dir, name))


def read_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled card transactions."""
    return read_table(spark, data_dir, "card_transactions")


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to the default parallelism if it has fewer partitions than that.

    Useful before expensive per-row work on small inputs. Larger inputs are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def read_stream(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    max_files: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive at ``path``, up to ``max_files`` per micro-batch."""
    reader = spark.readStream.schema(to_ddl(columns))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # The file source rejects a single-file path unless it is a glob pattern.
    parent, slash, name = path.rstrip("/").rpartition("/")
    return reader.parquet(
        f"{parent}{slash}{{{name}}}" if name.endswith(".parquet") else path
    )
