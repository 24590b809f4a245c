"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

What is stored here outlives any executor, so a lost machine never forces a job to start over.
"""

import contextlib
import functools
import tempfile
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from txnlab.sources import filesystem


@functools.cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="txnlab-", ignore_cleanup_errors=True)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _local_temp_dir().name


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared directory."""
    return filesystem.unique_path(get_shared_dir(spark), prefix)


def checkpoint_eagerly(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage. Best for data that is later read in full."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(rows.sparkSession))
    return rows.checkpoint()


def materialize_to_parquet(
    rows: DataFrame, folder: str, *partition_by: str
) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, enabling column and partition pruning."""
    rows.write.partitionBy(*partition_by).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def scratch_dir(spark: SparkSession) -> contextlib.AbstractContextManager[str]:
    """Return a context manager for a temporary directory under the shared directory."""
    return filesystem.temporary_folder(spark, get_shared_dir(spark))


@contextlib.contextmanager
def temp_parquet_table(rows: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Yield ``rows`` via :func:`materialize_to_parquet` and delete the files on exit."""
    with scratch_dir(rows.sparkSession) as folder:
        yield materialize_to_parquet(rows, f"{folder}/rows", *partition_by)
