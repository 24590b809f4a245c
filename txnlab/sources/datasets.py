"""Read and write prepared datasets and snapshots as Parquet."""

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from txnlab.schemas import require_columns
from txnlab.sources import filesystem, outputs

log = logging.getLogger(__name__)


def write_dataset(rows: DataFrame, folder: str) -> None:
    """Write a dataset. If one exists, log a warning and overwrite it when the job commits."""
    outputs.overwrite_output(rows, folder, "parquet")


def write_dataset_parts(
    rows: DataFrame,
    folder: str,
    by: Sequence[str],
    parts: Iterable[outputs.PartitionSpec] = (),
    options: Mapping[str, object] | None = None,
) -> None:
    """Write ``rows`` partitioned on the ``by`` columns, leaving other partitions untouched."""
    outputs.overwrite_partitions(rows, folder, by, parts, "parquet", options)


def write_whole_dataset_in_parts(
    rows: DataFrame,
    folder: str,
    by: Sequence[str],
    parts: Iterable[outputs.PartitionSpec] = (),
) -> None:
    """Write ``rows`` partitioned on the ``by`` columns and truncate all other partitions."""
    outputs.overwrite_all_partitions(rows, folder, by, parts, "parquet")


def read_dataset(
    spark: SparkSession, folder: str, required: Iterable[str] = ("text",)
) -> DataFrame:
    """Read a dataset or one of its partitions.

    Raises ``FileNotFoundError`` if it is missing, and ``ValueError`` if it lacks a required column.
    """
    try:
        rows = spark.read.parquet(folder).drop(outputs.OUTPUT_PARTITION_COLUMN)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise FileNotFoundError(
                f"there is no dataset at {folder}; prepare it first"
            ) from error
        raise
    require_columns(rows, required, f"the dataset at {folder}")
    return rows


def snapshot_once(rows: DataFrame, folder: str) -> bool:
    """Snapshot ``rows`` unless a complete snapshot exists, and return whether one was written.

    A marker file indicates completion. A snapshot without one is treated as an interrupted write
    and is overwritten.
    """
    spark = rows.sparkSession
    if _is_snapshot_complete(spark, folder):
        log.info("The backup at %s exists and is left untouched", folder)
        return False
    log.info("Backing up the original at %s", folder)
    write_dataset(rows, folder)
    filesystem.write_json(spark, _marker_path(folder), {"columns": rows.columns})
    return True


def read_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Read a completed snapshot."""
    if not _is_snapshot_complete(spark, folder):
        raise FileNotFoundError(f"there is no finished backup at {folder}")
    return read_dataset(spark, folder, required=())


def _marker_path(folder: str) -> str:
    return f"{folder}/_backup.json"


def _is_snapshot_complete(spark: SparkSession, folder: str) -> bool:
    return filesystem.read_json(spark, _marker_path(folder)) is not None
