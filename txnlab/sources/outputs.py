"""Safely overwrite job output using dynamic partition overwrite.

A static overwrite clears the target directory before the job starts, so a failed job loses the
previous output and a mistyped path deletes unrelated data. Outputs are therefore always written
as partitions (``folder/column=value``) in dynamic overwrite mode, which replaces them when the
job commits and leaves the rest of the directory untouched.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from txnlab.sources import filesystem

log = logging.getLogger(__name__)

# Placeholder partition for outputs that are otherwise unpartitioned.
OUTPUT_PARTITION_COLUMN = "txnlab_output"
OUTPUT_PARTITION_VALUE = "current"

# Identifies one partition by mapping partition column names to values.
PartitionSpec = Mapping[str, object]


def require_disjoint_paths(spark: SparkSession, output: str, *other_paths: str) -> None:
    """Raise ``ValueError`` if ``output`` equals, contains or is under any of ``other_paths``."""
    output_prefix = filesystem.qualify_path(spark, output).rstrip("/") + "/"
    for other_path in other_paths:
        other_prefix = filesystem.qualify_path(spark, other_path).rstrip("/") + "/"
        if output_prefix.startswith(other_prefix) or other_prefix.startswith(
            output_prefix
        ):
            raise ValueError(
                f"output {output} overlaps {other_path}; choose a separate folder"
            )


def overwrite_output(
    df: DataFrame,
    folder: str,
    file_format: str,
    options: Mapping[str, object] | None = None,
    warn: bool = True,
) -> None:
    """Overwrite the output in ``folder``, preserving row order within and across files."""
    output_df = df.withColumn(OUTPUT_PARTITION_COLUMN, F.lit(OUTPUT_PARTITION_VALUE))
    partitions = [{OUTPUT_PARTITION_COLUMN: OUTPUT_PARTITION_VALUE}]
    overwrite_partitions(
        output_df,
        folder,
        [OUTPUT_PARTITION_COLUMN],
        partitions,
        file_format,
        options,
        warn,
    )


def overwrite_all_partitions(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str],
    partitions: Iterable[PartitionSpec],
    file_format: str,
    options: Mapping[str, object] | None = None,
) -> None:
    """Like :func:`overwrite_partitions`, but also truncate all other existing partitions."""
    existing_partitions: list[PartitionSpec] = [{}]
    for name in partition_by:
        existing_partitions = [
            {**partition, name: dir_name.removeprefix(f"{name}=")}
            for partition in existing_partitions
            for dir_name in filesystem.list_names(
                df.sparkSession, partition_path(folder, **partition)
            )
            if dir_name.startswith(f"{name}=")
        ]
    overwrite_partitions(
        df,
        folder,
        partition_by,
        [*partitions, *existing_partitions],
        file_format,
        options,
    )


def overwrite_partitions(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str],
    partitions: Iterable[PartitionSpec],
    file_format: str,
    options: Mapping[str, object] | None = None,
    warn: bool = True,
) -> None:
    """Overwrite only the partitions present in ``df`` or listed in ``partitions``.

    Listed partitions are written even if they have no rows, so they never retain stale data.
    """
    spark = df.sparkSession
    _require_safe_overwrite(df, folder, partition_by[0])
    paths = [partition_path(folder, **partition) for partition in partitions]
    existing_files = {path: filesystem.find_any_file(spark, path) for path in paths}
    for path, existing_file in existing_files.items():
        if existing_file and warn:
            log.warning("%s exists and will be replaced", path)

    def build_writer(output_df: DataFrame) -> DataFrameWriter:
        return (
            output_df.write.mode("overwrite")
            .format(file_format)
            .options(**(options or {}))
        )

    build_writer(df).option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_by
    ).save(folder)

    for path, existing_file in existing_files.items():
        is_stale = existing_file and filesystem.exists(spark, existing_file)
        if is_stale or not filesystem.exists(spark, path):
            build_writer(df.drop(*partition_by).limit(0)).save(path)


def partition_path(folder: str, **partition: object) -> str:
    """Return the path :func:`overwrite_partitions` uses for a partition, readable on its own."""
    return "/".join([folder, *(f"{name}={value}" for name, value in partition.items())])


def _require_safe_overwrite(df: DataFrame, folder: str, partition_col: str) -> None:
    spark = df.sparkSession
    names = filesystem.list_names(spark, folder)
    if not names:
        return
    output_prefix = filesystem.qualify_path(spark, folder) + "/"
    input_paths = (
        unquote(uri).replace(":///", ":/", 1) + "/" for uri in df.inputFiles()
    )
    # Underscore-prefixed paths are not part of the output and are never overwritten.
    if any(
        path.startswith(output_prefix) and not path.startswith(f"{output_prefix}_")
        for path in input_paths
    ):
        raise ValueError(f"output {folder} overlaps the input being read")
    unexpected_names = [
        name for name in names if not name.startswith(f"{partition_col}=")
    ]
    if unexpected_names:
        raise ValueError(
            f"output {folder} holds {unexpected_names[0]}, which this job did not write"
        )
