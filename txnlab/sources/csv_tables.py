"""Read and write RFC 4180 CSV with a header, preserving every value on a round trip."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from txnlab.functions.csv_text import split_record
from txnlab.functions.values import column, text_or_null
from txnlab.operators.ordering import number_rows
from txnlab.schemas import to_ddl
from txnlab.sources import csv_blocks, outputs

# Most readers cannot split a file with quoted newlines, so write large tables as multiple files.
RECORDS_PER_FILE = 1_000_000

WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": RECORDS_PER_FILE,
}

READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    # The default is NUL, which would strip NUL characters from quoted values.
    "charToEscapeQuoteEscaping": '"',
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` as CSV with a header, preserving row order and overwriting existing output."""
    outputs.overwrite_output(df, folder, "csv", WRITE_OPTIONS)


def write_partitioned_csv(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str],
    partitions: Iterable[outputs.PartitionSpec],
) -> None:
    """Write ``df`` as independently readable CSV partitions and truncate all other partitions."""
    outputs.overwrite_all_partitions(
        df, folder, partition_by, partitions, "csv", WRITE_OPTIONS
    )


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read CSV as raw string columns, taking column names from the header.

    All files in a directory must have the same header; a mismatch fails the scan instead of
    resolving columns by position. Each file is read by a single task, which suits :func:`write_csv`
    output. If no value contains a newline, pass ``multi_line=False`` to make files splittable.
    """
    return (
        _csv_reader(spark, multi_line).csv(path).drop(outputs.OUTPUT_PARTITION_COLUMN)
    )


def read_csv_strict(
    spark: SparkSession, path: str, multi_line: bool = True
) -> DataFrame:
    """Like :func:`read_csv_text`, but for external CSV that may be malformed or one large file.

    The scan fails on records with more fields than the header, which Spark would truncate. Input is
    read in blocks when that at least doubles the task count, at the cost of one extra scan.
    """
    raw_df = read_csv_text(spark, path, multi_line)
    lines_df = csv_blocks.read_lines(spark, path).drop(outputs.OUTPUT_PARTITION_COLUMN)
    header = raw_df.columns[: len(raw_df.columns) - len(lines_df.columns) + 1]
    schema = to_ddl(dict.fromkeys([*header, "_misfit"], "string"))
    validation_options = {
        "columnNameOfCorruptRecord": "_misfit",
        "columnPruning": "false",
    }
    if (
        multi_line
        and lines_df.rdd.getNumPartitions() >= 2 * raw_df.rdd.getNumPartitions()
    ):
        fields = F.from_csv(
            "_record", schema, {**READ_OPTIONS, **validation_options, "header": False}
        )
        # Use explode to parse once: Catalyst inlines a plain projection into each downstream filter.
        exploded_fields = F.explode(F.array(fields))
        parsed_df = csv_blocks.reassemble_records(lines_df, header).withColumn(
            "_cells", exploded_fields
        )
        df = parsed_df.select("_cells.*", *map(column, lines_df.columns[1:]))
    else:
        df = (
            _csv_reader(spark, multi_line)
            .options(**validation_options)
            .schema(schema)
            .csv(path)
        )

    corrupt_record = F.regexp_replace("_misfit", r"\A[\r\n]+|[\r\n]+\z", "")
    is_valid = F.isnull(corrupt_record) | (
        F.array_size(split_record(corrupt_record)) <= len(header)
    )
    assertion = F.assert_true(
        is_valid, F.concat(F.lit("malformed CSV record: "), corrupt_record)
    )
    return df.filter(F.isnull(assertion)).drop(
        "_misfit", outputs.OUTPUT_PARTITION_COLUMN
    )


def read_csv(
    spark: SparkSession, path: str, types: Mapping[str, str], multi_line: bool = True
) -> DataFrame:
    """Read CSV with a header, converting missing values to null and casting columns to ``types``.

    There is no schema inference, so IDs keep leading zeros and timestamps remain strings. The scan
    fails and reports the record if it has too many fields or a value cannot be cast.
    """
    raw_df = read_csv_strict(spark, path, multi_line)
    return raw_df.select(cast_columns(raw_df.columns, types))


def read_csv_in_order(
    spark: SparkSession, folder: str, types: Mapping[str, str]
) -> DataFrame:
    """Read :func:`write_csv` output and add ``pos``, the 0-based row index in write order."""
    raw_df = read_csv_text(spark, folder)
    file_name = F.col("_metadata.file_name")
    task_index = F.regexp_extract(file_name, r"^part-(\d+)", 1).cast("bigint")
    file_index = F.regexp_extract(file_name, r"c(\d+)\.csv", 1).cast("bigint")
    keyed_df = raw_df.select(
        *cast_columns(raw_df.columns, types),
        (F.shiftleft(task_index, 32) + file_index).alias("_file"),
        # One task reads each file sequentially, so IDs increase within a file even on retries.
        F.monotonically_increasing_id().alias("_record"),
    )
    numbered_df = number_rows(keyed_df, F.col("_file"), [F.col("_record")])
    return numbered_df.select("pos", *map(column, raw_df.columns))


def cast_columns(names: Iterable[str], types: Mapping[str, str]) -> list[Column]:
    """Build expressions that convert missing values to null and cast the columns in ``types``."""
    names = list(names)
    record = F.array_join(F.array(*map(column, names)), ",", "")

    def cast_column(name: str) -> Column:
        text = text_or_null(column(name))
        data_type = types.get(name, "string")
        if data_type == "string":
            return text
        cast_error = F.raise_error(
            F.concat(F.lit(f"{name} is no {data_type} in the CSV record: "), record)
        )
        # Exports often format integers as 1.0. Fractional values are truncated toward zero.
        value = (
            text.try_cast("decimal(38,18)") if data_type in ("int", "bigint") else text
        )
        return F.coalesce(
            value.try_cast(data_type), F.when(text.isNotNull(), cast_error)
        )

    return [cast_column(name).alias(name) for name in names]


def _csv_reader(spark: SparkSession, multi_line: bool) -> DataFrameReader:
    return spark.read.options(**READ_OPTIONS).options(
        multiLine=multi_line, enforceSchema=False
    )
