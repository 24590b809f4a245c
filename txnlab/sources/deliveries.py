"""Parse and validate incoming CSV files with differing headers, supplied as two tables.

``files_df`` has ``file_id``, ``file_name`` and ``header_text``. ``records_df`` has ``record_id``,
``file_id`` and ``raw_text``. Records are parsed in their existing partitions, so a single large
file does not cause skew.
"""

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlab.functions.csv_text import parse_header, split_record
from txnlab.functions.values import constant_array, parse_decimal, text_or_null
from txnlab.operators.lookups import join_lookup
from txnlab.schemas import CARD_COLUMNS, LABEL_COLUMNS

# Accepted column names for the binary fraud flag, in order of preference.
FLAG_NAMES = ("is_fraud", "isFraud")

_NUMERIC_COLUMNS = [
    name for name, data_type in CARD_COLUMNS.items() if data_type != "string"
]


def describe_headers(files_df: DataFrame) -> DataFrame:
    """Parse each file's header and add schema metadata columns.

    ``names`` lists the header's columns. ``absent`` and ``absent_labels`` list the missing
    transaction and label columns. ``flag_place`` is the 0-based index of the fraud flag, if any.
    """
    names = F.col("names")
    return files_df.withColumn("names", parse_header(F.col("header_text"))).withColumns(
        {
            "absent": F.array_except(constant_array(*CARD_COLUMNS), names),
            "absent_labels": F.array_except(constant_array(*LABEL_COLUMNS), names),
            "flag_place": F.get(
                F.array_remove(_column_indices(names, FLAG_NAMES), -1), 0
            ),
        }
    )


def parse_records(files_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Parse records using their file's header, skipping empty ones and those with no matching file.

    Returns the original record columns, the typed transaction columns, ``flag`` (the numeric fraud
    flag) and ``problem`` (the validation error, or null for a valid record).
    """
    layouts_df = describe_headers(files_df).select(
        "file_id",
        "flag_place",
        F.size("names").alias("n_columns"),
        _column_indices(F.col("names"), CARD_COLUMNS).alias("places"),
    )
    fields = F.col("fields")
    field_indices = {
        name: F.expr(f"places[{i}]") for i, name in enumerate(CARD_COLUMNS)
    }
    field_indices["flag"] = F.col("flag_place")
    fields_df = (
        join_lookup(records_df.filter(F.col("raw_text") != ""), layouts_df, "file_id")
        .withColumn(
            "fields", F.transform(split_record(F.col("raw_text")), text_or_null)
        )
        .withColumns(
            {name: F.get(fields, index) for name, index in field_indices.items()}
        )
    )

    numeric_cols = {
        name: parse_decimal(F.col(name)) for name in (*_NUMERIC_COLUMNS, "flag")
    }
    parse_failures = (
        F.col(name).isNotNull() & numeric_cols[name].isNull()
        for name in _NUMERIC_COLUMNS
    )
    error_reason = (
        F.when(fields.isNull(), "broken_quoting")
        .when(F.size(fields) > F.col("n_columns"), "too_many_fields")
        .when(functools.reduce(operator.or_, parse_failures), "not_a_number")
    )
    typed_df = fields_df.withColumns({**numeric_cols, "problem": error_reason})
    return typed_df.select(
        "record_id", "file_id", "raw_text", *field_indices, "problem"
    )


def filter_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed records that passed validation."""
    return parsed_df.filter(F.col("problem").isNull()).drop("problem")


def filter_invalid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the IDs, raw text and ``problem`` of records that failed validation."""
    invalid_df = parsed_df.filter(F.col("problem").isNotNull())
    return invalid_df.select("record_id", "file_id", "raw_text", "problem")


def validate_files(files_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Report each file's column count, valid and invalid record counts, and missing columns."""
    counts_df = (
        parse_records(files_df, records_df)
        .groupBy("file_id")
        .agg(F.count("*").alias("n_records"), F.count("problem").alias("n_bad"))
    )
    file_stats_df = describe_headers(files_df).join(counts_df, "file_id", "left")
    return file_stats_df.fillna(0, ["n_records", "n_bad"]).select(
        "file_id",
        "file_name",
        F.size("names").alias("n_columns"),
        (F.col("n_records") - F.col("n_bad")).alias("n_good"),
        "n_bad",
        F.array_join("absent", ",").alias("absent_columns"),
        (F.size("absent_labels") == 0).alias("can_prepare"),
    )


def _column_indices(names: Column, target_names: Sequence[str]) -> Column:
    """Return the 0-based index of each target name's first occurrence, or -1 if it is missing."""
    return F.transform(
        constant_array(*target_names),
        lambda name: (F.array_position(names, name) - 1).cast("int"),
    )
