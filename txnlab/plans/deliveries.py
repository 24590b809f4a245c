"""Jobs that process delivered CSV files in bulk. An invalid file or record never fails the job.

Every job quarantines invalid records, with their raw text and the failure reason, in
``output/bad_records``.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlab.functions.prompts import CHATML, ChatTemplate
from txnlab.functions.values import ceil_div
from txnlab.operators.balancing import class_counts
from txnlab.operators.examples import select_examples, with_text
from txnlab.operators.labelling import with_label
from txnlab.operators.lookups import join_lookup
from txnlab.operators.ordering import SEED, hash_range_bucket, random_hash
from txnlab.operators.sampling import assign_random_splits
from txnlab.plans.reports import report_label_counts, store_report
from txnlab.session import shuffle_partitions
from txnlab.sources import csv_tables, outputs
from txnlab.sources.datasets import (
    read_dataset,
    write_dataset,
    write_whole_dataset_in_parts,
)
from txnlab.sources.deliveries import (
    filter_invalid_records,
    describe_headers,
    filter_valid_records,
    parse_records,
)
from txnlab.sources.workspace import checkpoint_eagerly, temp_parquet_table

_RECORD_KEY = ("record_id",)


def load_records(files: DataFrame, records: DataFrame, output: str) -> DataFrame:
    """Parse all files into one typed table in ``output/records``, and return its valid records."""
    raw_if_invalid = F.when(F.isnotnull("problem"), F.col("raw_text"))
    parsed = (
        parse_records(files, records)
        .withColumn("raw_text", raw_if_invalid)
        .drop("flag")
    )
    write_dataset(parsed, f"{output}/records")
    stored = read_dataset(files.sparkSession, f"{output}/records", required=())
    return _quarantine_bad_records(stored, output).drop("raw_text")


def prepare_files(
    files: DataFrame, records: DataFrame, output: str, template: ChatTemplate = CHATML
) -> DataFrame:
    """Write each file's examples to ``output/examples/file_id=N``, and return them all.

    Files missing a label column are rejected. The ``refused`` report lists them with their missing
    columns, and the ``labels`` report has the label distribution of each accepted file.
    """
    headers = describe_headers(files)
    has_labels = F.size("absent_labels") == 0
    rejected = headers.filter(~has_labels).select(
        "file_id", "file_name", "absent_labels"
    )
    store_report(rejected, output, "refused", ["file_id"])

    missing_fields = headers.filter(has_labels).select("file_id", "absent")
    labelled = with_label(
        join_lookup(load_records(files, records, output), missing_fields, "file_id")
    )
    rendered = with_text(
        labelled.sortWithinPartitions("file_id"), template, absent=F.col("absent")
    )
    examples = select_examples(rendered, keep=["record_id", "file_id"])
    write_whole_dataset_in_parts(examples, f"{output}/examples", ["file_id"])

    stored = files.sparkSession.read.schema(examples.schema).parquet(
        f"{output}/examples"
    )
    report_label_counts(stored, output, ["file_id"])
    return stored


def balance_files(
    files: DataFrame,
    records: DataFrame,
    output: str,
    seed: int = SEED,
    records_per_part: int = csv_tables.RECORDS_PER_FILE,
) -> DataFrame:
    """Balance each file separately into ``output/balanced/file_id=N``, preserving its raw lines.

    Returns each file's ``status``, ``n_fraud``, ``n_clean`` and output record count ``n_written``.
    A file whose status is not ``ok`` has no output, even if an earlier run wrote some.
    """
    folder = f"{output}/balanced"
    required_cols = ["record_id", "file_id", "flag", "raw_text", "problem"]
    with temp_parquet_table(
        parse_records(files, records).select(required_cols)
    ) as parsed:
        valid_records = _quarantine_bad_records(parsed, output)
        file_statuses = checkpoint_eagerly(_check_classes(files, valid_records))
        valid_files = file_statuses.filter(F.col("status") == "ok")
        balanced = _undersample_per_file(valid_records, valid_files, seed)
        _write_shuffled(balanced, valid_files, folder, seed, records_per_part)

    report = file_statuses.join(
        _count_written(files.sparkSession, folder), "file_id", "left"
    )
    return report.drop("header_text").fillna(0, ["n_written"])


def _quarantine_bad_records(parsed: DataFrame, output: str) -> DataFrame:
    write_dataset(filter_invalid_records(parsed), f"{output}/bad_records")
    return filter_valid_records(parsed)


def _check_classes(files: DataFrame, valid_records: DataFrame) -> DataFrame:
    counts = class_counts(valid_records, F.col("flag"), ["file_id"])
    file_stats = describe_headers(files).join(counts, "file_id", "left")
    status = (
        F.when(F.col("flag_place").isNull(), "no_label")
        .when(F.col("n_fraud") == 0, "no_fraud")
        .when(F.col("n_clean") < F.col("n_fraud"), "too_few_clean")
        .otherwise("ok")
    )
    return file_stats.fillna(0, ["n_fraud", "n_clean"]).select(
        "file_id", "header_text", status.alias("status"), "n_fraud", "n_clean"
    )


def _undersample_per_file(
    valid_records: DataFrame, files: DataFrame, seed: int
) -> DataFrame:
    """Randomly sample ``n_fraud`` records from each class of each file."""
    sizes = files.select("file_id", "n_fraud")
    candidates = join_lookup(
        valid_records.filter(F.col("flag").isin(0, 1)), sizes, "file_id"
    )
    strata = ["file_id", "flag", "n_fraud"]
    split_df = assign_random_splits(
        candidates, lambda _: [F.col("n_fraud")], _RECORD_KEY, strata, seed
    )
    return split_df.filter(F.col("part") == 1)


def _write_shuffled(
    balanced: DataFrame, files: DataFrame, folder: str, seed: int, records_per_part: int
) -> None:
    """Write all files in one job, splitting each across tasks according to its size.

    The CSV writer gives every file the same header, so the lines are written as text instead, and
    a header line is sent to each task that writes a part file.
    """
    max_n_fraud = files.agg(F.max("n_fraud")).first()[0] or 0
    n_tasks = max(
        shuffle_partitions(balanced.sparkSession),
        math.ceil(2 * max_n_fraud / records_per_part),
    )
    n_parts = ceil_div(F.col("n_fraud") * 2, records_per_part)
    first_task = F.pmod(F.xxhash64("file_id"), n_tasks - n_parts + 1)

    row_hash = random_hash(_RECORD_KEY, seed, "shuffle")
    headers = files.select(
        "file_id",
        F.explode(F.sequence(first_task, first_task + n_parts - 1)).alias("task"),
        F.lit(-1).alias("draw"),
        F.col("header_text").alias("line"),
    )
    data_lines = balanced.select(
        "file_id",
        first_task + hash_range_bucket(row_hash, n_parts),
        row_hash,
        "raw_text",
    )
    lines = headers.union(data_lines).repartitionById(
        n_tasks, F.col("task").cast("int")
    )
    ordered = lines.sortWithinPartitions("file_id", "draw", "line").select(
        "file_id", "line"
    )
    outputs.overwrite_all_partitions(ordered, folder, ["file_id"], (), "text")


def _count_written(spark: SparkSession, folder: str) -> DataFrame:
    """Count each file's output records. Headers differ, so they are read as data and subtracted."""
    reader = spark.read.options(**csv_tables.READ_OPTIONS).option("header", False)
    stored = reader.schema("first_field string, file_id bigint").csv(folder)
    part_counts = stored.groupBy("file_id", "_metadata.file_name").count()
    return part_counts.groupBy("file_id").agg(
        F.sum(F.col("count") - 1).alias("n_written")
    )
