"""Job that splits a balanced CSV into one CSV per training phase and writes a summary."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlab.functions.labels import canonical_label
from txnlab.operators.labelling import with_label
from txnlab.operators.ordering import SEED
from txnlab.operators.splitting import (
    DEFAULT_RATIOS,
    phase_numbers,
    phase_shares,
    split_summary,
    stratified_split,
)
from txnlab.schemas import LABEL_COLUMNS, TRANSACTION_KEY, require_columns
from txnlab.sources.csv_tables import (
    read_csv_text,
    read_csv_strict,
    write_csv,
    write_partitioned_csv,
)
from txnlab.sources.outputs import partition_path, require_disjoint_paths
from txnlab.sources.workspace import temp_parquet_table

_SUMMARY_COLUMNS = {
    "phase": "int",
    "label": "string",
    "n_rows": "bigint",
    "ratio": "double",
}


def phase_csv_path(output: str, phase: int) -> str:
    """Return the path where :func:`split_csv` writes a phase as standalone CSV with a header."""
    return partition_path(f"{output}/phases", phase=phase)


def split_csv(
    spark: SparkSession,
    source: str,
    output: str,
    ratios: Sequence[float] = DEFAULT_RATIOS,
    seed: int = SEED,
    multi_line: bool = True,
) -> DataFrame:
    """Randomly split ``source`` into phases, stratified by label and preserving all columns.

    Returns a summary with the row count per phase and label, each phase's total, and the requested
    ratio. The summary is also written as CSV to ``output/summary``.
    """
    require_disjoint_paths(spark, output, source)
    phases = phase_numbers(ratios)
    raw_df = read_csv_strict(spark, source, multi_line)
    require_columns(raw_df, [*TRANSACTION_KEY, *LABEL_COLUMNS], source)

    label = canonical_label(*map(F.col, LABEL_COLUMNS))
    with temp_parquet_table(raw_df.withColumn("_label", label)) as labelled_df:
        phased_df = stratified_split(
            labelled_df, TRANSACTION_KEY, ["_label"], ratios, seed
        )
        partitions = [{"phase": phase} for phase in phases]
        write_partitioned_csv(
            phased_df.drop("_label"), f"{output}/phases", ["phase"], partitions
        )

    summary_df = split_summary(with_label(read_csv_text(spark, f"{output}/phases")))
    ratio = F.element_at(
        F.lit([float(share) for share in phase_shares(ratios)]), F.col("phase")
    )
    sorted_df = summary_df.orderBy("phase", F.desc("n_rows"), "label")
    write_csv(sorted_df.withColumn("ratio", ratio), f"{output}/summary")
    written_df = read_csv_text(spark, f"{output}/summary")
    return written_df.select(
        *(F.col(name).cast(dtype) for name, dtype in _SUMMARY_COLUMNS.items())
    )
