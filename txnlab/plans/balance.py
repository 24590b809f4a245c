"""Class balancing job: undersample a labelled CSV into a shuffled CSV, half fraud and half clean."""

import contextlib
import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from txnlab.functions.values import column, parse_decimal
from txnlab.operators.balancing import ClassCounts, count_classes, undersample
from txnlab.operators.ordering import SEED, sort_randomly, with_row_key
from txnlab.schemas import TRANSACTION_KEY, require_columns
from txnlab.sources.csv_tables import (
    read_csv_text,
    read_csv_strict,
    cast_columns,
    write_csv,
)
from txnlab.sources.datasets import read_snapshot, snapshot_once
from txnlab.sources.outputs import require_disjoint_paths
from txnlab.sources.workspace import temp_parquet_table

log = logging.getLogger(__name__)


class DatasetSpec(NamedTuple):
    """The fraud flag column and optional unique key of a labelled CSV dataset."""

    flag: str
    key: Sequence[str] | None


DATASETS = {
    "card": DatasetSpec("is_fraud", TRANSACTION_KEY),
    "wallet": DatasetSpec("isFraud", None),
}
DEFAULT_DATASET = "wallet"


class BalanceReport(NamedTuple):
    """Class counts before and after balancing, and the shape of the output."""

    before: ClassCounts
    after: ClassCounts
    n_rows: int
    n_columns: int


def balance_dataset(
    spark: SparkSession,
    source: str,
    output: str | None,
    backup: str,
    dataset: str = DEFAULT_DATASET,
    seed: int = SEED,
) -> BalanceReport:
    """Run :func:`balance_csv` on one of the known ``DATASETS``."""
    if dataset not in DATASETS:
        raise ValueError(
            f"unknown dataset {dataset!r}; choose from {', '.join(DATASETS)}"
        )
    return balance_csv(spark, source, output, backup, *DATASETS[dataset], seed)


def balance_csv(
    spark: SparkSession,
    source: str,
    output: str | None,
    backup: str,
    flag_col: str,
    key: Sequence[str] | None = None,
    seed: int = SEED,
    multi_line: bool = True,
) -> BalanceReport:
    """Write all ``source`` rows with flag 1 and an equal number with flag 0, in random order.

    Values stay strings, so the job supports any schema and changes only the representation of
    missing values. ``key`` is the unique key; without one, a surrogate key is generated at the cost
    of a shuffle. The source is backed up first, once. If ``output`` is ``None``, an earlier output
    of this job is rebalanced in place. See ``read_csv_text`` for ``multi_line``.

    Raises ``ValueError``, before writing any balanced data, if there are no positives or too few
    negatives.
    """
    if output is not None:
        require_disjoint_paths(spark, output, source, backup)
    require_disjoint_paths(spark, backup, source)
    target = source if output is None else output
    raw_df = read_csv_strict(spark, source, multi_line)
    require_columns(raw_df, [flag_col, *(key or ())], source)
    numeric_flag = parse_decimal(column(flag_col))

    with contextlib.ExitStack() as stack:
        # Parse the CSV once. Later passes read a columnar copy: a new backup or a temporary table.
        if snapshot_once(raw_df, backup):
            rows = read_snapshot(spark, backup)
        else:
            rows = stack.enter_context(temp_parquet_table(raw_df))
        before = count_classes(rows, numeric_flag)
        log.info("%s holds %s", source, before)
        before.require_balanceable()

        if not key:
            keyed = with_row_key(rows.filter(numeric_flag.isin(0, 1)))
            rows, key = stack.enter_context(temp_parquet_table(keyed)), ["row_key"]
        balanced = undersample(rows, numeric_flag, before, key, seed)
        shuffled = sort_randomly(balanced, key, seed, n_rows=2 * before.n_fraud)
        write_csv(shuffled.select(cast_columns(raw_df.columns, {})), target)

    output_df = read_csv_text(spark, target)
    after = count_classes(output_df, numeric_flag)
    report = BalanceReport(before, after, sum(after), len(output_df.columns))
    log.info("%s holds %s in %d rows and %d columns", target, *report[1:])
    return report
