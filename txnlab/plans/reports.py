"""Job reports. Each is written in full alongside the job's output and previewed in the log."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlab.operators.splitting import counts_with_totals
from txnlab.sources.datasets import read_dataset
from txnlab.sources.outputs import overwrite_output

log = logging.getLogger(__name__)

_PREVIEW_LINES = 100


def report_path(output: str, name: str) -> str:
    """Return the path of a job report. Spark ignores this path when reading ``output``."""
    return f"{output}/_reports/{name}"


def read_report(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read a report written alongside a job's ``output``."""
    return read_dataset(spark, report_path(output, name), required=())


def log_table(title: str, df: DataFrame) -> None:
    """Log the first rows of a table that is stored in full elsewhere."""
    preview_rows = df.take(_PREVIEW_LINES + 1)
    lines = [
        "  ".join(map(str, row)) for row in [df.columns, *preview_rows[:_PREVIEW_LINES]]
    ]
    if len(preview_rows) > _PREVIEW_LINES:
        lines.append("(the stored table goes on)")
    log.info("%s:\n  %s", title, "\n  ".join(lines))


def store_report(
    df: DataFrame, output: str, name: str, order: Sequence[Column | str]
) -> None:
    """Write the full report and log a preview sorted by ``order``."""
    overwrite_output(df, report_path(output, name), "parquet", warn=False)
    if log.isEnabledFor(logging.INFO):
        report_df = read_report(df.sparkSession, output, name)
        log_table(report_path(output, name), report_df.orderBy(*order))


def report_label_counts(
    labelled_df: DataFrame, output: str, group_cols: Sequence[str] = ()
) -> None:
    """Write the ``labels`` report: example counts and label distribution, overall or per group."""
    sort_cols = [*group_cols, F.desc("n_rows"), "label"]
    store_report(
        counts_with_totals(labelled_df, group_cols), output, "labels", sort_cols
    )
