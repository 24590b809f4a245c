"""Idempotency check for the balancing job, run against real data."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlab.functions.values import parse_decimal
from txnlab.plans.balance import balance_dataset
from txnlab.sources.csv_tables import read_csv_text
from txnlab.sources.datasets import read_snapshot
from txnlab.sources.workspace import checkpoint_eagerly


def audit_rerun(
    spark: SparkSession, source: str, output: str, backup: str
) -> DataFrame:
    """Balance a card CSV, rebalance the result in place, and compare the outputs of both runs.

    Returns row, column and class counts per ``run_no`` and ``place`` (backup or balanced output).
    ``n_changed`` counts the transactions added or removed since the first run, and should be 0.
    """
    balance_dataset(spark, source, output, backup, "card")
    first_run_df = _snapshot_outputs(spark, output, backup, run_no=1)
    balance_dataset(spark, output, None, backup, "card")
    second_run_df = _snapshot_outputs(spark, output, backup, run_no=2)

    snapshots_df = first_run_df.union(second_run_df)
    counts_df = snapshots_df.groupBy("run_no", "place").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("flag") == 1).alias("n_fraud"),
        F.count_if(F.col("flag") == 0).alias("n_clean"),
        F.max("n_columns").alias("n_columns"),
    )
    changes_df = (
        snapshots_df.groupBy("place", "transaction_id")
        .agg((F.min("run_no") == F.max("run_no")).alias("in_one_run"))
        .groupBy("place")
        .agg(F.count_if("in_one_run").alias("n_changed"))
        .withColumn("run_no", F.lit(2))
    )
    return counts_df.join(changes_df, ["run_no", "place"], "left").fillna(
        0, ["n_changed"]
    )


def _snapshot_outputs(
    spark: SparkSession, output: str, backup: str, run_no: int
) -> DataFrame:
    """Eagerly checkpoint the IDs and flags of both outputs, since the next run may change them."""
    dfs_by_location = {
        "backup": read_snapshot(spark, backup),
        "balanced": read_csv_text(spark, output),
    }
    snapshot_dfs = (
        df.select(
            F.lit(run_no).alias("run_no"),
            F.lit(location).alias("place"),
            F.lit(len(df.columns)).alias("n_columns"),
            "transaction_id",
            parse_decimal(F.col("is_fraud")).alias("flag"),
        )
        for location, df in dfs_by_location.items()
    )
    return checkpoint_eagerly(functools.reduce(DataFrame.union, snapshot_dfs))
