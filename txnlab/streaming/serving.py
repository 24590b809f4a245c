"""Streaming jobs that score transactions and serve requests."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnlab.learning.model import load_model
from txnlab.operators.requests import parse_requests
from txnlab.plans.score import answer_requests, label_transactions
from txnlab.sources import filesystem
from txnlab.sources.datasets import write_dataset_parts
from txnlab.sources.outputs import partition_path, overwrite_partitions
from txnlab.sources.workspace import temp_parquet_table
from txnlab.streaming.sinks import start_append_sink, start_foreach_batch_sink

_UNKNOWN_DAY = "unknown"


def start_scoring(
    transactions: DataFrame, model_dir: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Append each incoming transaction's predicted label to ``output``, matching batch scoring."""
    model = load_model(transactions.sparkSession, model_dir)
    return start_append_sink(label_transactions(transactions, model), output, every)


def start_serving_requests(
    requests: DataFrame, model_dir: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Append one response per incoming request to ``output``, including for malformed requests."""
    model = load_model(requests.sparkSession, model_dir)
    return start_append_sink(answer_requests(requests, model), output, every)


def start_counting_requests(
    requests: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``n_requests`` per ``hour_start``, ``model`` and ``status`` in ``output``.

    Counts are partitioned by ``day``, and each micro-batch overwrites only the affected partitions.
    The query is stateless with no watermark, so late requests always count in their event-time hour.
    """
    received_at = F.col("received_at")
    # Avoid date_trunc: it uses the session time zone, where DST can skip or repeat hours.
    midnight = received_at.cast("date").cast("timestamp_ntz")
    hourly = parse_requests(requests).select(
        (midnight + F.make_dt_interval(hours=F.hour(received_at))).alias("hour_start"),
        "model",
        "status",
        F.coalesce(received_at.cast("date").cast("string"), F.lit(_UNKNOWN_DAY)).alias(
            "day"
        ),
    )
    return start_foreach_batch_sink(
        hourly, functools.partial(_update_request_counts, output=output), output, every
    )


def _update_request_counts(hourly: DataFrame, delivery: int, output: str) -> None:
    """Idempotently write a micro-batch's counts and recompute totals for the affected days."""
    spark = hourly.sparkSession
    group_cols = hourly.columns
    batch_counts_dir = f"{output}/_counts/deliveries"
    counts_df = hourly.groupBy(group_cols).agg(F.count("*").alias("n_requests"))
    with temp_parquet_table(
        counts_df.withColumn("delivery", F.lit(delivery))
    ) as counts_df:
        write_dataset_parts(counts_df, batch_counts_dir, ["day", "delivery"])
        day_partitions = [
            row.asDict() for row in counts_df.select("day").distinct().collect()
        ]
    if day_partitions:
        reader = spark.read.schema(counts_df.schema).option(
            "basePath", batch_counts_dir
        )
        partial_counts_df = reader.parquet(
            *(partition_path(batch_counts_dir, **day) for day in day_partitions)
        )
    elif filesystem.list_names(spark, output):
        return
    else:
        partial_counts_df, day_partitions = counts_df.limit(0), [{"day": _UNKNOWN_DAY}]
    totals_df = partial_counts_df.groupBy(group_cols).agg(
        F.sum("n_requests").alias("n_requests")
    )
    overwrite_partitions(
        totals_df, output, ["day"], day_partitions, "parquet", warn=False
    )
