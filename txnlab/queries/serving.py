"""Streaming queries that process all available unlabelled transactions or requests, then stop."""

from pyspark.sql import DataFrame, SparkSession

from txnlab.queries.learning import train_card_model
from txnlab.queries.prompts import PARSE_REQUESTS_SQL
from txnlab.schemas import INCOMING_COLUMNS, REQUEST_COLUMNS
from txnlab.sources.datasets import read_dataset
from txnlab.sources.tables import read_stream, table_path
from txnlab.sources.workspace import new_temp_path
from txnlab.streaming.serving import (
    start_serving_requests,
    start_counting_requests,
    start_scoring,
)


def _read_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(spark, table_path(data_dir, "score_requests"), REQUEST_COLUMNS)


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream of incoming transactions with the saved classifier."""
    _, model_dir = train_card_model(spark, data_dir)
    incoming = read_stream(
        spark, table_path(data_dir, "incoming_transactions"), INCOMING_COLUMNS
    )
    output_dir = new_temp_path(spark, "scores")
    start_scoring(incoming, model_dir, output_dir).awaitTermination()
    return read_dataset(spark, output_dir, required=["predicted"])


def serve_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw request's predicted fraud label, or the reason it could not be scored."""
    _, model_dir = train_card_model(spark, data_dir)
    output_dir = new_temp_path(spark, "answers")
    start_serving_requests(
        _read_request_stream(spark, data_dir), model_dir, output_dir
    ).awaitTermination()
    return read_dataset(spark, output_dir, required=["predicted"])


def request_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by hour, requested model and status to measure serving load."""
    output_dir = new_temp_path(spark, "request-counts")
    start_counting_requests(
        _read_request_stream(spark, data_dir), output_dir
    ).awaitTermination()
    return read_dataset(spark, output_dir, required=["n_requests"]).drop("day")


REQUEST_COUNTS_STREAM_SQL = f"""
    SELECT date_trunc('hour', received_at) AS hour_start, model, status, count(*) AS n_requests
    FROM ({PARSE_REQUESTS_SQL}) JOIN score_requests USING (request_id) GROUP BY ALL
"""
