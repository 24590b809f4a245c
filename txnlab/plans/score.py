"""Scoring job that predicts labels for a table of transactions with a saved model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlab.learning.model import Classifier, load_model
from txnlab.operators.requests import OK, parse_requests
from txnlab.sources.datasets import read_dataset, write_dataset
from txnlab.sources.outputs import require_disjoint_paths

# Columns written with each prediction, if present in the input.
IDENTIFYING_COLUMNS = ("transaction_id", "received_at")


def label_transactions(transactions_df: DataFrame, model: Classifier) -> DataFrame:
    """Predict a label for each row of a batch or streaming DataFrame, without deduplicating.

    Returns ``predicted`` with the identifying columns, or with all input columns if there is no
    ``transaction_id`` column.
    """
    scored_df = model.predict(transactions_df)
    if "transaction_id" not in scored_df.columns:
        return scored_df
    return scored_df.select(
        *(name for name in IDENTIFYING_COLUMNS if name in scored_df.columns),
        "predicted"
    )


def answer_requests(requests_df: DataFrame, model: Classifier) -> DataFrame:
    """Return each request's ``status``, ``transaction_id`` and, if valid, ``predicted`` label."""
    scored_df = model.predict(parse_requests(requests_df))
    prediction = F.when(F.col("status") == OK, F.col("predicted"))
    return scored_df.select(
        "request_id", "status", "transaction_id", prediction.alias("predicted")
    )


def score_table(transactions_df: DataFrame, model_dir: str, output: str) -> DataFrame:
    """Write predictions from the model in ``model_dir`` and return the written dataset."""
    spark = transactions_df.sparkSession
    require_disjoint_paths(spark, output, model_dir)
    write_dataset(
        label_transactions(transactions_df, load_model(spark, model_dir)), output
    )
    return read_dataset(spark, output, required=["predicted"])
