"""Train incrementally on a stream of labelled transactions, resuming from the last saved model."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnlab.learning.encodings import CARD_FIELDS
from txnlab.learning.model import Classifier, find_model, load_model, save_model
from txnlab.learning.trainer import SCHEDULE, Schedule, encode_examples, fit
from txnlab.operators.balancing import count_classes, undersample
from txnlab.operators.labelling import class_index, with_label
from txnlab.plans.train import phase_schedule
from txnlab.schemas import TRANSACTION_KEY
from txnlab.sources.datasets import read_dataset, write_dataset_parts
from txnlab.sources.outputs import partition_path
from txnlab.streaming.sinks import start_foreach_batch_sink


def start_training(
    transactions: DataFrame,
    folder: str,
    first: Schedule = SCHEDULE,
    every: str | None = None,
) -> StreamingQuery:
    """Run one training phase per micro-batch, saving each model to ``folder/models/phase=N``.

    The current model scores each batch before training on it, so it is evaluated on unseen data.
    It then trains on the batch's fraud rows and an equal number of non-fraud rows.
    """
    train_batch = functools.partial(_train_on_batch, folder=folder, first=first)
    # Spark cannot push column pruning through foreachBatch, so drop unused columns up front.
    input_cols = (name for name in CARD_FIELDS.inputs if name in transactions.columns)
    training_df = with_label(transactions).select(
        *TRANSACTION_KEY, "label", *input_cols
    )
    return start_foreach_batch_sink(training_df, train_batch, folder, every)


def read_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each transaction's ``phase``, ``label`` and out-of-sample ``predicted`` label.

    Predictions are made before training on each micro-batch, so they are null for the first one.
    """
    predictions_df = read_dataset(
        spark, f"{folder}/predictions", required=["predicted"]
    )
    return predictions_df.select(*TRANSACTION_KEY, "phase", "label", "predicted")


def _train_on_batch(rows: DataFrame, phase: int, folder: str, first: Schedule) -> None:
    spark = rows.sparkSession
    models_dir = f"{folder}/models"
    # The model is saved last, so if it exists, this batch has already been fully processed.
    if find_model(spark, partition_path(models_dir, phase=phase)):
        return
    if phase == 1:
        model = Classifier.untrained()
        scored_df = rows.withColumn("predicted", F.lit(None).cast("string"))
    else:
        model = load_model(spark, partition_path(models_dir, phase=phase - 1))
        scored_df = model.predict(rows)
    predictions_df = scored_df.select(
        *TRANSACTION_KEY, "label", "predicted", F.lit(phase).alias("phase")
    )
    write_dataset_parts(
        predictions_df, f"{folder}/predictions", ["phase"], [{"phase": phase}]
    )

    is_fraud = (class_index(F.col("label"), model.labels) > 0).cast("int")
    balanced_df = undersample(
        rows, is_fraud, count_classes(rows, is_fraud), TRANSACTION_KEY, first.seed
    )
    examples = encode_examples(balanced_df, model)
    trained_model = fit(model, examples, phase_schedule(phase, first)).model
    save_model(spark, trained_model, partition_path(models_dir, phase=phase))
