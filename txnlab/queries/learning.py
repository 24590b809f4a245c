"""Classifier training, evaluation and scoring queries."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlab.functions.labels import LABELS
from txnlab.learning.baseline import fit_baseline
from txnlab.learning.checkpoints import AUTO, CheckpointManager
from txnlab.learning.encodings import PROMPT_LINES, WALLET_FIELDS
from txnlab.learning.evaluation import class_metrics, confusion_matrix
from txnlab.learning.model import Classifier, load_model, predict_with_models
from txnlab.learning.trainer import Schedule
from txnlab.operators.examples import select_examples, with_text
from txnlab.operators.holdout import HELD_OUT, TRAIN, filter_by_usage, with_usage
from txnlab.operators.labelling import with_label
from txnlab.operators.ordering import with_row_key
from txnlab.operators.splitting import balance_and_split
from txnlab.plans.experiments import compare_schedules
from txnlab.plans.prepare import write_phase_examples
from txnlab.plans.score import score_table
from txnlab.plans.train import train_model, train_phases
from txnlab.schemas import TRANSACTION_KEY
from txnlab.sources.datasets import read_dataset, write_dataset, write_dataset_parts
from txnlab.sources.outputs import partition_path
from txnlab.sources.tables import read_cards, read_table, ensure_min_partitions
from txnlab.sources.workspace import checkpoint_eagerly, new_temp_path

_WALLET_FLAGS = (0, 1)
_LOGGED_BATCHES_PER_EPOCH = 160


def cards_with_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's model inputs, ``label`` and split assignment (``usage``)."""
    return with_usage(
        select_examples(with_label(read_cards(spark, data_dir))), TRANSACTION_KEY
    )


def create_run_paths(spark: SparkSession) -> tuple[str, str, str]:
    """Return new temporary paths for a run's dataset, checkpoints and model."""
    run_dir = new_temp_path(spark, "training")
    return f"{run_dir}/dataset", f"{run_dir}/checkpoints", f"{run_dir}/model"


def train_card_model(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    """Train the default classifier and return the examples with ``usage`` and the model path."""
    examples = cards_with_usage(spark, data_dir)
    dataset_dir, checkpoint_dir, model_dir = create_run_paths(spark)
    write_dataset(filter_by_usage(examples, TRAIN), dataset_dir)
    train_model(spark, dataset_dir, checkpoint_dir, model_dir)
    return examples, model_dir


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and reload a classifier, then return each transaction's label, usage and prediction."""
    examples, model_dir = train_card_model(spark, data_dir)
    scored = load_model(spark, model_dir).predict(examples)
    return scored.select("transaction_id", "label", "usage", "predicted")


def evaluate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved classifier's confusion matrix on the holdout set."""
    examples, model_dir = train_card_model(spark, data_dir)
    return confusion_matrix(
        load_model(spark, model_dir).predict(filter_by_usage(examples, HELD_OUT))
    )


def classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout precision, recall and F1 per label at the table's original fraud rate."""
    return class_metrics(evaluate_classifier(spark, data_dir))


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score unlabelled transactions with the saved classifier and return the stored predictions."""
    _, model_dir = train_card_model(spark, data_dir)
    incoming = read_table(spark, data_dir, "incoming_transactions")
    return score_table(incoming, model_dir, new_temp_path(spark, "scores"))


def resume_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predictions from an uninterrupted run and a run resumed mid-epoch."""
    examples = cards_with_usage(spark, data_dir)
    dataset_dir, *uninterrupted_paths = create_run_paths(spark)
    _, *resumed_paths = create_run_paths(spark)
    write_dataset(filter_by_usage(examples, TRAIN), dataset_dir)
    total_steps = train_model(spark, dataset_dir, *uninterrupted_paths).total_steps
    halfway_step = total_steps // 2
    train_model(
        spark,
        dataset_dir,
        *resumed_paths,
        checkpoint_every=halfway_step,
        max_steps=halfway_step,
    )
    resumed_run = train_model(spark, dataset_dir, *resumed_paths, resume=AUTO)

    models = {
        "predicted_straight": load_model(spark, uninterrupted_paths[-1]),
        "predicted_resumed": load_model(spark, resumed_paths[-1]),
    }
    return predict_with_models(with_label(read_cards(spark, data_dir)), models).select(
        "transaction_id",
        "label",
        *models,
        F.lit(resumed_run.resumed_step).cast("bigint").alias("resumed_step"),
        F.lit(resumed_run.total_steps).cast("bigint").alias("total_steps"),
    )


def train_with_step_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train in small batches, stop halfway, resume, and return the stored step log."""
    dataset_dir, checkpoint_dir, model_dir = create_run_paths(spark)
    write_dataset(
        filter_by_usage(cards_with_usage(spark, data_dir), TRAIN), dataset_dir
    )
    n_examples = read_dataset(spark, dataset_dir, required=()).count()
    batch_size = math.ceil(max(n_examples, 1) / _LOGGED_BATCHES_PER_EPOCH)
    schedule = Schedule(batch_size=batch_size, steps_per_epoch=None)
    halfway_step = schedule.epochs * schedule.layout(n_examples)[0] // 2
    train_model(
        spark, dataset_dir, checkpoint_dir, model_dir, schedule, max_steps=halfway_step
    )
    train_model(spark, dataset_dir, checkpoint_dir, model_dir, schedule, resume=AUTO)
    return CheckpointManager(spark, checkpoint_dir).read_log()


def train_phased(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's training phase, if any, and its prediction after each phase."""
    phased = balance_and_split(with_label(read_cards(spark, data_dir)))
    dataset_root, checkpoint_root, model_root = create_run_paths(spark)
    write_phase_examples(phased, dataset_root, [1, 2, 3])
    phase_models = train_phases(spark, dataset_root, checkpoint_root, model_root)

    models = {
        f"predicted_{phase}": model for phase, model in enumerate(phase_models, start=1)
    }
    phase = F.when(F.col("label").isin(*LABELS), F.col("phase")).alias("phase")
    return predict_with_models(phased, models).select(
        "transaction_id", "label", phase, *models
    )


def train_text_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`train_classifier`, but use the chat text as the only model input."""
    examples = cards_with_usage(spark, data_dir)
    dataset_dir, checkpoint_dir, model_dir = create_run_paths(spark)
    write_dataset(
        with_text(ensure_min_partitions(filter_by_usage(examples, TRAIN))).select(
            "text"
        ),
        dataset_dir,
    )
    train_model(
        spark,
        dataset_dir,
        checkpoint_dir,
        model_dir,
        start=Classifier.untrained(PROMPT_LINES),
    )
    scored = load_model(spark, model_dir).predict(ensure_min_partitions(examples))
    return scored.select("transaction_id", "label", "usage", "predicted")


def training_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the data once, compare six schedules on the holdout set, and save the best model."""
    examples = cards_with_usage(spark, data_dir)
    dataset_root, _, model_dir = create_run_paths(spark)
    partitions = [{"usage": TRAIN}, {"usage": HELD_OUT}]
    write_dataset_parts(
        filter_by_usage(examples, TRAIN, HELD_OUT), dataset_root, ["usage"], partitions
    )
    return compare_schedules(
        spark, *(partition_path(dataset_root, **spec) for spec in partitions), model_dir
    )


def softmax_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's probability of being clean under the converged linear baseline."""
    labelled = with_label(read_cards(spark, data_dir))
    scored = fit_baseline(labelled).with_probability(labelled, "p_clean")
    return scored.select("transaction_id", "label", "p_clean")


def train_wallet_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a wallet fraud classifier and return its confusion matrix on the holdout set."""
    transfers = read_table(spark, data_dir, "wallet_transfers")
    labelled = transfers.filter(F.col("isfraud").isin(*_WALLET_FLAGS))
    projected = labelled.select(*WALLET_FIELDS.inputs, F.col("isfraud").alias("label"))
    keyed = checkpoint_eagerly(with_row_key(projected))
    examples = with_usage(keyed, ["row_key"], labels=_WALLET_FLAGS, strict=True)

    dataset_dir, checkpoint_dir, model_dir = create_run_paths(spark)
    write_dataset(filter_by_usage(examples, TRAIN), dataset_dir)
    initial_model = Classifier.untrained(WALLET_FIELDS, _WALLET_FLAGS)
    train_model(spark, dataset_dir, checkpoint_dir, model_dir, start=initial_model)

    scored = load_model(spark, model_dir).predict(filter_by_usage(examples, HELD_OUT))
    return confusion_matrix(scored, _WALLET_FLAGS).select(
        F.col("label").cast("int").alias("isfraud"),
        F.col("predicted").cast("int"),
        "n_rows",
        F.col("n_label").alias("n_class"),
    )
