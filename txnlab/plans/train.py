"""Training jobs that fit a model on a prepared dataset and save it, in one run or in phases."""

import dataclasses
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlab.learning.checkpoints import AUTO, CheckpointManager
from txnlab.learning.model import Classifier, load_model, save_model
from txnlab.learning.trainer import (
    SCHEDULE,
    Schedule,
    TrainingRun,
    encode_examples,
    fit,
)
from txnlab.operators.batching import CHECKPOINT_EVERY, PHASE_EPOCHS
from txnlab.operators.examples import extract_prompts_and_answers
from txnlab.sources.datasets import read_dataset
from txnlab.sources.outputs import partition_path, require_disjoint_paths

log = logging.getLogger(__name__)


def load_examples(spark: SparkSession, dataset: str, model: Classifier) -> DataFrame:
    """Load the model inputs and ``label`` for examples whose label is in ``model.labels``.

    For a prompt-based model, both are parsed solely from ``text`` using the model's template.
    """
    if model.reads_prompts:
        texts_df = read_dataset(spark, dataset)
        examples_df = extract_prompts_and_answers(texts_df, model.template).toDF(
            "prompt", "label"
        )
    else:
        examples_df = read_dataset(spark, dataset, required=["label"])
        if not set(model.encoding.inputs) & set(examples_df.columns):
            raise ValueError(
                f"{dataset} has none of {', '.join(model.encoding.inputs)}"
            )
    return examples_df.filter(F.col("label").isin(*model.labels))


def train_model(
    spark: SparkSession,
    dataset: str,
    checkpoint_dir: str,
    model_dir: str,
    schedule: Schedule = SCHEDULE,
    *,
    start: Classifier | None = None,
    resume: str | None = None,
    checkpoint_every: int = CHECKPOINT_EVERY,
    max_steps: int | None = None,
) -> TrainingRun:
    """Train on the prepared ``dataset`` and save to ``model_dir`` once all steps complete.

    ``start`` is the initial model and defaults to an untrained classifier over the card fields.
    ``resume`` and ``max_steps`` are passed to ``fit``. Raises ``ValueError`` if an untrained model
    has no training examples, or if ``checkpoint_dir`` was written with different data or settings.
    """
    require_disjoint_paths(spark, model_dir, checkpoint_dir, dataset)
    require_disjoint_paths(spark, checkpoint_dir, dataset)
    start = start or Classifier.untrained()
    examples = encode_examples(load_examples(spark, dataset, start), start)
    if not examples.n_examples and not len(start.buckets):
        raise ValueError(f"{dataset} has no example with one of the model's labels")
    checkpoint_manager = CheckpointManager(spark, checkpoint_dir, checkpoint_every)
    run = fit(start, examples, schedule, checkpoint_manager, resume, max_steps)
    if run.finished:
        save_model(spark, run.model, model_dir)
        log.info("Saved the model to %s", model_dir)
    return run


def phase_schedule(
    phase: int, first: Schedule = SCHEDULE, epochs: Sequence[int] = PHASE_EPOCHS
) -> Schedule:
    """Return a phase's schedule, halving the learning rate each phase to limit forgetting.

    Phases beyond ``len(epochs)`` reuse the schedule of the last listed phase.
    """
    phase_index = min(phase, len(epochs)) - 1
    learning_rate = first.learning_rate / 2**phase_index
    return dataclasses.replace(
        first, epochs=epochs[phase_index], learning_rate=learning_rate
    )


def train_phase(
    spark: SparkSession,
    phase: int,
    datasets: str,
    checkpoints: str,
    models: str,
    schedule: Schedule,
    start: Classifier | None = None,
) -> TrainingRun:
    """Train one phase from the previous phase's saved model, resuming if it was interrupted.

    ``datasets``, ``checkpoints`` and ``models`` each contain a ``phase=N`` subdirectory per phase.
    Only the first phase is initialized from ``start``.
    """
    if phase > 1:
        start = load_model(spark, partition_path(models, phase=phase - 1))
    phase_dirs = (
        partition_path(root, phase=phase) for root in (datasets, checkpoints, models)
    )
    return train_model(spark, *phase_dirs, schedule, start=start, resume=AUTO)


def train_phases(
    spark: SparkSession,
    datasets: str,
    checkpoints: str,
    models: str,
    first: Schedule = SCHEDULE,
    epochs: Sequence[int] = PHASE_EPOCHS,
    start: Classifier | None = None,
) -> list[Classifier]:
    """Train the phases sequentially and return their saved models.

    Completed phases are not retrained, but their data and settings are still validated. If either
    has changed, the job rejects the checkpoints instead of returning a stale model.
    """
    phases = range(1, len(epochs) + 1)
    for phase in phases:
        schedule = phase_schedule(phase, first, epochs)
        train_phase(spark, phase, datasets, checkpoints, models, schedule, start)
    return [load_model(spark, partition_path(models, phase=phase)) for phase in phases]
