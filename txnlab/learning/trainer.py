"""Distributed classifier training with epochs, a learning rate schedule and resumable steps.

Each epoch shuffles all rows and splits them into steps. A step is one Spark job: it partitions its
rows into shards of bounded size, each task runs gradient descent on a shard from the current
weights, and Spark averages the weight deltas into one update. This is iterative parameter mixing
(McDonald, Hall and Mann, NAACL 2010); with one batch per shard it is plain data-parallel SGD.
MLlib's estimators are not used because they cannot stop mid-epoch and resume with the same result.

Shard assignment depends only on the rows and the seed, and deltas are summed as fixed-point
integers. Training is therefore deterministic across input partitionings, task retries and restarts.
"""

import contextlib
import dataclasses
import hashlib
import itertools
import json
import logging
import math
import statistics
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from txnlab.functions.values import column, floor_div
from txnlab.learning.checkpoints import CheckpointManager
from txnlab.learning.model import Classifier
from txnlab.learning.softmax import run_minibatch_sgd, warmup_cosine_factor
from txnlab.operators.batching import EPOCHS, DEFAULT_LAYOUT
from txnlab.operators.labelling import class_index
from txnlab.operators.ordering import (
    SEED,
    hash_range_bucket,
    random_hash,
    with_random_position,
    with_row_key,
)
from txnlab.schemas import TRANSACTION_KEY
from txnlab.sources.workspace import checkpoint_eagerly, temp_parquet_table

log = logging.getLogger(__name__)

LEARNING_RATE = 0.4
STEPS_PER_EPOCH = 3
ROWS_PER_SHARD = 25_000
LOG_EVERY = 10

# Up to this many shards, deltas (each at most the model's size) are collected without a shuffle.
_FEW_SHARDS = 4

# Up to this many steps, each scans all examples. Longer epochs are first written out by step.
_FEW_STEPS = 8

# Fixed-point resolution: weight deltas and losses are summed as integer multiples of these.
_UNIT = 2.0**-30
_LOSS_UNIT = 2.0**-20

# Sentinel bucket in which a shard returns its total loss alongside its weight deltas.
_LOSS_BUCKET = -1


@dataclasses.dataclass(frozen=True)
class Schedule:
    """Training hyperparameters. The learning rate warms up to its peak, then follows cosine decay.

    An epoch has ``steps_per_epoch`` steps of about equal size. Each has at least ``shards`` shards,
    and more if they would exceed ``rows_per_shard``. With ``steps_per_epoch=None``, a step is
    exactly one batch for each of the ``shards``, and the dataset size determines the step count.
    """

    epochs: int = EPOCHS
    learning_rate: float = LEARNING_RATE
    batch_size: int = DEFAULT_LAYOUT.batch_size
    seed: int = SEED
    steps_per_epoch: int | None = STEPS_PER_EPOCH
    shards: int = DEFAULT_LAYOUT.batches_per_step
    rows_per_shard: int = ROWS_PER_SHARD

    def __post_init__(self):
        steps = 1 if self.steps_per_epoch is None else self.steps_per_epoch
        if (
            min(self.epochs, self.batch_size, steps, self.shards, self.rows_per_shard)
            < 1
        ):
            raise ValueError(f"every count and size must be at least 1 in {self}")
        if not 0 < self.learning_rate < math.inf:
            raise ValueError(
                f"the learning rate must be positive, not {self.learning_rate}"
            )

    def layout(self, n_examples: int) -> tuple[int, int]:
        """Return the number of steps per epoch and shards per step for ``n_examples``."""
        if self.steps_per_epoch is None:
            return (
                math.ceil(max(n_examples, 1) / (self.shards * self.batch_size)),
                self.shards,
            )
        required_shards = math.ceil(
            n_examples / (self.steps_per_epoch * self.rows_per_shard)
        )
        return self.steps_per_epoch, max(self.shards, required_shards)


SCHEDULE = Schedule()


@dataclasses.dataclass(frozen=True)
class TrainingSet:
    """Materialized, encoded examples with ``features``, ``target`` and an ``example`` hash."""

    rows: DataFrame
    n_examples: int
    fingerprint: int


@dataclasses.dataclass(frozen=True)
class TrainingRun:
    """State of a training run. ``losses`` holds the mean loss of each completed step."""

    model: Classifier
    losses: Sequence[float]
    n_examples: int
    resumed_step: int
    total_steps: int

    @property
    def finished(self) -> bool:
        """Whether all steps have completed."""
        return len(self.losses) == self.total_steps


def encode_examples(
    rows: DataFrame,
    model: Classifier,
    key: Sequence[str] = TRANSACTION_KEY,
    label: str = "label",
) -> TrainingSet:
    """Encode labelled rows for ``model`` and checkpoint them for reuse across epochs and runs.

    ``key`` distributes otherwise identical examples across shards. If its columns are missing, a
    row key is generated at the cost of a shuffle. Raises ``ValueError`` on an unknown label.
    """
    target = class_index(column(label), model.labels).alias("target")
    encoded_df = model.encoding.with_features(rows)
    if key and set(key) <= set(rows.columns):
        encoded_df = encoded_df.select("features", target, *map(column, key))
    else:
        encoded_df = with_row_key(encoded_df.select("features", target))
    example_hash = random_hash(encoded_df.columns, SEED, "example").alias("example")
    encoded_df = checkpoint_eagerly(
        encoded_df.select(example_hash, "features", "target")
    )
    stats_df = encoded_df.agg(F.count("*"), F.count("target"), F.bit_xor("example"))
    n_examples, n_known, fingerprint = stats_df.first()
    if n_known < n_examples:
        raise ValueError(
            f"{n_examples - n_known} examples have a label that the model lacks"
        )
    return TrainingSet(encoded_df, n_examples, fingerprint or 0)


def fit(
    start: Classifier,
    examples: TrainingSet,
    schedule: Schedule = SCHEDULE,
    checkpoints: CheckpointManager | None = None,
    resume: str | None = None,
    max_steps: int | None = None,
) -> TrainingRun:
    """Train on ``examples`` from the initial model ``start``, which may be untrained.

    Checkpoints are saved periodically and after every epoch. Metrics are logged every ``LOG_EVERY``
    steps and after the final step. ``resume`` names a checkpoint to restore, or is ``"auto"`` for
    the latest. A run stopped early by ``max_steps`` is returned unfinished.
    """
    if resume and not checkpoints:
        raise ValueError("resuming needs a checkpoint folder")
    steps_per_epoch, n_shards = schedule.layout(examples.n_examples)
    total_steps = schedule.epochs * steps_per_epoch
    run_fingerprint = _compute_run_fingerprint(start, examples, schedule)
    attempt = checkpoints.begin_attempt(run_fingerprint) if checkpoints else 1
    model, losses, n_seen = _get_initial_state(
        start, run_fingerprint, resume and checkpoints.restore(resume)
    )
    resumed_step = len(losses)
    log.info("Training on %d examples from step %d", examples.n_examples, resumed_step)

    last_step = total_steps if max_steps is None else min(max_steps, total_steps)
    for epoch, step, step_df in _iter_steps(
        examples, schedule, range(resumed_step + 1, last_step + 1)
    ):
        model, loss, n_rows = _train_step(
            model, step_df, n_shards, schedule, step, total_steps
        )
        losses.append(loss)
        n_seen += n_rows
        log.info("Step %d of %d: training loss %.4f", step, total_steps, loss)
        if checkpoints and (step % LOG_EVERY == 0 or step == total_steps):
            checkpoints.log(
                {
                    "step": step,
                    "epoch": epoch,
                    "attempt": attempt,
                    "n_seen": n_seen,
                    "rate_factor": float(warmup_cosine_factor(step - 1, total_steps)),
                    "loss": statistics.fmean(
                        losses[(step - 1) // LOG_EVERY * LOG_EVERY :]
                    ),
                }
            )
        if checkpoints and (
            step % checkpoints.every == 0 or step % steps_per_epoch == 0
        ):
            state = {"run": run_fingerprint, "losses": losses, "n_seen": n_seen}
            checkpoints.save(
                step, state | {"changed": model.changed_since(start).to_json()}
            )
    return TrainingRun(model, losses, examples.n_examples, resumed_step, total_steps)


def _compute_run_fingerprint(
    start: Classifier, examples: TrainingSet, schedule: Schedule
) -> str:
    data_signature = [examples.n_examples, examples.fingerprint]
    payload = json.dumps(
        [start.to_json(), data_signature, dataclasses.astuple(schedule)]
    )
    return hashlib.sha256(payload.encode()).hexdigest()


def _get_initial_state(
    start: Classifier, run_fingerprint: str, state: dict | None
) -> tuple[Classifier, list[float], int]:
    """Return the model, losses and number of examples seen, restored from ``state`` if given."""
    if not state:
        return start, [], 0
    if state["run"] != run_fingerprint:
        raise ValueError(
            "the checkpoint is from a run with other data, settings or start model"
        )
    updates = Classifier.from_json(state["changed"])
    return (
        start.with_weights(updates.buckets, updates.weights),
        state["losses"],
        state["n_seen"],
    )


def _iter_steps(
    examples: TrainingSet, schedule: Schedule, steps: range
) -> Iterator[tuple[int, int, DataFrame]]:
    """Yield ``(epoch, step, df)`` per step, with a ``shard`` column and a ``pos`` sort key."""
    steps_per_epoch, n_shards = schedule.layout(examples.n_examples)
    pos = F.col("pos")
    rows_per_step = n_shards * schedule.batch_size
    for epoch, epoch_steps in itertools.groupby(
        steps, lambda step: (step - 1) // steps_per_epoch + 1
    ):
        shuffle_args = {
            "key": ["example"],
            "seed": schedule.seed,
            "purpose": f"epoch {epoch}",
        }
        step_indices = {step: (step - 1) % steps_per_epoch for step in epoch_steps}
        if schedule.steps_per_epoch:
            df = examples.rows.withColumn("pos", random_hash(**shuffle_args))
            df = df.withColumns(
                {
                    "shard": pos % n_shards,
                    "place": hash_range_bucket(pos, steps_per_epoch),
                }
            )
            with _partition_for_repeated_reads(df, len(step_indices)) as df:
                for step, step_idx in step_indices.items():
                    yield epoch, step, df.filter(F.col("place") == step_idx)
        else:
            # Fixed-size steps need contiguous positions, and are too numerous for a full scan each.
            with temp_parquet_table(
                with_random_position(examples.rows, **shuffle_args)
            ) as df:
                df = df.withColumn(
                    "shard", floor_div(pos, schedule.batch_size) % n_shards
                )
                for step, step_idx in step_indices.items():
                    offset = step_idx * rows_per_step
                    yield epoch, step, df.filter(
                        pos.between(offset, offset + rows_per_step - 1)
                    )


def _partition_for_repeated_reads(
    rows: DataFrame, n_reads: int
) -> contextlib.AbstractContextManager:
    """Provide ``rows`` as is for a few reads, or else a temporary copy partitioned by ``place``."""
    if n_reads <= _FEW_STEPS:
        return contextlib.nullcontext(rows)
    return temp_parquet_table(rows.repartition("place", "shard"), "place")


def _train_step(
    model: Classifier,
    rows: DataFrame,
    n_shards: int,
    schedule: Schedule,
    step: int,
    total_steps: int,
) -> tuple[Classifier, float, int]:
    """Run one training step on ``rows`` and return the updated model, mean loss and row count."""
    peak_rate = schedule.learning_rate
    batch_size = schedule.batch_size
    n_labels = len(model.labels)
    col_names = ["bucket", "shares", *(f"label_{i}" for i in range(n_labels))]
    model_params = model.buckets, model.weights

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("pos", "ascending"), ("example", "ascending")])
        features = shard["features"].combine_chunks()
        targets = shard["target"].to_numpy()
        batch_starts = np.arange(len(shard)) // batch_size * batch_size
        rates = peak_rate * warmup_cosine_factor(
            step - 1 + batch_starts / len(shard), total_steps
        )
        active_buckets, deltas, loss = run_minibatch_sgd(
            features, targets, *model_params, rates, batch_size
        )
        scaled_values = np.vstack(
            [np.full(n_labels, loss / _LOSS_UNIT), deltas / _UNIT]
        )
        counts = np.append(len(shard), np.ones_like(active_buckets))
        columns = [
            np.append(_LOSS_BUCKET, active_buckets),
            counts,
            *np.rint(scaled_values.T),
        ]
        return pa.table([x.astype(np.int64) for x in columns], col_names)

    updates_df = (
        rows.select("example", "features", "target", "pos", F.col("shard").cast("int"))
        .repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            train_shard,
            StructType([StructField(name, LongType()) for name in col_names]),
        )
    )
    if n_shards > _FEW_SHARDS:
        updates_df = updates_df.groupBy("bucket").sum(*col_names[1:]).toDF(*col_names)
    totals = (
        updates_df.toArrow()
        .group_by("bucket")
        .aggregate([(name, "sum") for name in col_names[1:]])
    )
    if totals.num_rows == 0:
        return model, 0.0, 0
    buckets, counts, *sums = (
        values.to_numpy() for values in totals.sort_by("bucket").columns
    )
    means = np.stack(sums, axis=1) / counts[:, None]
    active_buckets = buckets[1:]
    deltas = means[1:] * _UNIT
    loss = float(means[0, 0] * _LOSS_UNIT)
    return (
        model.with_weights(active_buckets, model.weights_of(active_buckets) + deltas),
        loss,
        int(counts[0]),
    )
