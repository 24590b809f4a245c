"""End-to-end pipeline, from a raw CSV through phased training to scored transactions.

All outputs are written under one root directory::

    backup/  balanced/  split/  prepared/phase=N/  checkpoints/phase=N/  models/phase=N/
    predictions/  progress/

Each stage reads its input from there and writes a completion marker to ``progress/`` once its output
is fully written. Rerunning with the same arguments resumes from the first stage without a marker.
"""

import functools
import json
import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlab.functions.prompts import CHATML, ChatTemplate
from txnlab.learning.trainer import LEARNING_RATE, Schedule
from txnlab.operators.batching import PHASE_EPOCHS
from txnlab.operators.ordering import SEED
from txnlab.operators.splitting import DEFAULT_RATIOS, TOTAL, phase_numbers
from txnlab.plans.balance import balance_dataset
from txnlab.plans.prepare import prepare_csv
from txnlab.plans.score import score_table
from txnlab.plans.split import phase_csv_path, split_csv
from txnlab.plans.train import phase_schedule, train_phase
from txnlab.sources import filesystem
from txnlab.sources.outputs import partition_path, require_disjoint_paths

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunSettings:
    """Pipeline settings: the raw labelled CSV, the Parquet table to score, and training options."""

    source: str
    incoming: str
    template: ChatTemplate = CHATML
    ratios: Sequence[float] = DEFAULT_RATIOS
    epochs: Sequence[int] = PHASE_EPOCHS
    learning_rate: float = LEARNING_RATE
    seed: int = SEED

    def __post_init__(self):
        if len(self.epochs) != len(phase_numbers(self.ratios)):
            raise ValueError("give one number of epochs for each ratio")


class StageRecord(NamedTuple):
    """A completed stage, its attempt number, and the number of rows written or trained on."""

    stage: str
    attempt: int
    n_rows: int


def run_pipeline(spark: SparkSession, settings: RunSettings, root: str) -> DataFrame:
    """Run all pending stages and return the completion record of every stage."""
    records = [record._asdict() for record in run_stages(spark, settings, root)]
    schema = "stage string, attempt int, n_rows bigint"
    return spark.createDataFrame(pa.Table.from_pylist(records), schema)


def run_stages(
    spark: SparkSession, settings: RunSettings, root: str
) -> Iterator[StageRecord]:
    """Run one attempt, yielding each stage's record. The caller may stop after any stage."""
    require_disjoint_paths(spark, root, settings.source, settings.incoming)
    attempt = _begin_attempt(spark, settings, f"{root}/progress/attempts")
    for stage, run_stage in _build_stages(spark, settings, root).items():
        marker_path = f"{root}/progress/{stage}.json"
        record = filesystem.read_json(spark, marker_path)
        if record:
            log.info("Skipping %s, which attempt %d finished", stage, record["attempt"])
        else:
            log.info("Attempt %d starts %s", attempt, stage)
            record = StageRecord(stage, attempt, run_stage())._asdict()
            filesystem.write_json(spark, marker_path, record)
        yield StageRecord(**record)


def _begin_attempt(spark: SparkSession, settings: RunSettings, folder: str) -> int:
    settings_dict = json.loads(json.dumps(asdict(settings)))
    previous_attempts = filesystem.list_names(spark, folder)
    for name in previous_attempts:
        if filesystem.read_json(spark, f"{folder}/{name}") not in (None, settings_dict):
            raise ValueError(
                f"{folder}/{name} had other settings; start again in a new root"
            )
    attempt = len(previous_attempts) + 1
    filesystem.write_json(spark, f"{folder}/{attempt}.json", settings_dict)
    return attempt


def _build_stages(
    spark: SparkSession, settings: RunSettings, root: str
) -> dict[str, Callable[[], int]]:
    balanced_dir = f"{root}/balanced"
    split_dir = f"{root}/split"
    prepared_dir = f"{root}/prepared"
    checkpoints_dir = f"{root}/checkpoints"
    models_dir = f"{root}/models"
    phases = phase_numbers(settings.ratios)
    base_schedule = Schedule(learning_rate=settings.learning_rate, seed=settings.seed)

    def run_balance() -> int:
        source = settings.source
        backup_dir = f"{root}/backup"
        return balance_dataset(
            spark, source, balanced_dir, backup_dir, "card", settings.seed
        ).n_rows

    def run_split() -> int:
        summary_df = split_csv(
            spark, balanced_dir, split_dir, settings.ratios, settings.seed
        )
        return (
            summary_df.filter(F.col("label") == TOTAL).agg(F.sum("n_rows")).first()[0]
        )

    def run_prepare(phase: int) -> int:
        output = partition_path(prepared_dir, phase=phase)
        return prepare_csv(
            spark, phase_csv_path(split_dir, phase), output, settings.template
        ).count()

    def run_train(phase: int) -> int:
        schedule = phase_schedule(phase, base_schedule, settings.epochs)
        return train_phase(
            spark, phase, prepared_dir, checkpoints_dir, models_dir, schedule
        ).n_examples

    def run_score() -> int:
        incoming_df = spark.read.parquet(settings.incoming)
        final_model_dir = partition_path(models_dir, phase=phases[-1])
        return score_table(incoming_df, final_model_dir, f"{root}/predictions").count()

    stages = {"balance": run_balance, "split": run_split}
    for phase in phases:
        stages[f"prepare_{phase}"] = functools.partial(run_prepare, phase)
        stages[f"train_{phase}"] = functools.partial(run_train, phase)
    return stages | {"score": run_score}
