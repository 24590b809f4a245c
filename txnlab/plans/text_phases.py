"""Phased training on texts rendered with a custom chat template, which is saved with each model.

All outputs are written under one root directory::

    transactions/  prepared/phase=N/  checkpoints/phase=N/  models/phase=N/  _reports/
"""

import json
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlab.functions.prompts import (
    USER_PROMPT_SUFFIX,
    USER_PROMPT_PREFIX,
    ChatTemplate,
)
from txnlab.functions.requests import MAX_ANSWER_TOKENS, TEMPERATURE
from txnlab.learning.encodings import PROMPT_LINES
from txnlab.learning.model import Classifier, load_model, predict_with_models
from txnlab.learning.trainer import SCHEDULE, Schedule
from txnlab.operators.batching import PHASE_EPOCHS
from txnlab.operators.examples import with_prompt
from txnlab.operators.labelling import with_label
from txnlab.operators.splitting import DEFAULT_RATIOS, balance_and_split, phase_numbers
from txnlab.plans.prepare import read_labelled_csv, write_phase_examples
from txnlab.plans.reports import store_report
from txnlab.plans.score import answer_requests
from txnlab.plans.train import phase_schedule, train_phase
from txnlab.schemas import TRANSACTION_KEY, require_columns
from txnlab.sources import filesystem
from txnlab.sources.datasets import read_dataset, write_dataset
from txnlab.sources.outputs import partition_path, require_disjoint_paths
from txnlab.sources.workspace import temp_parquet_table

# A synthetic one-dollar payment that a well-trained model should classify as card testing.
EXAMPLE_ANSWER = "CARD_TESTING"
_EXAMPLE_QUESTION = f"""{USER_PROMPT_PREFIX}

  Transaction ID   : TXN000000001
  Timestamp        : 2025-06-08T19:00:46+00:00
  Customer ID      : CUST0078936
  Merchant Category: electronics
  Transaction Type : purchase
  Amount (USD)     : 1.00
  Merchant Country : RU
  Card ID          : CARD0000001-9

{USER_PROMPT_SUFFIX}"""

EXAMPLE_REQUEST = json.dumps(
    {
        "model": "models/final",
        "messages": [
            {
                "role": "system",
                "content": "You are a Senior Financial Forensic Analyst...",
            },
            {"role": "user", "content": _EXAMPLE_QUESTION},
        ],
        "max_tokens": MAX_ANSWER_TOKENS,
        "temperature": TEMPERATURE,
    },
    indent=2,
)


def train_phases_on_texts(
    spark: SparkSession,
    source: str,
    template: ChatTemplate | None,
    root: str,
    first: Schedule = SCHEDULE,
    ratios: Sequence[float] = DEFAULT_RATIOS,
    epochs: Sequence[int] = PHASE_EPOCHS,
) -> list[Classifier]:
    """Balance and split a CSV, prepare and train each phase, and return the saved models.

    Only the first phase uses ``template`` directly. Later phases inherit it from the previous
    model, so the text format always matches what the model was trained on. The ``example`` report
    records the final model's prediction for ``EXAMPLE_REQUEST``. An interrupted run resumes where
    it left off.
    """
    if template is None:
        raise ValueError("there is no chat template to prepare the texts in")
    if len(epochs) != len(phase_numbers(ratios)):
        raise ValueError("give one number of epochs for each ratio")
    require_disjoint_paths(spark, root, source)
    transactions_df = read_labelled_csv(spark, source)
    require_columns(transactions_df, TRANSACTION_KEY, source)
    models = [Classifier.untrained(PROMPT_LINES, template=template)]
    _register_run_settings(
        spark, root, repr((source, template, first, list(ratios), list(epochs)))
    )
    with temp_parquet_table(transactions_df) as staged_df:
        phased_df = balance_and_split(with_label(staged_df), ratios, first.seed)
        write_dataset(phased_df, f"{root}/transactions")

    phased_df = read_dataset(spark, f"{root}/transactions", required=())
    output_dirs = [f"{root}/{name}" for name in ("prepared", "checkpoints", "models")]
    for phase in phase_numbers(ratios):
        write_phase_examples(phased_df, output_dirs[0], [phase], models[-1].template)
        train_phase(
            spark, phase, *output_dirs, phase_schedule(phase, first, epochs), models[0]
        )
        models.append(load_model(spark, partition_path(output_dirs[-1], phase=phase)))
    store_report(
        score_example_request(spark, models[-1]), root, "example", ["predicted"]
    )
    return models[1:]


def review_run(
    spark: SparkSession, root: str, models: Mapping[str, Classifier]
) -> DataFrame:
    """Return each transaction's ``label``, ``phase``, stored ``text``, ``prompt`` and predictions.

    ``phase`` and ``text`` are null for transactions dropped by balancing.
    """
    texts_df = read_dataset(spark, f"{root}/prepared").select(*TRANSACTION_KEY, "text")
    transactions_df = read_dataset(spark, f"{root}/transactions", required=())
    joined_df = transactions_df.join(texts_df, list(TRANSACTION_KEY), "left")
    prompts_df = with_prompt(joined_df, next(iter(models.values())).template)
    output_cols = [*TRANSACTION_KEY, "label", "phase", "text", "prompt"]
    return predict_with_models(prompts_df.select(output_cols), models)


def score_example_request(spark: SparkSession, model: Classifier) -> DataFrame:
    """Score ``EXAMPLE_REQUEST`` and flag whether the prediction matches ``EXAMPLE_ANSWER``."""
    request_df = spark.createDataFrame(
        pa.table({"request_id": [1], "body": [EXAMPLE_REQUEST]})
    )
    is_expected = (F.col("predicted") == EXAMPLE_ANSWER).alias("is_expected")
    return answer_requests(request_df, model).select("status", "predicted", is_expected)


def _register_run_settings(spark: SparkSession, root: str, settings: str) -> None:
    path = f"{root}/_settings.json"
    if filesystem.read_json(spark, path) not in (None, {"settings": settings}):
        raise ValueError(f"{root} had other settings; start again in a new root")
    filesystem.write_json(spark, path, {"settings": settings})
