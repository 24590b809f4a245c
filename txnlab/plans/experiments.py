"""Hyperparameter grid search over training data that is prepared and encoded only once."""

import itertools
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlab.learning.evaluation import quality
from txnlab.learning.model import Classifier, predict_with_models, save_model
from txnlab.learning.trainer import LEARNING_RATE, Schedule, encode_examples, fit
from txnlab.plans.train import load_examples
from txnlab.sources.outputs import require_disjoint_paths

_CONCURRENT_RUNS = 6


def compare_schedules(
    spark: SparkSession,
    train_path: str,
    validation_path: str,
    model_dir: str,
    epochs: Sequence[int] = (2, 3),
    rate_divisors: Sequence[int] = (1, 2, 4),
    learning_rate: float = LEARNING_RATE,
) -> DataFrame:
    """Train a model from scratch for each epoch count and learning rate, and save the best.

    Returns one row per model with its ``quality`` on the validation set and an ``is_best`` flag.
    Ties are broken by fewest epochs, then by highest learning rate.
    """
    require_disjoint_paths(spark, model_dir, train_path, validation_path)
    initial_model = Classifier.untrained()
    validation_df = load_examples(spark, validation_path, initial_model)
    examples = encode_examples(
        load_examples(spark, train_path, initial_model), initial_model
    )
    param_grid = sorted(itertools.product(epochs, rate_divisors))

    @inheritable_thread_target(spark)
    def train_candidate(n_epochs: int, divisor: int) -> Classifier:
        return fit(
            initial_model, examples, Schedule(n_epochs, learning_rate / divisor)
        ).model

    with ThreadPoolExecutor(_CONCURRENT_RUNS) as pool:
        futures = [pool.submit(train_candidate, *params) for params in param_grid]
    models = {f"predicted_{i}": future.result() for i, future in enumerate(futures)}

    metric_exprs = (quality(F.col("label"), F.col(name)) for name in models)
    n_held_out, *scores = (
        predict_with_models(validation_df, models)
        .agg(F.count("*"), *metric_exprs)
        .first()
    )
    best_index = scores.index(max(scores))
    save_model(spark, models[f"predicted_{best_index}"], model_dir)

    results = [
        {
            "epochs": n_epochs,
            "rate_divisor": divisor,
            "n_train": examples.n_examples,
            "n_held_out": n_held_out,
            "quality": scores[i],
            "is_best": i == best_index,
        }
        for i, (n_epochs, divisor) in enumerate(param_grid)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(results),
        "epochs int, rate_divisor int, n_train bigint, n_held_out bigint, quality double, "
        "is_best boolean",
    )
