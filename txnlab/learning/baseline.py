"""A linear baseline with a unique optimum: ridge softmax regression, fitted to convergence.

All features are one-hot encoded, so the loss depends only on the label counts for each combination
of values. These are aggregated in a single scan, and fitting never rereads the transactions.

MLlib's ``LogisticRegression`` has a different optimum: it does not regularise the intercept, and it
assigns zero weight to constant features.
"""

import collections
import contextlib
import dataclasses
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlab.functions.labels import CLEAN, LABELS
from txnlab.functions.values import text_or_null
from txnlab.learning.softmax import (
    one_hot_log_probabilities,
    one_hot_loss,
    one_hot_indices,
)
from txnlab.operators.lookups import collect_if_small
from txnlab.sources.workspace import checkpoint_eagerly

L2_PENALTY = 0.0005

# Up to this many combinations, computing the loss on the driver is faster than scheduling a job.
MAX_LOCAL_COMBINATIONS = 100_000

_TOLERANCE = 1e-9
_MAX_ITERATIONS = 2_000
_MAX_LINE_SEARCH_STEPS = 40
_HISTORY_SIZE = 20

# A step must achieve this fraction of the decrease predicted by the gradient, allowing for
# round-off error in the summed loss.
_ARMIJO_COEFFICIENT = 1e-4
_ROUNDOFF_TOLERANCE = 1e-13

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def _indicator_columns() -> dict[str, Column]:
    categorical_columns = ("merchant_category", "merchant_country", "transaction_type")
    amount = F.col("amount")
    # Floating-point log2 can put the band off by one near a power of two, so verify it.
    rounded_log = F.rint(F.log2(amount + 1))
    band = F.when(F.pow(2.0, rounded_log) <= amount + 1, rounded_log).otherwise(
        rounded_log - 1
    )
    is_valid_amount = (amount >= 0) & (amount < float("inf"))
    return {name: text_or_null(F.col(name)) for name in categorical_columns} | {
        "amount_band": F.when(is_valid_amount, band.cast("int")).cast("string")
    }


@dataclasses.dataclass(frozen=True, eq=False)
class Baseline:
    """A fitted model: per-column vocabularies and a weight row for the intercept and each value."""

    vocabularies: list[pa.Array]
    weights: np.ndarray

    def with_probability(
        self, df: DataFrame, output_col: str, label: str = CLEAN
    ) -> DataFrame:
        """Add each row's probability of ``label``. Missing and unseen values are ignored."""
        broadcast_model = df.sparkSession.sparkContext.broadcast(
            (self.vocabularies, self.weights)
        )
        label_index = LABELS.index(label)

        @F.arrow_udf("double")
        def predict_probability(*values: pa.Array) -> pa.Array:
            vocabularies, weights = broadcast_model.value
            log_probs = one_hot_log_probabilities(
                one_hot_indices(values, vocabularies), weights
            )
            return pa.array(np.exp(log_probs[:, label_index]))

        return df.withColumn(
            output_col, predict_probability(*_indicator_columns().values())
        )


def fit_baseline(
    labelled_df: DataFrame,
    penalty: float = L2_PENALTY,
    max_local: int = MAX_LOCAL_COMBINATIONS,
) -> Baseline:
    """Fit by minimising mean log loss plus ``penalty`` times the sum of all squared weights.

    Rows whose label is not in ``LABELS`` are excluded.
    """
    columns = _indicator_columns()
    label_counts = F.array(*(F.count_if(F.col("label") == label) for label in LABELS))
    valid_df = labelled_df.filter(F.col("label").isin(*LABELS)).withColumns(columns)
    combinations = checkpoint_eagerly(
        valid_df.groupBy(*columns).agg(label_counts.alias("counts"))
    )
    n_rows, vocabularies, frequencies = _collect_feature_stats(
        combinations, list(columns)
    )
    curvature = np.repeat(
        frequencies[:, None] / len(LABELS) + 2 * penalty, len(LABELS), axis=1
    )

    with _loss_objective(combinations, vocabularies, max_local) as compute_total_loss:

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = compute_total_loss(weights)
            regularised_loss = loss / n_rows + penalty * (weights**2).sum()
            return regularised_loss, gradient / n_rows + 2 * penalty * weights

        return Baseline(vocabularies, _minimise(objective, curvature))


def _collect_feature_stats(
    combinations: DataFrame, names: list[str]
) -> tuple[int, list[pa.Array], np.ndarray]:
    """Return the row count, each column's vocabulary, and each feature's relative frequency."""
    unpivoted_df = combinations.unpivot(["counts"], names, "name", "value")
    row_count = F.sum(
        F.aggregate("counts", F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    )
    value_counts = collect_if_small(
        unpivoted_df.groupBy("name", "value").agg(row_count.alias("n"))
    )
    if value_counts is None:
        raise ValueError(
            "too many distinct values for one weight each; use a hashed encoding"
        )

    # Every row is counted once per column, even where its value is null.
    n_rows = max((pc.sum(value_counts["n"]).as_py() or 0) // len(names), 1)
    non_null_counts = value_counts.drop_null().sort_by("value")
    counts_by_column = [
        non_null_counts.filter(pc.field("name") == name) for name in names
    ]
    frequencies = (
        np.concatenate(
            [[n_rows], *(counts["n"].to_numpy() for counts in counts_by_column)]
        )
        / n_rows
    )
    return (
        n_rows,
        [counts["value"].combine_chunks() for counts in counts_by_column],
        frequencies,
    )


@contextlib.contextmanager
def _loss_objective(
    combinations: DataFrame, vocabularies: list[pa.Array], max_local: int
) -> Iterator[Objective]:
    """Yield a function that computes the total loss and gradient over all combinations.

    It runs on the driver if the data is small enough to collect, and as a Spark job otherwise.
    """

    def to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
        return pc.list_flatten(list_array).to_numpy().reshape(-1, width)

    n_labels = len(LABELS)
    indices_per_row = len(vocabularies) + 1
    local_table = collect_if_small(combinations, max_local)
    if local_table is not None:
        indices = one_hot_indices(local_table.columns[:-1], vocabularies)
        counts = to_matrix(local_table["counts"], n_labels)
        yield lambda weights: one_hot_loss(indices, counts, weights)
        return

    sc = combinations.sparkSession.sparkContext
    broadcast_vocabularies = sc.broadcast(vocabularies)

    @F.arrow_udf("array<bigint>")
    def encode_features(*values: pa.Array) -> pa.Array:
        indices = one_hot_indices(values, broadcast_vocabularies.value).ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, len(indices) + 1, indices_per_row), indices
        )

    def compute_distributed_loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        broadcast_weights = sc.broadcast(weights)

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(broadcast_weights.value.size + 1)
            for batch in batches:
                inputs = to_matrix(batch["slots"], indices_per_row), to_matrix(
                    batch["counts"], n_labels
                )
                loss, gradient = one_hot_loss(*inputs, broadcast_weights.value)
                sums += np.append(gradient, loss)
            nonzero_indices = np.flatnonzero(sums)
            yield pa.record_batch(
                {"cell": nonzero_indices, "sum": sums[nonzero_indices]}
            )

        partial_sums_df = encoded_df.mapInArrow(
            aggregate_partition, "cell bigint, sum double"
        )
        totals = (
            partial_sums_df.groupBy("cell").agg(F.sum("sum").alias("sum")).toArrow()
        )
        broadcast_weights.destroy()
        sums = np.zeros(weights.size + 1)
        sums[totals["cell"].to_numpy()] = totals["sum"].to_numpy()
        return sums[-1], sums[:-1].reshape(weights.shape)

    # Persist so that values are encoded only once. If an executor is lost, its partitions are
    # recomputed from the checkpoint.
    encoded_df = combinations.select(
        encode_features(*combinations.columns[:-1]).alias("slots"), "counts"
    )
    encoded_df.persist()
    try:
        yield compute_distributed_loss
    finally:
        encoded_df.unpersist()


def _minimise(objective: Objective, curvature: np.ndarray) -> np.ndarray:
    """Minimise ``objective`` with L-BFGS, starting from zero weights.

    Preconditioning by the approximate ``curvature`` lets rare features converge as fast as common
    ones.
    """
    weights = np.zeros_like(curvature)
    loss, gradient = objective(weights)
    history = collections.deque(maxlen=_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        if np.abs(gradient).max() < _TOLERANCE:
            return weights
        step = -_newton_direction(gradient, curvature, history)
        for _ in range(_MAX_LINE_SEARCH_STEPS):
            new_loss, new_gradient = objective(weights + step)
            if (
                new_loss
                <= loss
                + _ARMIJO_COEFFICIENT * np.vdot(gradient, step)
                + _ROUNDOFF_TOLERANCE
            ):
                break
            step /= 2
        else:
            raise RuntimeError("the baseline found no move that lowers its loss")
        history.append((step, new_gradient - gradient))
        weights = weights + step
        loss = new_loss
        gradient = new_gradient
    raise RuntimeError(f"the baseline did not converge in {_MAX_ITERATIONS} iterations")


def _newton_direction(
    gradient: np.ndarray,
    curvature: np.ndarray,
    history: Sequence[tuple[np.ndarray, np.ndarray]],
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(np.vdot(step, direction) / np.vdot(step, grad_delta))
        direction -= alphas[-1] * grad_delta
    direction /= curvature
    if history:
        step, grad_delta = history[-1]
        direction *= np.vdot(step, grad_delta) / np.vdot(
            grad_delta, grad_delta / curvature
        )
    for step, grad_delta in history:
        direction += (
            alphas.pop() - np.vdot(grad_delta, direction) / np.vdot(step, grad_delta)
        ) * step
    return direction
