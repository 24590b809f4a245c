"""The arithmetic of softmax regression that a task does on its own rows."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Tasks get this module's code along with their data, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def log_softmax(scores: np.ndarray) -> np.ndarray:
    """The logarithm of the softmax of each row of scores."""
    shifted = scores - scores.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def weights_of(
    wanted: np.ndarray, buckets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """The rows of ``weights`` for the ``wanted`` buckets, which are zero if never trained."""
    places = np.searchsorted(buckets, wanted)
    known = np.append(buckets, -1)[places] == wanted
    found = np.zeros((len(wanted), weights.shape[1]))
    found[known] = weights[places[known]]
    return found


def predict_classes(
    features: pa.ListArray, buckets: np.ndarray, weights: np.ndarray
) -> pa.Array:
    """The index of each row's highest-scoring class; the first one if they tie."""
    used, slots, starts = _unpack_features(features)
    by_class = weights_of(used, buckets, weights).T
    scores = [
        np.add.reduceat(class_weights[slots], starts[:-1]) for class_weights in by_class
    ]
    return pa.array(np.argmax(scores, axis=0), pa.int32())


def warmup_cosine_factor(steps_done: np.ndarray | int, n_steps: int) -> np.ndarray:
    """The share of the peak rate: it rises for a twentieth of the run, then falls as a cosine."""
    warm_up = -(-n_steps // 20)
    falling = (
        1 + np.cos(np.pi * (steps_done - warm_up) / max(n_steps - warm_up, 1))
    ) / 2
    return np.where(steps_done < warm_up, steps_done / warm_up, falling)


def run_minibatch_sgd(
    features: pa.ListArray,
    targets: np.ndarray,
    buckets: np.ndarray,
    weights: np.ndarray,
    rates: np.ndarray,
    batch_size: int,
) -> tuple[np.ndarray, np.ndarray, float]:
    """One pass of mini-batch gradient descent over the rows in order, each with its own rate.

    Returns the buckets that the rows use, how their weights changed, and the summed loss.
    """
    used, slots, starts = _unpack_features(features)
    before = weights_of(used, buckets, weights)
    after = before.copy()
    cells = np.arange(after.size).reshape(after.shape)
    row_of = np.repeat(np.arange(len(targets)), np.diff(starts))

    # A feature moves by the mean gradient of the batch's rows that have it. Rare features then
    # learn as fast as common ones, and common ones cannot overshoot.
    in_batch = row_of // batch_size * len(used) + slots
    _, which, sharers = np.unique(in_batch, return_inverse=True, return_counts=True)
    strides = rates[row_of] / sharers[which]

    loss = 0.0
    for first in range(0, len(targets), batch_size):
        bounds = starts[first : first + batch_size + 1]
        span = slice(bounds[0], bounds[-1])
        logs = log_softmax(np.add.reduceat(after[slots[span]], bounds[:-1] - bounds[0]))
        truth = np.arange(len(logs)), targets[first : first + batch_size]
        loss -= logs[truth].sum()
        errors = np.exp(logs)
        errors[truth] -= 1
        moves = strides[span, None] * errors[row_of[span] - first]
        # NumPy scatters several times faster into a flat array.
        np.subtract.at(after.ravel(), cells[slots[span]].ravel(), moves.ravel())
    return used, after - before, loss


def one_hot_indices(values: list[pa.Array], vocabularies: list[pa.Array]) -> np.ndarray:
    """For each row, the weights that it sets: the constant's, then one for each column.

    Slot 0 is the constant's. A value outside its column's vocabulary gets slot -1.
    """
    slots = [np.zeros(len(values[0]), np.int64)]
    first = 1
    for column, vocabulary in zip(values, vocabularies, strict=True):
        place = pc.index_in(column, vocabulary).fill_null(-1).to_numpy()
        slots.append(np.where(place < 0, -1, first + place))
        first += len(vocabulary)
    return np.stack(slots, axis=1)


def one_hot_log_probabilities(slots: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The log-probability of each class for rows given as :func:`indicator_slots`."""
    padded = np.vstack([weights, np.zeros(weights.shape[1])])
    return log_softmax(padded[slots].sum(axis=1))


def one_hot_loss(
    slots: np.ndarray, counts: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """The summed loss and its gradient, where ``counts`` says how often each row has each class."""
    logs = one_hot_log_probabilities(slots, weights)
    errors = np.exp(logs) * counts.sum(axis=1, keepdims=True) - counts
    gradient = np.zeros((len(weights) + 1, weights.shape[1]))
    np.add.at(gradient, slots, errors[:, None, :])
    return -(counts * logs).sum(), gradient[:-1]


def _unpack_features(
    features: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct buckets, each feature's place among them, and where each row starts."""
    encoded = features.flatten().dictionary_encode()
    starts = features.offsets.to_numpy()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy(), starts - starts[0]
