import collections
import math
import operator

import numpy as np
import pytest

from tests import awkward, by_hand
from tests.by_hand import to_multiset, collect_dicts, quality
from txnlab.functions.labels import LABELS
from txnlab.learning.baseline import L2_PENALTY, fit_baseline
from txnlab.learning.model import load_model
from txnlab.operators.labelling import with_label
from txnlab.plans.text_phases import score_example_request
from txnlab.queries import learning, sampling, serving


@pytest.fixture(scope="module")
def classified(spark, data_dir):
    return collect_dicts(learning.train_classifier(spark, data_dir))


@pytest.fixture(scope="module")
def held_out(classified):
    return {
        row["transaction_id"]: row for row in classified if row["usage"] == "held_out"
    }


def test_classifier_is_evaluated_on_held_out_rows(
    spark, data_dir, classified, held_out
):
    split_rows = sampling.stratified_split(spark, data_dir).collect()
    last_phase_ids = {
        row.transaction_id
        for row in split_rows
        if row.phase == 3 and row.label in LABELS
    }
    assert held_out.keys() == last_phase_ids
    counts = collections.Counter(
        (row["usage"], row["label"] == "CLEAN") for row in classified
    )
    assert (
        counts["train", True] == counts["train", False] and counts["unused", False] == 0
    )
    assert all(
        (row["usage"] == "set_aside") != (row["label"] in LABELS) for row in classified
    )
    assert quality(held_out.values()) >= 0.85


def test_confusion_matrix_and_metrics(spark, data_dir, held_out):
    confusion = collections.Counter(
        (row["label"], row["predicted"]) for row in held_out.values()
    )
    n_actual, n_predicted = (
        collections.Counter(pair[axis] for pair in confusion.elements())
        for axis in (0, 1)
    )
    expected = [(a, b, confusion[a, b], n_actual[a]) for a in LABELS for b in LABELS]
    assert to_multiset(
        learning.evaluate_classifier(spark, data_dir).collect()
    ) == to_multiset(expected)

    metrics = {
        row.label: row for row in learning.classifier_metrics(spark, data_dir).collect()
    }
    assert metrics.keys() == set(LABELS)
    for label in ("CLEAN", "CARD_TESTING"):
        precision = confusion[label, label] / n_predicted[label]
        recall = confusion[label, label] / n_actual[label]
        f1 = 2 / (1 / precision + 1 / recall)
        assert metrics[label][-3:] == pytest.approx((precision, recall, f1))


def test_resumed_training_matches_uninterrupted_run(spark, data_dir, classified):
    rows = sorted(learning.resume_training(spark, data_dir).collect())
    expected = sorted(
        (r["transaction_id"], r["predicted"], r["predicted"]) for r in classified
    )
    assert [
        (row[0], row.predicted_straight, row.predicted_resumed) for row in rows
    ] == expected
    assert (rows[0].resumed_step, rows[0].total_steps) == (4, 9)


def test_step_log_is_continuous_across_attempts(spark, data_dir, classified):
    n_train = sum(row["usage"] == "train" for row in classified)
    rows_per_step = 4 * math.ceil(n_train / 160)
    steps_per_epoch = math.ceil(n_train / rows_per_step)
    total_steps = 3 * steps_per_epoch
    warmup_steps = math.ceil(3 * steps_per_epoch / 20)
    rows = sorted(learning.train_with_step_log(spark, data_dir).collect())
    assert [row.step for row in rows] == [*range(10, total_steps, 10), total_steps]
    for row in rows:
        epoch_index, step_index = divmod(row.step - 1, steps_per_epoch)
        n_seen = epoch_index * n_train + min((step_index + 1) * rows_per_step, n_train)
        learning_rate = (
            1
            + math.cos(
                math.pi * (row.step - 1 - warmup_steps) / (total_steps - warmup_steps)
            )
        ) / 2
        assert row[1:5] == (
            epoch_index + 1,
            1 + (row.step > 50),
            n_seen,
            pytest.approx(learning_rate),
        )
    assert 0 <= rows[-1].loss < rows[0].loss


def test_one_dollar_purchase_is_classified_as_card_testing(spark, data_dir):
    model = load_model(spark, learning.train_card_model(spark, data_dir)[1])
    assert score_example_request(spark, model).collect() == [
        ("ok", "CARD_TESTING", True)
    ]


def test_phased_models_generalise_without_forgetting(spark, data_dir, classified):
    rows = collect_dicts(learning.train_phased(spark, data_dir))
    assert len(rows) == len(classified)
    assert all(row["label"] in LABELS for row in rows if row["phase"])
    assert quality([row for row in rows if row["phase"] == 3], "predicted_2") >= 0.85
    assert quality([row for row in rows if row["phase"] == 1], "predicted_3") >= 0.85


def test_classifier_learns_labels_from_text_only(spark, data_dir, held_out):
    rows = collect_dicts(
        learning.train_text_classifier(spark, data_dir).filter("usage = 'held_out'")
    )
    assert {row["transaction_id"] for row in rows} == held_out.keys()
    assert quality(rows) >= 0.8


def test_experiments_select_best_schedule(spark, data_dir, held_out):
    rows = sorted(learning.training_experiments(spark, data_dir).collect())
    assert [row[:2] for row in rows] == [(2, 1), (2, 2), (2, 4), (3, 1), (3, 2), (3, 4)]
    assert [row for row in rows if row.is_best] == [
        max(rows, key=lambda row: row.quality)
    ]
    assert rows[3].n_held_out == len(held_out)
    assert rows[3].quality == pytest.approx(quality(held_out.values()))


def test_wallet_classifier_learns_fraud_flag(spark, either_dir):
    transfers = by_hand.read_table(either_dir, "wallet_transfers")
    class_sizes = collections.Counter(row["isfraud"] for row in transfers)
    rows = sorted(learning.train_wallet_classifier(spark, either_dir).collect())
    assert [row[:2] for row in rows] == [(0, 0), (0, 1), (1, 0), (1, 1)]
    assert all(
        row.n_class == class_sizes[row.isfraud] - class_sizes[row.isfraud] * 7 // 10
        for row in rows
    )
    assert (
        sum(row.n_rows / row.n_class for row in rows if row.isfraud == row.predicted)
        / 2
        >= 0.8
    )


def test_batch_and_stream_predictions_match(spark, data_dir):
    scored = collect_dicts(learning.score_batch(spark, data_dir))
    incoming = by_hand.read_table(data_dir, "incoming_transactions")
    get_key = operator.itemgetter("transaction_id", "received_at")
    assert to_multiset(map(get_key, scored)) == to_multiset(map(get_key, incoming))
    label_counts = collections.Counter(row["predicted"] for row in scored)
    assert len(label_counts) >= 4 and 0.7 < label_counts["CLEAN"] / len(scored) < 0.98
    assert to_multiset(
        collect_dicts(serving.score_stream(spark, data_dir))
    ) == to_multiset(scored)


def test_each_request_gets_exactly_one_response(spark, either_dir):
    requests = by_hand.read_table(either_dir, "score_requests")
    parsed = {row["request_id"]: by_hand.parse_request(row["body"]) for row in requests}
    responses = serving.serve_requests_stream(spark, either_dir).collect()
    expected = [
        (request_id, row["status"], row["transaction_id"])
        for request_id, row in parsed.items()
    ]
    assert to_multiset(row[:3] for row in responses) == to_multiset(expected)
    assert all(
        row.predicted in (LABELS if row.status == "ok" else [None]) for row in responses
    )


def reference_clean_probabilities(rows, penalty):
    def extract_features(row):
        categorical_cols = ("merchant_category", "merchant_country", "transaction_type")
        features = {"constant"} | {
            (name, row[name])
            for name in categorical_cols
            if by_hand.none_if_missing(row[name])
        }
        if row["amount"] is not None and 0 <= row["amount"] < math.inf:
            features.add(("band", math.frexp(row["amount"] + 1)[1]))
        return features

    feature_sets = [extract_features(row) for row in rows]
    one_hot_labels = np.array(
        [[by_hand.label(row) == label for label in LABELS] for row in rows]
    )
    train_mask = one_hot_labels.any(axis=1)
    vocabulary = set().union(
        *(
            features
            for features, is_train in zip(feature_sets, train_mask, strict=True)
            if is_train
        )
    )
    design_matrix = np.array(
        [[name in features for name in vocabulary] for features in feature_sets], float
    )
    x, y, weights = (
        design_matrix[train_mask],
        one_hot_labels[train_mask],
        np.zeros((len(LABELS), len(vocabulary))),
    )

    def predict_proba(inputs):
        exp_logits = np.exp(inputs @ weights.T)
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    for _ in range(25):
        p, classes = predict_proba(x), range(len(LABELS))
        gradient = (p - y).T @ x / len(x) + 2 * penalty * weights
        blocks = [
            [x.T * (p[:, a] * ((a == b) - p[:, b])) @ x for b in classes]
            for a in classes
        ]
        hessian = np.block(blocks) / len(x) + 2 * penalty * np.eye(weights.size)
        newton_step = np.linalg.solve(hessian, gradient.ravel()).reshape(weights.shape)
        weights -= newton_step / max(np.abs(newton_step).max(), 1)
    assert np.abs(gradient).max() < 1e-12
    transaction_ids = [row["transaction_id"] for row in rows]
    return dict(zip(transaction_ids, predict_proba(design_matrix)[:, 0], strict=True))


def test_baseline_converges_to_reference_optimum(spark, either_dir):
    rows = by_hand.read_table(either_dir, "card_transactions")
    expected = reference_clean_probabilities(rows, L2_PENALTY)
    actual_df = learning.softmax_baseline(spark, either_dir).select(
        "transaction_id", "p_clean"
    )
    assert dict(actual_df.collect()) == pytest.approx(expected, abs=1e-6)


def test_baseline_with_distributed_loss_matches_reference(cards):
    labelled_df = with_label(cards)
    scored_df = fit_baseline(labelled_df, max_local=0).with_probability(
        labelled_df, "p"
    )
    expected = reference_clean_probabilities(
        awkward.make_card_transactions(), L2_PENALTY
    )
    assert dict(scored_df.select("transaction_id", "p").collect()) == pytest.approx(
        expected, abs=1e-6
    )
