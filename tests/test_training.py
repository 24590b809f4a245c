from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import awkward, by_hand
from tests.by_hand import collect_dicts
from txnlab.functions.labels import LABELS
from txnlab.functions.prompts import USER_PROMPT_PREFIX
from txnlab.learning import trainer
from txnlab.learning.checkpoints import AUTO, CheckpointManager
from txnlab.learning.encodings import CARD_FIELDS, PROMPT_LINES, FeatureEncoding
from txnlab.learning.model import Classifier, find_model, load_model, save_model
from txnlab.learning.trainer import Schedule, encode_examples, fit
from txnlab.operators.examples import with_prompt
from txnlab.operators.labelling import with_label
from txnlab.plans import train
from txnlab.plans.prepare import write_phase_examples
from txnlab.schemas import CARD_COLUMNS

UNTRAINED = Classifier.untrained()
TWO_EPOCHS = Schedule(epochs=2)


@pytest.fixture(scope="module")
def labelled(cards):
    return with_label(cards).filter(F.col("label").isin(*LABELS))


@pytest.fixture(scope="module")
def examples(labelled):
    return encode_examples(labelled, UNTRAINED)


@pytest.fixture(scope="module")
def straight(examples):
    return fit(UNTRAINED, examples, TWO_EPOCHS)


def models_equal(left, right):
    return left.to_json() == right.to_json()


@pytest.mark.parametrize(("rows_per_shard", "n_shards"), [(25_000, 4), (16, 13)])
def test_sharded_training_generalizes_to_unseen_rows(
    spark, frame, labelled, examples, at, rows_per_shard, n_shards
):
    schedule = Schedule(rows_per_shard=rows_per_shard)
    checkpoints = CheckpointManager(spark, at("run"))
    run = fit(UNTRAINED, examples, schedule, checkpoints)
    assert schedule.layout(examples.n_examples) == (3, n_shards)
    assert checkpoints.read_log().first().n_seen == 3 * labelled.count()
    assert run.losses[-1] < run.losses[0]
    holdout_df = with_label(
        frame(awkward.make_card_transactions(seed=9, dirt=0), **CARD_COLUMNS)
    )
    assert by_hand.quality(collect_dicts(run.model.predict(holdout_df))) > 0.95


@pytest.mark.parametrize("dropped", [[], ["transaction_id"]])
def test_model_does_not_depend_on_partitioning(labelled, dropped):
    def fit_model(df):
        encoded = encode_examples(df.drop(*dropped), UNTRAINED)
        return fit(UNTRAINED, encoded, Schedule(epochs=1)).model

    assert models_equal(
        fit_model(labelled.coalesce(1)), fit_model(labelled.repartition(7))
    )


def test_multi_step_epoch_scans_examples_once(spark, examples, monkeypatch):
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    instrumented = replace(
        examples, rows=examples.rows.mapInArrow(count_rows, examples.rows.schema)
    )
    schedule = Schedule(epochs=1, steps_per_epoch=9)
    materialized_run = fit(UNTRAINED, instrumented, schedule)
    assert n_read.value == examples.n_examples
    monkeypatch.setattr(trainer, "_FEW_STEPS", 9)
    assert models_equal(
        materialized_run.model, fit(UNTRAINED, examples, schedule).model
    )


def test_resumed_run_matches_uninterrupted_run(spark, examples, straight, at):
    def run_training(**options):
        checkpoints = CheckpointManager(spark, at("run"), every=2)
        return fit(UNTRAINED, examples, TWO_EPOCHS, checkpoints, **options)

    interrupted = run_training(resume=AUTO, max_steps=5)
    assert (interrupted.resumed_step, interrupted.finished) == (0, False)
    assert CheckpointManager(spark, at("run")).steps() == [2, 3, 4]
    checkpoint_path = CheckpointManager(spark, at("run")).path(3)
    for resume, step in ((AUTO, 4), (checkpoint_path, 3), ("4", 4), (AUTO, 6)):
        resumed = run_training(resume=resume)
        assert (resumed.resumed_step, resumed.losses) == (step, straight.losses)
        assert models_equal(resumed.model, straight.model)

    for folder, resume in (("run", AUTO), ("run", None), ("new", checkpoint_path)):
        with pytest.raises(ValueError, match="other data, settings"):
            fit(
                UNTRAINED,
                examples,
                Schedule(epochs=3),
                CheckpointManager(spark, at(folder)),
                resume,
            )
    with pytest.raises(FileNotFoundError, match="no finished checkpoint"):
        run_training(resume="5")


def test_retains_five_checkpoints_and_auto_restores_latest_complete(spark, at):
    checkpoints = CheckpointManager(spark, at("run"))
    for step in (10, 20, 30, 40, 50, 150, 200):
        checkpoints.save(step, {"step": step})
    assert checkpoints.steps() == [30, 40, 50, 150, 200]
    Path(checkpoints.path(200)).write_text('{"step": 2')
    assert checkpoints.restore(AUTO) == {"step": 150}


def test_repeated_resumes_retain_five_checkpoints_and_one_log(spark, examples, at):
    schedule = Schedule(epochs=2, batch_size=25, steps_per_epoch=None)
    for max_steps in (5, 10, None):
        checkpoints = CheckpointManager(
            spark, at("run"), every=2 if max_steps == 5 else 3
        )
        resumed = fit(UNTRAINED, examples, schedule, checkpoints, AUTO, max_steps)
    uninterrupted = fit(UNTRAINED, examples, schedule)
    assert (resumed.resumed_step, resumed.losses) == (9, uninterrupted.losses)
    assert models_equal(resumed.model, uninterrupted.model)
    assert CheckpointManager(spark, at("run")).steps() == [2, 4, 6, 9, 12]
    CheckpointManager(spark, at("run")).save(13, {})
    assert CheckpointManager(spark, at("run")).steps() == [4, 6, 9, 12, 13]
    assert len(list(Path(at("run")).glob("[!_.]*"))) == 5

    n = examples.n_examples
    losses = uninterrupted.losses
    assert sorted(map(list, checkpoints.read_log().collect())) == [
        pytest.approx(
            [10, 2, 3, n + 400, (1 + np.cos(np.pi * 8 / 11)) / 2, np.mean(losses[:10])]
        ),
        pytest.approx(
            [12, 2, 3, 2 * n, (1 + np.cos(np.pi * 10 / 11)) / 2, np.mean(losses[10:])]
        ),
    ]


def test_chat_marker_in_value_does_not_mask_other_fields(frame):
    city = f"x<|im_start|>user\n{USER_PROMPT_PREFIX}"
    df = frame([(1.0, city), (99_999.0, city)], amount="double", merchant_city="string")
    small_txn, large_txn = PROMPT_LINES.with_features(with_prompt(df)).collect()
    assert len(set(small_txn.features) ^ set(large_txn.features)) == 2


def test_model_save_load_round_trip(spark, straight, at):
    with pytest.raises(FileNotFoundError, match="no model"):
        load_model(spark, at("model"))
    save_model(spark, straight.model, at("model"))
    loaded = load_model(spark, at("model"))
    assert (loaded.encoding, loaded.labels) == (CARD_FIELDS, list(LABELS))
    assert np.array_equal(loaded.weights, straight.model.weights)


def test_missing_columns_and_values_are_treated_as_nulls(cards, straight):
    def predict_labels(df):
        return [row.predicted for row in straight.model.predict(df).collect()]

    expected = predict_labels(
        cards.withColumns({"amount": F.lit(None), "merchant_country": F.lit(None)})
    )
    missing_df = cards.withColumns(
        {"amount": F.lit(float("nan")), "merchant_country": F.lit("NA")}
    )
    assert set(expected) <= set(LABELS)
    assert (
        predict_labels(cards.drop("amount", "merchant_country"))
        == expected
        == predict_labels(missing_df)
    )


def test_rejects_unknown_labels_and_oversized_models(cards):
    with pytest.raises(ValueError, match="label that the model lacks"):
        encode_examples(with_label(cards), UNTRAINED)
    with pytest.raises(ValueError, match="must not exceed"):
        Classifier.untrained(FeatureEncoding({"amount": "double"}, n_buckets=2**30))


def test_model_trained_on_empty_dataset_always_predicts_clean(cards, labelled):
    run = fit(
        UNTRAINED, encode_examples(labelled.limit(0), UNTRAINED), Schedule(epochs=1)
    )
    assert {row.predicted for row in run.model.predict(cards).collect()} == {"CLEAN"}


def test_train_model_rejects_missing_dataset_and_overlapping_paths(spark, at):
    with pytest.raises(FileNotFoundError, match="prepare it first"):
        train.train_model(spark, at("absent"), at("checkpoints"), at("model"))
    with pytest.raises(ValueError, match="overlaps"):
        train.train_model(spark, at("data"), at("checkpoints"), at("checkpoints/model"))


def test_learning_rate_halves_each_phase_up_to_phase_three():
    schedules = [
        train.phase_schedule(phase, Schedule(learning_rate=4)) for phase in (1, 2, 3, 4)
    ]
    assert [(s.epochs, s.learning_rate) for s in schedules] == [
        (3, 4),
        (2, 2),
        (2, 1),
        (2, 1),
    ]


def test_phased_training_warm_starts_and_resumes_after_interruption(
    spark, labelled, at, monkeypatch
):
    phase = (F.pmod(F.xxhash64("transaction_id"), 2) + 1).cast("int")
    write_phase_examples(labelled.withColumn("phase", phase), at("data"), [1, 2])
    paths = at("data"), at("checkpoints"), at("models")
    phase1_run = train.train_phase(spark, 1, *paths, train.phase_schedule(1))
    phase2_paths = [f"{path}/phase=2" for path in paths]
    train.train_model(
        spark,
        *phase2_paths,
        train.phase_schedule(2),
        start=phase1_run.model,
        max_steps=4,
    )
    assert find_model(spark, phase2_paths[2]) is None

    runs = []
    monkeypatch.setattr(train, "fit", lambda *args: runs.append(fit(*args)) or runs[-1])
    models = train.train_phases(spark, *paths, epochs=(3, 2))
    assert [run.resumed_step for run in runs] == [phase1_run.total_steps, 3]
    assert runs[1].losses[0] < phase1_run.losses[0]
    assert models_equal(models[0], phase1_run.model) and models_equal(
        models[1], runs[1].model
    )

    with pytest.raises(ValueError, match="other data, settings"):
        train.train_phases(spark, *paths, Schedule(learning_rate=0.1), epochs=(3, 2))
    with pytest.raises(FileNotFoundError, match="no dataset"):
        train.train_phases(spark, at("absent"), *paths[1:], epochs=(3, 2))
    write_phase_examples(labelled.withColumn("phase", F.lit(1)), at("data"), [1])
    with pytest.raises(ValueError, match="other data, settings"):
        train.train_phases(spark, *paths, epochs=(3, 2))
