"""Streaming tests that restart the query for each micro-batch and force that batch to replay."""

import collections
import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import awkward, by_hand
from tests.by_hand import to_multiset, collect_dicts
from txnlab.functions.labels import LABELS
from txnlab.learning.model import Classifier, load_model, save_model
from txnlab.learning.trainer import Schedule, encode_examples, fit
from txnlab.operators.balancing import balance_classes
from txnlab.operators.labelling import with_label
from txnlab.schemas import CARD_COLUMNS, REQUEST_COLUMNS
from txnlab.session import shuffle_partitions
from txnlab.sources.datasets import read_dataset
from txnlab.sources.tables import read_stream
from txnlab.streaming.balancing import read_balanced_dataset, start_balancing
from txnlab.streaming.preparing import start_counting_labels, start_preparing
from txnlab.streaming.serving import (
    start_serving_requests,
    start_counting_requests,
    start_scoring,
)
from txnlab.streaming.sinks import STATE_PARTITIONS
from txnlab.streaming.training import read_predictions, start_training

CARDS = awkward.make_card_transactions()
CARD_BATCHES = [CARDS[300:], CARDS[:300]]
REQUESTS = [(i, None, body) for i, body in enumerate(awkward.make_request_bodies())]


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that runs a batch, deletes its commit to simulate a crash, and replays it."""
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    input_dir.mkdir()

    def run_and_replay(start_query, rows, columns=CARD_COLUMNS):
        batch_id = len(list(input_dir.iterdir()))
        pq.write_table(
            awkward.make_arrow_table(rows, columns), input_dir / f"{batch_id}.parquet"
        )
        start_query(
            read_stream(spark, str(input_dir), columns), str(output_dir)
        ).awaitTermination()
        for name in (str(batch_id), f".{batch_id}.crc"):
            (output_dir / "_progress" / "commits" / name).unlink()
        start_query(
            read_stream(spark, str(input_dir), columns), str(output_dir)
        ).awaitTermination()
        return str(output_dir)

    return run_and_replay


@pytest.fixture(scope="module")
def model_dir(spark, cards, tmp_path_factory):
    model_path = str(tmp_path_factory.mktemp("model"))
    initial_model = Classifier.untrained()
    examples = encode_examples(
        with_label(cards).filter(F.col("label").isin(*LABELS)), initial_model
    )
    save_model(
        spark, fit(initial_model, examples, Schedule(epochs=1)).model, model_path
    )
    return model_path


def test_examples_are_appended_exactly_once(spark, deliver):
    for rows in CARD_BATCHES:
        output_dir = deliver(start_preparing, rows)
    texts = [row.text for row in read_dataset(spark, output_dir).collect()]
    assert sorted(texts) == sorted(map(by_hand.build_example_text, CARDS))


def test_label_counts_update_after_each_batch(spark, deliver):
    expected = collections.Counter()
    for rows in CARD_BATCHES:
        expected.update(map(by_hand.label, rows))
        assert (
            dict(
                read_dataset(spark, deliver(start_counting_labels, rows), []).collect()
            )
            == expected
        )


def test_counting_limits_state_partitions_and_preserves_session_conf(spark, deliver):
    original_partitions = shuffle_partitions(spark)
    state_stores = Path(deliver(start_counting_labels, CARDS)).glob(
        "_progress/state/0/[0-9]*"
    )
    assert (
        len(list(state_stores))
        == STATE_PARTITIONS
        < original_partitions
        == shuffle_partitions(spark)
    )


def test_requests_are_counted_exactly_once(spark, deliver):
    for rows in (REQUESTS[:70], REQUESTS[70:]):
        output_dir = deliver(start_counting_requests, rows, REQUEST_COLUMNS)
    parsed = (by_hand.parse_request(body) for _, _, body in REQUESTS)
    counts = {
        (r.model, r.status): r.n_requests
        for r in read_dataset(spark, output_dir, []).collect()
    }
    assert counts == collections.Counter(
        (row["model"], row["status"]) for row in parsed
    )


def test_late_request_is_counted_and_rewrites_only_its_day_partition(spark, deliver):
    def make_requests(*days):
        return [(day, datetime.datetime(2025, 7, day, 12, 30), "{}") for day in days]

    output_dir = deliver(start_counting_requests, [], REQUEST_COLUMNS)
    assert read_dataset(spark, output_dir, []).count() == 0
    deliver(start_counting_requests, make_requests(1, 9), REQUEST_COLUMNS)
    other_partition_files = sorted(Path(output_dir).glob("day=2025-07-09/*"))
    deliver(start_counting_requests, make_requests(1, 1), REQUEST_COLUMNS)
    counts = {
        r.hour_start.day: r.n_requests
        for r in read_dataset(spark, output_dir, []).collect()
    }
    assert counts == {1: 3, 9: 1}
    assert (
        other_partition_files
        and sorted(Path(output_dir).glob("day=2025-07-09/*")) == other_partition_files
    )
    assert not Path(output_dir, "_progress/state").exists()


def test_stream_scoring_matches_batch_scoring(spark, cards, deliver, model_dir):
    for rows in CARD_BATCHES:
        output_dir = deliver(lambda df, path: start_scoring(df, model_dir, path), rows)
    expected_df = (
        load_model(spark, model_dir)
        .predict(cards)
        .select("transaction_id", "predicted")
    )
    assert to_multiset(read_dataset(spark, output_dir, []).collect()) == to_multiset(
        expected_df.collect()
    )


def test_responses_match_predictions_on_parsed_fields(spark, frame, deliver, model_dir):
    for rows in (REQUESTS[:70], REQUESTS[70:]):
        output_dir = deliver(
            lambda df, path: start_serving_requests(df, model_dir, path),
            rows,
            REQUEST_COLUMNS,
        )
    parsed = [by_hand.parse_request(body) for _, _, body in REQUESTS]
    scored_df = load_model(spark, model_dir).predict(
        frame(parsed, status="string", **CARD_COLUMNS)
    )
    expected = [
        row.predicted if row.status == "ok" else None for row in scored_df.collect()
    ]
    assert [
        row.predicted for row in sorted(read_dataset(spark, output_dir, []).collect())
    ] == expected


def test_balanced_dataset_updates_after_each_batch(spark, cards, deliver, at):
    with pytest.raises(FileNotFoundError, match="no delivery"):
        read_balanced_dataset(spark, at("out"))
    clean, fraud = (
        [row for row in CARDS if row["is_fraud"] == flag] for flag in (0, 1)
    )
    invalid = [row for row in CARDS if row["is_fraud"] not in (0, 1)]
    steps = [
        (invalid, {}),
        (clean[:20], {}),
        (fraud[:50], {0: 20, 1: 50}),
        (clean[20:] + fraud[50:], {0: len(fraud), 1: len(fraud)}),
    ]
    for rows, expected in steps:
        balanced_rows = read_balanced_dataset(
            spark, deliver(start_balancing, rows)
        ).collect()
        assert collections.Counter(row.is_fraud for row in balanced_rows) == expected
    assert to_multiset(balanced_rows) == to_multiset(
        balance_classes(cards, F.col("is_fraud"), ["transaction_id"]).collect()
    )


def test_each_batch_is_scored_then_trained_on_exactly_once(spark, deliver, caplog):
    caplog.set_level("INFO", "txnlab")
    valid_rows = awkward.make_card_transactions(dirt=0)
    for rows in (valid_rows[:300], valid_rows[300:]):
        output_dir = deliver(start_training, rows)
    assert caplog.text.count("Training on") == 2
    assert len(list(Path(output_dir, "models").glob("phase=*"))) == 2
    rows = collect_dicts(read_predictions(spark, output_dir))
    assert len(rows) == len(valid_rows)
    assert all((row["predicted"] is None) == (row["phase"] == 1) for row in rows)
    assert by_hand.quality([row for row in rows if row["phase"] == 2]) > 0.95
