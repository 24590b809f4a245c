"""Tests for the physical plan properties that determine whether a query scales."""

import re

import pytest

from txnlab.functions.prompts import CHATML
from txnlab.learning.model import Classifier
from txnlab.operators.labelling import with_label
from txnlab.plans import batches, prepare
from txnlab.queries import labels, prompts, sampling, tokens
from txnlab.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def get_scanned_columns(plan):
    return re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1])


@pytest.mark.parametrize(
    "query",
    [
        labels.canonical_label,
        labels.relabel_with_aliases,
        prompts.chat_messages,
        prompts.prepare_own_catalog,
        prompts.inference_requests,
        sampling.sample_exact,
        sampling.balance_classes,
        sampling.stratified_split,
    ],
)
def test_plan_has_no_shuffles_or_python_udfs(spark, data_dir, plan_of, query):
    nodes = steps(plan_of(query(spark, data_dir)))
    assert "Scan" in nodes
    assert not re.search(r"\bExchange|Python|Window|Nested|Cartesian", " ".join(nodes))


@pytest.mark.parametrize("query", [sampling.shuffle_rows, tokens.epoch_batches])
def test_row_numbering_uses_single_shuffle_by_block(spark, data_dir, plan_of, query):
    plan = plan_of(query(spark, data_dir))
    assert steps(plan).count("Exchange") == 1 and "hashpartitioning(_block" in plan


def test_padding_adds_no_shuffle_or_sort_after_tokenization(spark, data_dir, plan_of):
    nodes = steps(plan_of(tokens.pad_batches(spark, data_dir)))
    (tokenizer_index,) = (i for i, node in enumerate(nodes) if "Arrow" in node)
    assert not {"Exchange", "Sort"} & set(nodes[tokenizer_index:])


def test_writing_batches_does_not_shuffle_text_or_token_ids(
    spark, data_dir, plan_of, monkeypatch
):
    plans = []
    original_write = batches.write_whole_dataset_in_parts

    def write_spy(df, *args):
        plans.append(plan_of(df))
        original_write(df.limit(1), *args)

    monkeypatch.setattr(batches, "write_whole_dataset_in_parts", write_spy)
    tokens.phase_training_batches(spark, data_dir)
    shuffle_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput (.*)", plans[0], re.MULTILINE
    )
    assert shuffle_inputs and not re.search(
        "text#|input_ids#", " ".join(shuffle_inputs)
    )


@pytest.mark.parametrize(("n_templates", "per_scan"), [(3, [3]), (10, [8, 2])])
def test_template_partitions_are_written_without_shuffle_or_sort(
    spark, cards, at, plan_of, monkeypatch, n_templates, per_scan
):
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    partition_counts = []
    original_write = prepare.write_dataset_parts
    original_max_writers = spark.conf.get(max_writers_key)

    def write_spy(df, output_dir, partition_cols, partitions, *options):
        assert not {"Exchange", "Sort"} & set(steps(plan_of(df)))
        # Spark falls back to a sort unless the writer limit exceeds the partition count.
        assert int(spark.conf.get(max_writers_key)) > len(partitions)
        partition_counts.append(len(partitions))
        original_write(df, output_dir, partition_cols, partitions, *options)

    monkeypatch.setattr(prepare, "write_dataset_parts", write_spy)
    templates = {f"model {i}": CHATML for i in range(n_templates)}
    prepare.prepare_for_templates(with_label(cards), templates, at("out"))
    assert partition_counts == per_scan
    assert spark.conf.get(max_writers_key) == original_max_writers


def test_filter_does_not_duplicate_request_parsing(spark, data_dir, plan_of):
    plan = plan_of(prompts.parse_requests(spark, data_dir).filter("status = 'ok'"))
    assert plan.count("from_json(StructField(values") == 1


def test_scans_prune_unused_columns(spark, data_dir, plan_of):
    split_plan = plan_of(sampling.stratified_split(spark, data_dir))
    assert get_scanned_columns(split_plan) == [
        "transaction_id",
        "is_fraud",
        "fraud_type",
    ]
    model = Classifier.untrained()
    scored_df = model.predict(read_table(spark, data_dir, "incoming_transactions"))
    assert get_scanned_columns(plan_of(scored_df.select("predicted"))) == list(
        model.encoding.inputs
    )
