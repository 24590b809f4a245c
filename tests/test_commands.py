import itertools
import os

import pytest

from tests import awkward, by_hand
from tests.by_hand import to_multiset
from txnlab.cli import main
from txnlab.learning.checkpoints import CheckpointManager
from txnlab.learning.model import load_model
from txnlab.plans import full_run
from txnlab.plans.full_run import RunSettings, run_pipeline, run_stages
from txnlab.plans.reports import read_report
from txnlab.plans.text_phases import review_run
from txnlab.sources.datasets import read_dataset

CARDS = awkward.make_card_transactions()
STAGES = "balance split prepare_1 train_1 prepare_2 train_2 score".split()


def assert_command_succeeds(*args):
    assert main([str(arg) for arg in args]) == 0


def test_resumed_pipeline_matches_individual_commands(
    spark, csv_file, awkward_dir, at, monkeypatch
):
    source = csv_file(CARDS)
    incoming = f"{awkward_dir}/incoming_transactions.parquet"
    settings = RunSettings(source, incoming, ratios=(0.5, 0.5), epochs=(2, 1))
    assert len(list(itertools.islice(run_stages(spark, settings, at("run")), 4))) == 4
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(full_run, "train_phase", lambda *args: 1 / 0)
        run_pipeline(spark, settings, at("run"))
    assert_command_succeeds(
        "run", source, incoming, at("run"), "--ratios", 0.5, 0.5, "--phase-epochs", 2, 1
    )

    stage_records = run_pipeline(spark, settings, at("run")).collect()
    assert [row[:2] for row in stage_records] == list(
        zip(STAGES, [1, 1, 1, 1, 2, 3, 3], strict=True)
    )
    row_counts = {row.stage: row.n_rows for row in stage_records}
    assert row_counts["balance"] == 2 * sum(row["is_fraud"] == 1 for row in CARDS)
    assert (
        row_counts["balance"]
        == row_counts["split"]
        == row_counts["prepare_1"] + row_counts["prepare_2"]
    )
    assert row_counts["score"] == len(
        by_hand.read_table(awkward_dir, "incoming_transactions")
    )
    with pytest.raises(ValueError, match="other settings"):
        run_pipeline(spark, RunSettings(source, incoming), at("run"))

    assert_command_succeeds("prepare-phases", source, at("prepared"), "--ratios", 1, 1)
    folders = at("prepared"), at("checkpoints"), at("models")
    assert_command_succeeds("train-phases", *folders, "--phase-epochs", 2, 1)
    assert_command_succeeds("score", incoming, at("models/phase=2"), at("predictions"))
    for name in ("prepared", "predictions"):
        outputs = [
            read_dataset(spark, at(folder), []).collect()
            for folder in (name, f"run/{name}")
        ]
        assert to_multiset(outputs[0]) == to_multiset(outputs[1])


def test_end_to_end_from_raw_csv_to_serving(spark, csv_file, awkward_dir, at):
    assert_command_succeeds(
        "balance", csv_file(CARDS), at("balanced"), at("backup"), "--flag", "is_fraud"
    )
    assert_command_succeeds("split", at("balanced"), at("split"), "--ratios", 9, 1)
    assert_command_succeeds(
        "prepare", at("split/phases/phase=1"), at("prepared/phase=1")
    )

    tokenizer_path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    for epochs in (2, 1):
        options = "--phase-epochs", epochs, "--max-seq-len", 8
        assert_command_succeeds(
            "batches", at("prepared"), tokenizer_path, at("batches"), *options
        )
    batches = read_dataset(
        spark, at("batches/phase=1/epoch=1"), ["input_ids"]
    ).collect()
    assert {len(row.input_ids) for row in batches} == {8}
    assert read_dataset(spark, at("batches"), []).count() == len(batches)

    train_args = [
        "train",
        at("prepared/phase=1"),
        at("checkpoints"),
        at("model"),
        "--resume",
        "auto",
    ]
    train_args += [
        "--epochs",
        1,
        "--batch-size",
        60,
        "--shards",
        2,
        "--steps-per-epoch",
        0,
    ]
    assert_command_succeeds(*train_args, "--max-steps", 1)
    assert main(["score", at("prepared"), at("model"), at("scores")]) == 1
    assert_command_succeeds(*train_args)
    assert load_model(spark, at("model")).weights.any()
    assert CheckpointManager(spark, at("checkpoints")).read_log().first().step == -(
        -len(batches) // 120
    )

    assert_command_succeeds(
        "serve", f"{awkward_dir}/score_requests.parquet", at("model"), at("answers")
    )
    assert read_dataset(spark, at("answers"), []).count() == len(
        awkward.make_request_bodies()
    )


def test_custom_template_propagates_across_training_phases(
    spark, csv_file, awkward_dir, at
):
    source = csv_file(awkward.make_card_transactions(dirt=0))
    options = ["--ratios", 1, 1, "--phase-epochs", 2, 1]
    options += ["--templates", f"{awkward_dir}/chat_templates.parquet", "--template"]
    assert main(["train-texts", source, at("run"), *map(str, options), "absent"]) == 1
    assert not os.path.exists(at("run"))

    assert_command_succeeds("train-texts", source, at("run"), *options, "01")
    texts = [
        row.text for row in read_dataset(spark, at("run/prepared/phase=2")).collect()
    ]
    assert texts and all(
        text.startswith("⟦$0\\") and "\n01?Analyse" in text for text in texts
    )
    model = load_model(spark, at("run/models/phase=2"))
    assert model.template.prefixes["user"] == "01?"
    scored = by_hand.collect_dicts(review_run(spark, at("run"), {"predicted": model}))
    assert by_hand.quality(scored) > 0.9
    assert all(
        row["text"] == (row["phase"] and f"{row['prompt']}{row['label']}\n")
        for row in scored
    )
    (report,) = read_report(spark, at("run"), "example").collect()
    assert (report.status, report.is_expected) == (
        "ok",
        report.predicted == "CARD_TESTING",
    )


@pytest.mark.parametrize(
    ("record", "complaint"),
    [
        ("t1,Rome,x,1,000.50,1,card_testing", "malformed CSV record: "),
        ("t1,Rome,x,$40.00,1,card_testing", "amount is no double in the CSV record: "),
    ],
)
def test_rejects_malformed_csv_record(spark, tmp_path, at, caplog, record, complaint):
    header = "transaction_id,merchant_city,memo,amount,is_fraud,fraud_type"
    (tmp_path / "in.csv").write_text(f"{header}\nt0,Oslo,x,2,0,\n{record}\n")
    assert main(["prepare", at("in.csv"), at("out")]) == 1
    assert complaint + record in caplog.text
    assert not list(tmp_path.glob("out/*/*.parquet"))


def test_balance_stream_writes_standard_dataset(spark, awkward_dir, at):
    assert_command_succeeds(
        "balance-stream",
        f"{awkward_dir}/card_transactions.parquet",
        at("state"),
        at("out"),
    )
    counts = read_dataset(spark, at("out"), []).groupBy("is_fraud").count().collect()
    assert dict(counts) == dict.fromkeys(
        (0, 1), sum(row["is_fraud"] == 1 for row in CARDS)
    )


def test_delivered_files_are_validated_balanced_and_prepared(spark, awkward_dir, at):
    table_paths = (
        f"{awkward_dir}/csv_files.parquet",
        f"{awkward_dir}/csv_records.parquet",
    )
    for command in ("check-files", "balance-files", "prepare-files"):
        assert_command_succeeds(command, *table_paths, at(command))
    for report in ("check-files", "balance-files/report"):
        reported_ids = [int(record[0]) for record in by_hand.csv_records(at(report))[1]]
        assert reported_ids == [file_id for file_id, _, _ in awkward.CSV_FILES]
    assert read_dataset(spark, at("prepare-files/examples/file_id=6")).count() == 3


def test_rejects_unknown_dataset(capsys):
    with pytest.raises(SystemExit):
        main(["balance", "in", "out", "backup", "--dataset", "cheques"])
    assert "invalid choice" in capsys.readouterr().err
