import collections
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import awkward, by_hand
from tests.by_hand import to_multiset
from txnlab.functions.prompts import CHATML, TRANSCRIPT, ChatTemplate
from txnlab.operators.examples import select_examples, with_text
from txnlab.operators.labelling import with_label
from txnlab.plans.balance import balance_csv, balance_dataset
from txnlab.plans.deliveries import balance_files, prepare_files
from txnlab.plans.prepare import (
    TEMPLATES_PER_SCAN,
    prepare_csv,
    prepare_for_templates,
    prepare_phased_csv,
    template_dataset_path,
)
from txnlab.plans.reports import read_report
from txnlab.plans.rerun import audit_rerun
from txnlab.plans.split import phase_csv_path, split_csv
from txnlab.schemas import CARD_COLUMNS, WALLET_COLUMNS
from txnlab.session import override_conf
from txnlab.sources.csv_tables import read_csv_in_order
from txnlab.sources.datasets import read_dataset, read_snapshot
from txnlab.sources.tables import read_table

CARDS = awkward.make_card_transactions()
N_FRAUD = sum(row["is_fraud"] == 1 for row in CARDS)
N_CLEAN = sum(row["is_fraud"] == 0 for row in CARDS)
FILE_COLUMNS = {"file_id": "bigint", "file_name": "string", "header_text": "string"}
RECORD_COLUMNS = {"record_id": "bigint", "file_id": "bigint", "raw_text": "string"}


def to_normalized_multiset(rows):
    return to_multiset(map(by_hand.none_if_missing, row.values()) for row in rows)


@pytest.fixture
def delivered(spark, awkward_dir):
    return [
        read_table(spark, awkward_dir, name) for name in ("csv_files", "csv_records")
    ]


def test_card_balancing_is_independent_of_row_order(spark, csv_file, at):
    report = balance_dataset(spark, csv_file(CARDS), at("out"), at("backup"), "card")
    assert report.before[:2] == (N_FRAUD, N_CLEAN)
    assert report[1:] == ((N_FRAUD, N_FRAUD, 0), 2 * N_FRAUD, 17)
    assert read_snapshot(spark, at("backup")).count() == len(CARDS)

    output_rows = sorted(read_csv_in_order(spark, at("out"), CARD_COLUMNS).collect())
    assert [row.pos for row in output_rows] == list(range(2 * N_FRAUD))
    assert to_multiset(row[1:] for row in output_rows) < to_normalized_multiset(CARDS)
    assert 0.35 < sum(row.is_fraud for row in output_rows[:N_FRAUD]) / N_FRAUD < 0.65

    headers, records = by_hand.csv_records(at("out"))
    assert all(header == list(CARD_COLUMNS) for header in headers)
    balance_dataset(
        spark, csv_file(CARDS[::-1], "reversed.csv"), at("out"), at("backup"), "card"
    )
    assert by_hand.csv_records(at("out"))[1] == records


def test_duplicate_wallet_rows_are_sampled_and_shuffled_independently(
    spark, csv_file, at
):
    rows = [
        dict(zip(WALLET_COLUMNS, row, strict=True))
        for row in awkward.wallet_transfers()
    ]
    report = balance_dataset(spark, csv_file(rows), at("out"), at("backup"))
    output_rows = sorted(read_csv_in_order(spark, at("out"), WALLET_COLUMNS).collect())
    assert (
        len(output_rows)
        == report.n_rows
        == 2 * sum(row["isFraud"] == 1 for row in rows)
    )
    assert to_multiset(row[1:] for row in output_rows) < to_normalized_multiset(rows)
    assert (
        0.3
        < sum(row.transfer_type == "bill" for row in output_rows) / report.after.n_clean
        < 0.7
    )
    duplicate_positions = [row.pos for row in output_rows if row.amount == 900.0]
    assert (
        len(duplicate_positions) == 12
        and max(duplicate_positions) - min(duplicate_positions) > 24
    )


@pytest.mark.parametrize("flags", [["0", "0", "0.9"], ["1", "1.0", "0", "yes"]])
def test_balancing_writes_only_backup_when_class_has_too_few_rows(
    spark, csv_file, at, flags
):
    source = csv_file([{"the.flag": flag, "pos": "till 4"} for flag in flags])
    with pytest.raises(ValueError, match="cannot balance"):
        balance_csv(spark, source, at("out"), at("backup"), "the.flag")
    assert not Path(at("out")).exists()
    assert read_snapshot(spark, at("backup")).count() == len(flags)


def test_balancing_validates_arguments(spark, csv_file, at):
    source = csv_file(CARDS)
    with pytest.raises(ValueError, match="unknown dataset"):
        balance_dataset(spark, source, at("out"), at("backup"), "cheques")
    with pytest.raises(ValueError, match="no column named isFraud"):
        balance_dataset(spark, source, at("out"), at("backup"))
    for output in (source, at("backup/inner")):
        with pytest.raises(ValueError, match="overlaps"):
            balance_dataset(spark, source, output, at("backup"), "card")


def test_balancing_is_idempotent(spark, csv_file, at):
    counts_by_output = {
        "backup": (len(CARDS), N_FRAUD, N_CLEAN, 17, 0),
        "balanced": (2 * N_FRAUD, N_FRAUD, N_FRAUD, 17, 0),
    }
    expected = [
        (run_no, output, *counts)
        for run_no in (1, 2)
        for output, counts in counts_by_output.items()
    ]
    audit_df = audit_rerun(spark, csv_file(CARDS), at("out"), at("backup"))
    assert sorted(audit_df.collect()) == expected


def test_phase_files_are_disjoint_complete_and_summarised(spark, csv_file, at):
    summary = split_csv(spark, csv_file(CARDS), at("out")).collect()
    sizes = {
        (row.label, row.phase): row.n_rows for row in summary if row.label != "total"
    }
    assert sizes == by_hand.get_phase_sizes(map(by_hand.label, CARDS))
    assert {row.phase: row.ratio for row in summary} == {1: 0.4, 2: 0.3, 3: 0.3}

    transaction_ids = []
    for row in (row for row in summary if row.label == "total"):
        headers, records = by_hand.csv_records(phase_csv_path(at("out"), row.phase))
        assert headers[0] == list(CARD_COLUMNS) and len(records) == row.n_rows
        transaction_ids += [record[0] for record in records]
    assert sorted(transaction_ids) == sorted(row["transaction_id"] for row in CARDS)


def test_split_rerun_reports_only_new_phases(spark, csv_file, at):
    source = csv_file(CARDS[:1])
    split_csv(spark, source, at("out"), [1, 1, 1, 1])
    summary_df = split_csv(spark, source, at("out"), [1, 1])
    assert {row.phase for row in summary_df.collect()} == {2}
    assert by_hand.csv_records(phase_csv_path(at("out"), 1)) == (
        [list(CARD_COLUMNS)],
        [],
    )
    assert len(by_hand.csv_records(at("out/phases"))[1]) == 1


def test_examples_do_not_depend_on_column_order_or_optional_columns(
    spark, csv_file, at, caplog
):
    caplog.set_level("INFO", "txnlab")
    columns = sorted(set(CARD_COLUMNS) - {"device_id", "currency"})
    rows = [{"memo": "extra"} | {name: row[name] for name in columns} for row in CARDS]
    examples_df = prepare_csv(spark, csv_file(rows), at("out")).select("label", "text")
    assert to_multiset(examples_df.collect()) == to_multiset(
        (by_hand.label(r), by_hand.build_example_text(r)) for r in rows
    )
    assert f"total  {len(rows)}" in caplog.text


def test_prepare_fails_before_writing_when_label_column_is_missing(spark, csv_file, at):
    source = csv_file([{"transaction_id": "1", "is_fraud": 1}])
    for job in (prepare_csv, prepare_phased_csv):
        with pytest.raises(ValueError, match="no column named fraud_type"):
            job(spark, source, at("out"))
    assert not Path(at("out")).exists()


def test_prepared_phases_are_balanced_stratified_and_overwritten_on_rerun(
    spark, csv_file, at
):
    source = csv_file(CARDS)
    rows_by_id = {row["transaction_id"]: row for row in CARDS}
    examples = prepare_phased_csv(spark, source, at("out")).collect()
    sampled_rows = [rows_by_id[row.transaction_id] for row in examples]
    assert collections.Counter(row["is_fraud"] for row in sampled_rows) == {
        0: N_FRAUD,
        1: N_FRAUD,
    }
    assert [row.text for row in examples] == [
        by_hand.build_example_text(row) for row in sampled_rows
    ]
    sizes = collections.Counter((row.label, row.phase) for row in examples)
    assert sizes == by_hand.get_phase_sizes(map(by_hand.label, sampled_rows))
    assert read_dataset(spark, at("out/phase=2")).count() == sum(
        row.phase == 2 for row in examples
    )
    assert to_multiset(
        prepare_phased_csv(spark, source, at("out")).collect()
    ) == to_multiset(examples)
    prepare_phased_csv(spark, source, at("out"), ratios=[1, 1])
    two_phase_rows = read_dataset(spark, at("out")).collect()
    assert sorted(row.transaction_id for row in two_phase_rows) == sorted(
        r.transaction_id for r in examples
    )
    assert {row.phase for row in two_phase_rows} == {1, 2}


def test_job_output_is_independent_of_input_partitioning(spark, csv_file, at):
    source = csv_file(CARDS)

    def run_jobs(root):
        balance_dataset(spark, source, f"{root}/balanced", f"{root}/backup", "card")
        split_csv(spark, source, f"{root}/split")
        examples_df = prepare_csv(spark, source, f"{root}/prepared")
        csv_outputs = [
            by_hand.csv_records(f"{root}/{name}")[1] for name in ("balanced", "split")
        ]
        return len(examples_df.inputFiles()), [
            *map(to_multiset, csv_outputs),
            to_multiset(examples_df.collect()),
        ]

    n_baseline_files, expected = run_jobs(at("one"))
    with override_conf(spark, "spark.sql.files.maxPartitionBytes", 16_000):
        n_partitioned_files, actual = run_jobs(at("many"))
    assert n_baseline_files == 1 and n_partitioned_files > 8
    assert actual == expected


def test_writes_one_dataset_per_template(spark, cards, at):
    prepare_for_templates(
        with_label(cards), {"a/b": CHATML, "é": TRANSCRIPT}, at("out")
    )
    texts = [
        row.text
        for row in read_dataset(spark, template_dataset_path(at("out"), "é")).collect()
    ]
    assert len(texts) == len(CARDS) and all(
        text.startswith("system: ") for text in texts
    )
    assert prepare_for_templates(with_label(cards), {}, at("none")).count() == 0


def test_template_datasets_are_complete_and_compressed_across_scans(spark, cards, at):
    labelled_df = with_label(cards)
    indices = range(TEMPLATES_PER_SCAN + 1)
    templates = {f"{i:02}": ChatTemplate(text_start=f"<{i}>") for i in indices}
    examples_df = prepare_for_templates(labelled_df, templates, at("out"))
    assert examples_df.count() == len(templates) * len(CARDS)
    for name, template in templates.items():
        actual = read_dataset(spark, template_dataset_path(at("out"), name)).collect()
        expected = select_examples(with_text(labelled_df, template)).collect()
        assert to_multiset(actual) == to_multiset((name, *row) for row in expected)
    footers = map(pq.read_metadata, Path(at("out")).rglob("*.parquet"))
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def test_reports_rejected_files_and_invalid_records(spark, delivered, at, caplog):
    caplog.set_level("INFO", "txnlab")
    prepare_files(*delivered, at("out"))
    assert "other flag.csv  ['is_fraud', 'fraud_type']" in caplog.text
    partition_dirs = sorted(
        path.name for path in Path(at("out/examples")).glob("file_id=*")
    )
    assert partition_dirs == ["file_id=1", "file_id=2", "file_id=6"]
    invalid_df = read_dataset(spark, at("out/bad_records"), ["raw_text"]).select(
        "raw_text", "problem"
    )
    assert dict(invalid_df.collect()).items() >= {
        ('016,1,"cut off', "broken_quoting"),
        ("015,1,x,0,,extra", "too_many_fields"),
        ("011,$40.00,x,0,", "not_a_number"),
    }


def test_saved_reports_are_not_truncated_for_many_files(spark, frame, at):
    file_rows = [
        (i, f"{i}.csv", "is_fraud,fraud_type" if i < 40 else "x") for i in range(150)
    ]
    files_df = frame(file_rows, **FILE_COLUMNS)
    record_rows = [(i, i // 2, f"{i % 2},phishing") for i in range(300)]
    prepare_files(files_df, frame(record_rows, **RECORD_COLUMNS), at("out"))
    rejected_files = read_report(spark, at("out"), "refused").collect()
    assert sorted(row.file_id for row in rejected_files) == list(range(40, 150))
    counts = [("CLEAN", 1), ("PHISHING", 1), ("total", 2)]
    expected = [(file_id, *count) for file_id in range(40) for count in counts]
    assert sorted(read_report(spark, at("out"), "labels").collect()) == expected


def test_rerun_removes_stale_output_for_rejected_file(frame, at):
    records_df = frame([(1, 7, "1,phishing"), (2, 7, "0,")], **RECORD_COLUMNS)
    for header, n_rows in (("is_fraud,fraud_type", 2), ("flag,kind", 0)):
        files_df = frame([(7, "a.csv", header)], **FILE_COLUMNS)
        assert prepare_files(files_df, records_df, at("prepared")).count() == n_rows
        assert (
            balance_files(files_df, records_df, at("balanced")).first().n_written
            == n_rows
        )
    assert not any(
        path.stat().st_size for path in Path(at("balanced/balanced")).rglob("part-*")
    )


def test_balancing_large_file_writes_header_to_each_part_file(frame, at):
    files_df = frame([(1, "n,isFraud,n")], file_id="bigint", header_text="string")
    record_rows = [(i, 1, f'{i},{int(i < 50)},"a\n{i}"') for i in range(400)]
    records_df = frame(record_rows, **RECORD_COLUMNS)
    report_df = balance_files(files_df, records_df, at("out"), records_per_part=10)
    assert report_df.collect() == [(1, "ok", 50, 350, 100)]
    headers, output_records = by_hand.csv_records(at("out/balanced/file_id=1"))
    assert headers == [["n", "isFraud", "n"]] * 10
    assert (
        len({record[0] for record in output_records if record[2] == f"a\n{record[0]}"})
        == 100
    )
    assert 15 < sum(record[1] == "1" for record in output_records[:50]) < 35


def test_delivery_jobs_handle_empty_input(delivered, at):
    files_df, records_df = delivered
    assert prepare_files(files_df, records_df.limit(0), at("prepared")).count() == 0
    report = balance_files(files_df, records_df.limit(0), at("balanced")).collect()
    assert len(report) == len(awkward.CSV_FILES) and not any(
        row.n_written for row in report
    )
