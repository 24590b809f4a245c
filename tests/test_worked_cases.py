"""Query tests on small synthetic datasets with manually computed expected results."""

import pyarrow.parquet as pq
import pytest

from tests import awkward, by_hand
from txnlab.functions.prompts import (
    SYSTEM_PROMPT_SUFFIX,
    SYSTEM_PROMPT_PREFIX,
    build_system_prompt,
)
from txnlab.operators import profiling
from txnlab.queries import files, labels, profiles, prompts
from txnlab.schemas import CARD_COLUMNS

_POPULATED_COLUMNS = (
    "transaction_id",
    "timestamp",
    "merchant_id",
    "currency",
    "is_fraud",
    "fraud_type",
)
CARDS = [
    dict.fromkeys(CARD_COLUMNS) | dict(zip(_POPULATED_COLUMNS, values, strict=True))
    for values in [
        ("a", "2025-01-03T00:00:00Z", "m1", "USD", 0, None),
        ("b", "2025-01-01T00:00:00Z", "m1", "usd", 0, "phishing"),
        ("c", "2025-01-02T00:00:00Z", "m2", "NA", None, None),
        ("d", "2025-01-05T00:00:00Z", "m1", "USD", 1, " Card Testing"),
        ("e", "2025-01-04T00:00:00Z", None, "EUR", 1, "ato"),
    ]
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")

    def write_table(name, rows, **columns):
        pq.write_table(
            awkward.make_arrow_table(rows, columns), data_dir / f"{name}.parquet"
        )

    write_table("card_transactions", CARDS, **CARD_COLUMNS)
    write_table(
        "label_aliases", [("ato", "TAKEOVER")], raw_key="string", label="string"
    )
    catalog = [("TAKEOVER", 2, "stolen login"), ("CLEAN", 1, None)]
    write_table(
        "label_catalog", catalog, label="string", sort_no="int", meaning="string"
    )
    headers = [
        (1, "a.csv", "fraud_type,memo,amount,is_fraud,card_id"),
        (2, "b.csv", "isFraud"),
    ]
    write_table(
        "csv_files", headers, file_id="bigint", file_name="string", header_text="string"
    )
    lines = [
        'ato,x, .5 ,1.0,"0,""7"""',
        "NA,y",
        "",
        ",,$4,0,1",
        ",,1,0,1,extra",
        ',"open',
    ]
    records = [
        *((record_id, 1, line) for record_id, line in enumerate(lines)),
        (9, 3, "no file"),
    ]
    write_table(
        "csv_records", records, record_id="bigint", file_id="bigint", raw_text="string"
    )
    return lambda query: sorted(query(spark, str(data_dir)).collect(), key=repr)


def test_valid_records_map_fields_by_header_name(run):
    non_null_fields = [
        {name: value for name, value in row.asDict().items() if value is not None}
        for row in run(files.read_csv_records)
    ]
    expected_fields = {
        "card_id": '0,"7"',
        "amount": 0.5,
        "is_fraud": 1.0,
        "fraud_type": "ato",
    }
    assert non_null_fields == [
        {"record_id": 0, "file_id": 1} | expected_fields,
        {"record_id": 1, "file_id": 1},
    ]


def test_files_are_validated(run):
    missing_columns = (
        "transaction_id,timestamp,customer_id,device_id,ip_address,merchant_id,merchant_category,"
        "merchant_country,merchant_city,merchant_latitude,merchant_longitude,transaction_type,"
        "currency"
    )
    assert run(files.validate_csv_files) == [
        (1, "a.csv", 5, 2, 3, missing_columns, True),
        (2, "b.csv", 1, 0, 0, ",".join(CARD_COLUMNS), False),
    ]


def test_values_are_counted_and_ranked(run):
    assert run(profiles.value_counts) == [
        *[
            ("currency", "EUR", 1, 2),
            ("currency", "USD", 2, 1),
            ("currency", "usd", 1, 3),
        ],
        ("fraud_type", " Card Testing", 1, 1),
        *[("fraud_type", "ato", 1, 2), ("fraud_type", "phishing", 1, 3)],
        *[("is_fraud", "0", 2, 1), ("is_fraud", "1", 2, 2)],
        *[("merchant_id", "m1", 3, 1), ("merchant_id", "m2", 1, 2)],
    ]


def test_table_shape_and_class_counts_by_merchant(run):
    assert run(profiles.table_shape) == [(5, 17)]
    expected = [("m1", 1, 2, 0, True), ("m2", 0, 0, 1, False), (None, 1, 0, 0, False)]
    assert run(profiles.class_counts_by_merchant) == expected


@pytest.mark.parametrize("few_labels", [0, 100])
def test_labels_are_ranked(run, monkeypatch, few_labels):
    monkeypatch.setattr(profiling, "_FEW_LABELS", few_labels)
    expected = [("ATO", 1, 2), ("CARD_TESTING", 1, 3), ("CLEAN", 3, 1)]
    assert run(labels.label_distribution) == expected


def test_custom_label_catalog_and_aliases(run):
    rows = run(prompts.prepare_own_catalog)
    assert [row[1:3] for row in rows[2:]] == [
        ("CLEAN", 1),
        ("CARD_TESTING", 0),
        ("TAKEOVER", 1),
    ]
    system_prompt = f"{SYSTEM_PROMPT_PREFIX}\nCLEAN\nTAKEOVER — stolen login\n{SYSTEM_PROMPT_SUFFIX}"
    turns = {
        "system": system_prompt,
        "user": by_hand.build_user_prompt(CARDS[4]),
        "assistant": "TAKEOVER",
    }
    assert rows[4].text == by_hand.format_chatml(turns.items())
    assert [row.class_index for row in run(labels.relabel_with_aliases)] == [
        0,
        0,
        0,
        None,
        1,
    ]


def test_only_second_phase_uses_new_template(run):
    rows = run(prompts.prepare_one_phase_again)
    assert [row.phase for row in rows] == [3, 1, 2, 3, 3]
    texts = list(map(by_hand.build_example_text, CARDS))
    texts[2] = (
        f"system: {build_system_prompt()}\nuser: {by_hand.build_user_prompt(CARDS[2])}\nassistant: CLEAN\n"
    )
    assert [row.text for row in rows] == texts
