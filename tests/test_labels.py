import pytest
from pyspark.sql import functions as F

from txnlab.functions.labels import WHITE_SPACE, normalize_flag
from txnlab.operators import lookups
from txnlab.operators.labelling import (
    audit_labels,
    class_index,
    load_catalog,
    with_aliased_label,
    with_label,
)

CASES = [
    (0.0, None, "CLEAN"),
    (0.0, "phishing", "CLEAN"),
    (None, "phishing", "CLEAN"),
    (float("nan"), "phishing", "CLEAN"),
    (0.9, "phishing", "CLEAN"),
    (-0.9, "phishing", "CLEAN"),
    (1.0, None, "CLEAN"),
    (1.0, "None", "CLEAN"),
    (1.0, "clean", "CLEAN"),
    (1.0, WHITE_SPACE, "CLEAN"),
    (1.0, " None", "NONE"),
    (1.0, " Account Takeover ", "ACCOUNT_TAKEOVER"),
    (1.0, f"{WHITE_SPACE}geo_anomaly{WHITE_SPACE}", "GEO_ANOMALY"),
    (1.0, "\u200bphishing", "\u200bPHISHING"),
    (2.0, "identity_theft", "IDENTITY_THEFT"),
    (-1.0, "PHISHING", "PHISHING"),
    (1e30, "refund abuse", "REFUND_ABUSE"),
    (1.0, "card  testing", "CARD__TESTING"),
    (1.0, "card-\ttesting", "CARD-\tTESTING"),
    (1.0, "Verstoß İ", "VERSTOSS_I\u0307"),
]


def test_canonical_labels(frame):
    labelled_df = with_label(
        frame(CASES, is_fraud="double", fraud_type="string", expected="string")
    )
    assert [row.label for row in labelled_df.collect()] == [
        expected for _, _, expected in CASES
    ]


def test_flags_are_truncated_toward_zero(frame):
    flags_df = frame([(None,), (float("nan"),), (0.9,), (1.5,), (-1.0,)], flag="double")
    assert [
        row[0] for row in flags_df.select(normalize_flag(F.col("flag"))).collect()
    ] == [0, 0, 0, 1, -1]


def test_label_columns_are_configurable_and_required(frame):
    df = frame([(1, "phishing")], isFraud="int", kind="string")
    assert with_label(df, "isFraud", "kind").first().label == "PHISHING"
    with pytest.raises(ValueError, match="is_fraud, fraud_type"):
        with_label(df)


def test_aliases_apply_once_and_only_to_flagged_rows(frame):
    entries = [("", "BLANK"), ("a", "b"), ("b", "C"), ("D", "X")]
    aliases_df = frame(entries, raw_key="string", label="string")
    cases = [(0, "a", "CLEAN"), (1, " A ", "b"), (1, None, "BLANK"), (1, "D", "D")]
    df = frame(cases, is_fraud="int", fraud_type="string", expected="string")
    assert all(
        row.label == row.expected
        for row in with_aliased_label(df, aliases_df).collect()
    )


def test_audit_reports_first_issue_per_row(frame):
    cases = [
        (None, "x", "no_flag"),
        (2, "x", "odd_flag"),
        (0, "none", "typed_clean"),
        (1, " ", "untyped_fraud"),
        (1, "x", "unknown_label"),
        (0, "Clean", None),
        (1, "phishing", None),
    ]
    audit_df = audit_labels(
        frame(cases, is_fraud="int", fraud_type="string", expected="string")
    )
    assert [row.issue for row in audit_df.collect()] == [
        issue for _, _, issue in cases if issue
    ]


def test_class_index_matches_catalog_position(frame):
    df = frame([("b",), ("z",), (None,)], label="string")
    indexed_df = df.select(
        class_index(F.col("label"), "ab"), class_index(F.col("label"), [])
    )
    assert [tuple(row) for row in indexed_df.collect()] == [
        (1, None),
        (None, None),
        (None, None),
    ]


def test_rejects_oversized_catalog(frame, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_SETTING_ROWS", 1)
    entries = [("A", 1, None), ("B", 2, None)]
    catalog_df = frame(entries, label="string", sort_no="int", meaning="string")
    with pytest.raises(ValueError, match="label catalogue"):
        load_catalog(catalog_df)
