"""Slow, pure-Python reference implementations used to verify the library's results."""

import collections
import csv
import datetime
import json
import math
import re
from pathlib import Path

import pyarrow.parquet as pq

from txnlab.functions.prompts import (
    CAPTIONS,
    USER_PROMPT_SUFFIX,
    USER_PROMPT_PREFIX,
    build_system_prompt,
)
from txnlab.functions.values import NULL_STRINGS


def read_table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_dicts(df):
    return df.toArrow().to_pylist()


def to_multiset(rows):
    """Convert rows to a multiset in which NaN equals NaN and -0.0 differs from 0.0."""
    return collections.Counter(
        repr(tuple(row.values() if isinstance(row, dict) else row)) for row in rows
    )


def csv_records(folder):
    """Return the headers and records of the CSV part files under ``folder``, in path order."""
    headers, records = [], []
    for path in sorted(Path(folder).rglob("part-*")):
        with path.open(newline="", encoding="utf-8-sig") as file:
            header, *file_records = csv.reader(file)
        headers.append(header)
        records += file_records
    return headers, records


def none_if_missing(value):
    is_missing = value in NULL_STRINGS or (
        isinstance(value, float) and math.isnan(value)
    )
    return None if is_missing else value


def parse_decimal(text):
    match = re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text or "", re.A)
    return float(text) if match else None


def label(row):
    if int(none_if_missing(row["is_fraud"]) or 0) == 0:
        return "CLEAN"
    words = (none_if_missing(row["fraud_type"]) or "").strip().lower().split(" ")
    return "_".join(words).upper() or "CLEAN"


def build_user_prompt(row):
    def format_field(name):
        if name not in row:
            return "N/A"
        return "nan" if none_if_missing(row[name]) is None else str(row[name])

    lines = [
        f"  {caption.ljust(17)}: {format_field(name)}"
        for name, caption in CAPTIONS.items()
    ]
    return "\n".join([USER_PROMPT_PREFIX, "", *lines, "", USER_PROMPT_SUFFIX])


def format_chatml(turns):
    return "".join(
        f"<|im_start|>{role}\n{content}<|im_end|>\n" for role, content in turns
    )


def build_example_text(row):
    turns = {
        "system": build_system_prompt(),
        "user": build_user_prompt(row),
        "assistant": label(row),
    }
    return format_chatml(turns.items())


def parse_timestamp(text):
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?"
    if text is None or not re.fullmatch(pattern, text, re.A):
        return None
    try:
        timestamp = datetime.datetime.fromisoformat(text)
    except ValueError:
        return None
    timestamp = (
        timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=datetime.UTC)
    )
    return (
        timestamp
        if abs(timestamp.utcoffset()) <= datetime.timedelta(hours=18)
        else None
    )


def get_phase(pos, size):
    return 1 + (pos >= size * 4 // 10) + (pos >= size * 7 // 10)


def assign_chronological_phases(rows):
    """Map transaction ids to (label, pos, phase), splitting each label's rows chronologically."""
    by_label = collections.defaultdict(list)
    for row in rows:
        timestamp = parse_timestamp(row["timestamp"])
        by_label[label(row)].append(
            (timestamp is None, timestamp or 0, row["transaction_id"])
        )
    return {
        transaction_id: (label_name, pos, get_phase(pos, len(sort_keys)))
        for label_name, sort_keys in by_label.items()
        for pos, (_, _, transaction_id) in enumerate(sorted(sort_keys))
    }


def get_phase_sizes(labels):
    """Return the row count per (label, phase) for a 40/30/30 split."""
    sizes = collections.Counter(labels)
    return collections.Counter(
        (name, get_phase(pos, size))
        for name, size in sizes.items()
        for pos in range(size)
    )


def parse_request(body):
    parsed = {"status": "bad_json", "model": None} | dict.fromkeys(CAPTIONS)
    try:
        request = json.loads(body or "", parse_constant=int)
    except ValueError:
        return parsed
    if not isinstance(request, dict):
        return parsed

    def instance_or_none(value, expected_type):
        return value if isinstance(value, expected_type) else None

    turns = instance_or_none(request.get("messages"), list) or []
    user_turns = [
        turn
        for turn in turns
        if instance_or_none(turn, dict) and turn.get("role") == "user"
    ]
    content = (
        user_turns and instance_or_none(user_turns[-1].get("content"), str)
    ) or ""
    parsed |= {
        "status": "no_transaction",
        "model": instance_or_none(request.get("model"), str),
    }
    column_by_caption = {caption: name for name, caption in CAPTIONS.items()}
    for line in reversed(content.split("\n")):
        caption, colon, value = line.partition(": ")
        if colon and (name := column_by_caption.get(caption.strip(" "))):
            parsed |= {
                "status": "ok",
                name: (
                    parse_decimal(value) if name == "amount" else none_if_missing(value)
                ),
            }
    return parsed


def quality(rows, prediction_col="predicted"):
    clean_correct = [
        row[prediction_col] == row["label"] for row in rows if row["label"] == "CLEAN"
    ]
    fraud_correct = [
        row[prediction_col] == row["label"] for row in rows if row["label"] != "CLEAN"
    ]
    return (
        sum(clean_correct) / len(clean_correct)
        + sum(fraud_correct) / len(fraud_correct)
    ) / 2
