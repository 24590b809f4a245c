import random
import struct

import pytest
from pyspark.sql import functions as F

from tests import awkward, by_hand
from txnlab.functions.timestamps import parse_instant
from txnlab.functions.values import (
    NULL_STRINGS,
    ceil_div,
    column,
    floor_div,
    format_value,
    parse_decimal,
    text_or_null,
)
from txnlab.operators.columns import add_missing_columns


def evaluate(frame, values, data_type, build_expr):
    df = frame([(value,) for value in values], x=data_type)
    return [
        row["y"]
        for row in by_hand.collect_dicts(df.select(build_expr(F.col("x")).alias("y")))
    ]


def test_null_strings_require_exact_match(frame):
    non_null_texts = ["none", "Nan", " NA", "na", "NA,NULL", " "]
    texts = [*NULL_STRINGS, None, *non_null_texts]
    assert (
        evaluate(frame, texts, "string", text_or_null) == [None] * 20 + non_null_texts
    )


def test_double_formatting_matches_python_repr(frame):
    rng = random.Random(0)
    values = [value for value in awkward.AMOUNTS if value is not None]
    values += [rng.choice([-1, 1]) * 10 ** rng.uniform(-12, 17) for _ in range(20_000)]
    values += [rng.choice([-1, 1]) * 10 ** rng.uniform(16, 36) for _ in range(40_000)]
    values += [4.952990259160809e18, *struct.unpack("40000d", rng.randbytes(320_000))]
    values += [
        float(f"{digits}e{power}")
        for digits in (1, 25, 999)
        for power in range(-300, 300)
    ]
    formatted = evaluate(frame, values, "double", lambda x: format_value(x, "double"))
    assert [
        (x, text) for x, text in zip(values, formatted, strict=True) if text != repr(x)
    ] == []


@pytest.mark.parametrize(
    ("kind", "value"), [("double", 7.5), ("int", 7), ("string", "07")]
)
def test_nulls_of_any_type_are_formatted_as_nan(frame, kind, value):
    formatted = evaluate(frame, [None, value], kind, lambda x: format_value(x, kind))
    assert formatted == ["nan", str(value)]


def test_only_decimal_numbers_are_parsed(frame):
    valid = {"65": 65.0, " -.5 ": -0.5, "+5.": 5.0, "1E-2": 0.01, "007": 7.0}
    invalid = [
        "",
        ".",
        "$4",
        "1d",
        "0x1p3",
        "inf",
        "NaN",
        "1e",
        "1 2",
        "\t1",
        "1\n",
        "١",
        "1,000",
    ]
    parsed = evaluate(frame, [*valid, *invalid], "string", parse_decimal)
    assert parsed == [*valid.values()] + [None] * len(invalid)


def test_integer_division_is_exact_beyond_double_precision(frame):
    values = [0, 15, 16, 17, 2**62 + 1]
    quotients = evaluate(
        frame, values, "bigint", lambda x: F.array(floor_div(x, 16), ceil_div(x, 16))
    )
    assert quotients == [[value // 16, -(-value // 16)] for value in values]


def test_parse_instant_ignores_session_timezone_and_rejects_invalid_timestamps(frame):
    parsed = evaluate(frame, awkward.TIMESTAMPS, "string", parse_instant)
    assert parsed == [by_hand.parse_timestamp(text) for text in awkward.TIMESTAMPS]


def test_column_escapes_special_characters_in_names(frame):
    df = frame([(1,)], **{"a.b `c`": "int"})
    assert df.select(column("a.b `c`")).first()[0] == 1


def test_defaults_apply_only_to_missing_columns(frame):
    result_df = add_missing_columns(frame([(None,)], a="int"), {"a": 1, "b": "N/A"})
    assert by_hand.collect_dicts(result_df) == [{"a": None, "b": "N/A"}]
