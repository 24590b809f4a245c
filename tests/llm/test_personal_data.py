"""Tests for PII detection and redaction. All addresses, cards, accounts and numbers are synthetic."""

import random
import re

from tests.llm.samples import make_edge_case_rows, clashing_columns_preserved
from txnlab.llm.personal_data import (
    CORE_RECOGNIZERS,
    find_personal_data,
    redact_personal_data,
)


def is_luhn_valid(digits):
    terms = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(term // 10 + term % 10 for term in terms) % 10 == 0


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda match, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match, digits: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match, digits: 13 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match, digits: 9 <= len(digits) <= 15),
}


def find_reference_spans(text):
    return [
        (entity_type, *match.span())
        for entity_type, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def collect_spans(docs, *args):
    return [
        x["spans"] for x in find_personal_data(docs, *args).orderBy("doc_id").collect()
    ]


def test_core_recognizers_match_reference_on_fuzzed_texts(documents):
    parts = [
        *[
            "4111 1111 1111 1111",
            "4111-1111-1111-1112",
            "10.0.0.255",
            "1.2.3.256",
            "0000000000001",
        ],
        *["+1 (555) 010-9999", "a@b.example", "x_y", "version ", "😀", "é", "٣", "\n"],
        *"@.+- ()0129a_",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "1.1.1.99999999999999999999",
    ]
    actual = collect_spans(documents(texts), CORE_RECOGNIZERS)
    assert [[x[:3] for x in spans] for spans in actual] == list(
        map(find_reference_spans, texts)
    )


def test_checksum_validation_and_context_scoring(documents):
    cases = {
        "GB82 WEST 1234 5698 7654 32 EUR": [("iban", 0, 27, 0.8)],
        "IBAN: DE89370400440532013000.": [("iban", 6, 28, 1.0)],
        "GB83 WEST 1234 5698 7654 32": [],
        "4111111111111111": [("card", 0, 16, 0.7)],
        "Visa 4111111111111111": [("card", 5, 21, 1.0)],
        "version 1.2.3.4": [("ip", 8, 15, 0.4)],
        "my SSN is 078-05-1120": [("us_ssn", 10, 21, 0.6)],
        "my SSN is 666-05-1120": [],
        "part 078-05-1120": [],
        "SIN 130 692 544": [("ca_sin", 4, 15, 0.5)],
        "SIN 130 692 545": [],
        "(555) 010-9999 is my phone": [("local_phone", 0, 14, 0.6)],
        "recall 555-010-9999": [],
        "call +1 (555) 010-9999": [("phone", 5, 22, 0.9)],
    }
    assert dict(zip(cases, collect_spans(documents(list(cases))), strict=True)) == cases


def test_long_runs_and_many_spans_avoid_stack_overflow_and_quadratic_time(documents):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + "@",
        "a@b" + ".c" * 100_000,
        "é 1.2.3.4 " * 20_000,
    ]
    actual = collect_spans(documents(texts))
    assert list(map(len, actual)) == [0, 0, 1, 20_000]
    assert actual[3][-1][:3] == ("ip", 199_992, 199_999)


def test_redaction_covers_overlapping_spans(documents):
    cases = {
        "😀 a@b.example, 10.0.0.1 é": "😀 <EMAIL>, <IP> é",
        "x@1.2.3.4.example+1 555 010 9999": "<EMAIL><PHONE>",
        "call +1 555 010 9999@b.example now": "call <PHONE> now",
        "nothing": "nothing",
        None: None,
    }
    actual = redact_personal_data(documents(list(cases))).orderBy("doc_id").collect()
    assert [x["text"] for x in actual] == list(cases.values())


def test_edge_case_rows_and_empty_input(odd_documents, documents):
    actual = find_personal_data(odd_documents).collect()
    assert [x["spans"] for x in actual] == [[]] * len(make_edge_case_rows())
    assert clashing_columns_preserved(actual, "spans")
    assert collect_spans(documents([])) == []
