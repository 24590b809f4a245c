"""PII detection and redaction using native Spark expressions, with no Python UDFs or shuffles.

A regex finds candidate spans, a validator such as a checksum confirms them, and context words raise
or lower their score.
"""

import operator
import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlab.llm.frames import let, text_or_empty
from txnlab.schemas import require_columns

MIN_SCORE = 0.4

# Context window size on each side of a match, truncated at adjacent matches of the same pattern.
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
CONTEXT_PENALTY = 0.2

# Words suggesting that a nearby number is not a personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "version",
    "build",
    "serial",
    "isbn",
    "sku",
    "order",
    "invoice",
    "tracking",
)

_SPANS_SCHEMA = "array<struct<kind:string,start:int,end:int,score:double>>"


class Recognizer(NamedTuple):
    """Detection rule for one kind of PII."""

    kind: str
    pattern: str  # Java regex. Must not match the empty string.
    is_valid: Callable[[Column], Column]
    score: float  # Base score of a validated match, before context adjustments.
    context_words: tuple[str, ...]
    marker: str = ""  # Substring present in every match. Texts without it are skipped.


def passes_luhn(digits: Column) -> Column:
    """Check whether a string of digits ends in a valid Luhn check digit."""

    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 0, digit).otherwise(doubled).try_cast("int")

    terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
    return F.aggregate(terms, F.lit(0), lambda acc, x: (acc + x) % 10) == 0


def passes_mod97(iban: Column) -> Column:
    """Check whether an IBAN without spaces has valid check digits (ISO 7064, MOD 97-10)."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = F.position(char, F.lit(string.digits + string.ascii_uppercase)) - 1
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _always_valid(match: Column) -> Column:
    return F.lit(True)


def _is_ip(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(13, 19) & passes_luhn(
        _extract_digits(match)
    )


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


def _is_iban(match: Column) -> Column:
    iban = F.replace(match, F.lit(" "))
    return F.length(iban).between(15, 34) & passes_mod97(iban)


def _is_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|0000$")


def _is_sin(match: Column) -> Column:
    return passes_luhn(_extract_digits(match))


# Possessive quantifiers and lookbehinds ensure linear time and bounded stack depth on any input.
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_NUMBER_START_BOUNDARY = r"(?<![0-9A-Za-z+].)(?<![0-9)][ .-].)"
_NUMBER_END_BOUNDARY = r"(?![0-9A-Za-z]|[.-][0-9])"

# PII identifiable by format alone. Context never lowers these below the default minimum score.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _always_valid,
        0.8,
        ("email", "e-mail", "mail", "contact", "write"),
        marker="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _is_ip,
        0.6,
        ("ip", "address", "host", "client", "login"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _is_card,
        0.7,
        (
            "card",
            "credit",
            "debit",
            "visa",
            "mastercard",
            "amex",
            "karte",
            "carte",
            "tarjeta",
        ),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _is_phone,
        0.6,
        ("phone", "tel", "call", "mobile", "fax", "telefon", "téléphone", "teléfono"),
        marker="+",
    ),
)

# Bank accounts, plus numbers that need supporting context to reach the default minimum score.
EXTRA_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"[A-Z](?<![0-9A-Za-z].)[A-Z][0-9]{2}"
        r"(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: (?=[A-Z]{0,2}[0-9])[A-Z0-9]{1,3})?)"
        r"(?![0-9A-Za-z])",
        _is_iban,
        0.8,
        ("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
    ),
    Recognizer(
        "us_ssn",
        rf"[0-9]{_NUMBER_START_BOUNDARY}[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}{_NUMBER_END_BOUNDARY}",
        _is_ssn,
        0.3,
        ("ssn", "social security"),
        marker="-",
    ),
    Recognizer(
        "ca_sin",
        rf"[1-9]{_NUMBER_START_BOUNDARY}[0-9]{{2}}([ -]?)[0-9]{{3}}\1[0-9]{{3}}{_NUMBER_END_BOUNDARY}",
        _is_sin,
        0.2,
        ("sin", "social insurance", "assurance sociale"),
    ),
    Recognizer(
        "local_phone",
        rf"[(0-9]{_NUMBER_START_BOUNDARY}(?:(?<=\()[0-9]{{3}}\) ?|(?<!\()[0-9]{{2}}[ .-])"
        rf"[0-9]{{3}}[ .-][0-9]{{4}}{_NUMBER_END_BOUNDARY}",
        _always_valid,
        0.3,
        ("phone", "tel", "call", "mobile", "fax"),
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = CORE_RECOGNIZERS + EXTRA_RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``spans`` with the ``kind``, ``start``, ``end`` and ``score`` of each PII match.

    Offsets are zero-based code point positions, with an exclusive end. Spans are ordered by
    recognizer, then by position. Spans of the same kind never overlap, and substrings of a match
    that fails validation are not retried. Null or empty text has no spans. Rows are processed
    independently, so duplicate rows get identical spans. Other columns are unchanged.
    """
    require_columns(docs, ["text"])
    spans = F.concat(
        *(
            _find_validated_spans(text_or_empty(), recognizer)
            for recognizer in recognizers
        )
    )
    return docs.withColumn(
        "spans", F.filter(spans, lambda span: span["score"] >= min_score)
    )


def redact_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = CORE_RECOGNIZERS + EXTRA_RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Run :func:`find_personal_data` and replace each span in ``text`` with ``<KIND>``.

    Overlapping spans are merged and use the kind of the first span. Null text stays null.
    """

    def replace_spans(spans: Column, chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def build_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            placeholder = F.format_string("<%s>", F.upper(span["kind"]))
            segment = F.concat(slice_text(prev_end, span["start"]), placeholder)
            return F.when(span["start"] >= prev_end, segment)

        redacted_prefix = F.array_join(F.transform(spans, build_segment), "")
        return F.concat(
            redacted_prefix, slice_text(F.array_max(max_ends), F.size(chars))
        )

    def redact(spans: Column) -> Column:
        chars = F.split("text", "")
        max_ends = _prefix_scan(F.greatest, spans["end"])
        return let(
            chars, lambda c: let(max_ends, lambda ends: replace_spans(spans, c, ends))
        )

    sorted_spans = F.array_sort(
        "spans", lambda left, right: left["start"] - right["start"]
    )
    text = F.when(F.size("spans") > 0, let(sorted_spans, redact)).otherwise(
        F.col("text")
    )
    return find_personal_data(docs, recognizers, min_score).withColumn("text", text)


def _find_validated_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return scored spans for the matches that pass the recognizer's validator.

    Spark returns matches without offsets, so these are derived from match and gap lengths.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            width = F.lit(CONTEXT_CHARS)
            context = F.concat_ws(
                " ", F.right(gaps[index], width), F.left(gaps[index + 1], width)
            )
            span = F.struct(
                F.lit(recognizer.kind).alias("kind"),
                (end - F.length(matches[index])).alias("start"),
                end.alias("end"),
                _score_match(context, recognizer).alias("score"),
            )
            return F.when(recognizer.is_valid(matches[index]), span)

        lengths = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return F.array_compact(
            F.transform(_prefix_scan(operator.add, lengths), build_span)
        )

    def build_spans_if_any_valid(matches: Column) -> Column:
        valid_spans = let(
            F.split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.exists(matches, recognizer.is_valid), valid_spans)

    spans = let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0),
        build_spans_if_any_valid,
    )
    return F.coalesce(
        F.when(text.contains(recognizer.marker), spans), F.array().cast(_SPANS_SCHEMA)
    )


def _score_match(context: Column, recognizer: Recognizer) -> Column:
    def contains_any(words: Sequence[str]) -> Column:
        pattern = "|".join(rf"\Q{word}\E" for word in words) or "(?!)"
        return context.rlike(rf"(?iU)\b(?:{pattern})\b").cast("int")

    bonus = CONTEXT_BONUS * contains_any(recognizer.context_words)
    penalty = CONTEXT_PENALTY * contains_any(NEGATIVE_CONTEXT_WORDS)
    return F.round(F.least(recognizer.score + bonus - penalty, F.lit(1.0)), 2)


def _prefix_scan(combine: Callable[[Column, Column], Column], values: Column) -> Column:
    """Compute running sums or maxima with a Hillis-Steele scan.

    This avoids the quadratic cost of appending to an array in a fold.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        def get_lagged(index: Column) -> Column:
            return F.coalesce(
                F.get(acc, index - F.pow(2, exponent).cast("int")), F.lit(0)
            )

        return F.transform(acc, lambda x, index: combine(x, get_lagged(index)))

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array)).cast("int")), array, scan_step
        )

    return let(values, scan)
