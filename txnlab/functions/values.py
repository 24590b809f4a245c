"""Missing-value handling and conversion between strings and numbers."""

import functools

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings treated as null, matching the pandas defaults. Case- and whitespace-sensitive.
NULL_STRINGS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Rendered in place of a missing value.
MISSING_VALUE_PLACEHOLDER = "nan"

_DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


@functools.lru_cache(maxsize=1024)
def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


@functools.lru_cache(maxsize=128, typed=True)
def constant_array(*values: object) -> Column:
    """Build an array literal. Cached because each element takes several JVM calls to build."""
    return F.array(*map(F.lit, values))


def text_or_null(text: Column) -> Column:
    """Return the text unchanged, or null if it is one of ``NULL_STRINGS``."""
    return F.when(~text.isin(*_null_string_literals()), text)


@functools.cache
def _null_string_literals() -> tuple[Column, ...]:
    return tuple(map(F.lit, NULL_STRINGS))


def value_or_null(value: Column, data_type: str) -> Column:
    """Replace NaN or ``NULL_STRINGS`` with null, depending on the Spark type ``data_type``."""
    if data_type == "string":
        return text_or_null(value)
    if data_type in ("double", "float"):
        return F.when(~F.isnan(value), value)
    return value


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double. Return null for any other text.

    Accepts a sign, an exponent and surrounding spaces. This is stricter than Spark's cast, which
    also accepts ``inf``, ``1d`` and hexadecimal numbers.
    """
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def format_double(value: Column) -> Column:
    """Format a double as its shortest round-trip decimal string, matching Python's ``repr``.

    For example ``1.0``, ``10000000.0``, ``0.0001``, ``2.5e-05``, ``1e+16`` and ``-inf``. Spark's
    cast matches only from 0.001 up to ten million, which covers nearly all amounts.
    """
    magnitude = F.abs(value)
    fixed_point = value.try_cast("decimal(38,21)").cast("string")
    scientific_forms = [
        F.format_string(f"%.{precision}e", magnitude) for precision in (0, 14, 15, 16)
    ]
    candidates = [
        scientific_forms[0],
        *_rounded_integer_candidates(magnitude),
        *scientific_forms[1:],
    ]
    shortest = F.coalesce(
        *(
            F.when(candidate.try_cast("double") == magnitude, candidate)
            for candidate in candidates
        )
    )
    sign = F.when(value < 0, "-").otherwise("")
    return (
        F.when(
            ((magnitude >= 1e-3) & (magnitude < 1e7)) | (magnitude == 0),
            value.cast("string"),
        )
        .when(F.isnan(value), MISSING_VALUE_PLACEHOLDER)
        .when(value == float("inf"), "inf")
        .when(value == float("-inf"), "-inf")
        .when(
            (magnitude >= 1e-4) & (magnitude < 1e16),
            F.regexp_replace(fixed_point, r"(?<!\.)0+$", ""),
        )
        .otherwise(F.concat(sign, F.regexp_replace(shortest, r"\.?0*e", "e")))
    )


def _rounded_integer_candidates(size: Column) -> list[Column]:
    """Format a number in [1e17, 1e34) with 15, 16 and 17 significant digits.

    Rounds from the exact value: Java prints some of these numbers with an extra digit, so rounding
    its output can introduce a double-rounding error.
    """
    shift = F.floor(F.log2(size)) - 55
    mantissa, scale = (
        x.cast("long") for x in (size / F.pow(2, shift), F.pow(2, shift))
    )
    exact_digits = (mantissa.cast("decimal(18,0)") * scale.cast("decimal(19,0)")).cast(
        "string"
    )
    leading_digits = F.substring(exact_digits, 1, 18).cast("long")
    exponent = F.substring(F.format_string("%.16e", size), -4, 4)

    def format_candidate(n_dropped: int) -> Column:
        digits = floor_div(leading_digits + 10**n_dropped // 2, 10**n_dropped).cast(
            "string"
        )
        text = F.concat(F.overlay(digits, F.lit("."), 2, 0), exponent)
        return F.when((size >= 1e17) & (size < 1e34), text)

    return [format_candidate(n_dropped) for n_dropped in (3, 2, 1)]


def format_value(value: Column, data_type: str) -> Column:
    """Format a value of the Spark type ``data_type`` as prompt text. Never returns null."""
    if data_type == "string":
        text = text_or_null(value)
    elif data_type in ("double", "float"):
        text = format_double(value.cast("double"))
    else:
        text = value.cast("string")
    return F.coalesce(text, F.lit(MISSING_VALUE_PLACEHOLDER))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Floor-divide non-negative integers exactly, without casting to double."""
    return F.call_function(
        "div", dividend.cast("bigint"), F.lit(divisor).cast("bigint")
    )


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide like :func:`floor_div`, but round up."""
    return floor_div(dividend + divisor - 1, divisor)
