"""DuckDB SQL fragments shared by the ``*_SQL`` constants."""

from txnlab.functions.labels import LABELS
from txnlab.functions.prompts import (
    CAPTIONS,
    USER_PROMPT_SUFFIX,
    USER_PROMPT_PREFIX,
    build_system_prompt,
)
from txnlab.functions.values import NULL_STRINGS


def quote_literals(*texts: str) -> str:
    """Format strings as a comma-separated list of escaped SQL literals."""
    return ", ".join("'" + text.replace("'", "''") + "'" for text in texts)


def null_if_missing(text: str) -> str:
    """Build an expression that returns ``text``, or NULL if it is a missing-value marker."""
    return f"CASE WHEN {text} NOT IN ({quote_literals(*NULL_STRINGS)}) THEN {text} END"


def parse_decimal(text: str) -> str:
    """Build an expression that parses ``text`` as a DOUBLE, or returns NULL if it is invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS DOUBLE) END"


def narrative(missing_columns: str = "[]::VARCHAR[]") -> str:
    """Build a transaction's user prompt expression, given a SQL list of its missing columns."""
    fragments = [quote_literals(USER_PROMPT_PREFIX + "\n")]
    for name, caption in CAPTIONS.items():
        value = null_if_missing(f'CAST("{name}" AS VARCHAR)')
        display_value = f"if(list_contains({missing_columns}, '{name}'), 'N/A', coalesce({value}, 'nan'))"
        fragments += [quote_literals(f"\n  {caption:<17}: "), display_value]
    return " || ".join([*fragments, quote_literals("\n\n" + USER_PROMPT_SUFFIX)])


def chatml(
    system: str = quote_literals(build_system_prompt()), question: str = narrative()
) -> str:
    """Build an expression for an example's ChatML text, with ``label`` as the assistant message."""
    turns = {"system": system, "user": question, "assistant": "label"}
    return " || ".join(
        f"'<|im_start|>{role}\n' || {content} || '<|im_end|>\n'"
        for role, content in turns.items()
    )


LABEL_LITERALS = quote_literals(*LABELS)

_WHITESPACE_PATTERN = r"[\pZ\x09-\x0d\x1c-\x1f\x85]+"
_FRAUD_TYPE = f"coalesce({null_if_missing('fraud_type')}, '')"
_TRIMMED_FRAUD_TYPE = f"regexp_replace({_FRAUD_TYPE}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"

SLUG = f"replace(lower({_TRIMMED_FRAUD_TYPE}), ' ', '_')"

# DuckDB's case mapping is one-to-one per character, so expand the sharp s explicitly.
SLUG_LABEL = "if(slug = '', 'CLEAN', upper(replace(slug, 'ß', 'ss')))"

LABELLED_CTES = f"""
    slugged AS (SELECT *, coalesce(is_fraud, 0) AS flag, {SLUG} AS slug FROM card_transactions),
    labelled AS (SELECT *, if(flag = 0, 'CLEAN', {SLUG_LABEL}) AS label FROM slugged)
"""

ALIASED_CTES = f"""
    {LABELLED_CTES},
    aliased AS (
        SELECT slugged.*, if(flag = 0, 'CLEAN', coalesce(a.label, {SLUG_LABEL})) AS label
        FROM slugged LEFT JOIN label_aliases a ON a.raw_key = slug
    )
"""

_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    r"(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?"
)

TIME_ORDERED_CTES = rf"""
    {LABELLED_CTES},
    timed AS (
        SELECT *, CASE WHEN regexp_full_match("timestamp", '{_TIMESTAMP_PATTERN}') THEN
            TRY_CAST(regexp_replace("timestamp", '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
            - coalesce(TRY_CAST(
                nullif(ltrim(regexp_extract("timestamp", '[+-]\d\d:\d\d$'), '+'), '') || ':00'
                AS INTERVAL), INTERVAL 0 HOUR)
        END AS instant
        FROM labelled
    ),
    numbered AS (
        SELECT *, count(*) OVER (PARTITION BY label) AS n, row_number() OVER (
            PARTITION BY label ORDER BY instant NULLS LAST, transaction_id) - 1 AS pos
        FROM timed
    ),
    phased AS (
        SELECT *, if(pos < 4 * n // 10, 1, if(pos < 7 * n // 10, 2, 3)) AS phase
        FROM numbered
    )
"""
