"""Build and parse the JSON bodies of chat-completion requests."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The response is a single short label and must be deterministic.
MAX_ANSWER_TOKENS = 10
TEMPERATURE = 0.0

# Prepended to every string in a body, including keys, before parsing. Spark reads any JSON value
# into a string column, so the marker distinguishes actual strings from other stringified values.
_STRING_MARKER = "_"
_JSON_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.?)*+"?)'

_ENVELOPE_SCHEMA = (
    "values array<struct<_model: string, _messages: string, seal: int>>, error string"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def build_request_body(messages: Column, model: str) -> Column:
    """Build a single-line JSON chat-completion request for ``model`` from ``messages``."""
    return F.to_json(
        F.struct(
            F.lit(model).alias("model"),
            messages.alias("messages"),
            F.lit(MAX_ANSWER_TOKENS).alias("max_tokens"),
            F.lit(TEMPERATURE).alias("temperature"),
        )
    )


def parse_body(body: Column) -> Column:
    """Parse a body into ``_model`` and ``_messages``, keeping the string markers.

    Returns null unless the body is exactly one JSON object. Spark ignores text after the first
    value, so the body is parsed as the first of two array elements, and the second must be the
    ``seal`` sentinel. A body cannot spoof the sentinel, because its key has no marker. For
    duplicate keys, the last value is used.
    """
    marked_body = F.regexp_replace(body, _JSON_STRING_PATTERN, f'"{_STRING_MARKER}$1')
    envelope_json = F.concat(F.lit('{"values":['), marked_body, F.lit(',{"seal":1}]}'))

    def unwrap_envelope(envelope: Column) -> Column:
        is_valid = envelope["error"].isNull() & (
            F.get(envelope["values"], 1)["seal"] == 1
        )
        return F.when(is_valid, F.get(envelope["values"], 0))

    # Bind the envelope to a lambda variable via a one-element array so it is parsed only once.
    return F.get(
        F.transform(
            F.array(F.from_json(envelope_json, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)),
            unwrap_envelope,
        ),
        0,
    )


def extract_json_string(value: Column) -> Column:
    """Strip the marker from a JSON string value. Return null for any other JSON type."""
    return F.when(
        value.startswith(_STRING_MARKER),
        F.substr(value, F.lit(len(_STRING_MARKER) + 1)),
    )


def extract_last_user_content(messages: Column) -> Column:
    """Return the last ``user`` message's content. Input and output both carry string markers."""
    json_objects = F.filter(
        F.from_json(messages, "array<string>"), lambda turn: turn.startswith("{")
    )
    turns = F.transform(
        json_objects, lambda turn: F.from_json(turn, "_role string, _content string")
    )
    user_turns = F.filter(turns, lambda turn: turn["_role"] == f"{_STRING_MARKER}user")
    return F.try_element_at(user_turns, F.lit(-1))["_content"]


def extract_line_caption(line: Column) -> Column:
    """Return the trimmed text before the first ``": "``, or null if the separator is missing."""
    return F.when(line.contains(": "), F.trim(F.substring_index(line, ": ", 1)))


def extract_line_value(line: Column) -> Column:
    """Return the text after the first ``": "``, unchanged."""
    return F.substr(line, F.instr(line, ": ") + 2)
