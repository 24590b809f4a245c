"""Chat prompt construction: system prompt, user prompt and chat templates."""

import functools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnlab.functions.labels import CATALOG
from txnlab.functions.values import column, format_value

# First and last lines of the system prompt. The label definitions go between them.
SYSTEM_PROMPT_PREFIX = (
    "You are a Senior Financial Forensic Analyst trained to classify payment transactions. "
    "For each transaction, output ONLY the single most applicable fraud classification label. "
    "Valid labels and their definitions:"
)
SYSTEM_PROMPT_SUFFIX = (
    "Respond with exactly one label from the list above and nothing else."
)

# First and last lines of the user prompt, and the caption of each column rendered between them.
USER_PROMPT_PREFIX = "Analyse the following payment transaction and classify it:"
USER_PROMPT_SUFFIX = "What is the fraud classification for this transaction?"
CAPTIONS = {
    "transaction_id": "Transaction ID",
    "timestamp": "Timestamp",
    "customer_id": "Customer ID",
    "merchant_category": "Merchant Category",
    "transaction_type": "Transaction Type",
    "amount": "Amount (USD)",
    "merchant_country": "Merchant Country",
    "merchant_city": "Merchant City",
    "card_id": "Card ID",
    "device_id": "Device ID",
    "ip_address": "IP Address",
}

# Rendered in place of a column that is missing from the source schema.
ABSENT_COLUMN_PLACEHOLDER = "N/A"

Text = Column | str
Turn = tuple[str, Text]


@dataclass(frozen=True)
class ChatTemplate:
    """The delimiters that a base model expects around conversation turns.

    A turn starts with its role's entry in ``prefixes``, falling back to the role name between
    ``before_role`` and ``after_role``. Delimiters can be string literals or columns.
    """

    before_role: Text = ""
    after_role: Text = ""
    turn_suffix: Text = ""
    text_start: Text = ""
    text_end: Text = ""
    prefixes: Mapping[str, Text] = field(default_factory=dict)

    def prefix(self, role: Text) -> Column:
        """Return the turn prefix for ``role``."""
        default_prefix = F.concat(
            F.lit(self.before_role), F.lit(role), F.lit(self.after_role)
        )
        if isinstance(role, str):
            return F.lit(self.prefixes.get(role, default_prefix))
        overrides = (
            F.when(role == name, prefix) for name, prefix in self.prefixes.items()
        )
        return F.coalesce(*overrides, default_prefix)

    def turn(self, role: Text, content: Text) -> Column:
        """Render a single turn with its prefix and suffix."""
        return F.concat(self.prefix(role), F.lit(content), F.lit(self.turn_suffix))

    def enclose(self, *turns: Column) -> Column:
        """Concatenate rendered turns between ``text_start`` and ``text_end``."""
        return F.concat(F.lit(self.text_start), *turns, F.lit(self.text_end))


CHATML = ChatTemplate(
    before_role="<|im_start|>", after_role="\n", turn_suffix="<|im_end|>\n"
)
TRANSCRIPT = ChatTemplate(after_role=": ", turn_suffix="\n")
TEMPLATES = {"chatml": CHATML, "transcript": TRANSCRIPT}


def build_system_prompt(catalog: Mapping[str, str | None] = CATALOG) -> str:
    """Build the system prompt, with one line per catalogue label and its definition, if any."""
    definitions = (
        label if definition is None else f"{label} — {definition}"
        for label, definition in catalog.items()
    )
    return "\n".join([SYSTEM_PROMPT_PREFIX, *definitions, SYSTEM_PROMPT_SUFFIX])


def build_user_prompt(
    column_types: Mapping[str, str], absent_columns: Column | None = None
) -> Column:
    """Build the user prompt for a transaction, with one line per column in ``CAPTIONS``.

    ``column_types`` maps source columns to their Spark types. When rows come from sources with
    different schemas, ``absent_columns`` lists the columns missing from each row's source.
    """
    parts = []
    for name in CAPTIONS:
        line_prefix, display_value = _build_field_line(name, column_types.get(name))
        if absent_columns is not None:
            display_value = F.when(
                F.array_contains(absent_columns, name), ABSENT_COLUMN_PLACEHOLDER
            ).otherwise(display_value)
        parts += [line_prefix, display_value]
    return F.concat(
        F.lit(USER_PROMPT_PREFIX + "\n"), *parts, F.lit("\n\n" + USER_PROMPT_SUFFIX)
    )


@functools.cache
def _build_field_line(name: str, kind: str | None) -> tuple[Column, Column]:
    """Build a line's caption and value expressions. Cached to avoid repeating many JVM calls."""
    width = max(map(len, CAPTIONS.values()))
    display_value = (
        format_value(column(name), kind) if kind else F.lit(ABSENT_COLUMN_PLACEHOLDER)
    )
    return F.lit(f"\n  {CAPTIONS[name]:<{width}}: "), display_value


def build_chat_messages(turns: Sequence[Turn]) -> Column:
    """Convert (role, content) pairs to an array of structs without applying a chat template."""
    return F.array(
        *(
            F.struct(F.lit(role).alias("role"), F.lit(text).alias("content"))
            for role, text in turns
        )
    )


def render_chat_text(turns: Sequence[Turn], template: ChatTemplate = CHATML) -> Column:
    """Render (role, content) pairs as training text, without escaping, trimming or truncation."""
    return template.enclose(*(template.turn(role, content) for role, content in turns))


def split_answer(
    text: Column, template: ChatTemplate = CHATML
) -> tuple[Column, Column]:
    """Split a training text into ``(prompt, answer)``.

    The answer is the content of the last assistant turn, and the prompt is everything before it.
    If there is no assistant turn, the prompt is the whole text and the answer is null.
    """
    user_prompt_end = F.concat(F.lit(USER_PROMPT_SUFFIX), F.lit(template.turn_suffix))
    answer_prefix = F.coalesce(
        F.nullif(template.prefix("assistant"), F.lit("")), user_prompt_end
    )
    has_answer = text.contains(answer_prefix)
    tail = F.call_function("substring_index", text, answer_prefix, F.lit(-1))
    prompt = F.left(text, F.length(text) - F.length(tail))
    answer_suffix = F.concat(F.lit(template.turn_suffix), F.lit(template.text_end))
    answer = F.split_part(tail, answer_suffix, F.lit(1))
    return F.when(has_answer, prompt).otherwise(text), F.when(has_answer, answer)
