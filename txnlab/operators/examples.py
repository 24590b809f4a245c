"""Rendering transactions as chat-formatted training texts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlab.functions.labels import CATALOG
from txnlab.functions.prompts import (
    CAPTIONS,
    CHATML,
    ChatTemplate,
    Turn,
    build_chat_messages,
    render_chat_text,
    build_user_prompt,
    split_answer,
    build_system_prompt,
)
from txnlab.functions.values import column
from txnlab.operators.lookups import collect_settings

Catalog = Mapping[str, str | None]

_ROLES = ("system", "user", "assistant")
_MARKERS = (
    "text_start",
    *(f"{role}_prefix" for role in _ROLES),
    "turn_suffix",
    "text_end",
)


def example_turns(user_prompt: Column, catalog: Catalog = CATALOG) -> list[Turn]:
    """Build an example's system, user and assistant turns, with ``label`` as the answer."""
    return list(
        zip(
            _ROLES,
            (build_system_prompt(catalog), user_prompt, F.col("label")),
            strict=True,
        )
    )


def with_messages(labelled_df: DataFrame, catalog: Catalog = CATALOG) -> DataFrame:
    """Add ``messages``, the example as an array of (role, content)."""
    turns = example_turns(build_user_prompt(dict(labelled_df.dtypes)), catalog)
    return labelled_df.withColumn("messages", build_chat_messages(turns))


def example_text(
    labelled_df: DataFrame,
    template: ChatTemplate = CHATML,
    catalog: Catalog = CATALOG,
    absent: Column | None = None,
) -> Column:
    """Render the example in a base model's template. See ``build_user_prompt`` for ``absent``."""
    return render_chat_text(
        example_turns(build_user_prompt(dict(labelled_df.dtypes), absent), catalog),
        template,
    )


def with_text(
    labelled_df: DataFrame,
    template: ChatTemplate = CHATML,
    catalog: Catalog = CATALOG,
    absent: Column | None = None,
) -> DataFrame:
    """Add :func:`example_text` as ``text``."""
    return labelled_df.withColumn(
        "text", example_text(labelled_df, template, catalog, absent)
    )


def with_prompt(
    transactions_df: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Add ``prompt``, the example text up to the start of the answer."""
    turns = example_turns(build_user_prompt(dict(transactions_df.dtypes)))[:-1]
    turn_texts = (template.turn(role, content) for role, content in turns)
    prompt = F.concat(
        F.lit(template.text_start), *turn_texts, template.prefix("assistant")
    )
    return transactions_df.withColumn("prompt", prompt)


def extract_prompts_and_answers(
    examples_df: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Split each example's ``text`` into ``prompt`` and ``answer``."""
    prompt, answer = split_answer(F.col("text"), template)
    return examples_df.select(prompt.alias("prompt"), answer.alias("answer"))


def with_text_per_template(
    labelled_df: DataFrame, templates: Mapping[str, ChatTemplate]
) -> DataFrame:
    """Repeat each row for each named template, adding ``template`` and its ``text``.

    The output is not grouped by template, because sorting would spill every copy of a large input.
    """
    template_structs = (
        F.struct(
            F.lit(name),
            F.lit(template.text_start),
            *map(template.prefix, _ROLES),
            F.lit(template.turn_suffix),
            F.lit(template.text_end),
        )
        for name, template in templates.items()
    )
    fields = ", ".join(f"{name}: string" for name in ("template", *_MARKERS))
    prompts_df = labelled_df.withColumn(
        "_question", build_user_prompt(dict(labelled_df.dtypes))
    )
    exploded_df = prompts_df.select(
        "*", F.inline(F.array(*template_structs).cast(f"array<struct<{fields}>>"))
    )
    row_template = _template_from_markers({name: F.col(name) for name in _MARKERS})
    text = render_chat_text(example_turns(F.col("_question")), row_template)
    return exploded_df.withColumn("text", text).drop("_question", *_MARKERS)


def select_examples(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select ``keep`` and the training columns: the prompt fields, ``label`` and ``text``."""
    output_cols = [*keep, *CAPTIONS, "label", "text"]
    return df.select(*(column(name) for name in output_cols if name in df.columns))


def load_templates(templates_df: DataFrame) -> dict[str, ChatTemplate]:
    """Load templates from one row of markers per ``template_name``. Null markers become empty."""
    rows = collect_settings(
        templates_df.select("template_name", *_MARKERS).fillna(""), "the template table"
    )
    return {row["template_name"]: _template_from_markers(row) for row in rows}


def _template_from_markers(markers: Mapping[str, Column | str]) -> ChatTemplate:
    return ChatTemplate(
        text_start=markers["text_start"],
        prefixes={role: markers[f"{role}_prefix"] for role in _ROLES},
        turn_suffix=markers["turn_suffix"],
        text_end=markers["text_end"],
    )
