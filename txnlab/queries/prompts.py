"""Queries that format transactions and conversations as chat texts, messages and requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlab.functions.prompts import (
    CAPTIONS,
    SYSTEM_PROMPT_SUFFIX,
    SYSTEM_PROMPT_PREFIX,
    TRANSCRIPT,
    build_user_prompt,
    build_system_prompt,
)
from txnlab.operators import requests
from txnlab.operators.conversations import render_conversations
from txnlab.operators.examples import load_templates, with_messages, with_text
from txnlab.operators.labelling import (
    class_index,
    load_catalog,
    with_aliased_label,
    with_label,
)
from txnlab.plans.prepare import prepare_for_templates, write_phase_examples
from txnlab.queries import sql_fragments as sql
from txnlab.queries.sampling import assign_chronological_phases
from txnlab.sources.datasets import read_dataset
from txnlab.sources.tables import read_cards, read_table, ensure_min_partitions
from txnlab.sources.workspace import new_temp_path

SERVED_MODEL = "models/final"

_SYSTEM = sql.quote_literals(build_system_prompt())


def render_narrative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each transaction as a user prompt with captioned fields."""
    cards = read_cards(spark, data_dir)
    return cards.select(
        "transaction_id", build_user_prompt(dict(cards.dtypes)).alias("narrative")
    )


RENDER_NARRATIVE_SQL = (
    f"SELECT transaction_id, {sql.narrative()} AS narrative FROM card_transactions"
)


def chat_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each transaction's system, user and assistant messages, without a chat template."""
    labelled = with_label(read_cards(spark, data_dir))
    return with_messages(labelled).select("transaction_id", "messages")


CHAT_MESSAGES_SQL = f"""
    WITH {sql.LABELLED_CTES}
    SELECT transaction_id, [
        struct_pack(role := 'system', content := {_SYSTEM}),
        struct_pack(role := 'user', content := {sql.narrative()}),
        struct_pack(role := 'assistant', content := label)
    ] AS messages
    FROM labelled
"""


def prepare_per_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one dataset for each base model's chat template and return the stored examples."""
    templates = load_templates(read_table(spark, data_dir, "chat_templates"))
    labelled = with_label(ensure_min_partitions(read_cards(spark, data_dir)))
    examples = prepare_for_templates(
        labelled, templates, new_temp_path(spark, "per-template")
    )
    return examples.select("template_name", "transaction_id", "text")


PREPARE_PER_TEMPLATE_SQL = f"""
    WITH {sql.LABELLED_CTES}
    SELECT template_name, transaction_id, concat(
        text_start,
        system_prefix, {_SYSTEM}, turn_suffix,
        user_prefix, {sql.narrative()}, turn_suffix,
        assistant_prefix, label, turn_suffix,
        text_end
    ) AS text
    FROM labelled, chat_templates
"""


def prepare_own_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build examples using a custom catalog for the system prompt and aliases for the labels."""
    catalog = load_catalog(read_table(spark, data_dir, "label_catalog"))
    aliases = read_table(spark, data_dir, "label_aliases")
    examples = with_text(
        with_aliased_label(read_cards(spark, data_dir), aliases), catalog=catalog
    )
    in_catalog = class_index(F.col("label"), list(catalog)).isNotNull()
    return examples.select(
        "transaction_id", "label", in_catalog.alias("listed"), "text"
    )


_OWN_SYSTEM = f"""(
    SELECT concat_ws(
        chr(10),
        {sql.quote_literals(SYSTEM_PROMPT_PREFIX)},
        string_agg(concat_ws(' — ', c.label, c.meaning), chr(10) ORDER BY c.sort_no, c.label),
        {sql.quote_literals(SYSTEM_PROMPT_SUFFIX)}
    ) FROM label_catalog c
)"""

PREPARE_OWN_CATALOG_SQL = f"""
    WITH {sql.ALIASED_CTES}
    SELECT transaction_id, label, label IN (SELECT c.label FROM label_catalog c) AS listed,
           {sql.chatml(system=_OWN_SYSTEM)} AS text
    FROM aliased
"""


def prepare_one_phase_again(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write three phases, overwrite only phase 2 using another template, and return all three."""
    phased = assign_chronological_phases(read_cards(spark, data_dir), *CAPTIONS)
    dataset_dir = new_temp_path(spark, "phases")
    write_phase_examples(phased, dataset_dir, [1, 2, 3])
    write_phase_examples(phased, dataset_dir, [2], TRANSCRIPT)
    return read_dataset(spark, dataset_dir).select(
        "transaction_id", "phase", "label", "text"
    )


PREPARE_ONE_PHASE_AGAIN_SQL = f"""
    WITH {sql.TIME_ORDERED_CTES}
    SELECT transaction_id, phase, label, CASE WHEN phase = 2
        THEN concat('system: ', {_SYSTEM}, '\nuser: ', {sql.narrative()},
                    '\nassistant: ', label, '\n')
        ELSE {sql.chatml()}
    END AS text
    FROM phased
"""


def template_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each stored conversation as a single training text, regardless of length."""
    return render_conversations(read_table(spark, data_dir, "conversations"))


TEMPLATE_CONVERSATIONS_SQL = """
    SELECT conv_id, count(*) AS n_turns, string_agg(
        concat('<|im_start|>', role, '\n', text, '<|im_end|>\n'), ''
        ORDER BY turn NULLS LAST, coalesce(role, ''), coalesce(text, '')
    ) AS text
    FROM conversations GROUP BY conv_id
"""


def inference_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a chat-completion request for each unlabelled transaction, without sending it."""
    incoming = read_table(spark, data_dir, "incoming_transactions")
    chat_requests = requests.build_requests(incoming, SERVED_MODEL)
    return chat_requests.select("transaction_id", "messages", "body")


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw requests into typed transactions for scoring, flagging invalid requests."""
    raw_requests = read_table(spark, data_dir, "score_requests").select(
        "request_id", "body"
    )
    return requests.parse_requests(ensure_min_partitions(raw_requests))


def _field_lines_sql(name: str) -> str:
    return f"regexp_extract_all(content, '(?m)^ *\\Q{CAPTIONS[name]}\\E *: (.*)', 1)"


_FIELDS = ", ".join(
    (sql.parse_decimal if name == "amount" else sql.null_if_missing)(
        f"{_field_lines_sql(name)}[1]"
    )
    + f' AS "{name}"'
    for name in CAPTIONS
)

# DuckDB's parser accepts trailing commas, NaN and Infinity, which are not valid JSON.
_IS_JSON = r"""
    json_valid(body)
    AND NOT regexp_matches(
        regexp_replace(body, '"(\\.|[^"\\])*"', '0', 'g'), '(?i),\s*[]}]|nan|inf'
    )
"""

PARSE_REQUESTS_SQL = f"""
    WITH valid AS (
        SELECT request_id, CASE WHEN {_IS_JSON} THEN body END AS body FROM score_requests
    ),
    opened AS (
        SELECT request_id, json_type(body) = 'OBJECT' AS is_object, body -> '$.model' AS named,
               json_extract([
                   turn FOR turn IN json_extract(body, '$.messages[*]')
                   IF json_extract_string(turn, '$.role') = 'user'
               ][-1], '$.content') AS asked
        FROM valid
    ),
    texts AS (
        SELECT *, CASE WHEN json_type(asked) = 'VARCHAR' THEN asked ->> '$' END AS content
        FROM opened
    )
    SELECT request_id, CASE
        WHEN is_object IS NOT TRUE THEN 'bad_json'
        WHEN len({" || ".join(map(_field_lines_sql, CAPTIONS))}) > 0 THEN 'ok'
        ELSE 'no_transaction'
    END AS status, CASE WHEN json_type(named) = 'VARCHAR' THEN named ->> '$' END AS model, {_FIELDS}
    FROM texts
"""
