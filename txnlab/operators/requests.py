"""Build chat-completion requests from transactions and parse raw requests into transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlab.functions.prompts import (
    CAPTIONS,
    build_chat_messages,
    build_user_prompt,
    build_system_prompt,
)
from txnlab.functions.requests import (
    extract_json_string,
    extract_last_user_content,
    extract_line_caption,
    extract_line_value,
    parse_body,
    build_request_body,
)
from txnlab.functions.values import column, constant_array, parse_decimal, text_or_null

OK = "ok"


def build_requests(transactions: DataFrame, model: str) -> DataFrame:
    """Add ``messages`` (system and user prompts only) and the JSON request ``body``."""
    turns = [
        ("system", build_system_prompt()),
        ("user", build_user_prompt(dict(transactions.dtypes))),
    ]
    messages_df = transactions.withColumn("messages", build_chat_messages(turns))
    return messages_df.withColumn("body", build_request_body(F.col("messages"), model))


def parse_requests(requests: DataFrame) -> DataFrame:
    """Replace ``body`` with ``status``, ``model`` and the fields parsed from its last user turn.

    ``status`` is ``bad_json`` if the body is not a JSON object, ``no_transaction`` if that turn
    has no field line, and otherwise ``ok``. A malformed body never fails a batch or streaming job.
    """
    other_cols = [column(name) for name in requests.columns if name != "body"]
    # explode stops Catalyst from inlining the JSON parse into every filter and field below.
    parsed = requests.select(
        *other_cols, F.explode(F.array(parse_body(F.col("body")))).alias("_body")
    )
    body = F.col("_body")
    content_df = parsed.select(
        *other_cols,
        body.isNotNull().alias("_is_object"),
        extract_json_string(body["_model"]).alias("model"),
        extract_last_user_content(body["_messages"]).alias("_content"),
    )
    lines = F.split(extract_json_string(F.col("_content")), "\n")
    lines_df = content_df.withColumn("_lines", lines).withColumns(
        {
            "_captions": F.transform("_lines", extract_line_caption),
            "_values": F.transform(
                "_lines", lambda line: text_or_null(extract_line_value(line))
            ),
        }
    )

    captions = F.col("_captions")
    values = F.col("_values")
    status = (
        F.when(~F.col("_is_object"), "bad_json")
        .when(F.arrays_overlap(captions, constant_array(*CAPTIONS.values())), OK)
        .otherwise("no_transaction")
    )
    fields = (
        F.get(values, F.array_position(captions, caption).cast("int") - 1).alias(name)
        for name, caption in CAPTIONS.items()
    )
    fields_df = lines_df.select(*other_cols, status.alias("status"), "model", *fields)
    return fields_df.withColumn("amount", parse_decimal(F.col("amount")))
