"""Rendering stored conversations of any length as chat-formatted training texts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlab.functions.prompts import CHATML, ChatTemplate
from txnlab.functions.values import floor_div
from txnlab.operators.lookups import broadcast_if_small
from txnlab.operators.ordering import with_sorted_position

TURNS_PER_CHUNK = 10_000


def render_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = CHATML,
    turns_per_passage: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Render (``conv_id``, ``turn``, ``role``, ``text``) rows as one text per conversation.

    Turns are ordered by number (nulls last), then by role and text. Returns ``conv_id``,
    ``n_turns`` and ``text``. No task collects more than ``turns_per_passage`` turns of a
    conversation: longer conversations are sorted, rendered in chunks and then concatenated.
    """
    filled_df = turns_df.select("conv_id", "turn", "role", "text").fillna(
        "", ["role", "text"]
    )
    turn_counts_df = filled_df.groupBy("conv_id").count()
    long_ids_df = turn_counts_df.filter(F.col("count") > turns_per_passage).drop(
        "count"
    )
    if long_ids_df.isEmpty():
        texts_df = _render_unchunked(filled_df, template)
    else:
        long_ids_df = broadcast_if_small(long_ids_df)
        short_df, long_df = (
            filled_df.join(long_ids_df, "conv_id", how) for how in ("anti", "semi")
        )
        texts_df = _render_unchunked(short_df, template).unionByName(
            _render_chunked(long_df, template, turns_per_passage)
        )
    return texts_df.withColumn("text", template.enclose(F.col("text")))


def _turn_order() -> list[Column]:
    return [F.isnull("turn"), F.col("turn"), F.col("role"), F.col("text")]


def _render_unchunked(turns_df: DataFrame, template: ChatTemplate) -> DataFrame:
    ordered = F.sort_array(F.collect_list(F.struct(*_turn_order())))
    rendered = F.transform(
        ordered, lambda turn: template.turn(turn["role"], turn["text"])
    )
    return turns_df.groupBy("conv_id").agg(
        F.count("*").alias("n_turns"), F.array_join(rendered, "").alias("text")
    )


def _render_chunked(
    turns_df: DataFrame, template: ChatTemplate, chunk_size: int
) -> DataFrame:
    # Duplicate turns are adjacent in the output, so collapse them into one row with a count.
    distinct_df = turns_df.groupBy(*turns_df.columns).agg(F.count("*").alias("n_turns"))
    rendered_df = with_sorted_position(
        distinct_df, _turn_order(), ["conv_id"]
    ).withColumns(
        {
            "text": F.repeat(
                template.turn(F.col("role"), F.col("text")), F.col("n_turns")
            ),
            "passage": floor_div(F.col("pos"), chunk_size),
        }
    )
    chunks_df = rendered_df.groupBy("conv_id", "passage").agg(
        *_ordered_concat_aggs("pos")
    )
    return chunks_df.groupBy("conv_id").agg(*_ordered_concat_aggs("passage"))


def _ordered_concat_aggs(order_col: str) -> list[Column]:
    ordered = F.sort_array(F.collect_list(F.struct(order_col, "text")))
    return [
        F.sum("n_turns").alias("n_turns"),
        F.array_join(ordered["text"], "").alias("text"),
    ]
