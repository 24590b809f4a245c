import json

from pyspark.sql import functions as F

from tests import awkward, by_hand
from txnlab.functions.prompts import (
    CHATML,
    TRANSCRIPT,
    ChatTemplate,
    split_answer,
    build_system_prompt,
)
from txnlab.operators.conversations import render_conversations
from txnlab.operators.examples import with_text
from txnlab.operators.labelling import with_label
from txnlab.operators.requests import build_requests, parse_requests

# This payment and all chat turns below are synthetic test data.
EXPECTED_USER_PROMPT = """Analyse the following payment transaction and classify it:

  Transaction ID   : 0042
  Timestamp        : N/A
  Customer ID      : N/A
  Merchant Category: N/A
  Transaction Type : N/A
  Amount (USD)     : 10000000.0
  Merchant Country : nan
  Merchant City    : N/A
  Card ID          : N/A
  Device ID        : N/A
  IP Address       : N/A

What is the fraud classification for this transaction?"""


def test_system_prompt_lists_label_catalogue():
    assert len(build_system_prompt()) == 812
    assert build_system_prompt({"A": "first", "B": None}).splitlines()[1:-1] == [
        "A — first",
        "B",
    ]


def test_missing_columns_and_missing_values_render_differently(frame):
    columns = {"label": "string", "amount": "double", "merchant_country": "string"}
    df = frame([("CLEAN", 1e7, "NA", "0042")], **columns, transaction_id="string")
    expected = f"system: {build_system_prompt()}\nuser: {EXPECTED_USER_PROMPT}\nassistant: CLEAN\n"
    assert with_text(df, TRANSCRIPT).first().text == expected


def test_example_texts_match_python_reference(cards):
    texts = [row.text for row in with_text(with_label(cards)).collect()]
    assert texts == [
        by_hand.build_example_text(row) for row in awkward.make_card_transactions()
    ]


def test_split_answer_extracts_last_assistant_turn(cards):
    custom_template = ChatTemplate(
        prefixes={"assistant": "⟦reply⟧"}, turn_suffix="\n\n", text_end="<end>"
    )
    for template in (CHATML, TRANSCRIPT, custom_template):
        prompt, answer = split_answer(F.col("text"), template)
        split_rows = (
            with_text(with_label(cards), template)
            .select("label", prompt, answer)
            .collect()
        )
        relabelled_df = with_text(
            cards.withColumn("label", F.lit("OTHER")), template
        ).select(prompt)
        assert [row[2] for row in split_rows] == [row.label for row in split_rows]
        assert [row[1] for row in split_rows] == [
            row[0] for row in relabelled_df.collect()
        ]


def test_text_without_answer_is_returned_as_prompt(frame):
    split_df = frame([("just words",)], text="string").select(
        *split_answer(F.col("text"))
    )
    assert tuple(split_df.first()) == ("just words", None)


def test_chunked_rendering_preserves_long_conversation_text(frame):
    turns = [
        (1, [None, i % 40][i % 5 > 0], "user", f"turn {i % 70}") for i in range(500)
    ]
    turns += [(2, 2, "assistant", "b"), (2, 1, None, None)]
    df = frame(turns, conv_id="bigint", turn="bigint", role="string", text="string")
    sorted_turns = sorted(
        turns[:500], key=lambda turn: (turn[1] is None, turn[1] or 0, turn[3])
    )
    expected = [
        (1, 500, by_hand.format_chatml(turn[2:] for turn in sorted_turns)),
        (2, 2, by_hand.format_chatml([("", ""), ("assistant", "b")])),
    ]
    assert sorted(render_conversations(df).collect()) == expected
    assert sorted(render_conversations(df, turns_per_passage=7).collect()) == expected


def test_request_bodies_round_trip_through_json(cards):
    requests = build_requests(cards, "models/final").collect()
    for row, transaction in zip(
        requests, awkward.make_card_transactions(), strict=True
    ):
        messages = [
            {"role": "system", "content": build_system_prompt()},
            {"role": "user", "content": by_hand.build_user_prompt(transaction)},
        ]
        settings = {"model": "models/final", "max_tokens": 10, "temperature": 0.0}
        assert (
            json.loads(row.body) == settings | {"messages": messages}
            and "\n" not in row.body
        )
        assert [message.asDict() for message in row.messages] == messages


def test_request_parsing_matches_strict_python_reference(frame):
    bodies = [*awkward.make_request_bodies(), '{"model": "first", "model": "last"}']
    invalid_suffixes = [
        '],"x":[1',
        '],"seal":"x"} junk',
        ',{"seal":1}',
        ',{"seal":1}]} junk',
        ',{"',
    ]
    bodies += [bodies[0] + suffix for suffix in invalid_suffixes]
    user_message = '{"role": "user", "content": "Card ID: 1"}'
    bodies += [
        f'{{"messages": [{{"role": "system", "content": "a", "content": "b"}}, {user_message}]}}',
        '{"messages": [{"role": "x", "role": "user", "content": "a", "content": "Card ID: 2"}]}',
        '{"m\\u006fdel": "\\u00e9 \\" $1 \\\\", "_model": "other", "seal": "text", "error": 1}',
        json.dumps({"messages": [user_message]}),
        json.dumps({"messages": f"[{user_message}]"}),
        '{"model": "' + '\\"' * 100_000,
    ]
    parsed_df = parse_requests(frame([(body,) for body in bodies], body="string"))
    for body, row in zip(bodies, by_hand.collect_dicts(parsed_df), strict=True):
        assert row == by_hand.parse_request(body), body
