import collections
import itertools
import math
import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests import awkward, by_hand
from tests.by_hand import to_multiset
from txnlab.operators.batching import (
    BatchLayout,
    assign_epoch_batches,
    pad_batches,
    get_remaining_batches,
)
from txnlab.operators.tokenizing import tokenize_text
from txnlab.queries import tokens as queries
from txnlab.sources.vocabulary import (
    CHATML_MARKERS,
    default_vocabulary,
    tokenize_texts,
    load_vocabulary,
)

CARDS = {row["transaction_id"]: row for row in awkward.make_card_transactions()}
PAD_TOKEN_ID = 50256
TOKENIZER_DIR = os.environ["TOKENIZER_DIR"]
TEXT_FRAGMENTS = [
    "\n",
    "\n\n",
    " ",
    "  ",
    "\t",
    "\xa0",
    "'s",
    "a",
    "7",
    "é",
    "!",
    "<|im_end|>",
    "<|",
    "🛒",
]


@pytest.fixture(scope="module")
def tokenizer():
    loaded = Tokenizer.from_file(f"{TOKENIZER_DIR}/byte_bpe_50k.json")
    loaded.add_special_tokens(list(CHATML_MARKERS))
    return loaded


@pytest.fixture(scope="module")
def ids_of(tokenizer):
    return {
        key: tokenizer.encode(by_hand.build_example_text(row)).ids
        for key, row in CARDS.items()
    }


@pytest.fixture(scope="module")
def lengths_by_label(ids_of):
    lengths = collections.defaultdict(list)
    for key, ids in ids_of.items():
        lengths[by_hand.label(CARDS[key])].append(len(ids))
    return lengths


def assert_padded(batch, ids_of):
    padded_len = max(len(ids_of[row.transaction_id][:512]) for row in batch)
    for row in batch:
        token_ids = ids_of[row.transaction_id][:512]
        assert row.input_ids == token_ids + [PAD_TOKEN_ID] * (
            padded_len - len(token_ids)
        )
        assert row.attention_mask == [1] * len(token_ids) + [0] * (
            padded_len - len(token_ids)
        )


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)
    )
)
def test_line_by_line_encoding_matches_reference_tokenizer(tokenizer, texts):
    batch = pa.array(["sliced\naway", *texts], pa.string())[1:]
    encoded = tokenize_texts(default_vocabulary().encoder, batch).field("input_ids")
    assert encoded.to_pylist() == [tokenizer.encode(text or "").ids for text in texts]


def test_encodes_known_tokens_and_long_whitespace_run(tokenizer):
    vocabulary = default_vocabulary()
    spaces = " " * 1_100_000 + "x"
    texts = pa.array(["hello world", "<|endoftext|><|im_start|><|im_end|>", spaces])
    expected = [[31373, 995], [50256, 50257, 50258], tokenizer.encode(spaces).ids]
    assert (
        tokenize_texts(vocabulary.encoder, texts).field("input_ids").to_pylist()
        == expected
    )
    assert not isinstance(vocabulary.encoder, Tokenizer)


def test_supports_custom_tokenizer_file(frame):
    path = f"{TOKENIZER_DIR}/word_bpe_49k.json"
    texts_df = frame([("Hello  World\nagain",), (None,)], text="string")
    expected = (
        Tokenizer.from_file(path)
        .encode("Hello  World\nagain", add_special_tokens=False)
        .ids
    )
    tokenized_df = tokenize_text(texts_df, load_vocabulary(path), max_seq_len=None)
    assert tokenized_df.collect() == [(len(expected), expected, False), (0, [], False)]
    with pytest.raises(ValueError, match="has no token"):
        load_vocabulary(path).id_of("<no such token>")


def test_examples_are_truncated_to_max_seq_len(spark, awkward_dir, ids_of):
    expected = [
        (key, len(ids), ids[:512], len(ids) > 512) for key, ids in ids_of.items()
    ]
    assert any(row[3] for row in expected)
    assert to_multiset(
        queries.tokenize_examples(spark, awkward_dir).collect()
    ) == to_multiset(expected)


def test_documents_report_full_length_and_treat_chat_markers_as_text(spark, either_dir):
    base_tokenizer = Tokenizer.from_file(f"{TOKENIZER_DIR}/byte_bpe_50k.json")
    documents = by_hand.read_table(either_dir, "documents")
    encoded = {
        row["doc_id"]: base_tokenizer.encode(row["text"] or "").ids for row in documents
    }
    expected = [
        (key, len(ids), ids[:512], len(ids) > 512) for key, ids in encoded.items()
    ]
    assert to_multiset(
        queries.tokenize_documents(spark, either_dir).collect()
    ) == to_multiset(expected)


def test_truncation_report(spark, awkward_dir, lengths_by_label):
    expected = []
    for limit, (label, lengths) in itertools.product(
        (256, 512), lengths_by_label.items()
    ):
        overflows = [length - limit for length in lengths if length > limit]
        n_truncated_answers = sum(overflow > 2 for overflow in overflows)
        expected.append(
            (
                limit,
                label,
                len(lengths),
                len(overflows),
                n_truncated_answers,
                sum(overflows),
            )
        )
    assert to_multiset(
        queries.truncation_report(spark, awkward_dir).collect()
    ) == to_multiset(expected)


def test_length_quantiles(spark, awkward_dir, lengths_by_label):
    groups = lengths_by_label | {
        "total": list(itertools.chain(*lengths_by_label.values()))
    }
    rows = queries.token_length_quantiles(spark, awkward_dir).collect()
    assert sorted(row.label for row in rows) == sorted(groups)
    for row in rows:
        lengths = sorted(groups[row.label])
        quantiles = [
            lengths[math.ceil(len(lengths) * q / 100) - 1] for q in (50, 90, 99)
        ]
        assert row[1:] == (len(lengths), *quantiles, lengths[-1])


@pytest.mark.parametrize("rows_per_transfer", [3, 10_000])
def test_batches_in_id_order_are_padded(spark, awkward_dir, ids_of, rows_per_transfer):
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(conf_key, rows_per_transfer)
    try:
        rows = sorted(queries.pad_batches(spark, awkward_dir).collect())
    finally:
        spark.conf.unset(conf_key)
    assert [(row.transaction_id, row.batch, row.n_real) for row in rows] == [
        (key, pos // 4, min(len(ids_of[key]), 512))
        for pos, key in enumerate(sorted(CARDS))
    ]
    assert any(PAD_TOKEN_ID in ids[:512] for ids in ids_of.values())
    for batch in itertools.batched(rows, 4):
        assert_padded(batch, ids_of)


def test_pretokenized_inputs_are_padded_per_batch(spark):
    df = spark.createDataFrame(
        [(0, [9]), (0, [1, 2]), (1, [])], "no int, input_ids array<int>"
    )
    expected = [(0, [1, 2], 2, [1, 1]), (0, [9, 9], 1, [1, 0]), (1, [], 0, [])]
    assert sorted(pad_batches(df, ["no"], pad_id=9).collect()) == expected


def test_stored_batches_cover_every_phase_and_epoch(spark, awkward_dir, ids_of):
    rows = sorted(queries.phase_training_batches(spark, awkward_dir).collect())
    groups = {
        group_key: list(epoch_rows)
        for group_key, epoch_rows in itertools.groupby(rows, lambda row: row[:2])
    }
    assert list(groups) == [(1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (3, 1), (3, 2)]
    ordered_ids = {
        group_key: [row.transaction_id for row in epoch_rows]
        for group_key, epoch_rows in groups.items()
    }
    for (phase, epoch), epoch_rows in groups.items():
        assert [row[2:5] for row in epoch_rows] == [
            (n, n // 4, n // 16) for n in range(len(epoch_rows))
        ]
        assert sorted(ordered_ids[phase, epoch]) == sorted(ordered_ids[phase, 1])
        assert epoch == 1 or ordered_ids[phase, epoch] != ordered_ids[phase, 1]
        for batch in itertools.batched(epoch_rows, 4):
            assert_padded(batch, ids_of)
    used_ids = [key for phase in (1, 2, 3) for key in ordered_ids[phase, 1]]
    assert (
        len(set(used_ids))
        == len(used_ids)
        == 2 * sum(row["is_fraud"] == 1 for row in CARDS.values())
    )


def test_token_budget(spark, awkward_dir, ids_of):
    phases = by_hand.assign_chronological_phases(CARDS.values())
    expected = []
    for phase, epochs in enumerate((3, 2, 2), start=1):
        lengths = [len(ids) for key, ids in ids_of.items() if phases[key][2] == phase]
        n, n_tokens = len(lengths), sum(min(length, 512) for length in lengths)
        totals = [
            epochs * per_epoch
            for per_epoch in (math.ceil(n / 4), math.ceil(n / 16), n_tokens)
        ]
        expected.append(
            (phase, n, epochs, *totals, sum(length > 512 for length in lengths))
        )
    assert sorted(queries.phase_token_budget(spark, awkward_dir).collect()) == expected


def test_resuming_neither_skips_nor_repeats_an_example(spark, awkward_dir):
    planned = sorted(queries.epoch_batches(spark, awkward_dir).collect())
    assert [row[:2] for row in planned] == list(
        itertools.product((1, 2, 3), range(600))
    )
    assert to_multiset(
        (row.epoch, row.transaction_id) for row in planned
    ) == to_multiset(itertools.product((1, 2, 3), CARDS))
    # 600 examples take 38 steps per epoch, so a run stopped after step 57 resumes from checkpoint 50.
    with_global_step = [
        (*row[:4], (row.epoch - 1) * 38 + row.pos // 16 + 1) for row in planned
    ]
    remaining = sorted(queries.resume_batches(spark, awkward_dir).collect())
    assert remaining == [row for row in with_global_step if row[4] > 50]


@pytest.mark.parametrize(
    ("steps_done", "rows_left"), [(0, 21), (2, 21), (3, 14), (5, 11), (9, 0)]
)
def test_checkpoints_occur_periodically_and_at_epoch_end(spark, steps_done, rows_left):
    layout = BatchLayout(batch_size=3, batches_per_step=1, checkpoint_every=4)
    remaining_df = get_remaining_batches(
        spark.range(7), ["id"], 7, steps_done, layout=layout
    )
    planned = (
        assign_epoch_batches(spark.range(7), ["id"], layout=layout)
        .sort("epoch", "pos")
        .collect()
    )
    assert to_multiset(remaining_df.drop("global_step").collect()) == to_multiset(
        planned[21 - rows_left :]
    )
