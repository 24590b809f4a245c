import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.samples import (
    to_multiset,
    make_edge_case_rows,
    make_row,
    clashing_columns_preserved,
    add_clashing_columns,
)
from txnlab.llm.byte_bpe import (
    SPLIT_PATTERN,
    TreeCodec,
    decode_documents,
    encode_documents,
    load_ranks,
)
from txnlab.llm.token_counts import count_tokens

TEXT_FRAGMENTS = [
    *[" ", " ", "  ", "\n", "\r\n", "\t", "\u00a0", "\u3000", "\u2003", "\x85", "\x1c"],
    *[
        "the",
        "a",
        "aaaa",
        "'s",
        "'",
        "ll",
        "1",
        "2024",
        ".",
        "==",
        "é",
        "e\u0301",
        "語",
        "😀",
        "Σ",
    ],
    *["▁", "\x00", "<s>", "<|endoftext|>"],
]


def generate_random_texts(count):
    rng = random.Random(0)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(60))) for _ in range(count)
    ]


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks():
    return load_ranks()


@pytest.fixture(scope="module")
def hard_documents(documents):
    return add_clashing_columns(
        documents(
            [
                *make_edge_case_rows(),
                *(make_row(0, text) for text in generate_random_texts(1500)),
            ]
        )
    )


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_token_counts_match_reference_tokenizer_on_full_texts(
    hard_documents, tokenizer_dir, name
):
    path = f"{tokenizer_dir}/{name}"
    actual = count_tokens(hard_documents, path, batch_bytes=20_000).collect()
    texts = [row["text"] or "" for row in actual]
    if name.endswith(".model"):
        encoded = SentencePieceProcessor(model_file=path).encode(texts)
    else:
        encoded = Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    assert len(actual) == len(make_edge_case_rows()) + 1500
    assert [row["n_tokens"] for row in actual] == list(map(len, encoded))
    assert clashing_columns_preserved(actual, "n_tokens")


def test_token_ids_match_tiktoken_and_round_trip(hard_documents, ranks):
    encoded_df = encode_documents(hard_documents, ranks, leaf_size=32)
    actual = decode_documents(encoded_df, ranks, leaf_size=8).collect()
    reference = make_tiktoken_encoding(ranks)
    assert len(actual) == len(make_edge_case_rows()) + 1500
    for row in actual:
        assert row["token_ids"] == reference.encode_ordinary(row["text"] or "")
        assert (row["n_tokens"], row["decoded"]) == (
            len(row["token_ids"]),
            (row["text"] or "").encode(),
        )
    assert clashing_columns_preserved(actual, "n_tokens", "token_ids")

    single_pass_rows = encode_documents(
        hard_documents, ranks, packed=True, decode=True
    ).collect()
    packed_rows = [
        row.asDict() | {"token_ids": np.array(row["token_ids"], "<u4").tobytes()}
        for row in actual
    ]
    columns = ("doc_id", "text", "token_ids", "n_tokens", "decoded", "record")
    assert to_multiset(single_pass_rows, *columns) == to_multiset(packed_rows, *columns)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
@pytest.mark.parametrize("leaf_size", [1, 5])
def test_merges_across_leaf_boundaries_match_tiktoken(tokenizer_dir, name, leaf_size):
    ranks = load_ranks(f"{tokenizer_dir}/{name}")
    encoder = TreeCodec(ranks, leaf_size=leaf_size)
    reference = make_tiktoken_encoding(ranks)
    repetitive_texts = [unit * 333 for unit in ("a", "=", " ", "ab", "語", "0", "\n")]
    for text in generate_random_texts(300) + repetitive_texts:
        assert encoder.encode(text).tolist() == reference.encode_ordinary(text)


def test_pretokenization_matches_tiktoken_across_unicode_versions(ranks):
    encoder = TreeCodec(ranks)
    reference = make_tiktoken_encoding(ranks)
    for start in (*range(0, 0xD800, 2048), *range(0xE000, 0x40000, 2048), 0xE0000):
        # After a letter or digit, the apostrophe is grouped with the "s". After any other symbol, it joins that symbol.
        text = "".join(
            f"{chr(code_point)}'s " for code_point in range(start, start + 2048)
        )
        assert encoder.encode(text).tolist() == reference.encode_ordinary(text), hex(
            start
        )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.text("ab ", max_size=40) | st.text("ab", max_size=60),
    st.integers(1, 9),
)
def test_merges_across_leaf_boundaries_with_arbitrary_ranks(tokens, text, leaf_size):
    tokens = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    actual = TreeCodec(ranks, leaf_size=leaf_size).encode(text)
    assert actual.tolist() == make_tiktoken_encoding(ranks).encode_ordinary(text)


def test_null_and_unknown_ids_decode_to_null(spark, ranks):
    token_id_lists = [None, [], [ranks[b"\xe8"]], [60_000], [-1], [5, None]]
    df = spark.createDataFrame(
        [(ids,) for ids in token_id_lists], "token_ids array<int>"
    )
    decoded = [row["decoded"] for row in decode_documents(df, ranks).collect()]
    assert decoded == [None, b"", b"\xe8", None, None, None]


def test_empty_input(documents, ranks):
    assert count_tokens(documents([])).collect() == []
    assert (
        decode_documents(encode_documents(documents([]), ranks), ranks).collect() == []
    )
