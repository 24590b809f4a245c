import random
from collections import Counter

import pytest

from tests.llm.samples import (
    to_multiset,
    make_edge_case_rows,
    generate_text,
    make_row,
    split_words,
)
from txnlab.llm import repeated_passages
from txnlab.llm.repeated_passages import remove_repeated_passages

COLUMNS = ("doc_id", "n_words", "n_removed", "kept_text")


def reference_passage_dedup(rows, size):
    words_by_doc = [split_words(row["text"]) for row in rows]
    ngrams_by_doc = [
        [tuple(w[pos : pos + size]) for pos in range(len(w) - size + 1)]
        for w in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    result = Counter()
    for row, words, ngrams in zip(rows, words_by_doc, ngrams_by_doc, strict=True):
        removed = {
            pos + k
            for pos, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(size)
        }
        kept_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        result[row["doc_id"], len(words), len(removed), kept_text] += 1
    return result


def test_edge_case_rows(odd_documents):
    actual = remove_repeated_passages(odd_documents).collect()
    assert to_multiset(actual, *COLUMNS) == reference_passage_dedup(
        make_edge_case_rows(), 35
    )


@pytest.mark.parametrize(("size", "alphabet"), [(1, 3000), (5, 6), (12, 2)])
def test_overlapping_repeats_across_shards_and_automata(
    documents, monkeypatch, size, alphabet
):
    monkeypatch.setattr(repeated_passages, "_AUTOMATON_BYTES", 500)
    rng = random.Random(size)
    words = ["é" * (i % 3) + str(i // 3) for i in range(alphabet)]
    rows = [
        make_row(i, " ".join(rng.choices(words, k=rng.randrange(90))))
        for i in range(60)
    ]
    actual = remove_repeated_passages(documents(rows), size, shard_bytes=2000).collect()
    assert to_multiset(actual, *COLUMNS) == reference_passage_dedup(rows, size)


def test_partial_within_document_and_high_frequency_repeats(documents):
    shared_words = generate_text(0, 80).split()
    long_text = generate_text(1, 3000)
    texts = [
        "x y " + "\n".join(shared_words) + " z",
        " ".join(shared_words[10:45]),
        " ".join(shared_words[46:]),
        "la " * 35,
        "lo " * 36,
        long_text,
        "moved " + long_text,
        *(f"{generate_text(i, 3)} {generate_text(2, 40)} {i}" for i in range(10, 400)),
    ]
    rows = [make_row(i, text) for i, text in enumerate(texts)]
    actual = (
        remove_repeated_passages(documents(rows), shard_bytes=5000)
        .orderBy("doc_id")
        .collect()
    )
    assert to_multiset(actual, *COLUMNS) == reference_passage_dedup(rows, 35)
    assert [row["removed"] for row in actual[:5]] == [
        [(12, 47)],
        [(0, 35)],
        [],
        [],
        [(0, 36)],
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_input_and_null_or_empty_text(documents, texts):
    actual = remove_repeated_passages(documents(texts)).collect()
    assert [tuple(row)[1:] for row in actual] == [(0, 0, [], "")] * len(texts)
