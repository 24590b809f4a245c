import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.samples import split_lowercase_words, make_edge_case_rows, generate_text
from txnlab.llm import ppm
from txnlab.llm.model_tables import map_with_tables

END_SYMBOL = 255


def iter_symbol_contexts(text, order):
    """Yield (contexts, symbol) for each symbol in the text, with the longest context first."""
    data = (
        bytes([END_SYMBOL] * order)
        + " ".join(split_lowercase_words(text)).encode()
        + bytes([END_SYMBOL])
    )
    for pos in range(order, len(data)):
        yield [data[pos - length : pos] for length in range(order, -1, -1)], data[pos]


class SequentialPpm:
    """Reference PPM implementation that trains one symbol at a time and uses symbol exclusion."""

    def __init__(self, texts, order):
        self.order = order
        self.trie = defaultdict(Counter)
        for text in texts:
            for contexts, symbol in iter_symbol_contexts(text, order):
                for context in contexts:
                    self.trie[context][symbol] += 1
                    if self.trie[context][symbol] > 1:
                        break

    def probability(self, contexts, symbol):
        escape_prob, excluded = 1.0, set()
        for counts in filter(None, map(self.trie.get, contexts)):
            total = sum(n for x, n in counts.items() if x not in excluded) + len(counts)
            if symbol in counts:
                return escape_prob * counts[symbol] / total
            escape_prob *= len(counts) / total
            excluded |= set(counts)
        return escape_prob / (256 - len(excluded))

    def score(self, text):
        return sum(
            math.log10(self.probability(*event))
            for event in iter_symbol_contexts(text, self.order)
        )


@pytest.mark.parametrize("order", [0, 2, 6])
def test_scores_match_reference_with_broadcast_or_join(documents, monkeypatch, order):
    monkeypatch.setattr(ppm, "BYTES_AT_ONCE", 100)
    train_texts = [
        None,
        "",
        "A a  a\tÄ",
        generate_text(0, 300),
        generate_text(0, 300),
        generate_text(1, 200, "cc"),
    ]
    texts = [*train_texts, generate_text(2, 100), generate_text(3, 50, "bb"), "😀\x00"]
    model = ppm.train_ppm(documents(train_texts), order)
    reference = SequentialPpm(train_texts, order)
    actual = sorted(ppm.score_documents(documents(texts), model).collect())
    assert [row["score"] for row in actual] == pytest.approx(
        list(map(reference.score, texts))
    )
    table_sizes = [table.count() for table in model.tables.values()]
    for broadcast_limit in (0, min(table_sizes), sum(table_sizes) - 1):
        assert (
            sorted(
                ppm.score_documents(documents(texts), model, broadcast_limit).collect()
            )
            == actual
        )
    for contexts, _ in iter_symbol_contexts("takó ta", order):
        assert sum(
            reference.probability(contexts, symbol) for symbol in range(256)
        ) == pytest.approx(1)

    counts = Counter(
        token
        for text in train_texts
        for token in [*split_lowercase_words(text), END_SYMBOL]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    assert (model.n_tokens, model.n_types) == (counts.total(), len(counts))
    for row, text in zip(actual, texts, strict=True):
        frequencies = [
            counts[token] for token in [*split_lowercase_words(text), END_SYMBOL]
        ]
        assert (row["n_tokens"], row["n_known"]) == (
            len(frequencies),
            sum(map(bool, frequencies)),
        )
        assert row["base_score"] == pytest.approx(
            sum(math.log10((n + 0.5) / smoothed_total) for n in frequencies)
        )


def test_scores_edge_cases_and_saved_model_prefers_unseen_text_to_shuffled(
    spark, odd_documents, documents, at
):
    model = ppm.train_ppm(odd_documents, model_dir=at("model"))
    actual = ppm.score_documents(odd_documents, model).collect()
    assert Counter(row["doc_id"] for row in actual) == Counter(
        row["doc_id"] for row in make_edge_case_rows()
    )
    assert all(-math.inf < row["score"] < 0 for row in actual)
    assert len({row[1:] for row in actual if row["doc_id"] in (1, 2, 3)}) == 1
    assert len({row[1:] for row in actual if row["doc_id"] == 4}) == 1

    text = generate_text(99, 200)
    pair_df = documents([text, "".join(random.Random(0).sample(text, len(text)))])
    original, shuffled = sorted(
        ppm.score_documents(pair_df, ppm.load_ppm(spark, at("model"))).collect()
    )
    assert original["bits_per_byte"] < 2 < 5 < shuffled["bits_per_byte"]


def test_broadcasts_most_frequent_rows_and_fetches_only_missing_keys(spark, documents):
    def make_table(n_rows):
        return spark.range(n_rows).selectExpr(
            "id AS key", "shiftleft(1L, int(id)) AS count"
        )

    def iter_missing_keys(texts, tables):
        yield "large", np.array([3, 99])

    def get_loaded_keys(texts, tables):
        keys_by_table = {
            name: [part["key"].tolist() for part in parts]
            for name, parts in tables.items()
        }
        return {name: [keys_by_table[name]] * len(texts) for name in ("small", "large")}

    tables = {"large": make_table(40), "small": make_table(2)}
    output_schema = "small array<array<long>>, large array<array<long>>"
    result_df = map_with_tables(
        documents(["a"]), tables, iter_missing_keys, get_loaded_keys, output_schema, 5
    )
    assert result_df.collect() == [(0, [[0, 1]], [[37, 38, 39], [3]])]


def test_empty_input(documents):
    model = ppm.train_ppm(documents([]))
    assert ppm.score_documents(documents([]), model).collect() == []
    (row,) = ppm.score_documents(documents(["ab c"]), model).collect()
    assert (row["n_tokens"], row["n_known"], row["base_score"]) == (3, 0, 0)
    assert row["bits_per_byte"] == pytest.approx(8)
