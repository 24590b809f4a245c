import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import make_edge_case_rows, generate_text, make_row
from txnlab.llm.exact_dedup import split_content_defined_chunks, find_exact_duplicates


def reference_exact_dedup(rows):
    result = Counter()
    for row in rows:
        text = row["text"] or ""
        ids = [x["doc_id"] for x in rows if (x["text"] or "") == text]
        keep_id = max((x for x in ids if x is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        result[row["doc_id"], keep_id, len(ids), row["doc_id"] == keep_id, digest] += 1
    return result


def generate_sentences(first, count):
    return "".join(
        generate_text(seed, 5) + ". " for seed in range(first, first + count)
    )


def test_edge_case_rows(odd_documents):
    actual = find_exact_duplicates(odd_documents).collect()
    assert Counter(map(tuple, actual)) == reference_exact_dedup(make_edge_case_rows())


@pytest.mark.parametrize("hash_bits", [64, 1])
def test_matches_reference_with_hash_collisions_and_large_group(documents, hash_bits):
    texts = [
        "a",
        "b",
        "c",
        "A",
        "a ",
        "a.b.",
        "b.a.",
        "a.b.",
        generate_sentences(0, 99),
        generate_sentences(1, 99),
    ]
    rows = [
        make_row(i, text)
        for i, text in enumerate(texts + [generate_sentences(0, 9)] * 600)
    ]
    actual = find_exact_duplicates(
        documents(rows), phrases_per_chunk=2, hash_bits=hash_bits
    ).collect()
    assert Counter(map(tuple, actual)) == reference_exact_dedup(rows)


def test_chunking_is_lossless_and_stable_under_insertion(documents):
    texts = [
        generate_sentences(0, 200),
        "New start. " + generate_sentences(0, 200),
        "",
        "é" * 70_000,
        ".\n" * 999,
    ]
    chunked = (
        documents(texts)
        .orderBy("doc_id")
        .select(split_content_defined_chunks(F.col("text")))
        .collect()
    )
    assert ["".join(chunks) for (chunks,) in chunked] == texts
    assert len(chunked[0][0]) > 5
    assert len(set(chunked[0][0]) - set(chunked[1][0])) == 1


def test_empty_input(documents):
    assert find_exact_duplicates(documents([])).collect() == []
