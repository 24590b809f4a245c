import hashlib
import re
import struct
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor

from tests.llm.samples import split_words
from tests.llm.test_personal_data import REFERENCE_RULES, find_reference_spans
from tests.llm.test_simhash import brute_force_components, simhash
from txnlab.llm import queries
from txnlab.llm.byte_bpe import SPLIT_PATTERN, load_ranks


@pytest.fixture(scope="module")
def table(data_dir):
    return pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()


@pytest.fixture
def paired(spark, data_dir, table):
    """Return a function that runs a query and pairs each document with its result row."""
    return lambda query: list(
        zip(table, sorted(query(spark, data_dir).collect()), strict=True)
    )


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_copies, queries.EXACT_COPIES_SQL),
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
        (queries.source_boilerplate, queries.SOURCE_BOILERPLATE_SQL),
    ],
    ids=["exact_copies", "repeated_passages", "source_boilerplate"],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        expected = conn.execute(sql).fetchall()
    assert sorted(query(spark, data_dir).collect()) == sorted(expected)


def test_flags_exactly_the_documents_containing_benchmark_items(paired, data_dir):
    benchmark_items = pq.read_table(f"{data_dir}/benchmark.parquet")["text"].to_pylist()
    pairs = paired(queries.benchmark_leaks)
    expected = [
        any(item in doc["text"] for item in benchmark_items) for doc, _ in pairs
    ]
    assert any(expected) and [row["contaminated"] for _, row in pairs] == expected


def test_language_detection_is_accurate_on_held_out_documents(paired):
    pairs = paired(queries.document_languages)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2)
        for _, row in pairs
    )
    correct = [row["lang_pred"] == doc["lang"] for doc, row in pairs if row["held_out"]]
    assert sum(correct) > 0.97 * len(correct)


def test_token_counts(paired, tokenizer_dir):
    model = SentencePieceProcessor(model_file=f"{tokenizer_dir}/piece_bpe_32k.model")
    for doc, row in paired(queries.document_token_counts):
        n_tokens = len(model.encode(doc["text"]))
        assert row[1:] == (len(doc["text"].encode()), n_tokens, n_tokens > 4096)


def test_round_trip_digests(paired):
    ranks = load_ranks()
    reference = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    for doc, row in paired(queries.byte_bpe_round_trip):
        ids = reference.encode_ordinary(doc["text"])
        packed = struct.pack(f"<{len(ids)}I", *ids)
        assert row[1:] == (len(ids), sha256(packed), sha256(doc["text"].encode()))


def test_held_out_texts_compress_well_and_are_excluded_from_training(paired):
    pairs = paired(queries.ppm_scores)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 1)
        for _, row in pairs
    )
    n_train_tokens = sum(
        len(split_words(doc["text"])) + 1 for doc, row in pairs if not row["held_out"]
    )
    assert {row["train_tokens"] for _, row in pairs} == {n_train_tokens}
    rates = [row["bits_per_byte"] for _, row in pairs if row["held_out"]]
    assert sum(rates) / len(rates) < 2.6


def test_personal_data_digests(paired):
    for doc, row in paired(queries.personal_data_spans):
        spans = find_reference_spans(doc["text"])
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        assert row[1:] == (*counts, sha256(serialized.encode()), serialized)


def test_near_duplicates_match_brute_force(paired):
    pairs = paired(queries.near_copies)
    fingerprints = [simhash(doc["text"]) for doc, _ in pairs]
    component_ids = [
        pairs[index][0]["doc_id"] for index in brute_force_components(fingerprints)
    ]
    assert [row["fingerprint"] for _, row in pairs] == [
        f"{bits:016x}" for bits in fingerprints
    ]
    assert [row["component_id"] for _, row in pairs] == component_ids


@pytest.mark.parametrize("query", [queries.exact_copies, queries.personal_data_spans])
def test_native_queries_use_no_python_udfs(spark, data_dir, capsys, query):
    query(spark, data_dir).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
