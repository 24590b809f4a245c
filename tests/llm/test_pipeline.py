import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests import awkward
from tests.llm.samples import (
    COLUMNS,
    make_edge_case_rows,
    generate_text,
    make_row,
    clashing_columns_preserved,
)
from txnlab.llm.byte_bpe import decode_documents, load_ranks
from txnlab.llm.frames import materialize

# Synthetic benchmark item.
ITEM = generate_text(1, 60)


@pytest.fixture
def folder(tmp_path):
    pq.write_table(
        pa.table({"item_id": [0], "text": [ITEM]}), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def test_pipeline_applies_all_stages_in_sequence(spark, folder):
    clean_texts = {i: generate_text(100 + i, 80) for i in range(8)}
    rows = [
        make_row(doc_id, f"Home | About\n{text}")
        for doc_id, text in clean_texts.items()
    ]
    rows += [
        make_row(10, "12345 67890"),
        make_row(11, "Home | About"),
        make_row(12, clean_texts[3].upper(), source="mirror"),
        make_row(13, f"{generate_text(13, 90)} {ITEM}"),
    ]
    pq.write_table(
        awkward.make_arrow_table(rows, COLUMNS), f"{folder}/documents.parquet"
    )
    actual = decode_documents(
        corpus_pipeline.run(spark, folder), load_ranks()
    ).collect()
    assert {x["doc_id"]: x["decoded"].decode() for x in actual} == clean_texts
    assert all(x["n_chars"] == len(x["text"]) and x["to_same_text"] for x in actual)


def test_each_stage_handles_edge_case_rows(spark, folder, odd_documents):
    n_rows = len(make_edge_case_rows())
    for (_, stage), n_dropped in zip(
        corpus_pipeline.STAGES, (6, 0, 4, 2, 0), strict=True
    ):
        result = materialize(stage(spark, odd_documents, folder), "stage")
        actual = result.collect()
        assert result.drop("to_same_text").columns == odd_documents.columns
        assert len(actual) == n_rows - n_dropped
        assert clashing_columns_preserved(actual, "n_tokens", "token_ids")


def test_pipeline_handles_empty_input(spark, folder):
    pq.write_table(awkward.make_arrow_table([], COLUMNS), f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*COLUMNS, "token_ids", "n_tokens", "to_same_text"]
    assert result.count() == 0
