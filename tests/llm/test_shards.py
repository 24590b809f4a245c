from pyspark.sql import functions as F

from tests.llm.samples import to_multiset, generate_text, make_row
from txnlab.llm import model_tables, ppm
from txnlab.llm.frames import prepare_for_sharding
from txnlab.llm.repeated_passages import remove_repeated_passages

# Skewed input: duplicates of two rows, one with a null ID, make up two thirds of the table.
ROWS = [make_row(7, generate_text(999, 40)), make_row(None, None)] * 300
ROWS += [make_row(i, generate_text(i, 40)) for i in range(300)]


def test_duplicate_rows_are_distributed_across_shards(documents):
    prepared_df, n_shards = prepare_for_sharding(documents(ROWS), shard_bytes=10_000)
    assert to_multiset(prepared_df.collect(), "doc_id", "text") == to_multiset(
        ROWS, "doc_id", "text"
    )
    shard = F.pmod(F.xxhash64(*prepared_df.columns), F.lit(n_shards))
    shard_sizes = prepared_df.groupBy(shard).count().collect()
    assert max(size for _, size in shard_sizes) < 100


def test_removes_passages_from_every_duplicate_row(documents):
    actual = remove_repeated_passages(documents(ROWS), shard_bytes=10_000).collect()
    expected = {(i, 40, 0): 1 for i in range(300)} | {
        (7, 40, 40): 300,
        (None, 0, 0): 300,
    }
    assert to_multiset(actual, "doc_id", "n_words", "n_removed") == expected


def test_scores_every_duplicate_row(documents, monkeypatch):
    monkeypatch.setattr(model_tables, "_SHARD_BYTES", 10_000)
    docs_df = documents(ROWS)
    model = ppm.train_ppm(docs_df)
    broadcast_df, joined_df = (
        ppm.score_documents(docs_df, model, limit) for limit in (10**6, 100)
    )
    assert to_multiset(joined_df.collect(), *joined_df.columns) == to_multiset(
        broadcast_df.collect(), *joined_df.columns
    )
