"""Check that each query with a ``*_SQL`` constant returns the same rows as that SQL in DuckDB."""

from pathlib import Path

import duckdb
import pytest

from tests.by_hand import to_multiset, collect_dicts
from txnlab.operators import lookups
from txnlab.queries import files, labels, profiles, prompts, sampling, serving

QUERY_SQL_PAIRS = {
    name: (query, getattr(module, f"{name.upper()}_SQL"))
    for module in (files, labels, profiles, prompts, sampling, serving)
    for name, query in vars(module).items()
    if hasattr(module, f"{name.upper()}_SQL")
}


def assert_same_rows(spark, folder, query_name):
    query, sql = QUERY_SQL_PAIRS[query_name]
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        expected = conn.execute(sql).fetchall()
        expected_columns = [column[0] for column in conn.description]
    actual_df = query(spark, folder)
    assert actual_df.columns == expected_columns
    assert expected and to_multiset(collect_dicts(actual_df)) == to_multiset(expected)


@pytest.mark.parametrize("name", QUERY_SQL_PAIRS)
def test_query_matches_sql(spark, either_dir, name):
    assert_same_rows(spark, either_dir, name)


@pytest.mark.parametrize(
    "name",
    [
        "relabel_with_aliases",
        "value_counts",
        "split_summary",
        "prepare_csv_files",
        "balance_csv_files",
    ],
)
def test_query_matches_sql_with_broadcast_disabled(
    spark, awkward_dir, name, monkeypatch
):
    monkeypatch.setattr(lookups, "MAX_ROWS", 0)
    assert_same_rows(spark, awkward_dir, name)
