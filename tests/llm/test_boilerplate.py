import pytest
from pyspark.sql import functions as F

from tests.llm.samples import (
    to_multiset,
    make_edge_case_rows,
    make_row,
    clashing_columns_preserved,
    add_clashing_columns,
)
from txnlab.llm.boilerplate import extract_host, remove_boilerplate
from txnlab.session import override_conf


@pytest.mark.parametrize("max_broadcast_lines", [1000, 0])
def test_removes_only_lines_above_per_host_ratio(documents, max_broadcast_lines):
    def make_page(i):
        threshold_line = "half\n" if i < 300 else ""
        rare_lines = "rare\n" * 400 if i == 0 else ""
        return f"{threshold_line}{rare_lines}\nown {i}"

    rows = [
        make_row(i, f" Menu\r\n{make_page(i)}\nMenu", source="big") for i in range(600)
    ]
    rows += [make_row(i, f"half\n{i}", source=None) for i in range(600, 603)]
    rows += [make_row(i, "Menu", source="tiny") for i in range(603, 605)]
    docs = add_clashing_columns(documents(rows))
    actual = remove_boilerplate(docs, F.col("source"), 0.5, 3, max_broadcast_lines)
    actual = actual.orderBy("doc_id").collect()

    assert [x["text"] for x in actual[:600]] == list(map(make_page, range(600)))
    assert [x["text"] for x in actual[600:]] == ["600", "601", "602", "Menu", "Menu"]
    counts = [
        (actual[i]["n_lines"], actual[i]["n_lines_removed"]) for i in (1, 600, 603)
    ]
    assert counts == [(5, 2), (2, 1), (1, 0)]
    assert clashing_columns_preserved(actual)


def test_edge_case_rows(odd_documents):
    actual = remove_boilerplate(
        odd_documents, F.col("source"), 0.5, min_pages=2
    ).collect()
    expected = [
        x | {"text": ""} if x["doc_id"] == 4 else x for x in make_edge_case_rows()
    ]
    assert to_multiset(actual, "doc_id", "text", "lang") == to_multiset(
        expected, "doc_id", "text", "lang"
    )
    assert {x["n_lines"] for x in actual if not x["text"]} == {1}


def test_long_boilerplate_only_pages_become_empty(documents):
    text = "\n".join(map(str, range(50_000)))
    actual = remove_boilerplate(documents([text] * 5), F.col("source")).collect()
    assert to_multiset(actual, "text", "n_lines_removed") == {("", 50_000): 5}


def test_duplicates_can_count_as_one_page(documents):
    docs = documents(["Menu\ncopied"] * 50 + [f"Menu\n{i}" for i in range(4)])
    actual = remove_boilerplate(docs, F.col("source"), copies_count_once=True).collect()
    assert {x["text"] for x in actual} == {"copied", *"0123"}


def test_host_with_many_duplicates_does_not_skew_partitions(spark, documents):
    with (
        override_conf(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        override_conf(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        docs = documents(["same"] * 9000).withColumn(
            "tags", F.create_map("lang", "source")
        )
        cleaned = remove_boilerplate(docs, F.col("source"), max_broadcast_lines=0)
        sizes = cleaned.groupBy(F.spark_partition_id()).sum("n_lines_removed").collect()
    assert (
        sum(size for _, size in sizes) == 9000 and max(size for _, size in sizes) < 3000
    )


def test_empty_input(documents):
    assert remove_boilerplate(documents([]), F.col("source")).collect() == []


def test_extracts_host_from_url(frame):
    expected_hosts = {
        "https://WWW.Example.org:8080/a b?c=//d": "example.org",
        "//user@shop.example.org#top": "shop.example.org",
        "http://[::1]/": "[::1]",
        "no address": None,
        None: None,
    }
    urls = frame([(url,) for url in expected_hosts], url="string")
    assert (
        dict(urls.select("url", extract_host(F.col("url"))).collect()) == expected_hosts
    )
