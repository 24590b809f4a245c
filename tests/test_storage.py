import csv
import itertools
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests import by_hand
from tests.by_hand import to_multiset
from txnlab.operators import lookups
from txnlab.operators.ordering import sort_randomly
from txnlab.session import override_conf
from txnlab.sources import csv_tables, filesystem, workspace
from txnlab.sources.csv_tables import (
    read_csv,
    read_csv_in_order,
    read_csv_text,
    write_csv,
)
from txnlab.sources.datasets import (
    read_dataset,
    read_snapshot,
    snapshot_once,
    write_dataset,
    write_dataset_parts,
)
from txnlab.sources.outputs import partition_path, require_disjoint_paths

SPARK_ERRORS = (PySparkException, Py4JJavaError)


def make_failing_df(spark):
    """Return a DataFrame whose write fails after some tasks have written their partitions."""
    return spark.range(0, 100, 1, 4).filter(F.assert_true(F.col("id") < 99).isNull())


def test_csv_round_trips_special_characters_in_spark_and_python(spark, frame, at):
    # Synthetic test data with deliberately corrupted text.
    rng, alphabet = random.Random(0), "a \",\n\r\\\t\x00#\ufeffé🛒'\u2028"
    texts = ("".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(10_000))
    rows = list(itertools.batched(texts, 2))
    write_csv(frame(rows, a="string", b="string"), at("out"))
    assert to_multiset(read_csv(spark, at("out"), {}).collect()) == to_multiset(rows)
    assert to_multiset(by_hand.csv_records(at("out"))[1]) == to_multiset(rows)


def test_csv_round_trips_very_large_field(spark, frame, at):
    rows = [(' "é,\n\\ ' * 400_000, "last ")]
    write_csv(frame(rows, a="string", b="string"), at("out"))
    assert csv_tables.read_csv_strict(spark, at("out")).collect() == rows


def test_read_csv_resolves_columns_by_name_without_schema_inference(spark, at):
    Path(at("in.csv")).write_bytes(
        b'\xef\xbb\xbf"n",id,x\r\n1.0,007,NA\r\n,2025-01-01,1e3\r\n'
    )
    df = read_csv(spark, at("in.csv"), {"x": "double", "n": "int", "absent": "int"})
    assert by_hand.collect_dicts(df) == [
        {"n": 1, "id": "007", "x": None},
        {"n": None, "id": "2025-01-01", "x": 1000.0},
    ]


def test_rejects_csv_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises(SPARK_ERRORS):
        read_csv_text(spark, str(tmp_path)).collect()


def test_read_csv_strict_pads_short_records_and_rejects_extra_fields(spark, tmp_path):
    (tmp_path / "short.csv").write_bytes(b'a,b,c\r\n1,"x\ny"\r\n\r\n"2"\r\n3,4,5\r\n')
    rows = csv_tables.read_csv_strict(spark, str(tmp_path / "short.csv")).collect()
    assert rows == [("1", "x\ny", None), ("2", None, None), ("3", "4", "5")]
    (tmp_path / "long.csv").write_text("a,b\n1,2\n3,4,5\n")
    with pytest.raises(SPARK_ERRORS, match="malformed CSV record: 3,4,5"):
        csv_tables.read_csv_strict(spark, str(tmp_path / "long.csv")).collect()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_csv_file_is_read_in_parallel(spark, tmp_path, line_end):
    # Synthetic test data with deliberately corrupted text.
    rng, alphabet = random.Random(0), 'a ",\n\n\\\t\x00#é🛒'
    rows = [
        ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in "ab"]
        for _ in range(3000)
    ]
    rows.insert(1000, ["a value of several blocks\n" * 400, 'and "more"\r\n' * 400])
    (tmp_path / "phase=2").mkdir()
    with open(
        tmp_path / "phase=2/in.csv", "w", newline="", encoding="utf-8-sig"
    ) as file:
        file.write(f'"a",b{line_end}5" disk,stray quote{line_end * 2}short{line_end}')
        csv.writer(file, lineterminator=line_end).writerows(rows)
    rows += [['5" disk', "stray quote"], ["short", None]]

    with (
        override_conf(spark, "spark.sql.files.maxPartitionBytes", 2000),
        override_conf(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 50),
    ):
        actual_df = csv_tables.read_csv_strict(spark, str(tmp_path))
        assert actual_df.select(F.spark_partition_id()).distinct().count() > 20
        with override_conf(spark, "spark.sql.files.maxPartitionBytes", 3001):
            assert to_multiset(actual_df.collect()) == to_multiset(
                (*row, 2) for row in rows
            )

        for content, expected_error in (
            ("b,a\n1,2\n", "header"),
            ("a,b\n3,4,5\n", "malformed CSV"),
        ):
            (tmp_path / "phase=2/other.csv").write_text(content)
            with pytest.raises(SPARK_ERRORS, match=expected_error):
                csv_tables.read_csv_strict(spark, str(tmp_path)).collect()


def test_row_order_is_preserved_across_files(spark, at, monkeypatch):
    monkeypatch.setitem(csv_tables.WRITE_OPTIONS, "maxRecordsPerFile", 300)
    shuffled_df = sort_randomly(spark.range(5000), ["id"])
    expected_ids = [row.id for row in shuffled_df.collect()]
    write_csv(shuffled_df, at("out"))
    headers, records = by_hand.csv_records(at("out"))
    assert len(headers) > 8 and [int(record[0]) for record in records] == expected_ids
    indexed_df = read_csv_in_order(spark, at("out"), {"id": "bigint"})
    assert sorted(indexed_df.collect()) == list(enumerate(expected_ids))


def test_write_overwrites_with_warning_even_for_empty_input(spark, at, caplog):
    for size in (5, 3, 0):
        write_dataset(spark.range(size), at("out"))
        assert read_dataset(spark, at("out"), ["id"]).count() == size
    assert caplog.text.count("will be replaced") == 2


def test_failed_write_preserves_existing_output(spark, at):
    write_dataset(spark.range(5), at("out"))
    with pytest.raises(SPARK_ERRORS):
        write_dataset(make_failing_df(spark), at("out"))
    assert read_dataset(spark, at("out"), ["id"]).count() == 5


def test_partition_overwrite_preserves_other_partitions(spark, at):
    df = spark.range(9).withColumn("phase", F.col("id") % 3)
    write_dataset_parts(df, at("out"), ["phase"])
    other_partition_files = sorted(Path(at("out")).glob("phase=[02]/*"))
    write_dataset_parts(df.filter("id = 1"), at("out"), ["phase"], [{"phase": 1}])
    assert sorted(Path(at("out")).glob("phase=[02]/*")) == other_partition_files
    assert read_dataset(
        spark, partition_path(at("out"), phase=1), ["id"]
    ).collect() == [(1,)]


def test_rejects_output_path_overlapping_input(spark, at):
    write_csv(spark.range(5), at("a folder"))
    with pytest.raises(ValueError, match="overlaps the input"):
        write_csv(read_csv_text(spark, at("a folder")), at("x/../a folder/"))
    assert read_csv_text(spark, at("a folder")).count() == 5


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(ValueError, match="notes.txt"):
        write_dataset(spark.range(1), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_overlap_check_rejects_nested_paths_and_allows_similar_names(spark, at):
    require_disjoint_paths(spark, at("data"), at("data2"))
    for overlapping_path in (
        at("data"),
        at("data/inner"),
        at(""),
        "file://" + at("data"),
    ):
        with pytest.raises(ValueError, match="overlaps"):
            require_disjoint_paths(spark, at("data"), overlapping_path)


def test_read_dataset_raises_on_missing_path_or_column(spark, at):
    with pytest.raises(FileNotFoundError, match="no dataset"):
        read_dataset(spark, at("absent"))
    write_dataset(spark.range(1), at("out"))
    with pytest.raises(ValueError, match="no column named text"):
        read_dataset(spark, at("out"))


def test_snapshot_is_unreadable_until_complete_then_immutable(spark, at):
    write_dataset(spark.range(2), at("backup"))
    with pytest.raises(SPARK_ERRORS):
        snapshot_once(make_failing_df(spark), at("backup"))
    with pytest.raises(FileNotFoundError, match="no finished backup"):
        read_snapshot(spark, at("backup"))
    assert snapshot_once(spark.range(5), at("backup"))
    assert not snapshot_once(spark.range(9), at("backup"))
    assert read_snapshot(spark, at("backup")).count() == 5


def test_read_json_returns_none_for_truncated_file(spark, at):
    filesystem.write_json(spark, at("state.json"), {"step": [1.5, "é"]})
    assert filesystem.read_json(spark, at("state.json")) == {"step": [1.5, "é"]}
    Path(at("state.json")).write_text('{"step": [1.')
    assert filesystem.read_json(spark, at("state.json")) is None


def test_table_over_byte_limit_is_not_collected(spark, monkeypatch):
    df = spark.range(100).select(
        "id", F.repeat(F.col("id").cast("string"), 5000).alias("a.b")
    )
    assert lookups.collect_if_small(df).to_pylist() == by_hand.collect_dicts(df)
    collected, to_arrow = [], type(df).toArrow
    monkeypatch.setattr(
        type(df), "toArrow", lambda x: collected.append(to_arrow(x)) or collected[-1]
    )
    monkeypatch.setattr(lookups, "MAX_BYTES", 500_000)
    assert lookups.collect_if_small(df) is None and collected[0].nbytes < 5000


def test_temp_parquet_table_is_deleted_on_exit(spark):
    with workspace.temp_parquet_table(spark.range(5)) as temp_df:
        files = temp_df.inputFiles()
        assert temp_df.count() == 5
    assert files and not any(filesystem.exists(spark, path) for path in files)
    assert filesystem.exists(spark, workspace.get_shared_dir(spark))


def test_temp_paths_use_configured_checkpoint_dir():
    def make_stub_session(master, conf):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    configured_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert workspace.new_temp_path(configured_session, "job").startswith(
        "hdfs:///shared/job-"
    )
    assert Path(workspace.get_shared_dir(make_stub_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(make_stub_session("yarn", {}))
