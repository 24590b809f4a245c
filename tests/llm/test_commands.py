import pytest

from txnlab.llm.__main__ import OPERATORS, main
from txnlab.sources.datasets import read_dataset, write_dataset


@pytest.mark.parametrize("operator", OPERATORS)
def test_each_operator_writes_one_row_per_document(
    spark, documents, data_dir, at, operator
):
    write_dataset(documents(["one text", "one text", None]), at("documents"))
    options = (
        ["--using", f"{data_dir}/benchmark.parquet"] if operator == "leaks" else []
    )
    main([operator, at("documents"), at("out"), *options])
    output_rows = read_dataset(spark, at("out"), ["doc_id"]).collect()
    assert sorted(x["doc_id"] for x in output_rows) == [0, 1, 2]


def test_leaks_command_requires_benchmark(capsys):
    with pytest.raises(SystemExit):
        main(["leaks", "in", "out"])
    assert "needs --using" in capsys.readouterr().err
