from pyspark.sql import functions as F

from tests import by_hand
from txnlab.functions.prompts import CAPTIONS
from txnlab.operators.profiling import field_cardinality, frequent_values
from txnlab.queries.profiles import field_cardinality_approx


def test_cardinality_is_within_tolerance_and_missing_counts_are_exact(
    spark, either_dir
):
    cards = by_hand.read_table(either_dir, "card_transactions")
    rows = field_cardinality_approx(spark, either_dir).collect()
    assert [row.column_name for row in rows] == list(CAPTIONS)
    for row in rows:
        values = [by_hand.none_if_missing(card[row.column_name]) for card in cards]
        n_distinct = len(set(values) - {None})
        assert row.n_missing == values.count(None)
        assert abs(row.approx_distinct - n_distinct) <= 0.03 * n_distinct


def test_cardinality_merges_signed_zeros_and_excludes_missing_values(frame):
    df = frame(
        [(0.0, None), (-0.0, "NA"), (float("nan"), "")], amount="double", city="string"
    )
    assert field_cardinality(df, df.columns).collect() == [
        ("amount", 1, 1),
        ("city", 3, 0),
    ]


def test_finds_frequent_values_in_high_cardinality_column(spark):
    id_col = F.col("id")
    value_col = F.when(id_col % 100 == 0, "spread out").when(id_col >= 49_000, "late")
    df = spark.range(0, 50_000, 1, 4).select(
        value_col.otherwise(id_col.cast("string")).alias("v")
    )
    frequent_df = frequent_values(df, ["v"], share=0.01)
    assert sorted(frequent_df.collect()) == [
        ("v", "late", 990),
        ("v", "spread out", 500),
    ]
