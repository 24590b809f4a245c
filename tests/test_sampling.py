import collections

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import awkward, by_hand
from tests.by_hand import to_multiset, collect_dicts
from txnlab.operators import lookups, sampling
from txnlab.operators.balancing import (
    balance_classes,
    balance_classes_approx,
    filter_class,
)
from txnlab.operators.ordering import (
    random_hash,
    shuffle_rows,
    sort_randomly,
    with_sorted_position,
    with_row_key,
)
from txnlab.operators.sampling import sample_exact
from txnlab.operators.splitting import split_summary, stratified_split
from txnlab.queries import sampling as queries
from txnlab.schemas import WALLET_COLUMNS

few_examples = settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def ids(df):
    return [row.id for row in df.collect()]


def make_flagged_df(spark, positives, negatives):
    df = spark.range(positives + negatives + 2)
    invalid_flag = F.when(F.col("id") == positives + negatives, 2)
    flag = F.when(F.col("id") < positives, 1).when(
        F.col("id") < positives + negatives, 0
    )
    return df.withColumn("flag", flag.otherwise(invalid_flag))


@few_examples
@given(st.integers(1, 3000), st.floats(0, 1), st.integers(0, 99))
def test_sample_selects_rows_with_smallest_hashes(spark, size, fraction, seed):
    df, n = spark.range(size), int(size * fraction)
    expected_ids = ids(df.orderBy(random_hash(["id"], seed, "sample")))[:n]
    assert sorted(ids(sample_exact(df.repartition(3), n, ["id"], seed))) == sorted(
        expected_ids
    )


def test_sample_is_uniform_and_varies_with_seed(spark):
    first_ids, second_ids = (
        ids(sample_exact(spark.range(50_000), 5000, ["id"], seed)) for seed in (1, 2)
    )
    decile_counts = collections.Counter(row_id // 5000 for row_id in first_ids)
    assert all(400 < count < 600 for count in decile_counts.values())
    assert 400 < len(set(first_ids) & set(second_ids)) < 600


def test_sample_size_is_exact_with_tied_hashes(spark):
    df = spark.range(1000).withColumn("key", F.col("id") % 10)
    assert sample_exact(df, 250, ["key"]).count() == 250


def test_sample_size_cannot_exceed_row_count(spark):
    with pytest.raises(ValueError, match="cannot draw 4 of 3"):
        sample_exact(spark.range(3), 4, ["id"])


def test_full_ranking_fallback_matches_hash_band_selection(spark, monkeypatch):
    df = spark.range(5000).withColumn("label", F.nullif(F.col("id") % 3, F.lit(0)))

    def sample_and_split():
        split_df = stratified_split(df, ["id"])
        return sorted(ids(sample_exact(df, 700, ["id"]))), to_multiset(
            split_df.collect()
        )

    expected = sample_and_split()
    monkeypatch.setattr(sampling, "_BAND_DEVIATIONS", 0)
    monkeypatch.setattr(sampling, "_BAND_ROWS", 0)
    assert sample_and_split() == expected
    monkeypatch.setattr(lookups, "MAX_ROWS", 0)
    assert sample_and_split() == expected


def test_shuffle_is_permutation_independent_of_partitioning(spark, monkeypatch):
    df = spark.range(3000)
    shuffled_rows = sorted(shuffle_rows(df, ["id"]).collect())
    assert [row.pos for row in shuffled_rows] == list(range(3000))
    assert sorted(shuffle_rows(df.repartition(5), ["id"]).collect()) == shuffled_rows
    assert ids(sort_randomly(df, ["id"])) == [row.id for row in shuffled_rows]
    assert sorted(shuffle_rows(df, ["id"], seed=1).collect()) != shuffled_rows
    assert shuffle_rows(df.limit(0), ["id"]).count() == 0
    monkeypatch.setattr(lookups, "MAX_ROWS", 0)
    assert sorted(shuffle_rows(df, ["id"]).collect()) == shuffled_rows


def test_sorted_positions_restart_in_each_stratum(spark):
    digit = F.col("id") % 10
    group = F.when(digit < 7, "hot").when(digit < 9, F.col("id").cast("string"))
    df = spark.range(2000).withColumn("group", group)
    ids_by_group = collections.defaultdict(list)
    for row in sorted(df.collect(), reverse=True):
        ids_by_group[row.group].append(row.id)
    expected = [
        (row_id, group_key, pos, len(row_ids))
        for group_key, row_ids in ids_by_group.items()
        for pos, row_id in enumerate(row_ids)
    ]
    assert to_multiset(
        with_sorted_position(df, [F.desc("id")], ["group"]).collect()
    ) == to_multiset(expected)


def test_row_keys_distinguish_duplicates_and_preserve_values(frame):
    transfers = awkward.wallet_transfers()
    transfers += [(None, None, 1.0, 5, None, None, None, None, None, 0)] * 5000
    transfers += [(None, None, 1.0, None, None, None, 5, None, None, 0)]
    df = frame(transfers, **WALLET_COLUMNS)
    keyed_df = with_row_key(df)
    assert to_multiset(keyed_df.drop("row_key").collect()) == to_multiset(transfers)
    assert keyed_df.select("row_key").distinct().count() == len(transfers)
    assert to_multiset(with_row_key(df.repartition(5)).collect()) == to_multiset(
        keyed_df.collect()
    )


@pytest.mark.parametrize(("positives", "negatives"), [(3, 10), (3, 3), (8213, 50_000)])
def test_balancing_keeps_every_positive_and_is_idempotent(spark, positives, negatives):
    flag = F.col("flag")
    balanced_df = balance_classes(
        make_flagged_df(spark, positives, negatives), flag, ["id"]
    )
    assert sorted(ids(filter_class(balanced_df, flag, 1))) == list(range(positives))
    assert filter_class(balanced_df, flag, 0).count() == positives
    assert balanced_df.count() == 2 * positives
    assert ids(balance_classes(balanced_df, flag, ["id"])) == ids(balanced_df)


@pytest.mark.parametrize("balance", [balance_classes, balance_classes_approx])
@pytest.mark.parametrize(("positives", "negatives"), [(0, 10), (5, 2)])
def test_balancing_requires_positives_and_enough_negatives(
    spark, balance, positives, negatives
):
    with pytest.raises(ValueError, match="cannot balance"):
        balance(make_flagged_df(spark, positives, negatives), F.col("flag"), ["id"])


@pytest.mark.parametrize(("negatives", "slack"), [(2500, 0), (90_000, 250)])
def test_approximate_balancing_is_within_tolerance(spark, negatives, slack):
    balanced_df = balance_classes_approx(
        make_flagged_df(spark, 2500, negatives), F.col("flag"), ["id"]
    )
    counts = dict(balanced_df.groupBy("flag").count().collect())
    assert (
        counts.keys() == {0, 1} and counts[1] == 2500 and abs(counts[0] - 2500) <= slack
    )


def test_balance_documents_returns_equal_class_counts(spark, either_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in by_hand.read_table(either_dir, "documents")
    }
    flags = {
        row["doc_id"]: row["toxic"] for row in by_hand.read_table(either_dir, "labels")
    }
    n_toxic = sum(flag == 1 for doc_id, flag in flags.items() if doc_id in texts)
    rows = queries.balance_documents(spark, either_dir).collect()
    assert sorted(row.pos for row in rows) == list(range(2 * n_toxic))
    assert collections.Counter(row.toxic for row in rows) == {0: n_toxic, 1: n_toxic}
    assert all(
        (row.text, row.toxic) == (texts[row.doc_id], flags[row.doc_id]) for row in rows
    )


@few_examples
@given(st.lists(st.integers(1, 120), min_size=1, max_size=6))
def test_stratified_split_sizes_are_exact_per_class(frame, class_sizes):
    labels = [f"L{i}" for i, size in enumerate([*class_sizes, 90]) for _ in range(size)]
    split_rows = stratified_split(
        frame(enumerate(labels), id="int", label="string"), ["id"]
    ).collect()
    assert sorted(row.id for row in split_rows) == list(range(len(labels)))
    phase_sizes = collections.Counter((row.label, row.phase) for row in split_rows)
    assert phase_sizes == by_hand.get_phase_sizes(labels)


def test_split_summary_reports_phase_sizes_for_balanced_dataset(frame):
    class_sizes = {
        "CLEAN": 1490,
        "TESTING": 800,
        "GEO": 400,
        "TAKEOVER": 210,
        "RING": 80,
    }
    df = frame(
        enumerate(collections.Counter(class_sizes).elements()), id="int", label="string"
    )
    summary_df = split_summary(stratified_split(df, ["id"]))
    pivoted_df = summary_df.groupBy("label").pivot("phase").sum("n_rows")
    assert {row[0]: row[1:] for row in pivoted_df.collect()} == {
        "CLEAN": (596, 447, 447),
        "TESTING": (320, 240, 240),
        "GEO": (160, 120, 120),
        "TAKEOVER": (84, 63, 63),
        "RING": (32, 24, 24),
        "total": (1192, 894, 894),
    }


@pytest.mark.parametrize(
    ("ratios", "sizes"),
    [([1], [90]), ([1 / 3, 2 / 3], [30, 60]), ([1, 1, 1, 2], [18, 18, 18, 36])],
)
def test_split_supports_custom_ratios(spark, ratios, sizes):
    df = spark.range(90).withColumn("label", (F.col("id") < 0).cast("string"))
    counts_df = stratified_split(df, ["id"], ratios=ratios).groupBy("phase").count()
    assert sorted(counts_df.collect()) == list(enumerate(sizes, start=1))


@pytest.mark.parametrize("ratios", [[], [0.5, 0], [1, -1], [float("nan")]])
def test_ratios_must_be_positive(spark, ratios):
    with pytest.raises(ValueError, match="ratios"):
        stratified_split(spark.range(1), ["id"], ["id"], ratios)


def test_chronological_split_matches_python_reference(spark, awkward_dir):
    rows = collect_dicts(queries.sequential_split(spark, awkward_dir))
    actual = {
        row["transaction_id"]: (row["label"], row["pos"], row["phase"]) for row in rows
    }
    assert actual == by_hand.assign_chronological_phases(
        awkward.make_card_transactions()
    )


def test_sampling_queries_leave_rows_unchanged(spark, awkward_dir):
    source_rows = to_multiset(awkward.make_card_transactions())
    assert (
        to_multiset(queries.shuffle_rows(spark, awkward_dir).drop("pos").collect())
        == source_rows
    )
    sample = to_multiset(queries.sample_exact(spark, awkward_dir).collect())
    assert sample.total() == 60 and sample < source_rows
    assert (
        to_multiset(queries.balance_approx(spark, awkward_dir).collect()) < source_rows
    )
