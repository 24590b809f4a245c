import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.samples import (
    to_multiset,
    split_lowercase_words,
    make_edge_case_rows,
    generate_text,
    clashing_columns_preserved,
)
from txnlab.llm import simhash as simhash_module
from txnlab.llm.components import find_connected_components
from txnlab.llm.gray_index import find_linked_components
from txnlab.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    gray_rank,
    cluster_fingerprints,
)
from txnlab.session import override_conf


def simhash(text):
    words = split_lowercase_words(text)
    shingles = [
        " ".join(words[pos : pos + 4])
        for pos in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_components(fingerprints, max_distance=4):
    """Return the lowest index in each fingerprint's connected component."""
    fingerprints = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    labels = np.arange(len(adjacency))
    while (
        labels
        != (min_labels := np.where(adjacency, labels, len(adjacency)).min(axis=1))
    ).any():
        labels = min_labels
    return labels.tolist()


def generate_clustered_fingerprints(seed, size):
    rng = random.Random(seed)
    fingerprints = {0, 2**64 - 1}
    while len(fingerprints) < size:
        centre = rng.getrandbits(64)
        is_random_walk = rng.random() < 0.5
        for _ in range(rng.choice([1, 2, 8, 30, 30 if is_random_walk else size // 3])):
            neighbour = centre ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))
            )
            fingerprints.add(neighbour)
            centre = neighbour if is_random_walk else centre
    return rng.sample(sorted(fingerprints), len(fingerprints))


def to_signed_int64(bits):
    return (bits + 2**63) % 2**64 - 2**63


@pytest.mark.parametrize("max_distance", [0, 3, 4, 7])
def test_index_matches_brute_force_without_linking_across_buckets(max_distance):
    buckets = [
        sorted(generate_clustered_fingerprints(1, 1500)),
        [5],
        [5, 7],
        sorted(generate_clustered_fingerprints(1, 40)),
    ]
    sizes = np.array([len(bucket) for bucket in buckets])
    expected = [
        offset + component
        for bucket, offset in zip(buckets, np.cumsum(sizes) - sizes, strict=True)
        for component in brute_force_components(bucket, max_distance)
    ]
    actual = find_linked_components(
        np.array(sum(buckets, []), np.uint64), sizes, max_distance
    )
    assert actual.tolist() == expected


@pytest.mark.parametrize("max_cell_size", [50_000, 40])
def test_splitting_oversized_buckets_preserves_components(frame, max_cell_size):
    fingerprints = generate_clustered_fingerprints(2, 600)
    df = frame(
        list(enumerate(map(to_signed_int64, fingerprints))),
        key="bigint",
        fingerprint="bigint",
    )
    actual = (
        cluster_fingerprints(df, max_cell_size=max_cell_size).orderBy("key").collect()
    )
    assert [row["root"] for row in actual] == brute_force_components(fingerprints)


def test_skips_block_pair_search_for_already_connected_bucket(spark, monkeypatch):
    searched_counts = []
    original_links = simhash_module._links

    def links_spy(cells, max_distance):
        searched_counts.append(cells.count())
        return original_links(cells, max_distance)

    monkeypatch.setattr(simhash_module, "_links", links_spy)
    dense_cluster_df = spark.range(4096).selectExpr(
        "id AS key", "id % 64 + (id DIV 64 << 20) AS fingerprint"
    )
    result_df = cluster_fingerprints(dense_cluster_df, max_cell_size=100)
    assert result_df.groupBy("root").count().collect() == [(0, 4096)]
    assert searched_counts[1] == 0


def test_neighbours_by_gray_rank_differ_in_one_bit(spark):
    patterns_df = spark.range(64).select(F.shiftleft("id", 58).alias("bits"))
    ordered = np.array(
        [row["bits"] for row in patterns_df.orderBy(gray_rank(F.col("bits"))).collect()]
    )
    assert ordered[0] == 0
    assert set(np.bitwise_count((ordered[1:] ^ ordered[:-1]).view(np.uint64))) == {1}


def test_connected_components_of_path_and_large_star_graphs(frame, at):
    path = random.Random(0).sample(range(20), 20)
    edges = [
        *zip(path, path[1:], strict=False),
        *((999, x) for x in range(100, 700)),
        (50, 50),
    ]
    actual = find_connected_components(
        frame(edges, a="bigint", b="bigint"), at("rounds")
    ).collect()
    expected = {x: 0 for x in range(1, 20)} | {x: 100 for x in [*range(101, 700), 999]}
    assert sorted(actual) == sorted(expected.items())


def test_edge_case_rows(odd_documents):
    rows = make_edge_case_rows()
    fingerprints = [simhash(row["text"]) for row in rows]
    members = list(
        zip(
            [row["doc_id"] for row in rows],
            brute_force_components(fingerprints),
            strict=True,
        )
    )
    expected = Counter()
    for (doc_id, doc_component), bits in zip(members, fingerprints, strict=True):
        ids = [
            x
            for x, component in members
            if component == doc_component and x is not None
        ]
        expected[doc_id, to_signed_int64(bits), min(ids, default=None)] += 1
    assert (
        Counter(map(tuple, find_near_duplicates(odd_documents).collect())) == expected
    )

    deduplicated = drop_near_duplicates(odd_documents).collect()
    expected_rows = [row for i, row in enumerate(rows) if i not in (0, 3, 4, 6)]
    assert to_multiset(deduplicated, "doc_id", "text") == to_multiset(
        expected_rows, "doc_id", "text"
    )
    assert clashing_columns_preserved(deduplicated)


def test_keeps_first_document_among_near_duplicates(documents):
    text = generate_text(0, 3000)
    texts = [
        generate_text(1, 3000),
        text,
        text.upper(),
        text.replace(" ", "\n") + " more",
        "two words",
    ]
    assert sorted(
        row["doc_id"] for row in drop_near_duplicates(documents(texts)).collect()
    ) == [0, 1, 4]


def test_texts_are_shuffled_only_once(spark, documents, capsys):
    with override_conf(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        drop_near_duplicates(documents(["a text"])).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2


def test_empty_input(documents):
    assert find_near_duplicates(documents([])).collect() == []
