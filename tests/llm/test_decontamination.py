"""Tests for benchmark decontamination. All benchmark questions here are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import (
    to_multiset,
    make_edge_case_rows,
    generate_text,
    clashing_columns_preserved,
)
from txnlab.llm.decontamination import drop_contaminated, find_leaks, flag_contaminated
from txnlab.llm.hash_filter import build_bloom_filter

QUESTION_TEMPLATE = (
    "{0} buys {4} {6} of rice at the market and gives {5} {6} of it to {1} for cooking. "
    "Later {2} returns half of that rice to {3} in a bag. "
    "How many {6} of the original {4} {6} does {3} have now that {2} is done?"
)
ITEM = QUESTION_TEMPLATE.format("Tom", "Ann", "Ann", "Tom", "12", "4", "kg")
SHORT_ITEM = "Which planet has the longest winter?"
NUMERIC_ITEM = "3 + 14 * 15 - 92 / 65 + 35 * 89 - 79"
CHINESE_ITEM = "小船每天早上从河的这一边开到那一边需要多少时间"


@pytest.fixture(scope="module")
def benchmark(frame):
    items = [
        *enumerate(
            [ITEM, SHORT_ITEM, NUMERIC_ITEM, CHINESE_ITEM, None, "", "Yes", ITEM]
        ),
        (0, ITEM),
    ]
    return frame(
        [*items, (None, generate_text(1, 60))], item_id="bigint", text="string"
    )


def test_flags_copies_and_reparameterised_questions_but_not_near_misses(
    documents, benchmark
):
    names = ("Mary Lou", "Éva", "Éva", "Mary Lou")
    variant = QUESTION_TEMPLATE.format(*names, "1,250.5", "twenty-one", "pounds")
    cases = {
        ITEM: 0,
        variant: 0,
        ITEM.upper().replace(" ", "\n "): 0,
        ITEM.lower().replace("market", "old shop"): 0,
        "“" + SHORT_ITEM + "”": 1,
        NUMERIC_ITEM: 2,
        "问：" + CHINESE_ITEM + "？": 3,
        "Bob buys 7 g of rice at the market and gives 7 cups of it to Eve for cooking. Later Joe"
        " returns half of that rice to Max in a bag. How many miles of the original 9 days does Sue"
        " have now that Kim is done?": None,
        "buys 12 kg of rice at the market and gives": None,
        "1 + 2 * 3 - 4 / 5 + 6 * 7 - 8": None,
        " ".join(reversed(ITEM.split())): None,
        "Yes": None,
    }
    docs = documents(
        [
            f"{generate_text(i, 20)}. {x} {generate_text(-i, 9)}"
            for i, x in enumerate(cases, 9)
        ]
    )
    leaks = find_leaks(docs, benchmark)
    actual = sorted(flag_contaminated(docs, leaks).collect())
    assert [x["item_id"] for x in actual] == list(cases.values())
    assert [x["contaminated"] for x in actual] == [
        item_id is not None for item_id in cases.values()
    ]
    assert [x[3:] for x in actual[:2]] == [(1.0, 1.0, 0), (1.0, 1.0, 13)]
    spans = leaks.filter("key.doc_id = 0").select("item_id", "start", "end").collect()
    assert sorted(spans) == [
        (item_id, 20, 20 + len(ITEM.split())) for item_id in (0, 7)
    ]

    lenient_match = (
        find_leaks(docs, benchmark, min_consistency=0).filter("key.doc_id = 7").first()
    )
    assert lenient_match["coverage"] == 1 and lenient_match["slot_consistency"] < 0.6


def test_allows_pronoun_changes_and_skips_slot_check_for_verbatim_copies(
    documents, frame
):
    template = (
        "{0} feeds {1} cat before school, so when does {2} leave if {0} is never late?"
    )
    items = frame(
        [(1, template.format("Tom", "his", "he"))], item_id="bigint", text="string"
    )
    docs = documents(
        [
            template.format("Ann", "her", "she"),
            "Quiz " + template.format("Tom", "his", "he"),
        ]
    )
    actual = (
        find_leaks(docs, items).orderBy("key").select("n_verbatim", "slot_consistency")
    )
    assert actual.collect() == [(11, 1.0), (16, 0.5)]


def test_edge_case_rows(odd_documents, benchmark):
    leaks = find_leaks(odd_documents, benchmark)
    expected = [
        x | {"contaminated": generate_text(1, 60) in (x["text"] or "")}
        for x in make_edge_case_rows()
    ]
    flagged = flag_contaminated(odd_documents, leaks).collect()
    assert to_multiset(flagged, "doc_id", "contaminated") == to_multiset(
        expected, "doc_id", "contaminated"
    )
    clean_rows = drop_contaminated(odd_documents, leaks).collect()
    assert to_multiset(clean_rows, "text") == to_multiset(
        [x for x in expected if not x["contaminated"]], "text"
    )
    assert clashing_columns_preserved(clean_rows)


def test_empty_documents_or_empty_benchmark(documents, benchmark):
    assert find_leaks(documents([]), benchmark).collect() == []
    assert find_leaks(documents([ITEM]), benchmark.limit(0)).collect() == []


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = spark.range(20_000).select(F.xxhash64("id").alias("hash"), "id")
    might_contain = build_bloom_filter(hashes.filter("id < 5000"), "hash")
    matches = might_contain(hashes.toArrow()["hash"].to_numpy().view(np.uint64))
    assert matches[:5000].all() and matches[5000:].mean() < 0.01
