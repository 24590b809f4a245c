import pytest

from tests.llm.samples import (
    SYLLABLES,
    to_multiset,
    make_edge_case_rows,
    generate_text,
    make_row,
    clashing_columns_preserved,
)
from txnlab.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)


@pytest.fixture(scope="module")
def model(documents):
    rows = [
        make_row(i, generate_text(i, 500, lang), lang)
        for i in range(10)
        for lang in SYLLABLES
    ]
    return train_language_model(documents(rows))


def identify(docs, model, **options):
    return identify_languages(docs, model, **options).orderBy("doc_id").collect()


def test_identifies_unseen_monolingual_texts_regardless_of_label(documents, model):
    cases = [(lang, n_words) for lang in SYLLABLES for n_words in (1, 5, 800)]
    actual = identify(
        documents([generate_text(100, n, lang).upper() for lang, n in cases]), model
    )
    assert [x["languages"] for x in actual] == [[(lang, 1.0)] for lang, _ in cases]
    assert [x["lang_pred"] for x in actual] == [lang for lang, _ in cases]
    assert min(x["score"] for x in actual) > 0.99


def test_multilingual_proportions_include_languages_appearing_late(documents, model):
    parts = {
        "aa": generate_text(1, 100),
        "cc": generate_text(2, 150, "cc"),
        "bb": generate_text(3, 600, "bb"),
    }
    text = " ".join(parts.values())
    (actual,) = identify(documents([text]), model)
    proportions = {
        lang: len(part.encode()) / len(text.encode()) for lang, part in parts.items()
    }
    assert dict(actual["languages"]) == pytest.approx(proportions, abs=0.02)
    assert (actual["lang_pred"], actual["score"]) == (
        "bb",
        pytest.approx(proportions["bb"], abs=0.02),
    )


def test_penalty_controls_detection_of_short_foreign_spans(documents, model):
    docs = documents([generate_text(1, 200) + " " + generate_text(2, 8, "bb")])
    language_counts = [
        len(identify(docs, model, penalty=x)[0]["languages"]) for x in (10, 100)
    ]
    assert language_counts == [2, 1]


def test_unknown_script_scores_zero_and_is_filtered_out(documents, model):
    mixed_text = " ".join(
        [generate_text(1, 60), generate_text(2, 45, "bb"), generate_text(3, 35, "cc")]
    )
    docs = documents(
        [
            "αυτό είναι ένα κείμενο " * 9,
            "123 456",
            None,
            generate_text(1, 9),
            mixed_text,
        ]
    )
    greek_row = identify(docs, model)[0]
    assert (greek_row["languages"], greek_row["score"]) == ([("und", 1.0)], 0)
    assert greek_row["lang_pred"] in SYLLABLES
    assert [x["doc_id"] for x in filter_by_language_score(docs, model).collect()] == [3]


def test_ties_are_broken_alphabetically(documents):
    docs = documents(
        [
            make_row(1, generate_text(1, 99), "zz"),
            make_row(2, generate_text(1, 99), "yy"),
        ]
    )
    actual = identify(docs, train_language_model(docs))
    assert [(x["lang_pred"], x["score"]) for x in actual] == [
        ("yy", pytest.approx(0.5))
    ] * 2


def test_edge_case_rows(odd_documents):
    actual = identify(odd_documents, train_language_model(odd_documents))
    assert to_multiset(actual, "doc_id", "text") == to_multiset(
        make_edge_case_rows(), "doc_id", "text"
    )
    for row in actual:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in ([row["lang"]] if row["lang"] else SYLLABLES)
            assert 0 <= row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"], row["languages"]) == ("und", 0, [])
    assert clashing_columns_preserved(actual, "score", "languages")


def test_empty_or_unlabelled_input(documents, model):
    assert identify(documents([]), model) == []
    unlabelled = documents([make_row(1, "some words", None)])
    empty_model = train_language_model(unlabelled)
    assert identify(unlabelled, empty_model)[0]["lang_pred"] == "und"
    assert filter_by_language_score(unlabelled, empty_model).count() == 1
