"""Synthetic texts and rows for the tests."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

CLASHING_NAMES = """
    key KEY_ count hash salt n_salts key_hash shard record site pages lines kept given fingerprint
    recipe keep_id score spans n_tokens token_ids languages n_words mask root leak a.b
""".split()

SYLLABLES = {
    "aa": "ta ko mi ra sen lu no hai".split(),
    "bb": "sch ung ei ber keit ö lich zu".split(),
    "cc": "да ро ви ст ен ко лю ть".split(),
}


def generate_text(seed, n_words, lang="aa"):
    """Generate ``n_words`` random words in a synthetic language."""
    rng = random.Random(seed)
    words = (rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)) for _ in range(n_words))
    return " ".join(map("".join, words))


def make_row(doc_id, text, lang="aa", source="site"):
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def make_edge_case_rows():
    """Build edge cases: nulls in every column, empty/blank/long texts, duplicate rows and ids."""
    return [
        dict.fromkeys(COLUMNS),
        make_row(None, generate_text(1, 60)),
        make_row(1, None),
        make_row(2, ""),
        make_row(3, " \t\r\n\x0b\x0c", lang=None),
        make_row(4, generate_text(4, 50), source=None),
        make_row(4, generate_text(4, 50), source=None),
        make_row(5, generate_text(5, 40, "bb"), "bb"),
        make_row(5, generate_text(6, 40, "cc"), "cc"),
        make_row(-(2**63), "Ünï cödé 語 😀\x00 <s> <|endoftext|>", lang=None),
        make_row(2**63 - 1, generate_text(7, 40_000) + "\n" + generate_text(1, 60)),
        make_row(6, "x" * 100_000, lang=None),
        make_row(7, "12 34.5 -- !!"),
    ]


def add_clashing_columns(docs):
    return docs.withColumns({name: F.lit("mine") for name in CLASHING_NAMES})


def clashing_columns_preserved(rows, *replaced):
    """Return whether an operator left all clashing columns unchanged, ignoring ``replaced``."""
    return all(
        row[name] == "mine"
        for row in rows
        for name in set(CLASHING_NAMES) - set(replaced)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return split_words((text or "").encode().lower().decode())


def to_multiset(rows, *columns):
    """Project rows onto ``columns`` and return a multiset for order-independent comparison."""
    return Counter(tuple(row[name] for name in columns) for row in rows)
