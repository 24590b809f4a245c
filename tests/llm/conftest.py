import os

import pytest

from tests.llm import samples


@pytest.fixture(scope="session")
def documents(frame):
    """Return a factory that builds a documents DataFrame from texts (ids from 0) or row dicts."""

    def build(rows):
        rows = [
            x if isinstance(x, dict) else samples.make_row(i, x)
            for i, x in enumerate(rows)
        ]
        return frame(rows, **samples.COLUMNS).repartition(3)

    return build


@pytest.fixture(scope="session")
def odd_documents(documents):
    """Return edge-case documents with extra columns whose names clash with operator columns."""
    return samples.add_clashing_columns(documents(samples.make_edge_case_rows()))


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
