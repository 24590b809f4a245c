import csv
import os

import pytest

from tests import awkward
from txnlab.schemas import CARD_COLUMNS
from txnlab.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "2g",
            # Test jobs are too short to benefit from the optimising JIT or large sort buffers.
            "spark.driver.extraJavaOptions": (
                "-Xms2g -Xmn400m -XX:+UseParallelGC -XX:+UseTransparentHugePages "
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with a half-hour offset and DST to expose time zone dependencies.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session", params=["data_dir", "awkward_dir"])
def either_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from tuples or dicts and their column types."""
    return lambda rows, **columns: spark.createDataFrame(
        awkward.make_arrow_table(rows, columns)
    )


@pytest.fixture(scope="session")
def cards(frame):
    return frame(awkward.make_card_transactions(), **CARD_COLUMNS)


@pytest.fixture
def at(tmp_path):
    """Return a function that builds a path under the test's temporary directory."""
    return lambda name: str(tmp_path / name)


@pytest.fixture
def csv_file(at):
    """Return a function that writes dicts to one CSV with a header, as an external tool would."""

    def write(rows, name="input.csv"):
        with open(at(name), "w", newline="", encoding="utf-8") as file:
            writer = csv.DictWriter(file, rows[0], lineterminator="\n")
            writer.writeheader()
            writer.writerows(rows)
        return at(name)

    return write
