import os
import time

import pytest

from millrace.session import build_session
from millrace.sinks.runs import Run
from tests.odd_tables import make_edge_case_tables
from tests.support import Tables, write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session whose time zone (half-hour offset, DST) must not affect any result."""
    # Collected timestamps are converted to Python's local time zone, so set that to UTC.
    os.environ["TZ"] = "UTC"
    time.tzset()
    settings = {
        "spark.default.parallelism": "8",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.log.level": "OFF",
    }
    return build_session("local[*]", settings)


@pytest.fixture
def run(spark, tmp_path):
    return Run(spark, str(tmp_path / "output"))


@pytest.fixture(scope="session")
def sample():
    """Return the sample tables at the smallest scale factor."""
    return Tables(f"{os.environ['TEST_DATA_DIR']}/sf0.001")


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    """Return the hand-built edge case tables, each split across two files."""
    folder = tmp_path_factory.mktemp("odd")
    for name, rows in make_edge_case_tables().items():
        write_table(folder, name, rows[::2], "part-0")
        write_table(folder, name, rows[1::2], "part-1")
    return Tables(folder)


@pytest.fixture(scope="session", params=["odd", "sample"])
def tables(request):
    return request.getfixturevalue(request.param)
