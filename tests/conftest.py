import os
from pathlib import Path

import pytest

from tallyworks.session import build_session
from tests.messy import MessyTables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset with daylight saving to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the generated tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_rows():
    return MessyTables(seed=1).all()


@pytest.fixture(scope="session")
def messy_dir(spark, messy_rows, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), **messy_rows)


@pytest.fixture
def tables(spark, tmp_path_factory):
    """Return a factory that writes the given rows for each table to a temporary data directory."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")
