import os
from pathlib import Path

import pytest

from lakemirror.session import build_session
from lakemirror.sources.schemas import FEED_SCHEMA
from lakemirror.storage.files import Location
from tests.datasets import to_arrow


@pytest.fixture(scope="session")
def spark():
    # A time zone with a half-hour offset and daylight saving exposes any dependence on local time.
    spark_conf = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # On tables this small, the optimizing JIT compiler and detailed plan descriptions cost more than they save.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shop_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture
def home(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path / "home"))


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from dicts or tuples."""
    return lambda rows, schema=FEED_SCHEMA: spark.createDataFrame(
        to_arrow(rows, schema), schema
    )
