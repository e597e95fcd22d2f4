import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from cityscope.schemas import COORDINATES, CRIME_INCIDENTS, POPULATION


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("cityscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cityscope-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)


def frame(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


@pytest.fixture()
def make_tables(spark):
    def build(incidents=(), population=(), coordinates=()):
        return (
            frame(spark, CRIME_INCIDENTS, list(incidents)),
            frame(spark, POPULATION, list(population)),
            frame(spark, COORDINATES, list(coordinates)),
        )

    return build
