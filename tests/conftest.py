"""Shared Spark session and dataset fixtures."""

import os
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from civitally.operators.joins import MAX_BROADCAST_ROWS_SETTING
from civitally.operators.skew import MIN_SLICE_ROWS_SETTING
from civitally.session import build_session
from civitally.workspace import SHARED_FOLDER_SETTING
from tests.hard_tables import write_empty_tables, write_adversarial_tables

pytest.register_assert_rewrite("tests.comparison", "tests.frames")

# Results must not depend on the time zone, so the tests run in one with daylight saving transitions.
DAYLIGHT_SAVING_ZONE = "America/New_York"

# Force small tables through the code paths used for large ones.
LARGE_DATA_SETTINGS = {
    MIN_SLICE_ROWS_SETTING: "20",
    MAX_BROADCAST_ROWS_SETTING: "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": DAYLIGHT_SAVING_ZONE,
}

# Tests run many tiny jobs, so tune the JVM for fast startup rather than peak performance.
SHORT_RUN_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
    "-Xms2g",
)


@dataclass(frozen=True)
class Dataset:
    name: str
    spark: SparkSession
    path: str


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session that retries a failed task once, to mimic a cluster."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(
            [f"-Duser.timezone={DAYLIGHT_SAVING_ZONE}", *SHORT_RUN_JVM_OPTIONS]
        ),
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_dir / "shared"))
    return session


@pytest.fixture(scope="session")
def spark_at_scale(spark):
    session = spark.newSession()
    for setting, value in LARGE_DATA_SETTINGS.items():
        session.conf.set(setting, value)
    return session


@pytest.fixture(params=["spark", "spark_at_scale"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session", params=["delivered", "hostile", "empty"])
def dataset(request, spark, spark_at_scale, data_root, tmp_path_factory) -> Dataset:
    if request.param == "delivered":
        return Dataset(request.param, spark, str(data_root / "sf0.01"))
    # The space in the name catches code that confuses a path with its URL-encoded form.
    data_dir = tmp_path_factory.mktemp(request.param) / "source tables"
    data_dir.mkdir()
    if request.param == "hostile":
        write_adversarial_tables(data_root / "sf0.001", data_dir)
        return Dataset(request.param, spark_at_scale, str(data_dir))
    write_empty_tables(data_root / "sf0.001", data_dir)
    return Dataset(request.param, spark, str(data_dir))
