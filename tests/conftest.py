import os

import pytest
from pyspark.sql import SparkSession

from tallycast.cli import SPARK_SESSION_CONF
from tests.awkward import write_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.compare")

# Test tasks are too short to benefit from the optimizing (C2) JIT compiler.
JVM_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        # Results must not depend on the time zone, so use one with DST and a half-hour offset.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.driver.extraJavaOptions", JVM_JIT_OPTIONS)
        .config(map=SPARK_SESSION_CONF)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, sample_dir):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), sample_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, sample_dir):
    return write_tables(tmp_path_factory.mktemp("empty"), sample_dir)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


@pytest.fixture
def collected(spark, monkeypatch):
    """Record the analyzed plan of every DataFrame collected during the test."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_collect = dataframe_cls.collect

    def record_and_collect(df):
        plans.append(df._jdf.queryExecution().analyzed().toString())
        return original_collect(df)

    monkeypatch.setattr(dataframe_cls, "collect", record_and_collect)
    return plans


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
