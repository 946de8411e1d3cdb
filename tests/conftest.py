"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from formline.session import build_session
from tests.awkward import write_edge_case_dataset
from tests.support import LOW_SKEW_THRESHOLD_CONF, session_settings, get_shuffle_keys


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """A local session with a large UTC offset, since results must not depend on the session time zone."""
    conf = {
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Root directory of the sample datasets."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root: str) -> str:
    """Path to the sample dataset with about 1,000 entries."""
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(data_root: str) -> str:
    """Path to the sample dataset with about 10,000 entries, enough to train a model."""
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a copy of the small dataset with injected nulls, duplicate rows and hot keys."""
    return write_edge_case_dataset(small_dir, tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def eager_splitting(spark: SparkSession) -> Iterator[None]:
    """Lower the skew threshold for one test so that even small groups are split."""
    with session_settings(spark, LOW_SKEW_THRESHOLD_CONF):
        yield


@pytest.fixture
def shuffles(monkeypatch: pytest.MonkeyPatch) -> list[set[str]]:
    """Record the key columns of each shuffle planned for a test's writes."""
    shuffle_keys = []

    def record_shuffles(write_method):
        def wrapper(writer: DataFrameWriter, *args, **kwargs):
            shuffle_keys.extend(get_shuffle_keys(writer._df))
            return write_method(writer, *args, **kwargs)

        return wrapper

    for name in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, name, record_shuffles(getattr(DataFrameWriter, name))
        )
    return shuffle_keys


@pytest.fixture
def large_tables(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins for one test to simulate large tables."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
