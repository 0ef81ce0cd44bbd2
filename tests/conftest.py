import os
from pathlib import Path

import pytest

from tests.builders import write_source_tables
from tests.worlds import build_edge_case_dataset
from walkshed.operators import components, frames, nearest
from walkshed.session import get_session
from walkshed.sources.scratch import scratch_scope


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms3g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Results must not depend on the session time zone, so test with one that observes DST.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    return get_session("local[*]", settings)


@pytest.fixture(autouse=True)
def tidy_scratch():
    with scratch_scope():
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_source_tables(
        tmp_path_factory.mktemp("awkward"), **build_edge_case_dataset()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_source_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def land(spark, tmp_path):
    """Provide a function that appends a file to each given table and returns the source path."""
    return lambda **tables: write_source_tables(tmp_path / "sources", **tables)


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Force the large-input code paths, with broadcasts and partition coalescing disabled."""
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(components, "SMALL_GRAPH", 0)
    monkeypatch.setattr(nearest, "FEW_MEETINGS", 0)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
