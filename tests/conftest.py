import os
from pathlib import Path

import pytest

from natalis.operators import joins
from natalis.session import build_session, settings
from tests.support import awkward
from tests.support.tables import write_dataset


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "4g",
            # The suite's many tiny jobs run faster without the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def datasets(tmp_path_factory) -> dict[str, str]:
    """Return the directories of the typical, larger, edge-case and empty datasets."""
    if not (root := os.environ.get("TEST_DATA_DIR")):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return {
        "typical": str(Path(root) / "sf0.001"),
        "larger": str(Path(root) / "sf0.01"),
        "awkward": write_dataset(
            tmp_path_factory.mktemp("awkward"), awkward.tables(seed=1)
        ),
        "empty": write_dataset(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(params=["typical", "awkward", "empty"])
def data_dir(request, datasets) -> str:
    return datasets[request.param]


@pytest.fixture
def as_if_large(spark):
    """Simulate large tables by disabling automatic broadcast joins and AQE partition coalescing."""
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        yield


@pytest.fixture
def as_if_hot(as_if_large, monkeypatch):
    """Simulate large, skewed tables by treating any key with more than two rows as a hot key."""
    monkeypatch.setattr(joins, "SAMPLE_SHARE", 1.0)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 2)
