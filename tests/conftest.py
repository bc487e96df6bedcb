import os
import uuid
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from tallyhouse.session import build_session
from tallyhouse.sources.database import Database
from tests.awkward_data import generate_edge_case_tables
from tests.support import write_data_dir

settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=HealthCheck,
)
settings.load_profile("spark")


@pytest.fixture(autouse=True)
def tiny_slices(monkeypatch):
    """Use 16-row slices in ordered operators so that small tables cross many slice boundaries."""
    monkeypatch.setattr("tallyhouse.operators.ordered.SLICE_BITS", 4)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_session(
        "tallyhouse-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).resolve().parents[1]),
            "spark.sql.shuffle.partitions": "8",
            # Small tables must still span several partitions to exercise partition boundaries.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "512",
            # A time zone with daylight saving time exposes time-zone-dependent arithmetic.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_rows() -> dict[str, list[tuple]]:
    return generate_edge_case_tables(seed=7)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward_rows) -> str:
    return write_data_dir(tmp_path_factory.mktemp("awkward"), **awkward_rows)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def database(spark) -> Database:
    """Return an in-memory Derby database embedded in the Spark JVM."""
    null_stream_method = "java.io.OutputStream.nullOutputStream"
    spark._jvm.System.setProperty("derby.stream.error.method", null_stream_method)
    return Database(
        f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true", connections=3
    )
