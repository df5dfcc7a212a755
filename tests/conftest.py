import os
import uuid
from pathlib import Path

import hypothesis
import pytest

from eventferry.session import build_session
from eventferry.workspace import Workspace
from tests.awkward_data import write_edge_case_tables, write_empty_tables

# Each example runs a Spark job over many rows, so a few examples are enough and shrinking is too slow.
hypothesis.settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    phases=[hypothesis.Phase.generate],
    suppress_health_check=list(hypothesis.HealthCheck),
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST to expose any dependence on the session time zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Dderby.system.home={base_dir}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(base_dir / "checkpoints"))
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    """Parametrize a test over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def workspace(spark):
    return Workspace(spark)


@pytest.fixture
def namespace():
    """Return a unique namespace name without creating the namespace."""
    return f"shop_{uuid.uuid4().hex}"
