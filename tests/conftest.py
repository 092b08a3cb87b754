import pytest

from tests.awkward_tables import write_edge_case_tables
from tests.support import large_data_paths
from tillstar.session import build_session

# On small inputs, plan descriptions, checksum files and per-stream class loaders dominate runtime.
_LOW_OVERHEAD_CONF = {
    "spark.sql.ui.explainMode": "simple",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    root = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tillstar-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
            "spark.checkpoint.dir": str(root / "shared"),
            # Fail any test that produces an implicit cross join.
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(root / "warehouse"),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            **_LOW_OVERHEAD_CONF,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=2)


@pytest.fixture(params=["small", "large"])
def any_size(request, spark):
    """Run a test on both the small-data and large-data code paths."""
    with large_data_paths(spark, enabled=request.param == "large"):
        yield


@pytest.fixture
def as_if_large(spark):
    with large_data_paths(spark):
        yield
