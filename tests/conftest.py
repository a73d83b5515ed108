import os
from pathlib import Path

import hypothesis
import pytest

from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tests.support import settings
from waybill.operators.hot_keys import MIN_HOT_ROWS_SETTING
from waybill.runtime.session import build_session
from waybill.sources.folders import FolderStore

# Test queries are too short to benefit from the C2 JIT compiler.
FAST_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"

hypothesis.settings.register_profile(
    "spark",
    deadline=None,
    derandomize=True,
    suppress_health_check=[hypothesis.HealthCheck.too_slow],
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"{FAST_JVM_OPTIONS} -Dderby.system.home={spark_dir}",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the time zone. This one has a half-hour offset and March DST.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_tables(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("empty")
    write_empty_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture
def store(spark, tmp_path) -> FolderStore:
    return FolderStore(spark, str(tmp_path / "store"))


@pytest.fixture
def eager_splitting(spark):
    """Treat any key with a large fraction of the rows as hot, regardless of its row count."""
    with settings(spark, {MIN_HOT_ROWS_SETTING: "1"}):
        yield
