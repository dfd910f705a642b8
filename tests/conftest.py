import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from forumlake.session import build_session
from forumlake.sizing import BUCKET_BYTES, HOT_KEY_ROWS, MAX_BUCKETS, SMALL_INPUT_BYTES
from forumlake.sources.warehouse import Warehouse
from tests.dumps import generate_edge_case_tables, write_dump

pytest.register_assert_rewrite("tests.compare")

# Force small test inputs through the large-scale code paths: disable small-input optimisations, treat five rows as
# a hot key, and bucket tables.
LARGE_SCALE_SETTINGS = {
    HOT_KEY_ROWS.name: "5",
    SMALL_INPUT_BYTES.name: "-1",
    BUCKET_BYTES.name: "100",
    MAX_BUCKETS.name: "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session that retries failed tasks and uses a time zone with DST to expose time zone dependencies."""
    settings = {
        "spark.master": "local[*,2]",
        "spark.default.parallelism": "4",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "20",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "4g",
        # Tests are too short to benefit from the optimising (C2) JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("forumlake-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dumps() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 dumps."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of sample dumps")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dump(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dump(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dump(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dump(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_dump(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes a dump from the given rows, leaving all other tables empty."""
    return lambda **tables: write_dump(tmp_path_factory.mktemp("dump"), **tables)


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.temporary(spark)


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    for name, value in LARGE_SCALE_SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name in LARGE_SCALE_SETTINGS:
        spark.conf.unset(name)
