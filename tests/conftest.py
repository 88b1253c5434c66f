import os
from pathlib import Path

import pytest

from ledgerdock.runtime.session import session_builder
from ledgerdock.sources.warehouse import Warehouse
from tests.awkward import make_edge_case_files, make_edge_case_ledger
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("spark")
    # Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
        f"-Dderby.stream.error.file={work_dir}/derby.log"
    )
    session = (
        session_builder("ledgerdock-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", java_options)
        .config("spark.sql.warehouse.dir", str(work_dir / "warehouse"))
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(work_dir / "shared"))
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark):
    return Warehouse.new(spark, "test")


@pytest.fixture(scope="session")
def sample_data():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(sample_data):
    return str(sample_data / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        make_edge_case_files(),
        **make_edge_case_ledger(),
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
