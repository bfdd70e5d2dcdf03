import os

import pytest
from pyspark.sql import SparkSession

from tests import shops
from tillwise.session import build_session

# The tests run thousands of tiny jobs, for which the optimising JIT compiler costs more time than it saves.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Fail on codegen compilation errors instead of falling back to slower execution.
            "spark.sql.codegen.fallback": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return shops.write_shop(
        tmp_path_factory.mktemp("odd"), **shops.make_edge_case_shop()
    )


@pytest.fixture(scope="session")
def planted_dir(spark, tmp_path_factory) -> str:
    return shops.write_shop(
        tmp_path_factory.mktemp("planted"), **shops.make_synthetic_shop()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return shops.write_shop(tmp_path_factory.mktemp("empty"))
