import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketloom.session import get_session
from marketloom.sources.scratch import create_local_df
from marketloom.sources.tables import Store
from tests import made_up


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = get_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tiny_market() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_market() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def deliver(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., str]:
    """Return a function that writes the input tables to a new directory; unspecified tables are written empty."""
    return lambda **tables: made_up.write_input_tables(
        tmp_path_factory.mktemp("deliveries"), **tables
    )


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[[list[tuple], str], DataFrame]:
    def create_df(rows: list[tuple], schema: str) -> DataFrame:
        column_names = StructType.fromDDL(schema).names
        return create_local_df(
            spark, [dict(zip(column_names, row)) for row in rows], schema
        )

    return create_df


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
