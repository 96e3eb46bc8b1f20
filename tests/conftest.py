"""Shared fixtures. Set ``TEST_DATA_DIR`` to the directory containing the sample tables."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import tables
from wagelake.scratch import release_scratch
from wagelake.session import local_session
from wagelake.sinks.warehouse import Warehouse

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def session() -> Iterator[SparkSession]:
    spark = local_session(8)
    spark.sparkContext.setLogLevel("ERROR")
    yield spark
    release_scratch(spark)


@pytest.fixture
def spark(session: SparkSession) -> Iterator[SparkSession]:
    yield session
    release_scratch(session)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def large_input_plans(configure) -> None:
    """Force large-input query plans: broadcast joins are disabled and skewed keys are split."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(params=["small", "large"])
def both_plans(request) -> None:
    if request.param == "large":
        request.getfixturevalue("large_input_plans")


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark)


def _get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def training_dir() -> str:
    """Sample tables with enough employees to evaluate a model."""
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Tables with edge cases and skewed keys, where the export still passes validation."""
    return tables.write_tables(
        tmp_path_factory.mktemp("odd"),
        **tables.make_edge_case_tables(repeated_ids=False)
    )


@pytest.fixture(scope="session")
def repeated_dir(tmp_path_factory) -> str:
    """The same tables as ``odd_dir``, but with duplicate ids in the export."""
    return tables.write_tables(
        tmp_path_factory.mktemp("repeated"),
        **tables.make_edge_case_tables(repeated_ids=True)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return tables.write_tables(tmp_path_factory.mktemp("empty"))
