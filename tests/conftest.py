from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from lakemart.operators.groups import HOT_KEY_ROWS_SETTING
from lakemart.session import get_session, temporary_settings
from lakemart.storage.warehouse import Warehouse
from tests.made_up_shop import ShopDataBuilder, build_edge_case_shop


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = get_session(
        # Allow two attempts per task, because some tests deliberately fail the first.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            # DST skipped midnight in this zone on 2017-10-15. Results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return build_edge_case_shop().export(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return ShopDataBuilder().export(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture(params=["whole keys", "sliced hot keys"])
def either_key_path(request, spark) -> Iterator[None]:
    """Run a test twice: once with default settings, and once with hot keys split into many slices."""
    skew_settings = {
        HOT_KEY_ROWS_SETTING: 1,
        "spark.sql.shuffle.partitions": 13,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with temporary_settings(
        spark, skew_settings if request.param == "sliced hot keys" else {}
    ):
        yield
