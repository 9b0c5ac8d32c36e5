from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from footfall.session import build_session
from footfall.sources.schemas import INPUT_SCHEMAS
from footfall.sources.warehouse import Warehouse
from tests.awkward_rows import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    """Create a session whose time zone is neither UTC nor the business's, since results must not depend on it."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    """Return a folder of the smallest sample tables, each with handwritten edge cases appended."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory, sample_tables) -> str:
    """Return a folder in which every input table is empty, as on a new installation."""
    folder = tmp_path_factory.mktemp("empty")
    for name in INPUT_SCHEMAS:
        pq.write_table(
            pq.read_schema(f"{sample_tables}/{name}.parquet").empty_table(),
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
