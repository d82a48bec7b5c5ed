from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import nullcontext
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from footfall.session import build_session
from tests.odd_rows import generate_edge_case_rows
from tests.shuffle_loss import TWO_CORE_MASTER, STAGE_RETRY_SETTINGS, losing_shuffles
from tests.support import TABLES, FileStreamHarness, make_arrow_table, connect_duckdb


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--lose-shuffles",
        type=float,
        metavar="SECONDS",
        help="lose all shuffle output about this often",
    )


@pytest.fixture(scope="session")
def spark(pytestconfig: pytest.Config) -> Iterator[SparkSession]:
    """Yield a session whose time zone has a half-hour offset and DST, to catch time-zone-dependent results."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
    }
    loss_interval = pytestconfig.getoption("lose_shuffles", None)
    master, extra_settings = (
        (TWO_CORE_MASTER, STAGE_RETRY_SETTINGS) if loss_interval else ("local[*]", {})
    )
    session = build_session("footfall-tests", master, settings | extra_settings)
    session.sparkContext.setLogLevel("OFF")
    with losing_shuffles(session, loss_interval) if loss_interval else nullcontext():
        yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(samples: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of the sample tables with edge-case rows appended to each."""
    tables_dir = tmp_path_factory.mktemp("tables")
    for table, rows in generate_edge_case_rows().items():
        edge_cases = make_arrow_table(table.schema, rows)
        sample = pq.read_table(table.path(samples / "sf0.01")).cast(edge_cases.schema)
        pq.write_table(pa.concat_tables([sample, edge_cases]), table.path(tables_dir))
    return str(tables_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    tables_dir = tmp_path_factory.mktemp("empty-tables")
    for table in TABLES:
        pq.write_table(make_arrow_table(table.schema, []), table.path(tables_dir))
    return str(tables_dir)


@pytest.fixture(scope="session")
def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    return connect_duckdb(data_dir)


@pytest.fixture
def inbox(spark: SparkSession, tmp_path: Path) -> FileStreamHarness:
    return FileStreamHarness(spark, tmp_path)
