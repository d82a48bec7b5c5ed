"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import os
import time
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from footfall.sources import tables
from footfall.streaming.job import RunOptions, StreamJob, StopCondition

TABLES = (
    tables.BEHAVIOR_LINES,
    tables.ACCESS_LOG_LINES,
    tables.TOPIC_MESSAGES,
    tables.BEHAVIOR_EVENTS,
    tables.ACCESS_EVENTS,
    tables.MARKETING_EVENTS,
)

# Test timestamps are offsets in seconds from Monday, 2024-01-01 00:00 UTC.
START_EPOCH_SECONDS = 1_704_067_200

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at(seconds: float) -> datetime:
    return datetime.fromtimestamp(START_EPOCH_SECONDS, UTC) + timedelta(seconds=seconds)


def epoch_ms_at(seconds: float) -> int:
    return START_EPOCH_SECONDS * 1000 + round(seconds * 1000)


def shop_line(
    seconds: int, user: int = 1, item: int = 1, behavior: str = "pv", category: int = 1
) -> str:
    return f"{user},{item},{category},{behavior},{START_EPOCH_SECONDS + seconds}"


def shop_event(
    seconds: float,
    user: int | None = 1,
    item: int = 1,
    behavior: str = "pv",
    category: int = 1,
) -> tuple:
    return user, item, category, behavior, timestamp_at(seconds)


def log_line(seconds: int, url: str) -> str:
    return f"192.0.2.7 - - {timestamp_at(seconds):%d/%m/%Y:%H:%M:%S} +0000 GET {url}"


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[type_name])
            for name, type_name in map(str.split, schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in ascending order, nulls first."""
    rows = zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'; SET enable_progress_bar = false")
    for table in TABLES:
        connection.read_parquet(table.path(data_dir)).create_view(table.name)
    return connection


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that ``df`` has the same columns and rows as the query result, including duplicates.

    Row order is ignored, and doubles are compared with a relative tolerance.
    """
    actual, expected = df.toArrow(), connection.sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if field.type != pa.float64()
    ]
    actual, expected = actual.sort_by(sort_keys), expected.cast(actual.schema).sort_by(
        sort_keys
    )
    for field in actual.schema:
        if field.type == pa.float64():
            np.testing.assert_allclose(
                actual[field.name].to_numpy(),
                expected[field.name].to_numpy(),
                rtol=1e-9,
            )
        else:
            assert actual[field.name].equals(
                expected[field.name]
            ), f"{field.name} differs"


@contextmanager
def crash_after(owner: object, step: str) -> Iterator[None]:
    """Patch the function ``step`` on ``owner`` to raise after it completes, and expect the block to fail with that error."""
    original = getattr(owner, step)

    def call_then_raise(*args: object) -> None:
        original(*args)
        raise RuntimeError("staged crash")

    with mock.patch.object(owner, step, call_then_raise), pytest.raises(
        Exception, match="staged crash"
    ):
        yield


def list_data_files(directory: str | Path) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


class FileStreamHarness:
    """Feed files to a streaming job's source directory in order, and manage its output and checkpoint directories."""

    def __init__(self, spark: SparkSession, root: Path) -> None:
        self.spark = spark
        self.root = root
        self.source = str(root / "in")
        self.output = str(root / "out")
        self._arrived = 0
        self._opened = time.time()
        os.mkdir(self.source)

    def add_lines(self, *lines: str, age_days: int = 0) -> None:
        staging_path = self.root / "arriving"
        staging_path.write_text("".join(f"{line}\n" for line in lines))
        self._deliver(staging_path, "txt", age_days)

    def add_rows(self, table: tables.Table, *rows: Sequence) -> None:
        staging_path = self.root / "arriving"
        pq.write_table(make_arrow_table(table.schema, rows), staging_path)
        self._deliver(staging_path, "parquet")

    def add_events(self, *rows: Sequence) -> None:
        self.add_rows(tables.BEHAVIOR_EVENTS, *rows)

    def add_messages(self, topic: str, *values: str | bytes | None) -> None:
        rows = [
            (topic, 0, 100 * self._arrived + index, timestamp_at(0), value)
            for index, value in enumerate(values)
        ]
        self.add_rows(tables.TOPIC_MESSAGES, *rows)

    def job(
        self, until: StopCondition = StopCondition.CAUGHT_UP, **options: object
    ) -> StreamJob:
        return StreamJob(
            self.spark,
            self.output,
            str(self.root / "restart"),
            RunOptions(until, **options),
        )

    def state_rows(self) -> int:
        """Return the number of state store rows for the job's last stateful operator."""
        return (
            self.spark.read.format("statestore")
            .load(str(self.root / "restart" / "results"))
            .count()
        )

    def _deliver(self, staging_path: Path, extension: str, age_days: int = 0) -> None:
        self._arrived += 1
        os.utime(staging_path, (self._opened + self._arrived - age_days * 86_400,) * 2)
        staging_path.rename(f"{self.source}/{self._arrived}.{extension}")
