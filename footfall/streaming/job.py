"""Shared streaming job infrastructure: run options, quarantine, end-of-input handling, and exactly-once output."""

from __future__ import annotations

import hashlib
import logging
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from enum import StrEnum
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_millis
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from footfall.operators.parsing import ValidationResult, OnInvalid, parse_behavior
from footfall.session import (
    changed_settings,
    local_defaults,
    get_split_size_settings,
    get_unset_defaults,
)
from footfall.sources import files
from footfall.sources.lines import LineFormat, stream_lines
from footfall.sources.scratch import new_scratch_path
from footfall.sources.sinks import print_rows, replace_partitions
from footfall.sources.tables import StreamReadOptions, Table, read_output, stream_files
from footfall.streaming.event_time import END_OF_INPUT_MS

log = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]

# Defaults for a job's queries. Values already set on the session take precedence.
STREAM_SETTINGS = {
    # Store state off-heap, checkpoint only the changelog, and avoid a lookup on every write.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge sessions before the shuffle to reduce skew from very active users.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_NO_DATA_BATCHES_KEY = "spark.sql.streaming.noDataMicroBatches.enabled"
_END_OF_INPUT = "end_of_input"
_POLL_SECONDS = 1

# Serializes config changes between jobs that share a SparkSession.
_query_start_lock = threading.Lock()


class StopCondition(StrEnum):
    """The condition that ends a run."""

    STOPPED = "stopped"
    """Process live input until the job is stopped."""
    CAUGHT_UP = "caught-up"
    """Process the available input and stop. Open windows stay in state for the next run."""
    END_OF_INPUT = "end-of-input"
    """Process the available input, then close all windows. The job accepts no further input."""


@dataclass(frozen=True)
class RunOptions(StreamReadOptions):
    """Execution options, separate from the job's query logic. These may change between runs."""

    until: StopCondition = StopCondition.STOPPED
    on_invalid: OnInvalid = OnInvalid.QUARANTINE
    echo: bool = False
    """Also print the results."""
    trigger_ms: int = 0
    """Processing-time trigger interval for live input. Longer intervals produce fewer, larger files."""
    line_format: LineFormat | None = None


class StreamJob:
    """A single run of a streaming job that writes tables under ``output`` and checkpoints under ``restart``."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        restart: str,
        options: RunOptions = RunOptions(),
    ) -> None:
        self.spark = spark
        self.output = output
        self.restart = restart
        self.options = options
        self._writers: dict[str, DataStreamWriter] = {}
        self._end_folder = f"{restart}/{_END_OF_INPUT}"
        self._has_windows = False
        self._split_bytes: int | None = None
        self._kept = ExitStack()

    @classmethod
    def replay(
        cls,
        spark: SparkSession,
        name: str,
        until: StopCondition = StopCondition.END_OF_INPUT,
    ) -> StreamJob:
        """Create a one-off job over bounded input, in a new directory of the cluster's shared scratch space."""
        scratch_dir = new_scratch_path(spark, name)
        return cls(
            spark,
            f"{scratch_dir}/output",
            f"{scratch_dir}/restart",
            RunOptions(until=until),
        )

    def path(self, table: str) -> str:
        """Return the path of the output table ``table``."""
        return f"{self.output}/{table}"

    def read(self, table: str, schema: str | StructType) -> DataFrame:
        """Read the rows written to ``table`` so far."""
        return read_output(self.spark, self.path(table), schema)

    def remember(self, name: str, value: object) -> str:
        """Return the string stored for ``name``, persisting ``value`` first if this is the job's first run."""
        return files.get_or_record_value(
            self.spark, f"{self.restart}/settings/{name}", str(value)
        )

    def pin(self, **settings: object) -> None:
        """Raise ``ValueError`` if ``settings`` differ from those the checkpointed state was built with."""
        digest = hashlib.sha256(repr(sorted(settings.items())).encode()).hexdigest()
        if self.remember("pinned", digest) != digest:
            raise ValueError(
                f"the job in {self.restart} was started with other values for {', '.join(settings)}"
            )

    def split_input(self, max_bytes: int) -> None:
        """Limit input splits to about ``max_bytes``, so that the task count scales with micro-batch size.

        File streams read the session's split size on every micro-batch, so the setting applies to the whole
        session until the run ends.
        """
        self._split_bytes = max_bytes

    def stream_table(self, source: str, table: Table) -> DataFrame:
        """Stream the Parquet files at ``source`` using the schema of ``table``."""
        return stream_files(self.spark, source, "parquet", table.schema, self.options)

    def stream_shop_lines(self, source: str, trim: bool) -> DataFrame:
        """Stream and parse the shop CSV lines at ``source``, returning the valid events."""
        lines = stream_lines(self.spark, source, self.options.line_format, self.options)
        return self.accept(parse_behavior(lines, trim))

    def accept(self, validation: ValidationResult) -> DataFrame:
        """Return the valid rows. Invalid rows go to the ``quarantine`` table or fail the job, per ``on_invalid``."""
        if self.options.on_invalid == OnInvalid.QUARANTINE:
            self.copy_to("quarantine", validation.invalid())
        return validation.valid(self.options.on_invalid)

    def with_watermark(self, events: DataFrame, delay_ms: int) -> DataFrame:
        """Add a watermark that trails ``event_time`` by ``delay_ms`` and passes all windows at the end of input.

        Spark leaves the last windows open when input runs out. To close them, the stream is unioned with a
        job-owned directory in which a marker file yields one sentinel row that is later than every event.
        """
        self._has_windows = True
        files.ensure_folder(self.spark, self._end_folder)
        sentinel = self.spark.readStream.text(self._end_folder).select(
            timestamp_millis(lit(END_OF_INPUT_MS)).alias("event_time")
        )
        combined = events.filter(col("event_time").isNotNull()).unionByName(
            sentinel, allowMissingColumns=True
        )
        return combined.withWatermark("event_time", f"{delay_ms} milliseconds")

    def copy_to(self, table: str, rows: DataFrame, *partition_by: str) -> None:
        """Register a query that appends a stateless stream to ``table`` using Spark's exactly-once file sink."""
        writer = rows.writeStream.format("parquet").option("path", self.path(table))
        self._writers[table] = writer.partitionBy(*partition_by)

    def append(
        self,
        table: str,
        rows: DataFrame,
        batch_id: int,
        date: Column | None = None,
        bulky: bool = False,
    ) -> None:
        """Append a micro-batch to ``table`` idempotently: a replayed batch overwrites its own partitions.

        Tables that grow by more than a row an hour are also partitioned by ``date``, for pruning and retention.
        Rows are rebalanced to avoid small files. Set ``bulky`` to skip that shuffle for input-sized output.
        """
        partition_cols = ({} if date is None else {"event_date": date}) | {
            "batch": lit(batch_id)
        }
        df = rows.withColumns(partition_cols)
        replace_partitions(
            df if bulky else df.hint("rebalance", *partition_cols),
            self.path(table),
            *partition_cols,
        )

    def keep(self, rows: DataFrame) -> DataFrame:
        """Eagerly cache ``rows`` until the micro-batch is written, which gives Spark accurate size statistics."""
        self._kept.enter_context(cached(rows)).count()
        return rows

    def echo(self, rows: DataFrame, label: str | None = None) -> None:
        """Print ``rows`` if the ``echo`` option is enabled."""
        if self.options.echo:
            print_rows(rows, label)

    def run_into(
        self,
        table: str,
        results: DataFrame,
        transform: Transform | None = None,
        date: Column | None = None,
        bulky: bool = False,
    ) -> None:
        """Run the job, writing each micro-batch of ``results`` to ``table`` after applying ``transform``, if any."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            output_df = transform(batch_df) if transform else batch_df
            self.append(table, output_df, batch_id, date, bulky)
            self.echo(output_df)

        self.run_with(results, write_batch)

    def run_with(
        self, results: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Run the job, calling ``write_batch`` on each non-empty micro-batch. The batch is cached for reuse."""
        aqe_settings = {_AQE_ENABLED_KEY: self.spark.conf.get(_AQE_ENABLED_KEY)}

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                # Unlike fetching the first row, count() makes every partition commit its state.
                if batch_df.count():
                    # Spark disables AQE for stateful queries. The rest is batch work, so restore the setting.
                    with changed_settings(
                        batch_df.sparkSession, aqe_settings
                    ), self._kept:
                        write_batch(batch_df, batch_id)

        self._writers = {
            "results": results.writeStream.foreachBatch(process_batch)
        } | self._writers
        self.run()

    def run(self) -> None:
        """Start the job's queries and block until the stop condition is met. If one fails, all are stopped."""
        # Another job writing to the same output would reuse batch IDs and overwrite this job's partitions.
        job_id = self.remember("identity", uuid4().hex)
        if (
            files.get_or_record_value(self.spark, self.path("_written_by"), job_id)
            != job_id
        ):
            raise ValueError(
                f"{self.output} belongs to a job with another restart folder"
            )
        should_close_windows = (
            self._has_windows and self.options.until == StopCondition.END_OF_INPUT
        )
        if not should_close_windows and files.exists(
            self.spark, f"{self._end_folder}/{_END_OF_INPUT}"
        ):
            raise ValueError(
                f"the job in {self.restart} has closed all its windows; start anew in other folders"
            )
        with changed_settings(
            self.spark,
            (
                get_split_size_settings(self.spark, self._split_bytes)
                if self._split_bytes
                else {}
            ),
        ):
            if should_close_windows:
                # Any row read after the end-of-input marker is late, so drain the input before writing it.
                self._run_queries({_NO_DATA_BATCHES_KEY: "false"})
                files.write_marker(self.spark, self._end_folder, _END_OF_INPUT)
            self._run_queries()

    def _run_queries(self, settings: Mapping[str, str] | None = None) -> None:
        is_live = self.options.until == StopCondition.STOPPED
        trigger = (
            {"processingTime": f"{self.options.trigger_ms} milliseconds"}
            if is_live
            else {"availableNow": True}
        )
        defaults = {**STREAM_SETTINGS, **local_defaults(self.spark), **(settings or {})}
        queries: list[StreamingQuery] = []
        try:
            with _query_start_lock, changed_settings(
                self.spark, get_unset_defaults(self.spark, defaults)
            ):
                for name, writer in self._writers.items():
                    triggered_writer = writer.trigger(**trigger)
                    queries.append(
                        triggered_writer.option(
                            "checkpointLocation", f"{self.restart}/{name}"
                        ).start()
                    )
            # Poll every query so that any failure is raised. A live job ends as soon as one query stops.
            is_finished = any if is_live else all
            while not is_finished(
                [query.awaitTermination(_POLL_SECONDS) for query in queries]
            ):
                continue
        finally:
            for query in queries:
                query.stop()
                _warn_of_late_rows(query)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _warn_of_late_rows(query: StreamingQuery) -> None:
    operators = (
        operator
        for progress in query.recentProgress
        for operator in progress.stateOperators
    )
    if dropped_count := sum(
        operator.numRowsDroppedByWatermark for operator in operators
    ):
        log.warning(
            "in its recent batches, query %s dropped %d groups of late rows",
            query.id,
            dropped_count,
        )
