"""SparkSession setup and config helpers. The library accepts any session; the one built here is for the CLI and tests."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"

# DataFrame debugging records the Python call site of every column expression, which doubles plan construction time.
_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "footfall",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in get_unset_defaults(spark, local_defaults(spark)).items():
        spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def local_defaults(spark: SparkSession) -> dict[str, str]:
    """Return default settings for local mode, or an empty dict on a cluster.

    Each of Spark's default 200 shuffle partitions would need its own state store, and the default
    checkpoint file manager spawns several processes per file on a local disk.
    """
    settings = {
        SHUFFLE_PARTITIONS_KEY: str(spark.sparkContext.defaultParallelism),
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
    }
    return settings if is_local(spark) else {}


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``defaults`` that are not explicitly set in the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def get_split_size_settings(spark: SparkSession, max_bytes: int) -> dict[str, str]:
    """Return the setting that caps input splits at about ``max_bytes``, or an empty dict if already within that cap."""
    number, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(MAX_PARTITION_BYTES_KEY).lower()
    ).groups()
    return (
        {MAX_PARTITION_BYTES_KEY: str(max_bytes)}
        if int(number) * 1024 ** "bkmgtp".index(unit or "b") > max_bytes
        else {}
    )


@contextmanager
def changed_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A streaming query started inside the block keeps its own copy."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
