"""Helpers for reading corpus tables and building row keys.

Operators select ``doc_id`` and ``text`` by name and isolate all other columns first, to avoid collisions with their
internal column names. Null text is treated as empty. Ids may be null or duplicated, so rows are identified by a
composite key of id and text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

# Matches any run of ASCII whitespace other than a single space.
COLLAPSIBLE_WHITESPACE_PATTERN = r"[\x09-\x0D\x20]{2,}|[\x09-\x0D]"
ROW_KEY_TYPE = "struct<unnamed: boolean, doc_id: long, text_hash: long>"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the full ``documents``, ``embeddings`` or ``pages`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def doc_id() -> Column:
    """Return the document id as a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def doc_text() -> Column:
    """Return the document text, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def row_key() -> Column:
    """Build a join key from the id and text hash, shared only by duplicate rows. It sorts by id, nulls last."""
    text_hash = xxhash64(coalesce(col("text").cast("string"), lit("")))
    # Match the stored key type exactly, so joins need no cast and later steps can reuse their partitioning.
    return (
        struct(col("doc_id").isNull(), doc_id(), text_hash)
        .cast(ROW_KEY_TYPE)
        .alias("key")
    )


def drop_rows(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop rows whose ``key`` is in ``keys_df`` and deduplicate the rest by key, preserving all columns."""
    non_text_cols = [
        docs[f"`{name.replace('`', '``')}`"] for name in docs.columns if name != "text"
    ]
    tiebreaker = struct(*non_text_cols).cast("string").alias("tie")
    remaining_df = docs.select(row_key(), tiebreaker, struct("*").alias("row")).join(
        keys_df.select("key"), "key", "left_anti"
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("tie"))
    return (
        remaining_df.withColumn("repeat", row_number)
        .filter(col("repeat") == 1)
        .select("row.*")
    )
