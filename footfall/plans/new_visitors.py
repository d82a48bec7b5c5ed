"""Detect first-time viewers by checking new events against a Bloom filter of all past viewers.

The filter is a blocked Bloom filter stored as a table: each user sets a few bits of one 64-bit word.
It is built with an aggregation and probed with a join, so it never has to fit on one machine. It takes
under three bytes per user. There are no false negatives, and the false positive rate (new users treated
as known) is about 0.2%.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    bitwise_not,
    coalesce,
    count,
    lit,
    pmod,
    xxhash64,
)

from footfall.functions.bitmaps import word_mask
from footfall.functions.predicates import is_view
from footfall.operators.parsing import parse_behavior
from footfall.sources.scratch import new_scratch_path
from footfall.sources.tables import BEHAVIOR_EVENTS, BEHAVIOR_LINES, read_parquet

VIEWER_BLOOM_FILTER_SCHEMA = "word_number bigint, word bigint, words bigint"

_USERS_PER_WORD = 3
_BITS_PER_USER = 7


def _bloom_word_index(num_words: int) -> Column:
    return pmod(xxhash64("user_id"), lit(num_words))


def _bloom_bit_mask() -> Column:
    masks = (
        word_mask(xxhash64("user_id", lit(seed))) for seed in range(_BITS_PER_USER)
    )
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)


def store_known_viewers(events: DataFrame, path: str) -> None:
    """Write a Bloom filter of all users with a view in ``events`` to ``path``, which must not already exist."""
    viewers = events.filter(is_view("user_id")).select("user_id")
    num_words = (
        viewers.agg(approx_count_distinct("user_id")).first()[0] // _USERS_PER_WORD + 1
    )
    bloom_filter = viewers.groupBy(
        _bloom_word_index(num_words).alias("word_number")
    ).agg(bit_or(_bloom_bit_mask()).alias("word"))
    bloom_filter.withColumn("words", lit(num_words).cast("long")).write.parquet(path)


def find_new_viewers(events: DataFrame, path: str) -> DataFrame:
    """Return ``user_id, first_view_at, page_views`` for viewers not in the Bloom filter stored at ``path``."""
    bloom_filter = read_parquet(events.sparkSession, path, VIEWER_BLOOM_FILTER_SCHEMA)
    first_row = bloom_filter.first()
    missing_bits = _bloom_bit_mask().bitwiseAND(bitwise_not(coalesce("word", lit(0))))
    return (
        events.filter(is_view("user_id"))
        .groupBy("user_id")
        .agg(F.min("event_time").alias("first_view_at"), count("*").alias("page_views"))
        .withColumn(
            "word_number", _bloom_word_index(first_row.words if first_row else 1)
        )
        .join(bloom_filter, "word_number", "left")
        .filter(missing_bits != 0)
        .select("user_id", "first_view_at", "page_views")
    )


def approx_new_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the viewers in the new behavior CSV lines who have no views in the archived events."""
    path = new_scratch_path(spark, "known-viewers")
    store_known_viewers(BEHAVIOR_EVENTS.read(spark, data_dir), path)
    return find_new_viewers(
        parse_behavior(BEHAVIOR_LINES.read(spark, data_dir), trim=False).valid(), path
    )
