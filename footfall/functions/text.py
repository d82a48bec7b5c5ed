"""Strict parsing of raw text. The parsers return null for invalid input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    make_valid_utf8,
    try_to_timestamp,
    when,
)

# Padding is any character from 0x00 to 0x20: control characters and the space.
PADDING_PATTERN = r"[\x00-\x20]*+"
NUMBER_PATTERN = r"[+-]?[0-9]++"
LOG_TIME_FORMAT = "dd/MM/yyyy:HH:mm:ss"

_PADDING = "".join(map(chr, range(0x21)))
_LOG_TIME_PATTERN = r"\A\d\d/\d\d/(?!0000)\d{4}:([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def trim_padding(text: Column) -> Column:
    """Strip spaces, tabs and other control characters from both ends."""
    return btrim(text, lit(_PADDING))


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse optionally signed ASCII digits as ``data_type``. Unlike a plain cast, this rejects padding."""
    return when(text.rlike(rf"\A{NUMBER_PATTERN}\z"), text.try_cast(data_type))


def parse_log_time(text: Column) -> Column:
    """Parse a valid UTC timestamp that exactly matches ``LOG_TIME_FORMAT``."""
    utc_timestamp = try_to_timestamp(concat(text, lit("Z")), lit(LOG_TIME_FORMAT + "X"))
    return when(text.rlike(_LOG_TIME_PATTERN), utc_timestamp)


def decode_utf8(value: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(value.cast("string"))
