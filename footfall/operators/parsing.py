"""Parsers that convert raw lines to typed rows, for both batch and streaming DataFrames.

A parser keeps every input row. It adds the typed columns and ``reason``, which is null for a valid row
and otherwise identifies the error. ``ValidationResult`` then separates valid from invalid rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    get,
    inline,
    lit,
    raise_error,
    rtrim,
    size,
    split,
    struct,
    timestamp_millis,
    timestamp_seconds,
    to_json,
    when,
)

from footfall.functions.predicates import all_not_null
from footfall.functions.text import (
    NUMBER_PATTERN,
    PADDING_PATTERN,
    parse_log_time,
    trim_padding,
    parse_integer,
)

BEHAVIOR_COLUMNS = ("user_id", "item_id", "category_id", "behavior", "event_time")

_BEHAVIOR_FIELD_COUNT = 5
_ACCESS_LOG_TOKEN_COUNT = 7
_MAX_EPOCH_SECONDS = 2**32 - 1
# The years 1 to 9999, in epoch milliseconds.
_VALID_EPOCH_MS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)

# Lines matching these common patterns are guaranteed valid: their numbers are too short to overflow, and
# their day and month form a valid date in every year.
_FAST_PATH_SHOP_PATTERN = r"\A\d{1,18}+,\d{1,18}+,\d{1,9}+,[^,]*+,[0-3]\d{9}\z"
_FAST_PATH_LOG_PATTERN = (
    r"\A\S++ \S++ \S++ (?!00|29/02|3./02|31/(?:0[469]|11))(?:[0-2]\d|3[01])/(?:0[1-9]|1[0-2])/2\d{3}"
    r":(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d \S++ \S++ \S"
)


class OnInvalid(StrEnum):
    """Policy for handling invalid rows."""

    QUARANTINE = "quarantine"
    FAIL = "fail"


@dataclass(frozen=True)
class ValidationResult:
    """Validated rows with a ``reason`` column, and the names of the original input columns.

    ``plainly_valid`` is a fast-path regex: a matching ``line_text`` need not be parsed when finding invalid rows.
    """

    rows: DataFrame
    raw_columns: Sequence[str]
    plainly_valid: str | None = None

    def enforced(self, on_invalid: OnInvalid) -> DataFrame:
        """Return all rows. With ``FAIL``, evaluating them raises an error showing the first invalid row encountered."""
        if OnInvalid(on_invalid) is OnInvalid.QUARANTINE:
            return self.rows
        message = concat(
            lit("invalid input: "), to_json(struct(*self.raw_columns, "reason"))
        )
        row = when(col("reason").isNull(), struct(*self.rows.columns)).otherwise(
            raise_error(message)
        )
        # The generator blocks predicate pushdown, so a downstream filter cannot drop a row before it is validated.
        return self.rows.select(inline(array(row)))

    def valid(self, on_invalid: OnInvalid = OnInvalid.QUARANTINE) -> DataFrame:
        """Return the valid rows, without their raw text."""
        return (
            self.enforced(on_invalid)
            .filter(col("reason").isNull())
            .drop("reason", "line_text")
        )

    def invalid(self) -> DataFrame:
        """Return the invalid rows with their original columns and ``reason``."""
        candidates = (
            self.rows.filter(~col("line_text").rlike(self.plainly_valid))
            if self.plainly_valid
            else self.rows
        )
        return candidates.filter(col("reason").isNotNull()).select(
            *self.raw_columns, "reason"
        )


def _with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column through a generator, so that the optimizer cannot inline it into every filter."""
    return df.withColumn(name, explode(array(value)))


def split_behavior_fields() -> Column:
    """Split a behavior line into its five fields, plus a sixth holding any remainder."""
    return split("line_text", ",", _BEHAVIOR_FIELD_COUNT + 1)


def behavior_error_reason(fields: Column, trim: bool) -> Column:
    """Return a behavior line's first failed check (fields, user, item, category or time), or null if it is valid."""

    def parse_field(index: int, data_type: str) -> Column:
        field = get(fields, index)
        return parse_integer(trim_padding(field) if trim else field, data_type)

    return (
        when(size(fields) < _BEHAVIOR_FIELD_COUNT, "fields")
        .when(parse_field(0, "long").isNull(), "user")
        .when(parse_field(1, "long").isNull(), "item")
        .when(parse_field(2, "int").isNull(), "category")
        .when(_event_time(parse_field(4, "long")).isNull(), "time")
    )


def _event_time(seconds: Column) -> Column:
    return timestamp_seconds(when(seconds.between(0, _MAX_EPOCH_SECONDS), seconds))


def parse_behavior(lines: DataFrame, trim: bool = True) -> ValidationResult:
    """Parse ``line_text`` as ``user,item,category,behavior,epoch seconds``, unquoted.

    Extra fields are ignored. Without ``trim``, a padded number makes the line invalid and a padded
    behavior keeps its padding.
    """
    number_pattern = (
        f"{PADDING_PATTERN}{NUMBER_PATTERN}{PADDING_PATTERN}"
        if trim
        else NUMBER_PATTERN
    )
    is_well_formed = col("line_text").rlike(
        rf"\A{number_pattern},{number_pattern},{number_pattern},[^,]*+,{number_pattern}(,|\z)"
    )
    user, item, category, behavior, seconds = (
        get("_fields", index) for index in range(_BEHAVIOR_FIELD_COUNT)
    )
    event = struct(
        user.try_cast("long").alias("user_id"),
        item.try_cast("long").alias("item_id"),
        category.try_cast("int").alias("category_id"),
        (trim_padding(behavior) if trim else behavior).alias("behavior"),
        _event_time(seconds.try_cast("long")).alias("event_time"),
    )
    tokenized = _with_column_evaluated_once(
        lines, "_fields", when(is_well_formed, split_behavior_fields())
    )
    parsed = tokenized.select(*lines.columns, inline(array(event)))
    # A single regex handles the common case; only lines that fail to parse are checked field by field.
    reason = when(
        ~all_not_null(*BEHAVIOR_COLUMNS),
        behavior_error_reason(split_behavior_fields(), trim),
    )
    return ValidationResult(
        parsed.withColumn("reason", reason), lines.columns, _FAST_PATH_SHOP_PATTERN
    )


def parse_access_log(lines: DataFrame) -> ValidationResult:
    """Parse ``line_text`` as ``ip - user dd/MM/yyyy:HH:mm:ss zone method url``, split at every space.

    The timestamp is interpreted as UTC regardless of the zone token, and extra tokens are ignored.
    """

    def get_token(index: int) -> Column:
        return trim_padding(get("_tokens", index))

    tokenized = _with_column_evaluated_once(
        lines, "_tokens", split(rtrim("line_text"), " ", _ACCESS_LOG_TOKEN_COUNT + 1)
    )
    parsed = _with_column_evaluated_once(
        tokenized, "event_time", parse_log_time(get_token(3))
    ).select(
        *lines.columns,
        get_token(0).alias("ip"),
        get_token(2).alias("user_id"),
        "event_time",
        get_token(5).alias("http_method"),
        get_token(6).alias("url"),
    )
    reason = when(col("url").isNull(), "tokens").when(
        col("event_time").isNull(), "time"
    )
    return ValidationResult(
        parsed.withColumn("reason", reason), lines.columns, _FAST_PATH_LOG_PATTERN
    )


def validate_marketing_events(events: DataFrame) -> ValidationResult:
    """Add ``event_time`` to marketing events, marking those without a usable timestamp or a channel as invalid."""
    event_ms = col("event_ms")
    timestamped = events.withColumn(
        "event_time",
        timestamp_millis(when(event_ms.between(*_VALID_EPOCH_MS_RANGE), event_ms)),
    )
    reason = when(col("event_time").isNull(), "time").when(
        col("channel").isNull(), "channel"
    )
    return ValidationResult(timestamped.withColumn("reason", reason), events.columns)


def validate_event_time(events: DataFrame) -> ValidationResult:
    """Validate typed events, marking those with a null ``event_time`` as invalid."""
    return ValidationResult(
        events.withColumn("reason", when(col("event_time").isNull(), "time")),
        events.columns,
    )
