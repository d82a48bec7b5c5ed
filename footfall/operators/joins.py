"""Salted joins that distribute hot keys across many tasks, with minimal overhead for other keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    explode_outer,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

_NUM_SALTS = 512
_SALT_COLUMN = "_salt"
_ROWS_PER_SALT = 4_096
_MAX_HOT_KEYS = 1_000


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key_counts: DataFrame,
    salt_by: str,
    how: str = "inner",
    hint: str | None = None,
) -> DataFrame:
    """Run an inner or left join, salting hot keys in ``left`` by ``salt_by`` and replicating ``right`` to match.

    ``key_counts`` has one row per key: the join columns, followed by the key's approximate row count in ``left``.
    Only the 1,000 largest keys are salted, which bounds the broadcast size; any other key has less than 0.1%
    of the rows. ``hint`` is a join hint for ``right``.
    """
    *keys, count_col = key_counts.columns
    hot_keys = (
        key_counts.filter(col(count_col) > _ROWS_PER_SALT)
        .orderBy(desc(count_col), *keys)
        .limit(_MAX_HOT_KEYS)
    )
    salt_counts = broadcast(
        hot_keys.select(
            *keys, ceil(col(count_col) / _ROWS_PER_SALT).alias(_SALT_COLUMN)
        )
    )
    num_salts = least(coalesce(_SALT_COLUMN, lit(1)), lit(_NUM_SALTS))
    salted = left.join(salt_counts, keys, "left").withColumn(
        _SALT_COLUMN, pmod(xxhash64(salt_by), num_salts)
    )
    replicated = right.join(salt_counts, keys, "left").withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), num_salts - 1))
    )
    return salted.join(
        replicated.hint(hint) if hint else replicated, [*keys, _SALT_COLUMN], how
    ).drop(_SALT_COLUMN)


def aggregate_with_details(
    df: DataFrame,
    keys: Sequence[str],
    detail_filter: Column,
    detail_cols: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Join each key's ``aggregates`` over all rows to the distinct ``detail_cols`` of rows matching ``detail_filter``.

    A key with no matching rows appears once, with null details. Each aggregate row records the salts used by
    its key's detail rows, and is replicated only to those salts.
    """
    salt = pmod(xxhash64(*detail_cols), lit(_NUM_SALTS))
    agg_exprs = (value.alias(name) for name, value in aggregates.items())
    summaries = (
        df.groupBy(*keys)
        .agg(collect_set(when(detail_filter, salt)).alias(_SALT_COLUMN), *agg_exprs)
        .withColumn(_SALT_COLUMN, explode_outer(_SALT_COLUMN))
    )
    salted_details = (
        df.filter(detail_filter)
        .select(*keys, *detail_cols)
        .distinct()
        .withColumn(_SALT_COLUMN, salt)
    )
    return summaries.join(salted_details, [*keys, _SALT_COLUMN], "left").drop(
        _SALT_COLUMN
    )
