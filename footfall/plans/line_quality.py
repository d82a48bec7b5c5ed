"""Data quality checks for behavior CSV lines: rejection reasons and the effect of trimming on parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit

from footfall.functions.text import trim_padding
from footfall.operators.parsing import (
    behavior_error_reason,
    split_behavior_fields,
    parse_behavior,
)
from footfall.sources.tables import BEHAVIOR_LINES
from footfall.sql_fragments import TRIMMED_FIELD_SQL


def validate_behavior_lines(lines: DataFrame) -> DataFrame:
    """Return strict and trimmed validation results for lines that fail strict parsing or have a padded behavior."""
    is_invalid_or_padded = col("reason").isNotNull() | (
        col("behavior") != trim_padding(col("behavior"))
    )
    behavior = get(split_behavior_fields(), 3)
    return (
        parse_behavior(lines, trim=False)
        .rows.filter(is_invalid_or_padded)
        .select(
            "file_name",
            "line_no",
            coalesce("reason", lit("ok")).alias("strict_verdict"),
            coalesce(
                behavior_error_reason(split_behavior_fields(), trim=True), lit("ok")
            ).alias("trimmed_verdict"),
            (~behavior.eqNullSafe(trim_padding(behavior))).alias("behavior_padded"),
        )
    )


def behavior_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the behavior lines that are invalid or that parse differently with and without trimming."""
    return validate_behavior_lines(BEHAVIOR_LINES.read(spark, data_dir))


def _validation_result_sql(fields_col: str) -> str:
    def cast_field(position: int, data_type: str) -> str:
        return f"TRY_CAST(regexp_extract({fields_col}[{position}], '^[+-]?[0-9]+$') AS {data_type})"

    return f"""
    CASE WHEN len({fields_col}) < 5 THEN 'fields'
         WHEN {cast_field(1, "BIGINT")} IS NULL THEN 'user'
         WHEN {cast_field(2, "BIGINT")} IS NULL THEN 'item'
         WHEN {cast_field(3, "INTEGER")} IS NULL THEN 'category'
         WHEN {cast_field(5, "BIGINT")} BETWEEN 0 AND 4294967295 THEN 'ok'
         ELSE 'time' END
    """


BEHAVIOR_LINE_VALIDATION_SQL = f"""
SELECT file_name, line_no, {_validation_result_sql("fields")} AS strict_verdict, {_validation_result_sql("trimmed")} AS trimmed_verdict,
       fields[4] IS DISTINCT FROM trimmed[4] AS behavior_padded
FROM (
    SELECT *, [{TRIMMED_FIELD_SQL} FOR f IN fields] AS trimmed
    FROM (SELECT *, string_split(line_text, ',') AS fields FROM behavior_lines)
)
WHERE strict_verdict <> 'ok' OR behavior_padded
"""
