"""DuckDB SQL fragments shared by the ``*_SQL`` reference queries. No job executes them.

Tests compare the Spark jobs against these queries, so each fragment favors simplicity over performance
and deliberately avoids the library's own constants.
"""

from __future__ import annotations

EVENT_MS_SQL = "epoch_ms(date_trunc('millisecond', event_time))"
EVENT_DATE_SQL = "(event_time AT TIME ZONE 'UTC')::DATE"

VISITOR_OFFSET_SQL = """
list_reduce([ascii(c)::BIGINT FOR c IN string_split(user_id::VARCHAR, '')],
            lambda h, c: (h * 61 + c) % 536870912)
"""


def _floor_sql(ms_expr: str, step: int) -> str:
    return f"({ms_expr} - ({ms_expr} % {step} + {step}) % {step})"


def hour_end_sql(ms_expr: str = EVENT_MS_SQL) -> str:
    """Build an expression for the exclusive end of the UTC hour containing ``ms_expr``."""
    return f"({_floor_sql(ms_expr, 3_600_000)} + 3600000)"


def _window_ends_sql(size: int, slide: int, ms_expr: str = EVENT_MS_SQL) -> str:
    start = _floor_sql(ms_expr, slide)
    return f"unnest(generate_series({start} + {slide}, {start} + {size}, {slide})) AS window_end"


# SELECT expressions that explode a row into one row per sliding window, identified by ``window_end``.
ITEM_WINDOWS_SQL = _window_ends_sql(3_600_000, 300_000)
URL_WINDOWS_SQL = _window_ends_sql(600_000, 5_000)
BURST_WINDOWS_SQL = _window_ends_sql(60_000, 5_000)
CHANNEL_WINDOWS_SQL = _window_ends_sql(3_600_000, 5_000, "event_ms")


def _not_null_sql(columns: tuple[str, ...]) -> str:
    return "".join(f" AND {name} IS NOT NULL" for name in columns)


def views_sql(*required_columns: str) -> str:
    """Build a query for archived view events with no nulls in ``required_columns``."""
    return f"SELECT * FROM behavior_events WHERE behavior = 'pv'{_not_null_sql(required_columns)}"


def pages_sql(*required_columns: str, requests: str = "access_events") -> str:
    """Build a query for ``requests`` other than CSS and JS, with non-null ``event_time`` and ``required_columns``."""
    is_asset = "ends_with(url, '.css') OR ends_with(url, '.js')"
    return f"SELECT * FROM {requests} WHERE NOT ({is_asset}){_not_null_sql(('event_time', *required_columns))}"


def window_counts_sql(events_query: str, windows_expr: str, key: str) -> str:
    """Build a query that counts ``events_query`` rows per window and key, as ``window_end, key, cnt``."""
    return f"SELECT window_end, {key}, count(*) AS cnt FROM (SELECT {key}, {windows_expr} FROM ({events_query})) GROUP BY ALL"


def top_n_sql(counts_query: str, key: str, n: int) -> str:
    """Build a query for the top ``n`` keys per window in ``counts_query``, as ``window_end, rnk, key, cnt``."""
    return f"""
    SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, {key}) AS rnk, {key}, cnt
    FROM ({counts_query}) QUALIFY rnk <= {n}
    """


def transitions_sql(events_query: str, visitor_column: str, node_column: str) -> str:
    """Build a query that counts transitions, as ``source, target, moves``.

    A transition is a pair of consecutive events from one visitor, at most 30 minutes apart, with
    different ``node_column`` values.
    """
    return f"""
    SELECT source, {node_column} AS target, count(*) AS moves
    FROM (
        SELECT *, lag({node_column}) OVER path AS source, lag(event_time) OVER path AS left_at
        FROM ({events_query}) WINDOW path AS (PARTITION BY {visitor_column} ORDER BY event_time, {node_column})
    )
    WHERE source <> {node_column} AND event_time <= left_at + INTERVAL 30 MINUTE GROUP BY ALL
    """


_SHOP_EVENTS_SQL = """
SELECT file_name, line_no, user_id, item_id, category_id, behavior,
       to_timestamp(seconds) AS event_time, seconds * 1000 AS ms
FROM (
    SELECT file_name, line_no, fields[4] AS behavior,
           TRY_CAST(numbers[1] AS BIGINT) AS user_id, TRY_CAST(numbers[2] AS BIGINT) AS item_id,
           TRY_CAST(numbers[3] AS INTEGER) AS category_id, TRY_CAST(numbers[5] AS BIGINT) AS seconds
    FROM (
        SELECT *, [CASE WHEN regexp_full_match(f, '[+-]?[0-9]+') THEN f END FOR f IN fields] AS numbers
        FROM (SELECT *, [{field} FOR f IN string_split(line_text, ',')] AS fields FROM behavior_lines)
    )
)
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
  AND seconds BETWEEN 0 AND 4294967295
"""

_REQUESTS_SQL = r"""
SELECT *, epoch_ms(event_time) AS ms
FROM (
    SELECT *, tokens[1] AS ip, tokens[3] AS user_id, tokens[6] AS http_method, tokens[7] AS url,
           try_strptime(tokens[4], '%d/%m/%Y:%H:%M:%S') AT TIME ZONE 'UTC' AS event_time
    FROM (SELECT *, [{token} FOR f IN string_split(rtrim(line_text, ' '), ' ')] AS tokens FROM {lines})
    WHERE len(tokens) >= 7 AND regexp_full_match(tokens[4], '\d\d/\d\d/\d\d\d\d:\d\d:\d\d:\d\d')
      AND tokens[4][7:10] <> '0000'
)
WHERE event_time IS NOT NULL
"""

TRIMMED_FIELD_SQL = r"regexp_replace(f, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
TRIMMED_SHOP_EVENTS_SQL = _SHOP_EVENTS_SQL.format(field=TRIMMED_FIELD_SQL)
STRICT_SHOP_EVENTS_SQL = _SHOP_EVENTS_SQL.format(field="f")
LOGGED_REQUESTS_SQL = _REQUESTS_SQL.format(
    token=TRIMMED_FIELD_SQL, lines="access_log_lines"
)

# The regex splits the hex-encoded value into UTF-8 sequences; each invalid or truncated one becomes U+FFFD.
_TOPIC_LINES_SQL = """(
    SELECT *, topic AS file_name, msg_offset AS line_no, coalesce(try(decode(msg_value)), array_to_string([
        coalesce(nullif(decode(unhex(piece), 'ignore'), ''), chr(65533))
        FOR piece IN regexp_extract_all(hex(msg_value),
            '(C[2-9A-F]|D.|E0[AB].|ED[89].|E[1-9ABCEF][89AB].)([89AB].)?'
            || '|(F0[9AB].|F[1-3][89AB].|F48.)([89AB].)?([89AB].)?|..')
    ], '')) AS line_text
    FROM topic_messages WHERE topic = '{topic}' AND msg_value IS NOT NULL
)"""

TOPIC_REQUESTS_SQL = _REQUESTS_SQL.format(
    token=TRIMMED_FIELD_SQL, lines=_TOPIC_LINES_SQL.format(topic="urlTopN")
)
TOPIC_SHOP_EVENTS_SQL = TRIMMED_SHOP_EVENTS_SQL.replace(
    "behavior_lines", _TOPIC_LINES_SQL.format(topic="hotitems")
)
