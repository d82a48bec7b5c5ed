"""Render rankings as text reports, one per window."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    format_string,
    lit,
    sort_array,
    struct,
)

from footfall.functions.times import format_utc


@dataclass(frozen=True)
class ReportLayout:
    """A report template. ``rank_line`` is a format string that takes the rank, the ``key`` column and the count."""

    key: str
    top_rule: str
    time_label: str
    rank_line: str
    bottom_rule: str


# The published report formats. The Chinese labels translate to "window closing time", "item id" and "views"
# in the first, and "time" and "traffic" in the second.
ITEM_REPORT = ReportLayout(
    "item_id", "=" * 41, "窗口关闭时间：", "NO%s:  商品ID=%s 浏览量=%s", "=" * 41
)
URL_REPORT = ReportLayout("url", "=" * 39, "时间：", "No%s:  URL=%s  流量%s", "=" * 38)


def render_reports(ranking: DataFrame, layout: ReportLayout) -> DataFrame:
    """Render a top-N ranking as ``window_end, report``. Every line, including the last, ends with a newline."""
    line = format_string(layout.rank_line, "rnk", layout.key, "cnt")
    rank_lines = sort_array(collect_list(struct("rnk", line.alias("line"))))["line"]
    report = concat(
        lit(f"{layout.top_rule}\n{layout.time_label}"),
        format_utc(col("window_end")),
        lit("\n"),
        array_join(rank_lines, "\n"),
        lit(f"\n{layout.bottom_rule}\n"),
    )
    return ranking.groupBy("window_end").agg(report.alias("report"))
