"""Tests for the ranking jobs on incremental input. Each job call restarts from the checkpoint."""

import pytest
from pyspark.errors import StreamingQueryException

from footfall.functions.predicates import LEGACY_ASSET_URLS
from footfall.operators.parsing import OnInvalid
from footfall.operators.windows import SlidingWindow
from footfall.sources.tables import BEHAVIOR_LINES, MARKETING_EVENTS, TOPIC_MESSAGES
from footfall.streaming import marketing, rankings
from footfall.streaming.job import StopCondition
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    list_data_files,
    collect_sorted,
    log_line,
    epoch_ms_at,
    shop_line,
)

WINDOW_10S_SLIDE_5S = SlidingWindow(10_000, 5_000)


def test_hot_items_closes_windows_by_event_time_and_writes_all_outputs(inbox, capsys):
    inbox.add_lines(
        *(
            shop_line(second, item=item)
            for second, item in [(0, 100), (60, 100), (120, 300), (299, 200)]
        )
    )
    inbox.add_lines(
        shop_line(299, item=400), "not a shop line", shop_line(300, behavior="buy")
    )
    job = inbox.job(echo=True)

    ranking = collect_sorted(rankings.run_hot_items(job, inbox.source))

    assert ranking == [
        (epoch_ms_at(300), 1, 100, 2),
        (epoch_ms_at(300), 2, 200, 1),
        (epoch_ms_at(300), 3, 300, 1),
    ]
    counts = collect_sorted(job.read("item_counts", rankings.ITEM_COUNTS_SCHEMA))
    assert counts == [
        (epoch_ms_at(300), 100, 2),
        (epoch_ms_at(300), 200, 1),
        (epoch_ms_at(300), 300, 1),
        (epoch_ms_at(300), 400, 1),
    ]
    report = (
        f"{'=' * 41}\n窗口关闭时间：2024-01-01 00:05:00.0\n"
        f"NO1:  商品ID=100 浏览量=2\nNO2:  商品ID=200 浏览量=1\nNO3:  商品ID=300 浏览量=1\n{'=' * 41}\n"
    )
    assert collect_sorted(job.read("reports", rankings.REPORTS_SCHEMA)) == [
        (epoch_ms_at(300), report)
    ]
    assert collect_sorted(
        job.read("quarantine", "line_text string, reason string")
    ) == [("not a shop line", "fields")]
    for table in ("ranking", "reports"):
        assert (
            len(list_data_files(f"{inbox.output}/{table}/event_date=2024-01-01")) == 1
        )
    stdout = capsys.readouterr().out
    assert f"result> {report}" in stdout
    assert f"agg> {epoch_ms_at(300)},400,1\n" in stdout


def test_late_view_is_counted_only_in_open_windows(inbox):
    inbox.add_lines(shop_line(1), shop_line(12))
    first_ranking = collect_sorted(
        rankings.run_hot_items(inbox.job(), inbox.source, WINDOW_10S_SLIDE_5S)
    )
    inbox.add_lines(shop_line(7))
    final_ranking = collect_sorted(
        rankings.run_hot_items(
            inbox.job(StopCondition.END_OF_INPUT), inbox.source, WINDOW_10S_SLIDE_5S
        )
    )

    assert first_ranking == [(epoch_ms_at(5), 1, 1, 1), (epoch_ms_at(10), 1, 1, 1)]
    assert final_ranking == [
        *first_ranking,
        (epoch_ms_at(15), 1, 1, 2),
        (epoch_ms_at(20), 1, 1, 1),
    ]
    assert (
        collect_sorted(
            rankings.run_hot_items(
                inbox.job(StopCondition.END_OF_INPUT), inbox.source, WINDOW_10S_SLIDE_5S
            )
        )
        == final_ranking
    )


def test_hot_urls_watermark_lags_one_second_and_advances_on_filtered_requests(inbox):
    inbox.add_messages(
        "urlTopN", log_line(1, "/b"), log_line(5, "/a.css"), None, b"\xff"
    )
    inbox.add_messages("hotitems", log_line(100, "/other-topic"))
    assert collect_sorted(rankings.run_hot_urls(inbox.job(), inbox.source)) == []

    inbox.add_messages("urlTopN", log_line(4, "/a"), log_line(6, "/a.js"))
    job = inbox.job()
    assert collect_sorted(rankings.run_hot_urls(job, inbox.source)) == [
        (epoch_ms_at(5), 1, "/a", 1),
        (epoch_ms_at(5), 2, "/b", 1),
    ]
    report = f"{'=' * 39}\n时间：2024-01-01 00:00:05.0\nNo1:  URL=/a  流量1\nNo2:  URL=/b  流量1\n{'=' * 38}\n"
    assert collect_sorted(job.read("reports", rankings.REPORTS_SCHEMA)) == [
        (epoch_ms_at(5), report)
    ]
    assert collect_sorted(
        job.read("quarantine", "msg_offset bigint, line_text string")
    ) == [(3, "�")]


def test_hot_urls_accepts_custom_topic_and_filter(inbox):
    inbox.add_messages(
        "web", log_line(1, "/a.css"), log_line(1, "/a\\.css"), log_line(6, "/")
    )
    ranking_df = rankings.run_hot_urls(
        inbox.job(), inbox.source, topic="web", skip_urls=LEGACY_ASSET_URLS
    )
    assert collect_sorted(ranking_df) == [(epoch_ms_at(5), 1, "/a.css", 1)]


def test_topic_job_raises_on_invalid_message_in_fail_mode(inbox):
    inbox.add_messages("hotitems", shop_line(1), "x,2,3,buy,4")
    with pytest.raises(StreamingQueryException, match="invalid input.*x,2,3,buy,4"):
        rankings.run_hot_items_from_topic(
            inbox.job(on_invalid=OnInvalid.FAIL), inbox.source
        )


@pytest.mark.parametrize(
    ("run", "table", "sql"),
    [
        (rankings.run_hot_items, BEHAVIOR_LINES, rankings.HOT_ITEMS_JOB_SQL),
        (rankings.run_hot_urls, TOPIC_MESSAGES, rankings.HOT_URLS_JOB_SQL),
        (
            marketing.run_channel_counts,
            MARKETING_EVENTS,
            marketing.CHANNEL_COUNTS_JOB_SQL,
        ),
    ],
    ids=["items", "urls", "channels"],
)
def test_publishing_every_slide_matches_backlog_run(inbox, samples, run, table, sql):
    result_df = run(
        inbox.job(StopCondition.END_OF_INPUT), table.path(samples / "sf0.001")
    )
    assert_matches_sql(result_df, connect_duckdb(samples / "sf0.001"), sql)


def test_publish_interval_must_be_multiple_of_slide(inbox):
    with pytest.raises(ValueError, match="multiple of 5000"):
        rankings.run_hot_items(
            inbox.job(), inbox.source, WINDOW_10S_SLIDE_5S, publish_every=7_000
        )
