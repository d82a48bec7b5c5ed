"""Tests for the per-shopper, per-IP and ingestion jobs on incremental input. Each job call restarts from the checkpoint."""

from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from footfall.session import changed_settings
from footfall.sources.tables import ACCESS_EVENTS, BEHAVIOR_EVENTS
from footfall.streaming import clients, intake, shoppers
from footfall.streaming.job import StreamJob, StopCondition
from tests.support import (
    timestamp_at,
    crash_after,
    collect_sorted,
    epoch_ms_at,
    shop_event,
)


def test_session_spans_restarts_and_closes_when_gap_exceeds_30_minutes(inbox):
    inbox.add_events(shop_event(0), shop_event(10, behavior="cart"))
    assert (
        collect_sorted(shoppers.run_visitor_sessions(inbox.job(), inbox.source)) == []
    )
    inbox.add_events(shop_event(1810, behavior="buy"), shop_event(3611))
    assert collect_sorted(shoppers.run_visitor_sessions(inbox.job(), inbox.source)) == [
        (1, timestamp_at(0), timestamp_at(1810), 3, 1, 1)
    ]


@pytest.mark.parametrize(("split_size", "tasks"), [("128MB", 3), ("1m", 6)])
def test_session_backlog_is_read_in_small_splits(spark, inbox, split_size, tasks):
    # Spark counts every file as at least 4 MB when planning splits.
    for second in range(6):
        inbox.add_events(shop_event(second))
    job = inbox.job(StopCondition.END_OF_INPUT)
    job.copy_to(
        "readers",
        job.stream_table(inbox.source, BEHAVIOR_EVENTS).select(
            spark_partition_id().alias("task")
        ),
    )
    settings = {
        "spark.sql.files.maxPartitionBytes": split_size,
        "spark.sql.files.minPartitionNum": "1",
    }
    with changed_settings(spark, settings):
        assert collect_sorted(shoppers.run_visitor_sessions(job, inbox.source)) == [
            (1, timestamp_at(0), timestamp_at(5), 6, 6, 0)
        ]
        assert {name: spark.conf.get(name) for name in settings} == settings
    assert job.read("readers", "task int").distinct().count() == tasks


def test_purchases_match_views_across_restarts_and_state_is_evicted(inbox):
    inbox.add_events(
        shop_event(99),
        shop_event(100),
        shop_event(100),
        shop_event(2000),
        shop_event(2000, item=2),
    )
    assert (
        collect_sorted(shoppers.run_view_purchase_match(inbox.job(), inbox.source))
        == []
    )

    purchase = shop_event(3700, behavior="buy")
    inbox.add_events(
        purchase,
        purchase,
        shop_event(3700, 2, behavior="buy"),
        shop_event(9000, behavior="fav"),
    )
    matches = collect_sorted(
        shoppers.run_view_purchase_match(inbox.job(), inbox.source)
    )
    assert matches == [
        (1, 1, timestamp_at(3700), 2, timestamp_at(2000)),
        (2, 1, timestamp_at(3700), 0, None),
    ]
    assert inbox.state_rows() == 0


def test_cart_is_abandoned_only_after_watermark_passes_deadline(inbox):
    def run_job():
        return collect_sorted(shoppers.run_abandoned_carts(inbox.job(), inbox.source))

    carts = [shop_event(10, user, behavior="cart") for user in (1, 1, 2, 3)]
    inbox.add_events(*carts, shop_event(9, 1, behavior="buy"))
    inbox.add_events(shop_event(7210, 9))
    assert run_job() == []
    inbox.add_events(
        shop_event(7210, 2, behavior="buy"), shop_event(7211, 3, behavior="buy")
    )
    inbox.add_events(shop_event(60, behavior="cart"))
    assert run_job() == [
        (1, 1, timestamp_at(10), timestamp_at(7210)),
        (3, 1, timestamp_at(10), timestamp_at(7210)),
    ]


def test_cart_deadlines_have_microsecond_precision_and_ignore_end_of_input(inbox):
    microsecond, last_second = 1e-6, 9_000
    carts = [
        (1, 10),
        (1, 10 + microsecond),
        (2, 10),
        (3, 10),
        (4, last_second - 7200 - microsecond),
        (5, last_second - 7200),
        (6, last_second - 10),
    ]
    inbox.add_events(
        *(shop_event(second, user, behavior="cart") for user, second in carts),
        shop_event(7210 + microsecond, 2, behavior="buy"),
        shop_event(7210, 3, behavior="buy"),
        shop_event(last_second, 9),
    )
    alerts = collect_sorted(
        shoppers.run_abandoned_carts(
            inbox.job(StopCondition.END_OF_INPUT), inbox.source
        )
    )
    assert alerts == [
        (user, 1, timestamp_at(second), timestamp_at(second + 7200))
        for user, second in carts
        if user in (1, 2, 4)
    ]


def test_burst_alert_is_emitted_when_window_closes(inbox):
    def make_requests(ip, second, *urls):
        return [(ip, "-", timestamp_at(second), "GET", url) for url in urls]

    inbox.add_rows(
        ACCESS_EVENTS,
        *make_requests("a", 1, "/x", "/y", None),
        *make_requests("b", 1, "/x", "/x", "/x"),
    )
    assert (
        collect_sorted(
            clients.run_client_burst_alerts(inbox.job(), inbox.source, min_requests=4)
        )
        == []
    )
    inbox.add_rows(
        ACCESS_EVENTS,
        *make_requests("a", 55, "/x"),
        *make_requests(None, 90, "/", "/", "/", "/"),
    )
    assert collect_sorted(
        clients.run_client_burst_alerts(inbox.job(), inbox.source, min_requests=4)
    ) == [(epoch_ms_at(60), "a", 4, 2)]


def test_dedup_emits_events_immediately_and_retains_state_for_watermark_delay(inbox):
    def run_job():
        return collect_sorted(
            intake.run_behavior_dedup(inbox.job(), inbox.source, delay_ms=60_000)
        )

    null_user_event = shop_event(1, None)
    null_time_event = (1, 1, 1, "pv", None)
    inbox.add_events(null_user_event, null_user_event, shop_event(2), null_time_event)
    with crash_after(StreamJob, "append"):
        run_job()
    assert run_job() == [null_user_event, shop_event(2)]

    inbox.add_events(null_user_event, shop_event(2), shop_event(100))
    assert run_job() == [null_user_event, shop_event(2), shop_event(100)]
    assert inbox.state_rows() == 1
    assert collect_sorted(
        inbox.job().read("quarantine", "user_id bigint, reason string")
    ) == [(1, "time")]


def test_topic_landing_writes_each_message_once_partitioned_by_topic(inbox):
    inbox.add_messages("a", "same", None)
    intake.run_topic_landing(inbox.job(), inbox.source)
    inbox.add_messages("a", "same")
    inbox.add_messages("b", b"x\xff")
    landed_df = intake.run_topic_landing(inbox.job(), inbox.source)

    messages = collect_sorted(landed_df.select("topic", "msg_offset", "line_text"))
    assert messages == [
        ("a", 0, "same"),
        ("a", 1, None),
        ("a", 100, "same"),
        ("b", 200, "x�"),
    ]
    assert {
        partition_dir.name
        for partition_dir in Path(inbox.output, "messages").glob("topic=*")
    } == {"topic=a", "topic=b"}
    offset_summary = collect_sorted(intake.summarize_offsets(landed_df))
    assert offset_summary == [
        ("a", 0, 3, 1, 0, 8, 0, 101, 98),
        ("b", 0, 1, 0, 1, 2, 200, 201, 0),
    ]
