"""Tests for the traffic and visitor jobs on incremental input. Each job call restarts from the checkpoint."""

import random
from unittest import mock

import numpy as np
import pandas as pd

from footfall.functions.bitmaps import Bitmap
from footfall.plans.bitmap_counts import find_repeat_views
from footfall.session import changed_settings
from footfall.sources.tables import BEHAVIOR_EVENTS
from footfall.streaming import bitmap_visitors, traffic
from footfall.streaming.job import StreamJob, StopCondition
from tests.support import (
    timestamp_at,
    crash_after,
    collect_sorted,
    make_df,
    epoch_ms_at,
    shop_event,
    shop_line,
)

HOUR, DAY = 3_600, 86_400


def test_unique_visitors_are_deduplicated_across_restarts_and_state_is_evicted(inbox):
    inbox.add_lines(
        shop_line(1, user=7), shop_line(2, user=8), shop_line(3, user=9, behavior="buy")
    )
    assert collect_sorted(traffic.run_unique_visitors(inbox.job(), inbox.source)) == []
    assert inbox.state_rows() == 2

    inbox.add_lines("+00" + shop_line(4, user=7), shop_line(HOUR, behavior="fav"))
    assert collect_sorted(traffic.run_unique_visitors(inbox.job(), inbox.source)) == [
        (epoch_ms_at(HOUR), 2)
    ]
    assert inbox.state_rows() == 0


def test_estimated_visitors_uses_one_state_row_per_hour(inbox):
    inbox.add_events(
        *(shop_event(user % HOUR, user) for user in range(20_000)), shop_event(5, None)
    )
    assert (
        collect_sorted(traffic.run_estimated_visitors(inbox.job(), inbox.source)) == []
    )
    assert inbox.state_rows() == 1

    inbox.add_events(
        *(shop_event(9, user) for user in range(10_000, 30_000)), shop_event(HOUR)
    )
    [(window_end, page_views, visitors)] = collect_sorted(
        traffic.run_estimated_visitors(inbox.job(), inbox.source)
    )
    assert (window_end, page_views) == (epoch_ms_at(HOUR), 40_000)
    assert abs(visitors - 30_000) < 900


def test_bitmap_counts_update_before_window_closes_and_recover_from_crash(
    inbox, capsys
):
    def run_job(job):
        return collect_sorted(
            bitmap_visitors.run_bitmap_visitors(job, inbox.source, Bitmap(64))
        )

    inbox.add_lines(shop_line(5, user=10), shop_line(1, user=23), shop_line(6, user=7))
    assert run_job(inbox.job(echo=True)) == [(epoch_ms_at(HOUR), 2, 1)]
    assert (
        capsys.readouterr().out == f"{epoch_ms_at(HOUR)},2\nduplicated> 10,duplicated\n"
    )

    inbox.add_lines(
        shop_line(7, user=7),
        shop_line(7, user=7),
        shop_line(8, user=8),
        shop_line(HOUR, user=7),
    )
    with crash_after(StreamJob, "append"):
        run_job(inbox.job())
    job = inbox.job()
    assert run_job(job) == [(epoch_ms_at(HOUR), 3, 3), (epoch_ms_at(2 * HOUR), 1, 0)]
    assert collect_sorted(job.read("repeat_views", "user_id string")) == [
        ("10",),
        ("7",),
        ("7",),
    ]
    running_counts = collect_sorted(
        job.read("running_counts", "window_end bigint, cnt bigint")
    )
    assert running_counts == [
        (epoch_ms_at(HOUR), 2),
        (epoch_ms_at(HOUR), 3),
        (epoch_ms_at(2 * HOUR), 1),
    ]


def test_repeat_views_evicts_closed_windows_and_drops_late_views(inbox):
    def run_job():
        return [
            (window_end, user)
            for window_end, user, _ in collect_sorted(
                bitmap_visitors.run_repeat_views(inbox.job(), inbox.source)
            )
        ]

    inbox.add_events(shop_event(1, 2**63 - 1), shop_event(900, 7))
    assert run_job() == []
    inbox.add_events(shop_event(2, 2**63 - 1), shop_event(HOUR + 1, 7, behavior="buy"))
    assert run_job() == [(epoch_ms_at(HOUR), str(2**63 - 1))]
    assert inbox.state_rows() == 0
    inbox.add_events(
        shop_event(3, 7), shop_event(4, 7), shop_event(HOUR, 7), shop_event(HOUR, 7)
    )
    assert run_job() == [
        (epoch_ms_at(HOUR), str(2**63 - 1)),
        (epoch_ms_at(2 * HOUR), "7"),
    ]


def test_repeat_views_match_backfill_when_bitmap_range_spans_arrow_batches(
    spark, inbox
):
    rng = random.Random(9)
    views = [
        shop_event(rng.randrange(2 * HOUR), rng.randrange(400)) for _ in range(1000)
    ]
    inbox.add_events(*views)
    with changed_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        streamed_rows = collect_sorted(
            bitmap_visitors.run_repeat_views(
                inbox.job(), inbox.source, Bitmap(256), range_words=2
            )
        )
    assert streamed_rows == collect_sorted(
        find_repeat_views(make_df(spark, BEHAVIOR_EVENTS.schema, views), Bitmap(256))
    )


def test_range_state_updater_does_not_buffer_input_and_keeps_state_bounded():
    def generate_batches():
        for start_offset in range(0, 64 * 1024, 1024):
            consumed_batches.append(start_offset)
            offsets = np.arange(start_offset, start_offset + 1024)
            yield pd.DataFrame(
                {
                    "window_end": 1,
                    "offset": offsets,
                    "earliest": 0,
                    "user_id": offsets,
                    "views": 1,
                }
            )

    consumed_batches = []
    state = mock.Mock(
        getOption=None, hasTimedOut=False, **{"getCurrentWatermarkMs.return_value": 0}
    )
    for batch_number, result_pdf in enumerate(
        bitmap_visitors.make_range_state_updater(1024)(
            (epoch_ms_at(HOUR), 0), generate_batches(), state
        ),
        1,
    ):
        assert (
            len(consumed_batches),
            len(result_pdf),
            result_pdf["was_set"].sum(),
        ) == (batch_number, 1024, 0)
    [(word_indices, words)] = state.update.call_args.args
    assert (len(word_indices), words) == (4 * 1024, b"\xff" * 8 * 1024)


def test_day_to_date_totals_are_emitted_hourly_and_reset_at_midnight(inbox):
    monday = timestamp_at(0).date()
    tuesday = timestamp_at(DAY).date()
    inbox.add_events(
        shop_event(1, 1), shop_event(2, 1), shop_event(3, None), shop_event(HOUR, 1)
    )
    first_totals = collect_sorted(
        traffic.run_day_to_date_traffic(inbox.job(), inbox.source)
    )
    assert first_totals == [(monday, epoch_ms_at(HOUR), 3, 1)]

    inbox.add_events(
        shop_event(HOUR, 2),
        shop_event(DAY - 1, 2),
        shop_event(DAY, 1),
        shop_event(DAY + HOUR, 3),
    )
    with crash_after(StreamJob, "append"):
        traffic.run_day_to_date_traffic(inbox.job(), inbox.source)
    assert collect_sorted(
        traffic.run_day_to_date_traffic(inbox.job(), inbox.source)
    ) == [
        *first_totals,
        (monday, epoch_ms_at(2 * HOUR), 5, 2),
        (monday, epoch_ms_at(DAY), 6, 2),
        (tuesday, epoch_ms_at(DAY + HOUR), 1, 1),
    ]
    assert inbox.state_rows() == 1


def test_spike_alerts_include_empty_hours_only_up_to_last_view(inbox):
    baseline_views = [
        shop_event(day * DAY + hour * HOUR) for day in range(3) for hour in range(5)
    ] * 2
    inbox.add_events(*baseline_views)
    assert (
        collect_sorted(traffic.run_traffic_spike_alerts(inbox.job(), inbox.source))
        == []
    )

    views_per_hour = {0: 5, 1: 4, 3: 1}
    inbox.add_events(
        *(
            shop_event(3 * DAY + hour * HOUR)
            for hour, n in views_per_hour.items()
            for _ in range(n)
        )
    )
    alerts = [
        (epoch_ms_at(3 * DAY + HOUR), 5, 2.0, "surge"),
        (epoch_ms_at(3 * DAY + 3 * HOUR), 0, 2.0, "drop"),
    ]
    assert (
        collect_sorted(traffic.run_traffic_spike_alerts(inbox.job(), inbox.source))
        == alerts
    )
    assert (
        collect_sorted(
            traffic.run_traffic_spike_alerts(
                inbox.job(StopCondition.END_OF_INPUT), inbox.source
            )
        )
        == alerts
    )
