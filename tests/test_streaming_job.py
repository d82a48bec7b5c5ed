"""Tests for the streaming job lifecycle (start, stop, failure and recovery), using the page-view job."""

import time
from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from footfall.operators.parsing import OnInvalid
from footfall.streaming.job import STREAM_SETTINGS, StreamJob, StopCondition
from footfall.streaming.traffic import PAGE_VIEWS_SCHEMA, run_page_views
from tests.support import crash_after, collect_sorted, epoch_ms_at, shop_line


def test_live_job_processes_new_input_until_stopped(spark, inbox):
    job = inbox.job(StopCondition.STOPPED)
    inbox.add_lines(shop_line(1))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(run_page_views, job, inbox.source)
        try:
            inbox.add_lines(shop_line(2), shop_line(3601, behavior="cart"))
            deadline = time.monotonic() + 120
            while (
                job.read("page_views", PAGE_VIEWS_SCHEMA).isEmpty()
                and time.monotonic() < deadline
            ):
                time.sleep(0.5)
            assert not future.done()
        finally:
            spark.streams.active[0].stop()
        assert collect_sorted(future.result(timeout=60)) == [
            (epoch_ms_at(3600), "pv", 2)
        ]
    assert spark.streams.active == []


def test_hourly_window_closes_only_after_watermark_delay(inbox, capsys):
    inbox.add_lines(
        shop_line(1), shop_line(2, behavior=" pv"), shop_line(3600, behavior="buy")
    )
    assert collect_sorted(run_page_views(inbox.job(), inbox.source)) == []
    inbox.add_lines(shop_line(3599), shop_line(3601, behavior="buy"))
    assert collect_sorted(run_page_views(inbox.job(echo=True), inbox.source)) == [
        (epoch_ms_at(3600), "pv", 2)
    ]
    assert capsys.readouterr().out == f"{epoch_ms_at(3600)},pv,2\n"


def test_crash_between_write_and_commit_does_not_duplicate_output(inbox):
    inbox.add_lines(shop_line(1), "broken", shop_line(4000))
    with crash_after(StreamJob, "append"):
        run_page_views(inbox.job(), inbox.source)
    job = inbox.job(StopCondition.END_OF_INPUT)
    assert collect_sorted(run_page_views(job, inbox.source)) == [
        (epoch_ms_at(3600), "pv", 1),
        (epoch_ms_at(7200), "pv", 1),
    ]
    assert collect_sorted(job.read("quarantine", "line_text string")) == [("broken",)]


def test_batch_limit_processes_all_files_before_end_of_input(inbox, caplog):
    for second in (1, 4000, 4001, 2, 8000):
        inbox.add_lines(shop_line(second))
    counts = collect_sorted(
        run_page_views(
            inbox.job(StopCondition.END_OF_INPUT, batch_limit=1), inbox.source
        )
    )
    assert counts == [
        (epoch_ms_at(3600), "pv", 1),
        (epoch_ms_at(7200), "pv", 2),
        (epoch_ms_at(10800), "pv", 1),
    ]
    assert "dropped 1 groups of late rows" in caplog.text
    with pytest.raises(ValueError, match="closed all its windows"):
        run_page_views(inbox.job(), inbox.source)


def test_interruption_before_first_batch_does_not_close_windows_early(inbox):
    for hour in range(5):
        inbox.add_lines(shop_line(hour * 3600))
    with mock.patch.object(
        StreamJob, "_run_queries", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        run_page_views(inbox.job(StopCondition.END_OF_INPUT), inbox.source)
    counts = collect_sorted(
        run_page_views(
            inbox.job(StopCondition.END_OF_INPUT, batch_limit=1), inbox.source
        )
    )
    assert counts == [(epoch_ms_at(hour * 3600), "pv", 1) for hour in range(1, 6)]


@pytest.mark.parametrize(("max_file_age_ms", "views"), [(None, 2), (86_400_000, 1)])
def test_old_files_are_skipped_only_when_max_file_age_is_set(
    inbox, max_file_age_ms, views
):
    inbox.add_lines(shop_line(1))
    run_page_views(inbox.job(), inbox.source)
    inbox.add_lines(shop_line(2), age_days=30)
    job = inbox.job(StopCondition.END_OF_INPUT, max_file_age_ms=max_file_age_ms)
    assert collect_sorted(run_page_views(job, inbox.source)) == [
        (epoch_ms_at(3600), "pv", views)
    ]


def test_fail_on_invalid_also_applies_to_non_view_lines(spark, inbox):
    inbox.add_lines(shop_line(1), "1, 2,3,buy,4")
    with pytest.raises(StreamingQueryException, match="invalid input.*1, 2,3,buy,4"):
        run_page_views(inbox.job(on_invalid=OnInvalid.FAIL), inbox.source)
    assert spark.streams.active == []
    assert [spark.conf.get(name, None) for name in STREAM_SETTINGS] == [None] * len(
        STREAM_SETTINGS
    )


def test_job_rejects_restart_with_different_window_size(inbox):
    assert collect_sorted(run_page_views(inbox.job(), inbox.source)) == []
    with pytest.raises(ValueError, match="other values for window_ms"):
        run_page_views(inbox.job(), inbox.source, window_ms=60_000)


def test_job_refuses_to_overwrite_output_of_another_job(spark, inbox, tmp_path):
    run_page_views(inbox.job(), inbox.source)
    with pytest.raises(ValueError, match="another restart folder"):
        run_page_views(
            StreamJob(
                spark, inbox.output, str(tmp_path / "elsewhere"), inbox.job().options
            ),
            inbox.source,
        )
