"""Tests for the marketing jobs on incremental input. Each job call restarts from the checkpoint."""

import pytest

from footfall.sources import change_log
from footfall.sources.tables import MARKETING_EVENTS
from footfall.streaming import marketing
from tests.support import (
    crash_after,
    list_data_files,
    collect_sorted,
    make_df,
    epoch_ms_at,
)


def test_uninstalls_close_channel_windows_without_being_counted(inbox):
    inbox.add_rows(
        MARKETING_EVENTS,
        ("u", "INSTALL", "east", epoch_ms_at(1)),
        ("u", None, "east", epoch_ms_at(4.999)),
        ("u", "UNINSTALL", "east", epoch_ms_at(2)),
        ("u", "INSTALL", None, epoch_ms_at(900)),
        ("u", "INSTALL", "east", None),
        ("u", "INSTALL", "east", 2**62),
    )
    assert collect_sorted(marketing.run_channel_counts(inbox.job(), inbox.source)) == []

    inbox.add_rows(MARKETING_EVENTS, ("u", "UNINSTALL", "west", epoch_ms_at(5)))
    job = inbox.job()
    counts = collect_sorted(marketing.run_channel_counts(job, inbox.source))
    assert counts == [("2023-12-31 23:00:05.0", "2024-01-01 00:00:05.0", "east", "", 2)]
    assert collect_sorted(job.read("quarantine", "reason string")) == [
        ("channel",),
        ("time",),
        ("time",),
    ]


def test_older_event_does_not_overwrite_newer_install_state(inbox):
    inbox.add_rows(
        MARKETING_EVENTS,
        ("a", "UNINSTALL", None, 50),
        ("b", "INSTALL", None, 50),
        ("c", "INSTALL", "x", 5),
    )
    marketing.run_install_state(inbox.job(), inbox.source)

    inbox.add_rows(
        MARKETING_EVENTS,
        ("a", "INSTALL", "x", 10),
        ("a", "INSTALL", "x", 50),
        ("b", "INSTALL", "y", 50),
    )
    with crash_after(marketing, "log_changes"):
        marketing.run_install_state(inbox.job(), inbox.source)
    states = collect_sorted(marketing.run_install_state(inbox.job(), inbox.source))
    assert states == [
        ("a", False, None, 50, 10),
        ("b", True, "y", 50, 50),
        ("c", True, "x", 5, 5),
    ]


def test_small_batch_does_not_rewrite_existing_install_state_files(spark, inbox):
    inbox.add_rows(
        MARKETING_EVENTS, *((str(user), "INSTALL", "x", 1) for user in range(5_000))
    )
    marketing.run_install_state(inbox.job(), inbox.source)
    existing_files = list_data_files(inbox.output)

    inbox.add_rows(
        MARKETING_EVENTS, *((str(user), "UNINSTALL", "x", 2) for user in range(100))
    )
    marketing.run_install_state(inbox.job(), inbox.source)
    assert existing_files < list_data_files(inbox.output)
    change_log_df = spark.read.parquet(f"{inbox.output}/install_state")
    assert change_log_df.count() == 5_100
    assert collect_sorted(
        marketing.current_install_state(change_log_df).groupBy("installed").count()
    ) == [(False, 100), (True, 4_900)]


def test_change_log_stays_compact_and_recovers_from_crash_during_slot_overwrite(
    spark, tmp_path, monkeypatch
):
    def write_batch(batch_id):
        changes_df = make_df(spark, "key bigint", [(batch_id,)])
        change_log.log_changes(
            changes_df, str(tmp_path), batch_id, lambda df: df.distinct(), slots=2
        )

    def delete_slot_and_crash(df, *_):
        for file in list_data_files(
            tmp_path / "level={}/slot={}".format(*df.select("level", "slot").first())
        ):
            file.unlink()
        raise RuntimeError("staged crash")

    batch_ids = [0, 1, 3, 4, 8, 9, 10]
    for batch_id in batch_ids:
        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="staged crash"
        ):
            patch.setattr(change_log, "replace_partitions", delete_slot_and_crash)
            write_batch(batch_id)
        write_batch(batch_id)
    assert {
        key
        for (key,) in collect_sorted(spark.read.parquet(str(tmp_path)).select("key"))
    } == set(batch_ids)
    assert len({file.parent for file in list_data_files(tmp_path)}) == 5
