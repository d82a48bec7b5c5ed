"""Tests for the table loads: output, idempotency and recovery after a failure."""

import re
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import SparkRuntimeException

from footfall.loads import archive, hourly_traffic, ingest, item_rankings, publish
from footfall.operators import partitioning
from footfall.operators.parsing import OnInvalid
from footfall.plans.items import rank_items
from footfall.sources.sinks import replace_by_keys
from footfall.sources.tables import BEHAVIOR_EVENTS, read_output
from footfall.streaming.rankings import run_hot_items_from_topic
from tests.support import (
    timestamp_at,
    crash_after,
    list_data_files,
    collect_sorted,
    make_df,
    log_line,
    epoch_ms_at,
    shop_event,
    shop_line,
)

HOUR, DAY = 3_600, 86_400


@pytest.fixture
def typed_table(spark, tmp_path):
    def write_events(*events):
        make_df(spark, BEHAVIOR_EVENTS.schema, events).write.parquet(
            str(tmp_path / "typed")
        )
        return str(tmp_path / "typed")

    return write_events


def test_ingest_partitions_by_validity_and_date_and_is_idempotent(spark, inbox):
    inbox.add_lines(shop_line(1), "broken", shop_line(DAY))
    first_run_rows = collect_sorted(
        ingest.run_behavior_ingest(spark, f"{inbox.source}/1.txt", inbox.output)
    )
    assert [row[1:] for row in first_run_rows] == [
        (1, *shop_event(1)),
        (3, *shop_event(DAY)),
    ]
    assert (
        collect_sorted(
            ingest.run_behavior_ingest(spark, f"{inbox.source}/1.txt", inbox.output)
        )
        == first_run_rows
    )

    date_partitions = {
        directory.name for directory in Path(inbox.output).glob("event_date=2*")
    }
    assert date_partitions == {"event_date=2024-01-01", "event_date=2024-01-02"}
    quarantined_df = ingest.read_ingested(
        spark, inbox.output, ingest.QUARANTINED, ingest.QUARANTINE_SCHEMA
    )
    assert collect_sorted(quarantined_df) == [
        (first_run_rows[0][0], 2, "broken", "fields")
    ]

    inbox.add_lines(shop_line(2))
    assert (
        ingest.run_behavior_ingest(spark, f"{inbox.source}/2.txt", inbox.output).count()
        == 3
    )


def test_reingesting_corrected_file_by_path_or_glob_replaces_its_rows(spark, inbox):
    inbox.add_lines(shop_line(1), "broken", shop_line(DAY))
    inbox.add_lines(shop_line(DAY + 5), "still broken")
    ingest.run_behavior_ingest(spark, inbox.source, inbox.output)
    Path(inbox.source, "1.txt").write_text("\n".join(map(shop_line, (1, 2, 3))))
    for source in (f"{inbox.source}/1.txt", f"{inbox.source}/*.txt"):
        accepted_df = ingest.run_behavior_ingest(spark, source, inbox.output)
        assert collect_sorted(accepted_df.select("event_time", "line_no")) == [
            (timestamp_at(1), 1),
            (timestamp_at(2), 2),
            (timestamp_at(3), 3),
            (timestamp_at(DAY + 5), 1),
        ]
        quarantined_df = ingest.read_ingested(
            spark, inbox.output, ingest.QUARANTINED, "line_text string"
        )
        assert collect_sorted(quarantined_df) == [("still broken",)]


def test_failed_ingest_writes_nothing(spark, inbox):
    inbox.add_lines(log_line(1, "/a"), "broken")
    with pytest.raises(SparkRuntimeException, match='"line_no":2,"line_text":"broken"'):
        ingest.run_access_log_ingest(spark, inbox.source, inbox.output, OnInvalid.FAIL)
    assert not list_data_files(inbox.output)


def test_published_lines_can_be_consumed_from_topic(spark, inbox, tmp_path):
    inbox.add_lines(shop_line(1, item=5), "", shop_line(1, item=5), shop_line(300))
    for source in (inbox.source, f"{inbox.source}/*.txt"):
        publish.run_publish(spark, source, "hotitems", str(tmp_path / "topic"))
    assert collect_sorted(
        run_hot_items_from_topic(inbox.job(), str(tmp_path / "topic"))
    ) == [(epoch_ms_at(300), 1, 5, 2)]


def test_archive_merge_is_idempotent_and_preserves_unaffected_partitions(
    spark, inbox, typed_table
):
    existing_events = [
        shop_event(1),
        shop_event(1),
        shop_event(DAY, None),
        (1, 1, 1, "pv", None),
    ]
    archive.run_archive_copy(spark, typed_table(*existing_events), inbox.output)
    first_day_files = list_data_files(f"{inbox.output}/events/event_date=2024-01-01")
    inbox.add_lines(shop_line(1), shop_line(DAY), shop_line(DAY), "broken")

    report = collect_sorted(
        archive.run_archive_merge(spark, inbox.source, inbox.output)
    )
    assert report == [
        (timestamp_at(0).date(), 2, 0, 2),
        (timestamp_at(DAY).date(), 1, 1, 2),
    ]

    inbox.add_lines(shop_line(DAY + 1))
    with crash_after(archive, "append_partitions"):
        archive.run_archive_merge(spark, inbox.source, inbox.output)
    report = collect_sorted(
        archive.run_archive_merge(spark, inbox.source, inbox.output)
    )
    assert report == [
        (timestamp_at(0).date(), 2, 0, 2),
        (timestamp_at(DAY).date(), 3, 0, 3),
    ]
    assert (
        spark.read.parquet(f"{inbox.output}/events").count() == len(existing_events) + 2
    )
    assert spark.read.parquet(f"{inbox.output}/quarantine").count() == 1
    assert (
        list_data_files(f"{inbox.output}/events/event_date=2024-01-01")
        == first_day_files
    )


def test_late_file_updates_only_affected_hours_after_crash(spark, inbox):
    def run_load():
        return collect_sorted(
            hourly_traffic.run_hourly_traffic(spark, inbox.source, inbox.output)
        )

    inbox.add_lines(shop_line(1, user=1), shop_line(HOUR, user=1), "broken")
    assert run_load() == [
        (epoch_ms_at(HOUR), 1, 1, 1),
        (epoch_ms_at(2 * HOUR), 1, 1, 1),
    ]
    second_hour_files = list_data_files(
        f"{inbox.output}/traffic/window_end={epoch_ms_at(2 * HOUR)}"
    )

    inbox.add_lines(shop_line(1, user=1), shop_line(2, user=2), "broken")
    with crash_after(hourly_traffic, "append_partitions"):
        run_load()
    assert run_load() == [
        (epoch_ms_at(HOUR), 1, 3, 2),
        (epoch_ms_at(2 * HOUR), 1, 1, 1),
    ]
    assert (
        list_data_files(f"{inbox.output}/traffic/window_end={epoch_ms_at(2 * HOUR)}")
        == second_hour_files
    )

    traffic_files = list_data_files(f"{inbox.output}/traffic")
    run_load()
    assert list_data_files(f"{inbox.output}/traffic") == traffic_files
    assert spark.read.parquet(f"{inbox.output}/quarantine").count() == 2


def test_incremental_rankings_refresh_matches_full_rebuild(spark, inbox, typed_table):
    views = [(0, 1), (0, 1), (DAY - 1, 2), (DAY + HOUR, 3), (5 * DAY, 1)]
    existing_events = [shop_event(second, item=item) for second, item in views]
    events_path = typed_table(*existing_events)
    item_rankings.run_rankings_build(spark, events_path, inbox.output)
    unaffected_files = list_data_files(f"{inbox.output}/rankings/event_date=2024-01-06")

    inbox.add_lines(
        shop_line(0), shop_line(DAY + 600, item=4), shop_line(DAY + 600, item=4)
    )
    changes = collect_sorted(
        item_rankings.run_rankings_refresh(
            spark, inbox.source, events_path, inbox.output
        )
    )
    assert changes[:2] == [
        (epoch_ms_at(DAY + 900), 1, 4, 2, 2, 1),
        (epoch_ms_at(DAY + 900), 2, 2, 1, None, None),
    ]
    assert len({window_end for window_end, *_ in changes}) == 12

    inbox.add_lines(shop_line(DAY + 900, item=3))
    item_rankings.run_rankings_refresh(spark, inbox.source, events_path, inbox.output)
    all_events = [
        *existing_events,
        shop_event(DAY + 600, item=4),
        shop_event(DAY + 600, item=4),
        shop_event(DAY + 900, item=3),
    ]
    rankings_df = read_output(
        spark, f"{inbox.output}/rankings", item_rankings.RANKINGS_SCHEMA
    ).drop("event_date")
    assert collect_sorted(rankings_df) == collect_sorted(
        rank_items(make_df(spark, BEHAVIOR_EVENTS.schema, all_events))
    )
    assert (
        list_data_files(f"{inbox.output}/rankings/event_date=2024-01-06")
        == unaffected_files
    )


def test_reprocessed_file_replaces_its_previous_counts(spark, inbox, typed_table):
    def refresh(view_lines):
        Path(inbox.source, "1.txt").write_text(
            "\n".join([shop_line(0, behavior="buy"), *view_lines])
        )
        return collect_sorted(
            item_rankings.run_rankings_refresh(
                spark, inbox.source, events_path, inbox.output
            )
        )

    events_path = typed_table(shop_event(0))
    item_rankings.run_rankings_build(spark, events_path, inbox.output)
    initial_changes = refresh([shop_line(1, item=4)] * 2)
    assert initial_changes[0] == (epoch_ms_at(300), 1, 4, 2, 1, 1)
    assert refresh([shop_line(1, item=4)] * 2) == initial_changes
    assert spark.read.parquet(f"{inbox.output}/pane_counts").count() == 2
    assert refresh([*[shop_line(1, item=4)] * 3, shop_line(DAY)])[0] == (
        epoch_ms_at(300),
        1,
        4,
        3,
        1,
        1,
    )

    refresh([])
    rankings_df = read_output(
        spark, f"{inbox.output}/rankings", item_rankings.RANKINGS_SCHEMA
    ).drop("event_date")
    assert collect_sorted(rankings_df.filter("rnk > 0")) == collect_sorted(
        rank_items(spark.read.parquet(events_path))
    )


def test_large_refresh_uses_more_partitions_without_changing_rankings(
    spark, inbox, typed_table, monkeypatch, capsys
):
    monkeypatch.setattr(partitioning, "_ROWS_PER_TASK", 20)
    events_path = typed_table(
        *(shop_event(0, item=item) for item in (*range(98), 5, 5))
    )
    inbox.add_lines(shop_line(0, item=3), *[shop_line(1, item=7)] * 3)
    with (
        mock.patch.object(
            item_rankings, "replace_partitions", wraps=item_rankings.replace_partitions
        ) as replace_spy,
        mock.patch.object(
            item_rankings, "materialize", wraps=item_rankings.materialize
        ) as materialize_spy,
    ):
        item_rankings.run_rankings_build(spark, events_path, inbox.output)
        changes_df = item_rankings.run_rankings_refresh(
            spark, inbox.source, events_path, inbox.output
        )
    expected_ranks = [(1, 7, 4, 5, 3), (2, 5, 3, 0, 1), (3, 0, 1, 1, 1)]
    assert collect_sorted(changes_df) == [
        (epoch_ms_at(end), *rank)
        for end in range(300, HOUR + 1, 300)
        for rank in expected_ranks
    ]

    for call in (*replace_spy.call_args_list, *materialize_spy.call_args_list):
        call.args[0].explain()
    rank_items(spark.read.parquet(events_path)).explain()
    partition_counts = re.findall(
        r"Exchange hashpartitioning\((?:item_id|user_id)#[^)]*, (\d+)\)",
        capsys.readouterr().out,
    )
    assert min(map(int, partition_counts)) > partitioning.get_shuffle_partitions(
        changes_df
    )


def test_replace_by_keys_deduplicates_join_keys(spark, capsys):
    schema = "file_name string, cnt bigint"
    updates = [("b", count) for count in range(5)]
    merged_df = replace_by_keys(["file_name"])(
        make_df(spark, schema, [(None, 7), ("b", 9)]), make_df(spark, schema, updates)
    )
    merged_df.explain()
    assert "HashAggregate(keys=[file_name" in capsys.readouterr().out
    assert collect_sorted(merged_df) == [(None, 7), *updates]
