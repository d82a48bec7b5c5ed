"""Tests for sliding-window totals and rankings against brute-force per-window counts."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_millis

from footfall.operators import ranking
from footfall.operators.window_totals import (
    count_members,
    to_event_ranges,
    sliding_counts,
)
from footfall.operators.windows import SlidingWindow
from tests.support import START_EPOCH_SECONDS, timestamp_at, collect_sorted, make_df

WINDOWS = [
    SlidingWindow(7_000, 7_000),
    SlidingWindow(12_000, 3_000),
    SlidingWindow(25_000, 500),
]

_rng = random.Random(3)
EVENTS = [
    (
        int(_rng.paretovariate(0.8)),
        _rng.choice([None, *range(9)]),
        _rng.randrange(-300, 600) * 250,
    )
    for _ in range(1500)
]


@pytest.fixture(scope="module")
def events(spark):
    rows = [
        (key, member, timestamp_at(ms / 1000 - START_EPOCH_SECONDS))
        for key, member, ms in EVENTS
    ]
    return make_df(
        spark, "key bigint, member bigint, event_time timestamp", rows
    ).repartition(3)


def group_events_by_window(window):
    members_by_group = defaultdict(list)
    for key, member, ms in EVENTS:
        for start in range(
            ms // window.slide * window.slide, ms - window.size, -window.slide
        ):
            members_by_group[start + window.size, key].append(member)
    return members_by_group


@pytest.mark.parametrize("window", WINDOWS, ids=str)
def test_sliding_counts_match_native_spark_windows(events, window):
    native_window = F.window(
        "event_time", f"{window.size} milliseconds", f"{window.slide} milliseconds"
    )
    expected = collect_sorted(
        events.groupBy(native_window, "key")
        .count()
        .select(unix_millis("window.end"), "key", "count")
    )
    assert (
        collect_sorted(sliding_counts(events, window, ["key"]).per_window()) == expected
    )
    assert sum(count for *_, count in expected) == len(EVENTS) * window.overlap


@pytest.mark.parametrize("window", WINDOWS, ids=str)
def test_count_members_returns_total_and_distinct_counts(events, window):
    expected = [
        (*group, len(members), len(set(members) - {None}))
        for group, members in group_events_by_window(window).items()
    ]
    totals = count_members(to_event_ranges(events, window), window, ["key"], "member")
    assert collect_sorted(totals.per_window()) == sorted(expected)


@pytest.mark.parametrize("most_bars", [2, 1000])
@pytest.mark.parametrize("window", WINDOWS, ids=str)
def test_pruning_does_not_change_ranking(events, window, most_bars, monkeypatch):
    monkeypatch.setattr(ranking, "_MOST_BARS", most_bars)
    entries_by_window = defaultdict(list)
    for (window_end, key), members in group_events_by_window(window).items():
        entries_by_window[window_end].append((-len(members), key))
    expected = [
        (window_end, rank, key, -negated_count)
        for window_end, entries in entries_by_window.items()
        for rank, (negated_count, key) in enumerate(sorted(entries)[:4], 1)
    ]
    assert collect_sorted(
        ranking.top_per_window(sliding_counts(events, window, ["key"]), "key", 4)
    ) == sorted(expected)


@pytest.mark.parametrize(("size", "slide"), [(10, 3), (5, 10), (5, 0)])
def test_window_size_must_be_multiple_of_slide(size, slide):
    with pytest.raises(ValueError, match="multiple of its slide"):
        SlidingWindow(size, slide)
