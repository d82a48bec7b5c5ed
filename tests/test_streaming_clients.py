"""Tests that burst alerts count URLs only around an IP's high-traffic minutes without missing any alerts."""

import random
from collections import defaultdict
from unittest import mock

import pytest

from footfall.session import changed_settings
from footfall.sources.tables import ACCESS_EVENTS
from footfall.streaming import clients, sliding
from footfall.streaming.job import StopCondition
from footfall.streaming.sliding import BACKLOG_INTERVAL_MS
from tests.support import timestamp_at, collect_sorted, epoch_ms_at


def add_requests(inbox, requests):
    # All requests in this module are synthetic test data.
    rows = [
        (ip, "-", None if second is None else timestamp_at(second), "GET", url)
        for ip, second, url in requests
    ]
    inbox.add_rows(ACCESS_EVENTS, *rows)


def compute_expected_alerts(requests, min_requests):
    urls_by_group = defaultdict(list)
    for ip, second, url in requests:
        if ip is not None and second is not None:
            for slide_offset in range(1, 13):
                urls_by_group[epoch_ms_at((second // 5 + slide_offset) * 5), ip].append(
                    url
                )
    return sorted(
        (*group, len(urls), len(set(urls) - {None}))
        for group, urls in urls_by_group.items()
        if len(urls) >= min_requests
    )


def test_urls_are_counted_only_around_a_burst(inbox, monkeypatch):
    burst_requests = [("busy", 10, f"/{page}") for page in range(40)]
    background_requests = [
        (f"quiet-{number}", 10, "/quiet") for number in range(100)
    ] + [("busy", 600, "/later")]
    add_requests(inbox, burst_requests + background_requests)
    counted_rows = []
    count_members = sliding.count_members

    def count_members_spy(ranges_df, *args):
        counted_rows.extend(collect_sorted(ranges_df.select("ip", "url")))
        return count_members(ranges_df, *args)

    monkeypatch.setattr(sliding, "count_members", count_members_spy)
    job = inbox.job(StopCondition.END_OF_INPUT)
    assert collect_sorted(
        clients.run_client_burst_alerts(job, inbox.source)
    ) == compute_expected_alerts(burst_requests, 40)
    assert set(counted_rows) == {(ip, url) for ip, _, url in burst_requests}


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
@pytest.mark.parametrize("publish_every", [None, 35_000, BACKLOG_INTERVAL_MS])
def test_alerts_are_complete_across_minute_boundaries_and_edge_case_rows(
    spark, inbox, publish_every, broadcast_bytes
):
    rng = random.Random(5)
    requests = [
        (
            rng.choice([None, "", "a", "A", "b"]),
            rng.randrange(-900, 900),
            rng.choice([None, "", "/x", "/y"]),
        )
        for _ in range(350)
    ]
    requests += [*requests[:40], *[("a", None, "/x")] * 5]
    # Exactly enough requests for an alert, in every possible split across two minutes, both spanning and after midnight.
    for start in (-30, 150):
        for split_index in range(6):
            requests += [
                (
                    f"split-{split_index}",
                    start + 55 * (number >= split_index),
                    f"/{number}",
                )
                for number in range(5)
            ]
    add_requests(inbox, requests)

    job = inbox.job(StopCondition.END_OF_INPUT)
    with changed_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        alerts_df = clients.run_client_burst_alerts(
            job, inbox.source, min_requests=5, publish_every=publish_every
        )
    assert collect_sorted(alerts_df) == compute_expected_alerts(requests, 5)


def test_batch_without_bursts_emits_no_alerts_and_leaves_nothing_cached(inbox):
    add_requests(inbox, [("a", 1, "/x")])
    job = inbox.job(StopCondition.END_OF_INPUT)
    with mock.patch.object(job, "keep", wraps=job.keep) as keep_spy:
        assert collect_sorted(clients.run_client_burst_alerts(job, inbox.source)) == []
    assert [
        call.args[0].storageLevel.useMemory for call in keep_spy.call_args_list
    ] == [False]


def test_empty_input_emits_no_alerts(inbox):
    add_requests(inbox, [])
    assert (
        collect_sorted(
            clients.run_client_burst_alerts(
                inbox.job(StopCondition.END_OF_INPUT), inbox.source
            )
        )
        == []
    )
