"""Tests that time-ordered input produces the same results regardless of micro-batch boundaries.

These tests also disable micro-batch caching, so every output recomputes the stateful operator,
as it would after losing the executor that held the cached data.
"""

from contextlib import nullcontext

import pyarrow.parquet as pq
import pytest

from footfall.sources.tables import ACCESS_EVENTS, BEHAVIOR_EVENTS, MARKETING_EVENTS
from footfall.streaming import (
    bitmap_visitors,
    clients,
    intake,
    job,
    marketing,
    shoppers,
    traffic,
)
from footfall.streaming.job import StopCondition
from tests.support import assert_matches_sql

NUM_BATCHES = 3

REPLAY_CASES = {
    bitmap_visitors.run_repeat_views: (
        BEHAVIOR_EVENTS,
        bitmap_visitors.REPEAT_VIEWS_STREAM_SQL,
    ),
    intake.run_behavior_dedup: (BEHAVIOR_EVENTS, intake.BEHAVIOR_DEDUP_STREAM_SQL),
    shoppers.run_visitor_sessions: (
        BEHAVIOR_EVENTS,
        shoppers.VISITOR_SESSIONS_STREAM_SQL,
    ),
    shoppers.run_view_purchase_match: (
        BEHAVIOR_EVENTS,
        shoppers.VIEW_PURCHASE_MATCH_STREAM_SQL,
    ),
    shoppers.run_abandoned_carts: (
        BEHAVIOR_EVENTS,
        shoppers.ABANDONED_CARTS_STREAM_SQL,
    ),
    traffic.run_day_to_date_traffic: (
        BEHAVIOR_EVENTS,
        traffic.DAY_TO_DATE_TRAFFIC_STREAM_SQL,
    ),
    traffic.run_traffic_spike_alerts: (
        BEHAVIOR_EVENTS,
        traffic.TRAFFIC_SPIKE_ALERTS_STREAM_SQL,
    ),
    clients.run_client_burst_alerts: (
        ACCESS_EVENTS,
        clients.CLIENT_BURST_ALERTS_STREAM_SQL,
    ),
    marketing.run_channel_counts: (MARKETING_EVENTS, marketing.CHANNEL_COUNTS_JOB_SQL),
    marketing.run_install_state: (MARKETING_EVENTS, marketing.INSTALL_STATE_UPSERT_SQL),
}


@pytest.mark.parametrize("run", REPLAY_CASES)
def test_uncached_micro_batches_match_reference_sql(
    inbox, data_dir, duck, monkeypatch, run
):
    table, sql = REPLAY_CASES[run]
    time_col = "event_ms" if table is MARKETING_EVENTS else "event_time"
    sorted_events = pq.read_table(table.path(data_dir)).sort_by(
        [(time_col, "ascending"), ("user_id", "ascending")]
    )
    rows = [tuple(row.values()) for row in sorted_events.to_pylist()]
    for batch_index in range(NUM_BATCHES):
        inbox.add_rows(
            table,
            *rows[
                batch_index
                * len(rows)
                // NUM_BATCHES : (batch_index + 1)
                * len(rows)
                // NUM_BATCHES
            ]
        )

    monkeypatch.setattr(job, "cached", nullcontext)
    assert_matches_sql(
        run(inbox.job(StopCondition.END_OF_INPUT, batch_limit=1), inbox.source),
        duck,
        sql,
    )
