"""Test channel counts with event times outside the supported timestamp range."""

import pytest

from footfall.plans import channels
from footfall.sources.tables import MARKETING_EVENTS
from tests.support import collect_sorted, make_df


@pytest.mark.parametrize(
    "event_ms", [1_710_500_000_000_000, 1_710_500_000_000_000_000, -(10**17)]
)
def test_counts_events_with_timestamps_in_wrong_unit(spark, event_ms):
    events_df = make_df(
        spark,
        MARKETING_EVENTS.schema,
        [("u", "INSTALL", "east", event_ms), ("u", None, "east", 2**63 - 1)],
    )
    window_ends = range(event_ms + 5_000, event_ms + 3_600_001, 5_000)
    assert collect_sorted(channels.rank_channel_shares(events_df)) == [
        (end, 1, "east", 1, 1, 1.0) for end in window_ends
    ]
    assert len(set(collect_sorted(channels.count_channel_events(events_df)))) == len(
        window_ends
    )
