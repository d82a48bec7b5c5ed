"""Test column expressions against hand-computed values and pure Python references."""

import random
from datetime import date

import pytest
from pyspark.sql.functions import col

from footfall.functions import times
from footfall.functions.bitmaps import Bitmap
from footfall.functions.predicates import (
    LEGACY_ASSET_URLS,
    date_range_filter,
    is_page_request,
)
from footfall.functions.text import decode_utf8
from tests.odd_rows import USERS
from tests.support import timestamp_at, collect_sorted, make_df, epoch_ms_at


def test_bitmap_offset_of_short_id_matches_hand_computed_value(spark):
    ids_df = make_df(spark, "user_id bigint", [(123,), (None,)])
    assert collect_sorted(ids_df.select(Bitmap().offset())) == [
        (None,),
        ((49 * 61 + 50) * 61 + 51,),
    ]


@pytest.mark.parametrize("bitmap", [Bitmap(), Bitmap(64), Bitmap(2**40, 131)])
def test_bitmap_offsets_match_reference_polynomial_hash(spark, bitmap):
    def polynomial_hash(user_id):
        return sum(
            code * bitmap.multiplier**exponent
            for exponent, code in enumerate(reversed(str(user_id).encode()))
        )

    offsets_df = make_df(spark, "user_id bigint", zip(USERS)).withColumn(
        "offset", bitmap.offset()
    )
    assert dict(collect_sorted(offsets_df)) == {
        user_id: polynomial_hash(user_id) % bitmap.size for user_id in USERS
    }


@pytest.mark.parametrize("size", [0, 100, 2**41])
def test_bitmap_rejects_invalid_size(size):
    with pytest.raises(ValueError, match="power of two"):
        Bitmap(size)


def test_time_functions_use_utc_before_and_after_epoch(spark):
    dst_gap_ms = 1_710_037_800_000
    timestamps_df = make_df(
        spark,
        "ms bigint",
        [(-1,), (epoch_ms_at(-0.5),), (epoch_ms_at(0),), (dst_gap_ms,)],
    )
    ms_col = col("ms")
    assert collect_sorted(
        timestamps_df.select(
            times.format_utc(ms_col), times.utc_date(ms_col), times.week_end(ms_col)
        )
    ) == [
        ("1969-12-31 23:59:59.999", date(1969, 12, 31), 4 * times.DAY),
        ("2023-12-31 23:59:59.5", date(2023, 12, 31), epoch_ms_at(0)),
        ("2024-01-01 00:00:00.0", date(2024, 1, 1), epoch_ms_at(0) + times.WEEK),
        ("2024-03-10 02:30:00.0", date(2024, 3, 10), epoch_ms_at(0) + 10 * times.WEEK),
    ]


def test_default_and_legacy_url_filters(spark):
    expected_default_and_legacy = {
        "/a.html": (True, True),
        "/a.json": (True, True),
        "/a.CSS": (True, True),
        "/a.css?v=1": (True, True),
        "/a.css": (False, True),
        "/a.js": (False, True),
        "/a\\.css": (False, False),
        "/a\\xjs": (True, False),
    }
    requests_df = make_df(
        spark,
        "url string, event_time timestamp",
        [(url, timestamp_at(0)) for url in expected_default_and_legacy],
    )
    actual = collect_sorted(
        requests_df.select(
            "url", is_page_request(), is_page_request(skip_urls=LEGACY_ASSET_URLS)
        )
    )
    assert {url: tuple(flags) for url, *flags in actual} == expected_default_and_legacy


@pytest.mark.parametrize(
    ("days", "most_extra"),
    [([], 0), ([3], 0), ([9, 0, 1], 0), ([*range(0, 60, 2), 99], 14)],
)
def test_date_range_filter_covers_requested_dates_with_bounded_extra_days(
    spark, days, most_extra
):
    rows = [
        (day, timestamp_at(day * 86_400 + second))
        for day in range(-1, 101)
        for second in (0, 86_399.999999)
    ]
    condition = date_range_filter(timestamp_at(day * 86_400).date() for day in days)
    events_df = make_df(spark, "day int, event_time timestamp", rows)
    counts_by_day = dict(
        collect_sorted(events_df.filter(condition).groupBy("day").count())
    )
    assert all(counts_by_day.pop(day) == 2 for day in days)
    assert len(counts_by_day) <= most_extra


def test_invalid_utf8_replacement_matches_python(spark):
    rng = random.Random(1)
    values = {
        bytes(rng.choices(b"a\x80\x90\xa0\xbf\xc0\xc3\xe0\xe4\xed\xf0\xf4\xff", k=5))
        for _ in range(2000)
    }
    decoded_df = make_df(spark, "value binary", zip(values)).withColumn(
        "text", decode_utf8(col("value"))
    )
    assert dict(collect_sorted(decoded_df)) == {
        value: value.decode(errors="replace") for value in values
    }
