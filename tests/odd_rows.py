"""Synthetic edge-case rows, many deliberately malformed: nulls, duplicates, ties and extreme values."""

from __future__ import annotations

import random

from footfall.sources import tables
from tests.support import (
    START_EPOCH_SECONDS,
    timestamp_at,
    log_line,
    epoch_ms_at,
    shop_line,
)

# Users 10 and 23 collide in small bitmaps; the last two IDs are the maximum and minimum signed 64-bit values.
USERS = (7, 10, 23, 0, -5, 123456789012, 2**63 - 1, -(2**63))
ITEMS = (1, 2, 3, 4, 5, -1, 2**63 - 1)
# U+FF5E sorts before U+1F600 by code point, but after it in UTF-16.
URLS = (
    "/",
    "/a",
    "/b",
    "/A",
    "",
    "/a.css",
    "/a.js",
    "/a.CSS",
    "/a.css?v=1",
    "/a\\.css",
    "/a\\xjs",
    "/～",
    "/😀",
    "/%s",
)
CHANNELS = ("east", "West", "west", "west ", "", "～", "😀", None)

MALFORMED_SHOP_LINES = (
    "",
    ",,,,",
    "user,item,category,behavior,time",
    "1,2,3,pv",
    "1,2,3,pv,",
    f"1, 2, 3, pv, {START_EPOCH_SECONDS}",
    f"1,2,3, pv,{START_EPOCH_SECONDS}",
    f"\x001,\t2,3\r,pv\x1f,{START_EPOCH_SECONDS}\n",
    f"1,2,3,pv\xa0,{START_EPOCH_SECONDS}",
    f"\x7f1,2,3,pv,{START_EPOCH_SECONDS}",
    f"+007,-0,-2147483648,pv,+{START_EPOCH_SECONDS},extra,",
    f"1,2,2147483648,pv,{START_EPOCH_SECONDS}",
    f"9223372036854775808,2,3,pv,{START_EPOCH_SECONDS}",
    f"{'0' * 30}1,2,3,pv,{START_EPOCH_SECONDS}",
    f"1,2.0,3,pv,{START_EPOCH_SECONDS}",
    f"1,1e3,3,pv,{START_EPOCH_SECONDS}",
    f"１,2,3,pv,{START_EPOCH_SECONDS}",
    f"+,2,3,pv,{START_EPOCH_SECONDS}",
    f"1 1,2,3,pv,{START_EPOCH_SECONDS}",
    f'1,2,3,"pv",{START_EPOCH_SECONDS}',
    f"1,2,3,,{START_EPOCH_SECONDS}",
    "1,2,3,pv,0",
    "1,2,3,pv,-1",
    "1,2,3,pv,4294967296",
    "1,2,3,pv,9223372036854775807",
    "1,2,3,pv,4294967295",
)

MALFORMED_LOG_LINES = (
    "",
    "192.0.2.7 - - 01/01/2024:00:00:07 +0000 GET",
    "192.0.2.7 - - 01/01/2024:00:00:07 +0000 GET   ",
    "192.0.2.7 - - 01/01/2024:00:00:07 +0000 GET \t",
    "192.0.2.7 - - 01/01/2024:00:00:07 +0000 GET  /a",
    "192.0.2.7  - - 01/01/2024:00:00:07 +0000 GET /a",
    " - \tu7\t \t01/01/2024:00:00:07\r +0800 get /a\t HTTP/1.1 200",
    '192.0.2.7 - - [01/Jan/2024:00:00:07 +0000] "GET /a HTTP/1.1"',
    *(
        f"192.0.2.7 - - {timestamp} +0000 GET /a"
        for timestamp in (
            "1/1/2024:00:00:07",
            "01/01/2024:00:00:07.5",
            "01/01/2024:24:00:00",
            "01/01/2024:00:00:60",
            "00/01/2024:00:00:00",
            "01/13/2024:00:00:00",
            "29/02/2023:00:00:00",
            "01/01/0000:00:00:00",
            "10/10/1582:12:00:00",
            "31/12/1969:23:59:58",
            "29/02/2024:00:00:00",
            "10/03/2024:02:30:00",
            "30/12/9999:00:00:00",
        )
    ),
)


def generate_edge_case_rows(seed: int = 5) -> dict[tables.Table, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def random_seconds() -> int:
        """Return an offset near a window, hour or day boundary. Offsets often differ by exactly a session gap or timeout."""
        return (
            choice((0, 0, 1)) * 86_400
            + rng.randrange(-3, 9) * 1_800
            + choice((-1, 0, 0, 0, 1, 5, 300))
        )

    def random_fractional_seconds() -> float:
        return (
            choice((0,) * 12 + (-START_EPOCH_SECONDS, -START_EPOCH_SECONDS - 86_400))
            + random_seconds()
            + choice((0, 0, 0, 0, 0.001, 0.9999))
        )

    def choice_or_null(*values: object) -> object:
        return choice((*values, None))

    def random_timestamp() -> object:
        return choice_or_null(*[timestamp_at(random_fractional_seconds())] * 20)

    def with_duplicates(rows: list) -> list:
        return rows + rng.sample(rows, len(rows) // 5) + rows[:1] * 50

    shop_behaviors = ("pv",) * 6 + (
        "cart",
        "cart",
        "fav",
        "buy",
        "buy",
        "PV",
        " pv",
        "",
    )
    shop_lines = with_duplicates(
        [
            shop_line(
                random_seconds(), choice(USERS), choice(ITEMS), choice(shop_behaviors)
            )
            for _ in range(300)
        ]
    )
    log_lines = with_duplicates(
        [log_line(random_seconds(), choice(URLS)) for _ in range(300)]
    )
    shop_lines, log_lines = [*shop_lines, *MALFORMED_SHOP_LINES], [
        *log_lines,
        *MALFORMED_LOG_LINES,
    ]
    malformed_suffixes = (
        b"\xff",
        b"\xe4\xb8",
        b"\xed\xa0\x80",
        b"\xc0\xaf",
        b"\xf0\x9f\x98x",
        "�".encode(),
    )
    payloads_by_topic = {
        "hotitems": [
            None,
            shop_line(0).encode() + b",\xff",
            *map(str.encode, shop_lines),
        ],
        "urlTopN": [
            None,
            *(log_line(999, "/").encode() + suffix for suffix in malformed_suffixes),
            *map(str.encode, log_lines),
        ],
        "other topic": [None, None],
    }
    app_behaviors = ("DOWNLOAD", "INSTALL", "PURCHASE", "UNINSTALL") * 3 + (
        "install",
        None,
    )
    return {
        tables.BEHAVIOR_LINES: [
            (f"odd-{n % 2}.csv", 500 * n, line) for n, line in enumerate(shop_lines)
        ],
        tables.ACCESS_LOG_LINES: [
            (f"odd-{n % 2}.log", n, line) for n, line in enumerate(log_lines)
        ],
        tables.TOPIC_MESSAGES: [
            (
                topic,
                90 + n % 2,
                500 * n,
                timestamp_at(random_fractional_seconds()),
                payload,
            )
            for topic, payloads in payloads_by_topic.items()
            for n, payload in enumerate(payloads)
        ],
        tables.BEHAVIOR_EVENTS: with_duplicates(
            [
                (
                    choice_or_null(*USERS),
                    choice_or_null(*ITEMS),
                    choice_or_null(1, 1, -2),
                    choice_or_null(*shop_behaviors),
                    random_timestamp(),
                )
                for _ in range(1500)
            ]
        ),
        tables.ACCESS_EVENTS: with_duplicates(
            [
                (
                    choice_or_null("x", "y", "z", ""),
                    choice_or_null("-", "", "u", "U"),
                    random_timestamp(),
                    None,
                    choice_or_null(*URLS),
                )
                for _ in range(600)
            ]
            + [
                ("x", "-", timestamp_at(0), "GET", "/a.css\n"),
                (None, "no-address", None, None, None),
            ]
        ),
        tables.MARKETING_EVENTS: with_duplicates(
            [
                (
                    choice_or_null(*"abcdefghA", ""),
                    choice(app_behaviors),
                    choice(CHANNELS),
                    choice_or_null(*[epoch_ms_at(random_fractional_seconds())] * 20),
                )
                for _ in range(600)
            ]
        ),
    }
