"""Tests for the line parsers. All input is synthetic, and some lines are intentionally malformed."""

import random
import re
from datetime import UTC, datetime

import pytest
from pyspark.errors import SparkRuntimeException

from footfall.functions.predicates import is_view
from footfall.operators.parsing import OnInvalid, parse_access_log, parse_behavior
from tests.support import (
    START_EPOCH_SECONDS,
    timestamp_at,
    collect_sorted,
    make_df,
    log_line,
    shop_line,
)

TRIM_CHARS = "".join(map(chr, range(0x21)))


def create_lines_df(spark, lines):
    return make_df(spark, "line_text string", zip(lines))


def test_behavior_rejection_reasons_with_and_without_trimming(spark):
    expected = {
        f"1,2,3,pv,{START_EPOCH_SECONDS},extra": (None, None),
        f"1, 2, 3, pv, {START_EPOCH_SECONDS}": (None, "item"),
        f"1,2,3,pv,{START_EPOCH_SECONDS}\r": (None, "time"),
        "1,2,3,pv": ("fields", "fields"),
        "": ("fields", "fields"),
        "user,item,category,behavior,time": ("user", "user"),
        f"1,2,3000000000,pv,{START_EPOCH_SECONDS}": ("category", "category"),
        f"1,2,3,pv,{START_EPOCH_SECONDS}000": ("time", "time"),
    }
    for index, trim in enumerate((True, False)):
        reasons = collect_sorted(
            parse_behavior(create_lines_df(spark, expected), trim).rows.select(
                "line_text", "reason"
            )
        )
        assert dict(reasons) == {
            line: expected_reasons[index] for line, expected_reasons in expected.items()
        }


def test_padded_behavior_parses_as_view_only_with_trimming(spark):
    padded_df = create_lines_df(spark, [f"+07,2,3, pv,{START_EPOCH_SECONDS}"])
    assert collect_sorted(parse_behavior(padded_df).valid()) == [
        (7, 2, 3, "pv", timestamp_at(0))
    ]
    assert collect_sorted(parse_behavior(padded_df, trim=False).valid()) == [
        (7, 2, 3, " pv", timestamp_at(0))
    ]


def test_access_log_timestamps_ignore_utc_offset_and_are_parsed_strictly(spark):
    lines = [
        "192.0.2.7 - u7 01/01/2024:00:00:07 +0800 GET /a HTTP/1.1",
        "192.0.2.7 - u7 32/01/2024:00:00:07 +0000 GET /a",
        '192.0.2.7 - - [01/Jan/2024:00:00:07 +0000] "GET /a HTTP/1.1"',
        "192.0.2.7 - u7 01/01/2024:00:00:07 +0000 GET ",
    ]
    result = parse_access_log(create_lines_df(spark, lines))
    assert collect_sorted(result.valid()) == [
        ("192.0.2.7", "u7", timestamp_at(7), "GET", "/a")
    ]
    assert collect_sorted(result.invalid().select("reason")) == [
        ("time",),
        ("time",),
        ("tokens",),
    ]


def test_invalid_line_raises_despite_downstream_filter_and_projection(spark):
    result = parse_behavior(
        create_lines_df(
            spark, [shop_line(1), f"1,x,3,buy,{START_EPOCH_SECONDS}"]
        ).repartition(2)
    )
    with pytest.raises(SparkRuntimeException, match='"reason":"item"'):
        result.valid(OnInvalid.FAIL).filter(is_view("event_time")).count()


def generate_mutated_lines(seed_lines, alphabet, count):
    rng = random.Random(11)
    for _ in range(count):
        line = rng.choice(seed_lines)
        for _ in range(rng.randrange(3)):
            index = rng.randrange(len(line) + 1)
            line = (
                line[:index]
                + rng.choice(["", *alphabet])
                + line[index + rng.randrange(2) :]
            )
        yield line


def parse_behavior_line(line, trim):
    fields = [field.strip(TRIM_CHARS) if trim else field for field in line.split(",")]
    if len(fields) < 5 or not all(
        re.fullmatch("[+-]?[0-9]+", fields[index]) for index in (0, 1, 2, 4)
    ):
        return None
    user, item, category, seconds = (int(fields[index]) for index in (0, 1, 2, 4))
    ids_in_range = (
        -(2**63) <= user < 2**63
        and -(2**63) <= item < 2**63
        and -(2**31) <= category < 2**31
    )
    return (
        (user, item, category, fields[3], timestamp_at(seconds - START_EPOCH_SECONDS))
        if ids_in_range and 0 <= seconds < 2**32
        else None
    )


def parse_access_log_line(line):
    tokens = [token.strip(TRIM_CHARS) for token in line.rstrip(" ").split(" ")]
    if len(tokens) < 7 or not re.fullmatch(
        r"\d\d/\d\d/\d{4}(:\d\d){3}", tokens[3], re.ASCII
    ):
        return None
    day, month, year, *time_parts = map(int, re.split("[/:]", tokens[3]))
    try:
        return (
            tokens[0],
            tokens[2],
            datetime(year, month, day, *time_parts, tzinfo=UTC),
            tokens[5],
            tokens[6],
        )
    except ValueError:
        return None


def assert_validation_result(result, expected):
    assert collect_sorted(result.valid()) == sorted(filter(None, expected.values()))
    assert collect_sorted(result.invalid().select("line_text")) == sorted(
        (line,) for line in expected if not expected[line]
    )


@pytest.mark.parametrize("trim", [True, False])
def test_fuzzed_behavior_lines_match_reference_parser(spark, trim):
    boundary_lines = [
        f"{2**63 - 1},{-(2**63)},{2**31 - 1},,{2**32 - 1}",
        f"{'9' * 18},0,{'9' * 9},buy,3999999999",
    ]
    lines = set(
        generate_mutated_lines(
            [shop_line(0), *boundary_lines], "0489,,+-. \t\n\x00\x7f\x85\xa0e٣", 20_000
        )
    )
    assert_validation_result(
        parse_behavior(create_lines_df(spark, lines), trim),
        {line: parse_behavior_line(line, trim) for line in lines},
    )


def test_fuzzed_access_log_lines_match_reference_parser(spark):
    dates = [
        f"{day:02}/{month:02}/{year}"
        for day in range(33)
        for month in range(14)
        for year in (2000, 2023, 2100)
    ]
    seed_lines = [log_line(86_399, "/a").replace("01/01/2024", date) for date in dates]
    lines = {
        *seed_lines,
        *generate_mutated_lines(seed_lines, "0469/:  \t\n\x00\xa0٣", 20_000),
    }
    assert_validation_result(
        parse_access_log(create_lines_df(spark, lines)),
        {line: parse_access_log_line(line) for line in lines},
    )
