"""Column expressions for text spans, given as ``start`` and exclusive ``end`` in zero-based code point offsets."""

from __future__ import annotations

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    element_at,
    flatten,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

_SCAN_BLOCK_SIZE = 128


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than once per reference and array element."""
    return transform(array(value), lambda bound: func(bound))[0]


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix scan of the integer array ``values`` under ``combine``, starting from zero.

    ``aggregate`` copies its accumulator at every step, so long arrays are scanned in blocks.
    """

    def scan(items: Column, initial: Column) -> Column:
        prefixes = aggregate(
            items,
            array(initial),
            lambda acc, x: array_append(acc, combine_with_last(acc, x)),
        )
        return F.slice(prefixes, 1, size(items))

    def combine_with_last(acc: Column, item: Column) -> Column:
        return combine(element_at(acc, -1), item)

    def split_into_blocks(items: Column) -> Column:
        starts = sequence(lit(0), size(items), lit(_SCAN_BLOCK_SIZE))
        return transform(
            starts, lambda start: F.slice(items, start + 1, _SCAN_BLOCK_SIZE)
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = transform(
            blocks,
            lambda block: aggregate(block, lit(0), lambda acc, x: combine(acc, x)),
        )
        return flatten(
            zip_with(blocks, bind(totals, lambda items: scan(items, lit(0))), scan)
        )

    return bind(bind(values, split_into_blocks), scan_blocks)


def find_spans(text: Column, pattern: str) -> Column:
    """Return ``start, end, match`` for the leftmost non-overlapping matches. ``pattern`` must not allow empty matches."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        strides = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        ends = bind(
            strides,
            lambda values: zip_with(
                exclusive_scan(values, add),
                values,
                lambda offset, stride: offset + stride,
            ),
        )
        return when(size(matches) > 0, zip_with(matches, ends, to_span)).otherwise(
            array()
        )

    def to_span(match: Column, end: Column) -> Column:
        return struct(
            (end - length(match)).alias("start"), end.alias("end"), match.alias("match")
        )

    return bind(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each contiguous region covered by ``spans`` with one ``mask``. Spans must be sorted by start and may overlap."""

    def join_gaps(padded_spans: Column) -> Column:
        def extract_gap(max_prev_end: Column, index: Column) -> Column:
            gap_end = padded_spans[index]["start"]
            return when(
                (index == 0) | (gap_end > max_prev_end),
                substring(text, max_prev_end + 1, gap_end - max_prev_end),
            )

        return array_join(
            transform(exclusive_scan(padded_spans["end"], greatest), extract_gap), mask
        )

    sentinel = length(text) + 1
    bounds = transform(
        spans,
        lambda span: struct(span["start"].alias("start"), span["end"].alias("end")),
    )
    return bind(
        array_append(bounds, struct(sentinel.alias("start"), sentinel.alias("end"))),
        join_gaps,
    )
