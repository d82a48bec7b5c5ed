"""Sliding event-time windows and the standard window definitions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column

from footfall.functions.times import HOUR, MINUTE, SECOND, period_end


@dataclass(frozen=True)
class SlidingWindow:
    """Windows of ``size`` milliseconds that start every ``slide`` from the epoch and exclude their end."""

    size: int
    slide: int

    def __post_init__(self) -> None:
        if not 0 < self.slide <= self.size or self.size % self.slide:
            raise ValueError(
                f"a window's size must be a multiple of its slide, not {self.size} and {self.slide}"
            )

    @property
    def overlap(self) -> int:
        """The number of windows that contain any given timestamp."""
        return self.size // self.slide

    def first_end(self, timestamp_ms: Column) -> Column:
        """Return the end of the earliest window that contains ``timestamp_ms``."""
        return period_end(timestamp_ms, self.slide)


ITEM_WINDOW = SlidingWindow(HOUR, 5 * MINUTE)
URL_WINDOW = SlidingWindow(10 * MINUTE, 5 * SECOND)
CHANNEL_WINDOW = SlidingWindow(HOUR, 5 * SECOND)
