"""Visitor bitmaps: hash user ids to bit offsets and pack the bits into 64-bit words."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, pmod, shiftright, substring

WORD_BITS = 64

_WORD_SHIFT = 6
_MAX_ID_LENGTH = len(str(-(2**63)))
MAX_BITMAP_SIZE = 2**40


@dataclass(frozen=True)
class Bitmap:
    """A bitmap with one bit per visitor. Users whose ids hash to the same bit count as one."""

    size: int = 2**29
    multiplier: int = 61

    def __post_init__(self) -> None:
        if not 0 < self.size <= MAX_BITMAP_SIZE or self.size.bit_count() != 1:
            raise ValueError(
                f"a bitmap's size must be a power of two up to 2^40, not {self.size}"
            )

    def offset(self, user_id: Column | str = "user_id") -> Column:
        """Return the bit offset of a 64-bit id: the polynomial hash of its decimal string, modulo the bitmap size.

        The hash is a weighted sum of character codes, with the powers of the multiplier precomputed modulo
        the size. This cannot overflow and, unlike a fold over an array, it supports code generation.
        """
        id_str = (col(user_id) if isinstance(user_id, str) else user_id).cast("string")
        terms = (
            F.ascii(substring(id_str, -1 - position, 1)).cast("long")
            * pow(self.multiplier, position, self.size)
            for position in range(_MAX_ID_LENGTH)
        )
        return sum(terms) % self.size


VISITOR_BITMAP = Bitmap()


def word_index(offset: Column) -> Column:
    """Return the index of the word containing the bit at ``offset``."""
    return shiftright(offset, _WORD_SHIFT)


def word_mask(offset: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``offset`` set."""
    return call_function(
        "shiftleft", lit(1).cast("long"), pmod(offset, lit(WORD_BITS)).cast("int")
    )
