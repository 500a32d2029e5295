"""Sets of days as bitmaps.

Unlike ``collect_set``, a bitmap has a fixed size, so a hash aggregate builds it without a sort.
The bit index is the epoch day modulo the bitmap width, which is unique within one year.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    expr,
    pmod,
    sequence,
    shiftright,
    unix_date,
)

WORDS = 6


def collect_day_set(date_col: str) -> Column:
    """Aggregate a group's dates into a bitmap. The dates must fall within one year."""
    day = f"unix_date(`{date_col}`)"
    word = f"pmod({day} >> 6, {WORDS})"
    bit = f"shiftleft(1L, {day} & 63)"
    return array(*(expr(f"bit_or(if({word} = {n}, {bit}, 0))") for n in range(WORDS)))


def days_in(bitmap: Column, start_date: Column, end_date: Column) -> Column:
    """Decode a :func:`collect_day_set` bitmap to sorted epoch days in an inclusive date range."""

    def is_member(day: Column) -> Column:
        return bit_get(bitmap[pmod(shiftright(day, 6), WORDS)], day.bitwiseAND(63)) == 1

    return F.filter(sequence(unix_date(start_date), unix_date(end_date)), is_member)
