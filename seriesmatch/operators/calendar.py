"""The shared day calendar that makes series comparable.

Series from different sources only line up because they are numbered on one
calendar: position ``rn`` is ``origin + rn`` days, with ``rn = 1..n`` the
window that is searched and ``pad`` extra positions on either side used only
as interpolation anchors. The calendar is arithmetic, never a table, so
mapping a day to its position is a column expression and building a grid is
a per-key ``explode`` with no join.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Calendar:
    """``n`` positions ``step`` days apart ending at ``end``, padded by ``pad`` positions each side.

    Offsets are counted in steps, so the anchor stays at position ``n``
    whatever the step.
    """

    # The workload's calendar: 1,000 daily positions ending 2020-12-31, with
    # 6 extra days each side as interpolation anchors.
    end: dt.date = dt.date(2020, 12, 31)
    n: int = 1000
    pad: int = 6
    step: int = 1

    @property
    def origin(self) -> dt.date:
        """The day at position 0, so that position ``rn`` is ``origin + rn * step``."""
        return self.end - dt.timedelta(days=self.n * self.step)

    @property
    def first(self) -> int:
        """Lowest padded position."""
        return 1 - self.pad

    @property
    def last(self) -> int:
        """Highest padded position."""
        return self.n + self.pad

    def position(self, day: Column | str) -> Column:
        """Calendar position of a date column; NULL for a day between two positions."""
        d = F.col(day) if isinstance(day, str) else day
        offset = F.datediff(d, F.lit(self.origin))
        if self.step == 1:
            return offset.cast("int")
        return F.when(F.pmod(offset, F.lit(self.step)) == 0, F.floor(offset / self.step).cast("int"))

    def day(self, rn: Column | str) -> Column:
        """Date of a position column."""
        r = F.col(rn) if isinstance(rn, str) else rn
        return F.date_add(F.lit(self.origin), r * self.step if self.step != 1 else r)

    def in_window(self, rn: Column | str) -> Column:
        return within(rn, 1, self.n)

    def in_padded(self, rn: Column | str) -> Column:
        return within(rn, self.first, self.last)


def within(value: Column | str, lo: int, hi: int) -> Column:
    """``lo <= value <= hi`` for an integer column, referencing it once.

    ``between`` expands to two comparisons that each re-evaluate the
    operand; when the operand is a parsed date that doubles the parsing.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.abs(v.cast("long") * 2 - (lo + hi)) <= (hi - lo)


DEFAULT_CALENDAR = Calendar()


def grid(keys: DataFrame, key: str, cal: Calendar = DEFAULT_CALENDAR, padded: bool = True,
         with_day: bool = True) -> DataFrame:
    """One row per key and calendar position (``key, rn[, day]``).

    Generated per key by ``explode(sequence(...))``: the calendar is never
    materialised or joined, and the rows are produced where the key lives.
    """
    lo, hi = (cal.first, cal.last) if padded else (1, cal.n)
    out = keys.select(key, F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("rn"))
    if with_day:
        out = out.withColumn("day", cal.day("rn"))
    return out
