"""Strict parsing of the delivered date and hour-stamp texts.

Dates arrive as text and are often malformed. A value that does not match
the expected layout exactly -- including unpadded fields, other separators,
surrounding spaces or impossible days -- becomes NULL instead of raising or
being guessed, so such rows never join the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quote dates: two-digit month and day, four-digit year.
QUOTE_DATE_PATTERN = "^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
QUOTE_DATE_FORMAT = "MM/dd/yyyy"

# Page-view stamps: yyyyMMddHH, ten ASCII digits.
STAMP_PATTERN = "^[0-9]{10}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quote_day(text: Column | str) -> Column:
    """``MM/dd/yyyy`` text to a date; anything else (or an impossible day) to NULL."""
    t = _col(text)
    return F.when(t.rlike(QUOTE_DATE_PATTERN), F.try_to_date(t, QUOTE_DATE_FORMAT))


def stamp_hour(text: Column | str) -> Column:
    """Hour 0-23 of a well-formed ``yyyyMMddHH`` stamp whose day is real, else NULL."""
    t = _col(text)
    hour = F.substring(t, 9, 2).try_cast("int")
    return F.when(stamp_day(t).isNotNull(), hour)


def stamp_day(text: Column | str) -> Column:
    """Date part of a ``yyyyMMddHH`` stamp; NULL unless the whole stamp is valid."""
    t = _col(text)
    # 0 <= hour <= 23, written so the parsed hour is evaluated once.
    well_formed = t.rlike(STAMP_PATTERN) & (F.abs(F.substring(t, 9, 2).try_cast("int") * 2 - 23) <= 23)
    return F.when(well_formed, F.try_to_date(F.substring(t, 1, 8), "yyyyMMdd"))
