"""Timestamp parsing, formatting and calendar parts, all zone-less (``TIMESTAMP_NTZ``).

Parsing goes through ``try_cast(... as timestamp_ntz)`` behind a shape check, so a bad value
becomes NULL instead of failing the job, and no session time zone is ever applied.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Exactly 'yyyy-MM-dd HH:mm:ss': two-digit fields, one space, no fraction, no zone.
STRICT_SECONDS = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
# 'yyyy-MM-dd HH:mm:ss' with an optional fraction of up to six digits and a space or 'T'.
FLEXIBLE_SECONDS = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"

# The open end of a validity range.
OPEN_END = "2099-12-31 00:00:00"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_seconds(text: Column | str) -> Column:
    """Strict parse of 'yyyy-MM-dd HH:mm:ss'; NULL for any other shape or an impossible instant."""
    t = _c(text)
    return F.when(t.rlike(STRICT_SECONDS), t.try_cast("timestamp_ntz"))


def parse_flexible(text: Column | str) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss[.ffffff]' with a space or 'T'; the fraction is kept."""
    t = _c(text)
    return F.when(t.rlike(FLEXIBLE_SECONDS), t.try_cast("timestamp_ntz"))


def format_seconds(ts: Column | str) -> Column:
    return F.date_format(_c(ts), SECOND_FORMAT)


def ntz_literal(text: str) -> Column:
    """A zone-less timestamp literal. ``lit(datetime)`` would be zoned, so go through text."""
    return F.lit(text).cast("timestamp_ntz")


def open_end() -> Column:
    return ntz_literal(OPEN_END)


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """Year, month, day, 'HH:mm:ss' time and date of a timestamp."""
    t = _c(ts)
    return {
        "year": F.year(t),
        "month": F.month(t),
        "day": F.dayofmonth(t),
        "time": F.date_format(t, "HH:mm:ss"),
        "date": F.to_date(t),
    }


def within_lookback(ts: Column | str, as_of: str, days: int) -> Column:
    """``as_of - days < ts <= as_of``; the window edge itself is excluded."""
    t = _c(ts)
    end = ntz_literal(as_of)
    return (t > end - F.make_dt_interval(F.lit(days))) & (t <= end)
