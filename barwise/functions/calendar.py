"""Calendar expressions, all evaluated JVM-side and independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A Monday; weekday positions are counted from it.
_MONDAY_EPOCH = "1970-01-05"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_date(text: str | Column) -> Column:
    """Trading date from bar date text: the first ten characters, ``YYYY-MM-DD``.

    Any time or UTC offset after them is ignored, so no time zone moves the date.
    """
    return F.to_date(F.substring(col_(text), 1, 10), "yyyy-MM-dd")


def utc_date(ts: str | Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    secs = F.unix_seconds(col_(ts))
    return F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))


def is_weekday(d: str | Column) -> Column:
    """True Monday to Friday (``weekday`` is 0 on Monday)."""
    return F.weekday(col_(d)) < 5


def weekday_position(d: str | Column) -> Column:
    """Number of Monday-Friday days between a fixed Monday and ``d``.

    Consecutive weekdays differ by one, Friday to Monday included, so the
    difference of two positions is the number of grid steps between them.
    """
    days = F.datediff(col_(d), F.lit(_MONDAY_EPOCH).cast("date"))
    dow = F.pmod(days, F.lit(7))
    weeks = F.floor((days - dow) / F.lit(7)).cast("long")
    return weeks * 5 + F.least(dow, F.lit(5))


def week_ending_sunday(d: str | Column) -> Column:
    """Label of the Monday-to-Sunday week holding ``d``: its Sunday."""
    return F.next_day(F.date_sub(col_(d), 1), "Sun")


def month_end(d: str | Column) -> Column:
    return F.last_day(col_(d))


def quarter_end(d: str | Column) -> Column:
    return F.last_day(F.add_months(F.trunc(col_(d), "quarter"), 2))


def year_end(d: str | Column) -> Column:
    return F.make_date(F.year(col_(d)), F.lit(12), F.lit(31))


PERIOD_LABELS = {
    "week": week_ending_sunday,
    "month": month_end,
    "quarter": quarter_end,
    "year": year_end,
}


def period_label(d: str | Column, period: str) -> Column:
    """Bucket label of ``d``: week ends on Sunday, other periods on their last calendar day."""
    try:
        return PERIOD_LABELS[period](d)
    except KeyError:
        raise ValueError(f"period must be one of {sorted(PERIOD_LABELS)}, got {period!r}") from None
