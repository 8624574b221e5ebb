"""Date parsing and date arithmetic as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DAY = "yyyy-MM-dd"
# Weekday names by ISO position, Monday = 1.
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday",
                 "Saturday", "Sunday"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove white space around text (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_day(c) -> Column:
    """Text to a date when, trimmed, it is ``yyyy-MM-dd`` naming a real day.

    Anything else (other separators, day first, empty, ``N/A``, 30 February)
    gives NULL instead of failing the job.  Once the pattern holds, a cast
    reads the same days as a date format does, in a fraction of the time.
    """
    day = F.btrim(_col(c), F.lit(" \t\n\x0b\f\r"))
    return F.when(day.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), day.try_cast("date"))


def is_bad_day(c) -> Column:
    """True for non-NULL text that :func:`parse_day` rejects."""
    return _col(c).isNotNull() & parse_day(c).isNull()


def utc_day(ts) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def days_between(start, end) -> Column:
    """Whole days from ``start`` to ``end`` (negative when end is earlier)."""
    return F.datediff(_col(end), _col(start))


def month_start(c) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(c), "month")


def iso_weekday(c) -> Column:
    """ISO weekday number, 1 = Monday to 7 = Sunday."""
    return F.weekday(_col(c)) + 1


def weekday_name(c) -> Column:
    """Weekday name picked by 1-based position from :data:`WEEKDAY_NAMES`."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.when(_col(c).isNotNull(), F.element_at(names, iso_weekday(c)))


def iso_text(c) -> Column:
    """A date as ``yyyy-MM-dd`` text."""
    return F.date_format(_col(c), ISO_DAY)
