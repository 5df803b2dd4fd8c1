"""Date and time arithmetic on timezone-naive timestamps.

``date_trunc``, ``timestamp_diff`` and Python ``datetime`` literals all apply a time zone
conversion, which shifts timestamps that fall in a daylight-saving gap. These expressions avoid it.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a timezone-naive timestamp literal."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def within(
    time: str, since: datetime | None = None, until: datetime | None = None
) -> Column:
    """Check whether a timestamp is between two inclusive bounds, either of which may be omitted."""
    condition = F.lit(True)
    if since is not None:
        condition &= F.col(time) >= timestamp_ntz_literal(since)
    if until is not None:
        condition &= F.col(time) <= timestamp_ntz_literal(until)
    return condition


def hours(n_hours: Column | int) -> Column:
    """Return an interval of ``n_hours`` hours."""
    return F.make_dt_interval(hours=F.lit(n_hours))


def day_start(time: Column | str) -> Column:
    return F.to_date(time).cast("timestamp_ntz")


def hour_start(time: Column | str) -> Column:
    """Truncate a timestamp to the hour. Using this expression drops rows with a null timestamp."""
    return F.window(time, "1 hour")["start"]


def month_start(time: Column | str) -> Column:
    """Return the first day of the calendar month as a date."""
    return F.trunc(F.to_date(time), "month")


def epoch_day(time: Column | str) -> Column:
    """Return the number of calendar days since the Unix epoch."""
    return F.unix_date(F.to_date(time))


def epoch_hour(time: Column | str) -> Column:
    """Return the number of calendar hours since the Unix epoch."""
    return epoch_day(time).cast("long") * 24 + F.hour(time)


def seconds_between(earlier: Column, later: Column) -> Column:
    """Return the difference between two timestamps in fractional seconds."""
    return (later - earlier).cast("decimal(20, 6)").cast("double")


def dates_between(start_date: date, end_date: date) -> Column:
    """Return an array of all dates from ``start_date`` to ``end_date``, inclusive."""
    return F.sequence(F.lit(start_date), F.lit(end_date))


def calendar_features(time: str) -> dict[str, Column]:
    """Return ``month`` (1-12) and ``hour`` (0-23) expressions for use with ``withColumns``."""
    return {"month": F.month(time), "hour": F.hour(time)}
