"""Calendar days and clock times in UTC, whatever time zone the session has."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86_400


def _seconds(ts) -> Column:
    return F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)


def utc_day(ts) -> Column:
    """The UTC calendar day of a timestamp."""
    return F.date_from_unix_date(F.floor(_seconds(ts) / DAY_SECONDS).cast("int"))


def utc_text(ts) -> Column:
    """A timestamp as ``YYYY-MM-DDTHH:MM:SS`` in UTC."""
    of_day = F.pmod(_seconds(ts), F.lit(DAY_SECONDS))
    hour, minute, second = (of_day / 3600).cast("int"), (of_day % 3600 / 60).cast("int"), (of_day % 60).cast("int")
    return F.format_string("%sT%02d:%02d:%02d", utc_day(ts).cast("string"), hour, minute, second)
