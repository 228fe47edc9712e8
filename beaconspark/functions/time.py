"""Date and hour strings from epoch-millisecond event times.

The day boundary depends on a time zone, so it is an argument (UTC by
default) rather than the JVM's or the session's zone. For UTC the strings come
from integer arithmetic on the milliseconds; other zones first shift the
instant by the zone's offset at that instant (daylight saving included). The
expressions never read the session time zone, so results do not change with
``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
# Event times outside years 0001-9999 have no date string; they give null.
MIN_MS = -62_135_596_800_000
MAX_MS = 253_402_300_799_999


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_millis(ts: Column | str, tz: str = "UTC") -> Column:
    """Epoch milliseconds shifted so that UTC arithmetic gives wall time in ``tz``."""
    ts = _col(ts)
    in_range = ts.between(F.lit(MIN_MS), F.lit(MAX_MS))
    if tz.upper() in ("UTC", "Z", "GMT", "ETC/UTC"):
        return F.when(in_range, ts)
    return F.when(in_range, F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(ts), tz)))


def log_date(ts: Column | str, tz: str = "UTC") -> Column:
    """``yyyy-MM-dd`` of the event time in ``tz``."""
    days = F.floor(local_millis(ts, tz) / F.lit(MS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days).cast("string")


def log_hour(ts: Column | str, tz: str = "UTC") -> Column:
    """Zero-padded hour ``00``-``23`` of the event time in ``tz``."""
    hour = F.floor(F.pmod(local_millis(ts, tz), F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR))
    return F.lpad(hour.cast("string"), 2, "0")


def with_date_hour(logs: DataFrame, tz: str = "UTC", ts: str = "ts",
                   date_col: str = "logDate", hour_col: str = "logHour") -> DataFrame:
    """Replace (or add) the date and hour columns with values derived from ``ts``."""
    return logs.withColumns({date_col: log_date(ts, tz), hour_col: log_hour(ts, tz)})
