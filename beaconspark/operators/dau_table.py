"""Operations on the DAU table: one row per device per day.

The key is ``(MID, LOGDATE)``. Upserts never rewrite a path that the same plan
reads: they compute the merged rows and write them to a new location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beaconspark.functions.time import log_date, log_hour
from beaconspark.operators.dedup import TIE_BREAK, first_per_key, log_order
from beaconspark.schemas import LOG_FIELDS

DAU_KEY = ["MID", "LOGDATE"]


def to_dau_columns(logs: DataFrame) -> DataFrame:
    """The eleven log fields, in order, under the table's upper-case names."""
    return logs.select(*[F.col(name).alias(name.upper()) for name in LOG_FIELDS])


def on_date(dau: DataFrame, date: str) -> DataFrame:
    """Rows of one stored date, compared as text (prunes a date-partitioned table)."""
    return dau.where(F.col("LOGDATE") == F.lit(date))


def upsert_rows(current: DataFrame, updates: DataFrame, keys: list[str] = DAU_KEY) -> DataFrame:
    """Every update, plus every current row whose key no update carries.

    Both sides are unique on the key, so the anti-join has no hot key.
    """
    kept = current.join(updates.select(*keys), keys, "left_anti")
    return kept.unionByName(updates)


def add_missing(current: DataFrame, candidates: DataFrame, keys: list[str] = DAU_KEY) -> DataFrame:
    """Candidates whose key is not in ``current``: the stored row always wins."""
    return candidates.join(current.select(*keys), keys, "left_anti")


def repaired(dau: DataFrame, tz: str = "UTC") -> DataFrame:
    """The table with date and hour derived from the event time again, one row per device-day.

    Of several rows that come to share a device-day the earliest stays. A row
    without an event time keeps its stored date and hour.
    """
    dated = dau.withColumns({"LOGDATE": F.coalesce(log_date("TS", tz), F.col("LOGDATE")),
                             "LOGHOUR": F.coalesce(log_hour("TS", tz), F.col("LOGHOUR"))})
    return first_per_key(dated, DAU_KEY, log_order("TS", [c.upper() for c in TIE_BREAK]))


def audit(dau: DataFrame, tz: str = "UTC") -> DataFrame:
    """Stored rows whose date or hour disagrees with their event time."""
    checked = dau.select("MID", "LOGDATE", "LOGHOUR", "TS",
                         log_date("TS", tz).alias("expected_date"),
                         log_hour("TS", tz).alias("expected_hour"))
    return checked.where(~F.col("LOGDATE").eqNullSafe(F.col("expected_date"))
                         | ~F.col("LOGHOUR").eqNullSafe(F.col("expected_hour")))
