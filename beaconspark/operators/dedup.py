"""Keep one row per key: the earliest, with a full deterministic tie-break.

A ``row_number() == 1`` filter over the key window lets Spark insert a
``WindowGroupLimit`` on both sides of the shuffle, so each map task sends at
most one row per key. A device that sends a third of all events therefore
costs one row per map task in the exchange, not a third of the data in one
reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beaconspark.functions.time import log_date, with_date_hour
from beaconspark.schemas import LOG_FIELDS

# Ties on ts go to the smallest of these fields, ascending with nulls last.
TIE_BREAK = ["uid", "appid", "area", "os", "ch", "type", "vs"]


def first_per_key(rows: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row of each key group under ``order``."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def log_order(ts: str = "ts", tie_break: list[str] = TIE_BREAK) -> list[Column]:
    return [F.col(ts).asc()] + [F.col(c).asc_nulls_last() for c in tie_break]


def valid_logs(logs: DataFrame, tz: str = "UTC") -> DataFrame:
    """Landed rows with a device and an event time, date and hour derived again."""
    return with_date_hour(logs.where(F.col("mid").isNotNull() & F.col("ts").isNotNull()), tz)


def first_per_device_day(logs: DataFrame, tz: str = "UTC") -> DataFrame:
    """Each device's earliest row per day of ``tz``, the whole row."""
    return first_per_key(valid_logs(logs, tz), ["mid", "logDate"], log_order()).select(*LOG_FIELDS)


def first_event_per_device_day(logs: DataFrame, tz: str = "UTC") -> DataFrame:
    """``(mid, logDate, first_ts)``: only the earliest time, as a plain hash aggregate."""
    valid = logs.where(F.col("mid").isNotNull() & F.col("ts").isNotNull())
    return (valid.groupBy("mid", log_date("ts", tz).alias("logDate"))
            .agg(F.min("ts").alias("first_ts")))
