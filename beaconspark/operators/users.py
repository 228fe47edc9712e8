"""Daily active users, where start-ups without a login belong to the user last seen on the device."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def users_daily(logs: DataFrame) -> DataFrame:
    """``(logDate, devices, users, anonymous)`` of valid log rows.

    A row without ``uid`` takes that of the device's latest earlier row (or one
    of the same millisecond) that has one; equal times go to the smallest
    ``uid``. ``anonymous`` counts the devices of a date on which no row has a user.

    Rows after a day's first login take a user who counts on that day anyway.
    Only rows before it matter: they all take the user whom the device had when
    the day began. So the log is first reduced to one row per device and day,
    within the tasks that read it, and a device that sends a third of all rows
    brings no more than its days to the window below.
    """
    login = F.col("uid").isNotNull()
    latest = F.struct(F.bitwise_not("ts").alias("ts"), "uid")
    days = logs.groupBy("mid", "logDate").agg(
        F.min("ts").alias("start"), F.min(F.when(~login, F.col("ts"))).alias("first_without"),
        F.min(F.when(login, F.col("ts"))).alias("first_login"), F.min(F.when(login, latest))["uid"].alias("last_user"))
    before = Window.partitionBy("mid").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    waits = F.col("first_without") < F.coalesce("first_login", F.lit(2**63 - 1))
    days = days.withColumn("carried", F.when(waits, F.last("last_user", ignorenulls=True).over(before)))
    devices = days.groupBy("logDate").agg(
        F.count(F.lit(1)).alias("devices"), F.count_if(F.coalesce("last_user", "carried").isNull()).alias("anonymous"))
    seen = logs.where(login).select("logDate", "uid").union(days.where("carried IS NOT NULL").select("logDate", "carried"))
    users = seen.distinct().groupBy("logDate").agg(F.count(F.lit(1)).alias("users"))
    return devices.join(users, "logDate", "left").select(
        "logDate", "devices", F.coalesce("users", F.lit(0)).cast("bigint").alias("users"), "anonymous")
