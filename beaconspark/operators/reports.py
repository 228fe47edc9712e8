"""DAU reports: daily and hourly active devices, new devices, dashboard payloads.

Counts over the DAU table rely on its key ``(MID, LOGDATE)`` being unique, so a
row count on a date is that date's number of distinct devices. Counts over
landed logs deduplicate explicitly. Every aggregate is a hash aggregate with a
map-side partial step, so a device with a third of all rows adds one partial
row per task to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beaconspark.functions.time import log_date, log_hour
from beaconspark.operators.dau_table import on_date
from beaconspark.operators.dedup import first_event_per_device_day

DAU_LABEL = "新增日活"
NEW_MID_LABEL = "新增设备"

# HLL sketch precision for approximate distinct counts: 2^14 registers, about
# 0.8% standard error; small days stay in the sketch's exact list mode.
HLL_LG_K = 14


def dau_total(dau: DataFrame, date: str) -> DataFrame:
    """One row: the number of rows on ``date`` (0 for an unknown date)."""
    return on_date(dau, date).agg(F.count(F.lit(1)).alias("dau"))


def dau_hourly(dau: DataFrame, date: str | None = None) -> DataFrame:
    """Rows per stored hour of one date, or per ``(logDate, lh)`` for every date."""
    if date is None:
        return (dau.groupBy(F.col("LOGDATE").alias("logDate"), F.col("LOGHOUR").alias("lh"))
                .agg(F.count(F.lit(1)).alias("ct")))
    return on_date(dau, date).groupBy(F.col("LOGHOUR").alias("lh")).agg(F.count(F.lit(1)).alias("ct"))


def dau_hourly_map(dau: DataFrame, date: str) -> DataFrame:
    """One row: ``logDate`` and an hour-to-count map (empty for an unknown date)."""
    # A map cannot hold a null key, so rows without an hour stay out of the map.
    hourly = dau_hourly(dau, date).where(F.col("lh").isNotNull())
    entries = F.array_sort(F.collect_list(F.struct("lh", "ct")))
    return hourly.agg(F.map_from_entries(entries).alias("hours")).select(
        F.lit(date).alias("logDate"), F.col("hours").cast("map<string,bigint>").alias("hours"))


def first_dates(dau: DataFrame) -> DataFrame:
    """``(mid, first_date, days)`` per device over the whole table."""
    return dau.groupBy(F.col("MID").alias("mid")).agg(
        F.min("LOGDATE").alias("first_date"), F.count(F.lit(1)).alias("days"))


def new_devices(dau: DataFrame, date: str) -> DataFrame:
    """One row: devices whose first date in the table is ``date``.

    The date filter applies after the per-device minimum; filtering first would
    make every active device look new.
    """
    return first_dates(dau).agg(F.count_if(F.col("first_date") == F.lit(date)).alias("new_mid"))


def day_metrics(dau: DataFrame, date: str) -> DataFrame:
    """One row ``(dau, new_mid)`` for ``date`` from a single pass over the table."""
    per_device = dau.groupBy("MID").agg(
        F.min("LOGDATE").alias("first_date"),
        F.count_if(F.col("LOGDATE") == F.lit(date)).alias("rows_on_date"))
    return per_device.agg(
        F.coalesce(F.sum("rows_on_date"), F.lit(0)).cast("bigint").alias("dau"),
        F.count_if(F.col("first_date") == F.lit(date)).alias("new_mid"))


def realtime_totals(dau: DataFrame, date: str) -> DataFrame:
    """Two labelled rows ``(id, name, value)``: active devices, then new devices."""
    metrics = day_metrics(dau, date)
    rows = F.array(
        F.struct(F.lit("dau").alias("id"), F.lit(DAU_LABEL).alias("name"), F.col("dau").alias("value")),
        F.struct(F.lit("new_mid").alias("id"), F.lit(NEW_MID_LABEL).alias("name"),
                 F.col("new_mid").alias("value")))
    return metrics.select(F.inline(rows))


def totals_json(dau: DataFrame, date: str) -> DataFrame:
    """One row: the dashboard's metric list rendered as a JSON array text."""
    metrics = day_metrics(dau, date)
    rows = F.array(
        F.struct(F.lit("dau").alias("id"), F.lit(DAU_LABEL).alias("name"), F.col("dau").alias("value")),
        F.struct(F.lit("new_mid").alias("id"), F.lit(NEW_MID_LABEL).alias("name"),
                 F.col("new_mid").alias("value")))
    return metrics.select(F.to_json(rows).alias("json"))


def daily_series(dau: DataFrame) -> DataFrame:
    """``(logDate, dau)`` for every stored date."""
    return dau.groupBy(F.col("LOGDATE").alias("logDate")).agg(F.count(F.lit(1)).alias("dau"))


def new_devices_daily(dau: DataFrame) -> DataFrame:
    """``(logDate, new_mid)`` for every stored date, 0 where no device is new.

    Two small per-date aggregates are unioned and summed, instead of joining.
    """
    dates = dau.groupBy(F.col("LOGDATE").alias("logDate")).agg(F.lit(0).cast("bigint").alias("n"))
    firsts = (first_dates(dau).groupBy(F.col("first_date").alias("logDate"))
              .agg(F.count(F.lit(1)).alias("n")))
    return dates.unionByName(firsts).groupBy("logDate").agg(F.sum("n").alias("new_mid"))


def _valid(logs: DataFrame) -> DataFrame:
    return logs.where(F.col("mid").isNotNull() & F.col("ts").isNotNull())


def daily_from_logs(logs: DataFrame, tz: str = "UTC") -> DataFrame:
    """Exact distinct devices per day of ``tz``, straight from landed logs.

    Spark plans the distinct count as a partial aggregate on ``(logDate, mid)``
    followed by a count per date.
    """
    return (_valid(logs).groupBy(log_date("ts", tz).alias("logDate"))
            .agg(F.countDistinct("mid").alias("dau")))


def approx_daily(logs: DataFrame, tz: str = "UTC", lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct devices per day from mergeable HLL sketches.

    Each task builds one fixed-size sketch per date, so the shuffle carries a
    few kilobytes per date and task whatever the input size; repeated rows never
    change a sketch.
    """
    sketch = F.hll_sketch_agg("mid", lg_k)
    return (_valid(logs).groupBy(log_date("ts", tz).alias("logDate"))
            .agg(F.hll_sketch_estimate(sketch).alias("dau_approx")))


def hourly_new_from_logs(logs: DataFrame, tz: str = "UTC") -> DataFrame:
    """``(logDate, lh, ct)``: device-days per hour of their earliest event in ``tz``."""
    firsts = first_event_per_device_day(logs, tz)
    return (firsts.groupBy("logDate", log_hour("first_ts", tz).alias("lh"))
            .agg(F.count(F.lit(1)).alias("ct")))


DIMENSIONS = ["AREA", "OS", "CH", "VS"]


def daily_by_dimension(dau: DataFrame, dimensions: list[str] = DIMENSIONS) -> DataFrame:
    """``(logDate, dimension, value, dau)``: active devices per date and value of each dimension.

    Every row is expanded into one ``(dimension, value)`` pair per dimension
    and counted in a single aggregate, so all breakdowns share one shuffle. A
    null value is a group of its own.
    """
    pairs = F.array(*[F.struct(F.lit(d.lower()).alias("dimension"), F.col(d).alias("value")) for d in dimensions])
    exploded = dau.select(F.col("LOGDATE").alias("logDate"), F.inline(pairs))
    return exploded.groupBy("logDate", "dimension", "value").agg(F.count(F.lit(1)).alias("dau"))


def retention(dau: DataFrame, lags: list[int] = (1, 7)) -> DataFrame:
    """``(logDate, lag_days, active, retained)``: devices of a date active again ``lag`` days later.

    The table is grouped by device once. A device has one row per date, so its
    list of dates stays short, and each date looks up the later ones in it.
    """
    devices = dau.groupBy("MID").agg(F.collect_list(F.struct("LOGDATE")).alias("_rows"))
    dates = F.col("_rows.LOGDATE")
    asks = F.flatten(F.transform(dates, lambda d: F.array(*[F.struct(
        d.alias("logDate"), F.lit(k).alias("lag_days"),
        (F.col("MID").isNotNull() & F.array_contains(dates, F.date_add(F.try_to_date(d), k).cast("string"))).alias("_back"))
        for k in lags])))
    return devices.select(F.inline(asks)).groupBy("logDate", "lag_days").agg(
        F.count(F.lit(1)).alias("active"), F.count_if("_back").alias("retained"))


def revisions(records: DataFrame) -> DataFrame:
    """``(logDate, as_of, added, dau)``: how each date's active devices grow with every day of arrivals.

    ``records`` has ``mid``, ``logDate`` and ``as_of``, the date of arrival. A
    device counts from the first arrival date that brought a record of it.
    """
    arrivals = records.groupBy("logDate", "mid").agg(F.collect_set("as_of").alias("_days"))
    marked = arrivals.select("logDate", F.inline(F.transform("_days", lambda d: F.struct(
        d.alias("as_of"), (d == F.array_min("_days")).alias("_first")))))
    daily = marked.groupBy("logDate", "as_of").agg(F.count_if("_first").alias("added"))
    return daily.withColumn("dau", F.sum("added").over(Window.partitionBy("logDate").orderBy("as_of")))


def daily_sketches(logs: DataFrame, tz: str = "UTC", lg_k: int = HLL_LG_K) -> DataFrame:
    """``(logDate, sketch)``: one mergeable HLL sketch of the devices of each day.

    Stored once, the sketches answer distinct-device questions over any set of
    days (weeks, months, rolling windows) by merging, without rereading logs.
    """
    return (_valid(logs).groupBy(log_date("ts", tz).alias("logDate"))
            .agg(F.hll_sketch_agg("mid", lg_k).alias("sketch")))


def weekly_from_sketches(sketches: DataFrame) -> DataFrame:
    """``(week_start, days, dau_approx)``: approximate distinct devices per ISO week (Monday start).

    Days whose text is not a date form no week.
    """
    day = F.try_to_date("logDate")
    weeks = sketches.where(day.isNotNull()).withColumn("week_start", F.date_trunc("week", day).cast("date"))
    return weeks.groupBy(F.col("week_start").cast("string").alias("week_start")).agg(
        F.count(F.lit(1)).alias("days"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias("dau_approx"))


def rolling_active(dau: DataFrame, days: int = 7) -> DataFrame:
    """``(logDate, active)``: distinct devices active in the ``days`` days ending on each stored date.

    A stored row counts towards its own date and the ``days - 1`` dates after
    it. The table is grouped by device once; each device then names its distinct
    target dates, which are counted without another shuffle of the rows. Only
    stored dates are reported. Rows whose date text is not a date count for no
    window.
    """
    day = F.try_to_date("LOGDATE")
    devices = dau.where(day.isNotNull() & F.col("MID").isNotNull()).groupBy("MID").agg(F.collect_set(day).alias("_days"))
    targets = F.array_distinct(F.flatten(F.transform("_days", lambda d: F.sequence(d, F.date_add(d, days - 1)))))
    stored = dau.select(F.col("LOGDATE").alias("logDate")).distinct()
    counts = devices.select(F.explode(targets).alias("_target")).groupBy(
        F.col("_target").cast("string").alias("logDate")).agg(F.count(F.lit(1)).alias("active"))
    return stored.join(counts, "logDate", "left").select(
        "logDate", F.coalesce("active", F.lit(0)).cast("bigint").alias("active"))


def weekly_active(dau: DataFrame) -> DataFrame:
    """``(week_start, active)``: distinct devices per ISO week (Monday start), exact."""
    day = F.try_to_date("LOGDATE")
    week = F.date_trunc("week", day).cast("date").cast("string")
    return (dau.where(day.isNotNull()).groupBy(week.alias("week_start"))
            .agg(F.countDistinct("MID").alias("active")))


def monthly_new_with_retention(dau: DataFrame, window_days: int = 30) -> DataFrame:
    """``(month, new_devices, retained)``: devices first seen in each month, and those active again soon.

    A device's first date is its smallest ``LOGDATE``; it is retained when it
    has a row within ``window_days`` days after that date. The month is the
    ``yyyy-MM`` of the first date; first dates that are not dates form no month.
    """
    firsts = first_dates(dau).withColumn("_first", F.try_to_date("first_date")).where(F.col("_first").isNotNull())
    later = (dau.select(F.col("MID").alias("mid"), F.try_to_date("LOGDATE").alias("_day"))
             .join(firsts.select("mid", "_first"), "mid")
             .where((F.col("_day") > F.col("_first")) & (F.col("_day") <= F.date_add("_first", window_days)))
             .select("mid").distinct().withColumn("_back", F.lit(True)))
    flagged = firsts.join(later, "mid", "left")
    return flagged.groupBy(F.date_format("_first", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("new_devices"), F.count_if(F.col("_back").isNotNull()).alias("retained"))
