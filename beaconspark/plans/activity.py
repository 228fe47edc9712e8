"""Device-activity jobs over a folder of tables.

Each job takes ``(spark, root)``, where ``root`` holds ``startup_logs``,
``dau_store`` and ``seen_devices`` as ``<name>.parquet``, and returns a
DataFrame. Report dates and time zones are keyword arguments.

Beside a job, ``*_SQL`` constants state the same result in DuckDB SQL over
views named after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconspark.functions.time import with_date_hour
from beaconspark.operators import dau_table, dedup, reports, seen, users
from beaconspark.operators.date_spans import DeviceDates
from beaconspark.session import work_dir
from beaconspark.sources.tables import read_dau, read_table, table_path

REPORT_DATE = "2026-03-01"
BUSINESS_TZ = "Asia/Shanghai"


def _logs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "startup_logs")


def _dau(spark: SparkSession, root: str) -> DataFrame:
    return read_dau(spark, table_path(root, "dau_store"))


def _seen(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "seen_devices")


# --- reports over the stored DAU table -------------------------------------

def dau_total(spark: SparkSession, root: str, date: str = REPORT_DATE) -> DataFrame:
    """Active devices on one date: its row count in the DAU table."""
    return reports.dau_total(_dau(spark, root), date)


DAU_TOTAL_SQL = f"SELECT count(*) AS dau FROM dau_store WHERE LOGDATE = '{REPORT_DATE}'"


def dau_hourly(spark: SparkSession, root: str, date: str = REPORT_DATE) -> DataFrame:
    """One date's DAU rows counted by stored hour of first activity."""
    return reports.dau_hourly(_dau(spark, root), date)


DAU_HOURLY_SQL = (f"SELECT LOGHOUR AS lh, count(*) AS ct FROM dau_store "
                  f"WHERE LOGDATE = '{REPORT_DATE}' GROUP BY LOGHOUR")


def dau_hourly_map(spark: SparkSession, root: str, date: str = REPORT_DATE) -> DataFrame:
    """One date's hourly counts folded into an hour-to-count map."""
    return reports.dau_hourly_map(_dau(spark, root), date)


DAU_HOURLY_MAP_SQL = f"""
SELECT '{REPORT_DATE}' AS logDate,
       map_from_entries(coalesce(list(struct_pack(k := lh, v := ct)), []::STRUCT(k VARCHAR, v BIGINT)[])) AS hours
FROM ({DAU_HOURLY_SQL})
"""


def new_devices(spark: SparkSession, root: str, date: str = REPORT_DATE) -> DataFrame:
    """Devices whose first date in the DAU table is the given date."""
    return reports.new_devices(_dau(spark, root), date)


NEW_DEVICES_SQL = (f"SELECT count(*) FILTER (WHERE first_date = '{REPORT_DATE}') AS new_mid "
                   f"FROM (SELECT MID, min(LOGDATE) AS first_date FROM dau_store GROUP BY MID)")


def realtime_totals(spark: SparkSession, root: str, date: str = REPORT_DATE) -> DataFrame:
    """The dashboard's two labelled metric rows for one date."""
    return reports.realtime_totals(_dau(spark, root), date)


REALTIME_TOTALS_SQL = f"""
SELECT 'dau' AS id, '新增日活' AS name, (SELECT count(*) FROM dau_store WHERE LOGDATE = '{REPORT_DATE}') AS value
UNION ALL
SELECT 'new_mid', '新增设备', ({NEW_DEVICES_SQL})
"""


def realtime_totals_json(spark: SparkSession, root: str, date: str = REPORT_DATE) -> DataFrame:
    """The dashboard payload for one date as one JSON array text."""
    return reports.totals_json(_dau(spark, root), date)


REALTIME_TOTALS_JSON_SQL = f"""
SELECT '[{{"id":"dau","name":"新增日活","value":' || d || '}},{{"id":"new_mid","name":"新增设备","value":' || n || '}}]' AS json
FROM (SELECT (SELECT count(*) FROM dau_store WHERE LOGDATE = '{REPORT_DATE}') AS d, ({NEW_DEVICES_SQL}) AS n)
"""


def dau_daily_series(spark: SparkSession, root: str) -> DataFrame:
    """Daily active devices for every date of the DAU table."""
    return reports.daily_series(_dau(spark, root))


DAU_DAILY_SERIES_SQL = "SELECT LOGDATE AS logDate, count(*) AS dau FROM dau_store GROUP BY LOGDATE"


def new_devices_daily(spark: SparkSession, root: str) -> DataFrame:
    """New devices for every date of the DAU table."""
    return reports.new_devices_daily(_dau(spark, root))


NEW_DEVICES_DAILY_SQL = """
SELECT d.logDate, coalesce(f.n, 0) AS new_mid
FROM (SELECT DISTINCT LOGDATE AS logDate FROM dau_store) d
LEFT JOIN (SELECT first_date, count(*) AS n FROM (SELECT MID, min(LOGDATE) AS first_date FROM dau_store GROUP BY MID)
           GROUP BY first_date) f ON f.first_date = d.logDate
"""


def device_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """Each device's first active date and number of active dates."""
    return reports.first_dates(_dau(spark, root))


DEVICE_FIRST_SEEN_SQL = "SELECT MID AS mid, min(LOGDATE) AS first_date, count(*) AS days FROM dau_store GROUP BY MID"


# --- reports straight from landed logs -------------------------------------

_VALID = "mid IS NOT NULL AND ts IS NOT NULL"
_DATE = "strftime(epoch_ms(ts), '%Y-%m-%d')"
_HOUR = "strftime(epoch_ms(ts), '%H')"


def dau_daily_from_logs(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct devices per UTC date from landed logs."""
    return reports.daily_from_logs(_logs(spark, root))


DAU_DAILY_FROM_LOGS_SQL = (f"SELECT {_DATE} AS logDate, count(DISTINCT mid) AS dau FROM startup_logs "
                           f"WHERE {_VALID} GROUP BY 1")


def dau_approx_daily(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct devices per UTC date from HLL sketches."""
    return reports.approx_daily(_logs(spark, root))


def dau_hourly_all_dates(spark: SparkSession, root: str) -> DataFrame:
    """Newly active devices in every UTC hour of every date, from landed logs."""
    return reports.hourly_new_from_logs(_logs(spark, root))


DAU_HOURLY_ALL_DATES_SQL = f"""
SELECT strftime(epoch_ms(first_ts), '%Y-%m-%d') AS logDate, strftime(epoch_ms(first_ts), '%H') AS lh, count(*) AS ct
FROM (SELECT mid, {_DATE} AS d, min(ts) AS first_ts FROM startup_logs WHERE {_VALID} GROUP BY mid, d)
GROUP BY 1, 2
"""


def dau_hourly_local_tz(spark: SparkSession, root: str, tz: str = BUSINESS_TZ) -> DataFrame:
    """Hourly newly active devices with days and hours in a business time zone."""
    return reports.hourly_new_from_logs(_logs(spark, root), tz)


# Asia/Shanghai keeps UTC+8 all year.
DAU_HOURLY_LOCAL_TZ_SQL = """
SELECT strftime(epoch_ms(first_ts) + INTERVAL 8 HOUR, '%Y-%m-%d') AS logDate,
       strftime(epoch_ms(first_ts) + INTERVAL 8 HOUR, '%H') AS lh, count(*) AS ct
FROM (SELECT mid, strftime(epoch_ms(ts) + INTERVAL 8 HOUR, '%Y-%m-%d') AS d, min(ts) AS first_ts
      FROM startup_logs WHERE mid IS NOT NULL AND ts IS NOT NULL GROUP BY mid, d)
GROUP BY 1, 2
"""


def first_per_device_day(spark: SparkSession, root: str) -> DataFrame:
    """Each device's earliest landed row per UTC day, the whole row."""
    return dedup.first_per_device_day(_logs(spark, root))


_FIRST_ROWS = f"""
SELECT mid, uid, appid, area, os, ch, type, vs, logDate, logHour, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY mid, logDate ORDER BY ts, uid NULLS LAST, appid NULLS LAST,
         area NULLS LAST, os NULLS LAST, ch NULLS LAST, type NULLS LAST, vs NULLS LAST) AS rn
  FROM (SELECT mid, uid, appid, area, os, ch, type, vs, {_DATE} AS logDate, {_HOUR} AS logHour, ts
        FROM startup_logs WHERE {_VALID}))
WHERE rn = 1
"""
FIRST_PER_DEVICE_DAY_SQL = _FIRST_ROWS


def log_date_hour(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    """Each landed row's date and hour strings derived from its event time."""
    logs = _logs(spark, root).where("ts IS NOT NULL").select("mid", "ts")
    return with_date_hour(logs, tz)


LOG_DATE_HOUR_SQL = f"SELECT mid, ts, {_DATE} AS logDate, {_HOUR} AS logHour FROM startup_logs WHERE ts IS NOT NULL"


def dau_projection(spark: SparkSession, root: str) -> DataFrame:
    """The eleven log fields mapped, in order, to the DAU table's columns."""
    return dau_table.to_dau_columns(_logs(spark, root))


DAU_PROJECTION_SQL = ("SELECT mid AS MID, uid AS UID, appid AS APPID, area AS AREA, os AS OS, ch AS CH, "
                      "type AS TYPE, vs AS VS, logDate AS LOGDATE, logHour AS LOGHOUR, ts AS TS FROM startup_logs")


# --- the stored table ------------------------------------------------------

def dau_table_scan(spark: SparkSession, root: str) -> DataFrame:
    """The stored DAU table read with its declared schema."""
    return _dau(spark, root)


DAU_TABLE_SCAN_SQL = "SELECT * FROM dau_store"


def dau_date_filter(spark: SparkSession, root: str, date: str = REPORT_DATE) -> DataFrame:
    """The stored DAU rows of one date."""
    return dau_table.on_date(_dau(spark, root), date)


DAU_DATE_FILTER_SQL = f"SELECT * FROM dau_store WHERE LOGDATE = '{REPORT_DATE}'"


def dau_store_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows whose date or hour disagrees with their event time."""
    return dau_table.audit(_dau(spark, root))


DAU_STORE_AUDIT_SQL = """
SELECT MID, LOGDATE, LOGHOUR, TS, expected_date, expected_hour FROM (
  SELECT *, strftime(epoch_ms(TS), '%Y-%m-%d') AS expected_date, strftime(epoch_ms(TS), '%H') AS expected_hour
  FROM dau_store)
WHERE LOGDATE IS DISTINCT FROM expected_date OR LOGHOUR IS DISTINCT FROM expected_hour
"""


# --- the seen set ----------------------------------------------------------

_SEEN_PAIRS = "SELECT substr(set_key, instr(set_key, ':') + 1) AS logDate, member AS mid FROM seen_devices"


def seen_set_add(spark: SparkSession, root: str) -> DataFrame:
    """Add each landed row's device to its day's seen set."""
    logs = dedup.valid_logs(_logs(spark, root))
    return seen.add_seen(seen.seen_pairs(_seen(spark, root)), logs)


SEEN_SET_ADD_SQL = f"""
{_SEEN_PAIRS}
UNION
SELECT {_DATE} AS logDate, mid FROM startup_logs WHERE {_VALID}
"""


def seen_set_members(spark: SparkSession, root: str, date: str = "2026-03-03") -> DataFrame:
    """Devices in one day's seen set."""
    return seen.seen_on(_seen(spark, root), date)


SEEN_SET_MEMBERS_SQL = "SELECT member AS mid FROM seen_devices WHERE set_key = 'DAU:2026-03-03'"


def unseen_anti_join(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows whose device is not yet in the seen set of the row's own date."""
    logs = dedup.valid_logs(_logs(spark, root))
    return seen.drop_seen(logs, seen.seen_pairs(_seen(spark, root))).select(*dedup.LOG_FIELDS)


_VALID_LOGS = (f"SELECT mid, uid, appid, area, os, ch, type, vs, {_DATE} AS logDate, {_HOUR} AS logHour, ts "
               f"FROM startup_logs WHERE {_VALID}")
UNSEEN_ANTI_JOIN_SQL = f"""
SELECT l.* FROM ({_VALID_LOGS}) l
WHERE NOT EXISTS (SELECT 1 FROM ({_SEEN_PAIRS}) s WHERE s.logDate = l.logDate AND s.mid = l.mid)
"""


def unseen_broadcast_anti_join(spark: SparkSession, root: str, date: str = "2026-03-02") -> DataFrame:
    """Landed rows whose device is not in one given day's seen set."""
    logs = dedup.valid_logs(_logs(spark, root))
    return seen.drop_seen_on(logs, _seen(spark, root), date).select(*dedup.LOG_FIELDS)


UNSEEN_BROADCAST_ANTI_JOIN_SQL = f"""
SELECT l.* FROM ({_VALID_LOGS}) l
WHERE l.mid NOT IN (SELECT member FROM seen_devices WHERE set_key = 'DAU:2026-03-02')
"""


def seen_store_drift(spark: SparkSession, root: str) -> DataFrame:
    """Device-days recorded in only one of the seen set and the DAU table."""
    table_pairs = _dau(spark, root).selectExpr("LOGDATE AS logDate", "MID AS mid")
    return seen.drift(seen.seen_pairs(_seen(spark, root)), table_pairs)


SEEN_STORE_DRIFT_SQL = f"""
(SELECT logDate, mid, 'seen_only' AS side FROM (({_SEEN_PAIRS}) EXCEPT (SELECT LOGDATE, MID FROM dau_store)))
UNION ALL
(SELECT logDate, mid, 'table_only' FROM ((SELECT LOGDATE AS logDate, MID AS mid FROM dau_store) EXCEPT ({_SEEN_PAIRS})))
"""


# --- breakdowns over the stored table --------------------------------------

def dau_by_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Daily active devices broken down by area, os, channel and app version."""
    return reports.daily_by_dimension(_dau(spark, root))


DAU_BY_DIMENSION_SQL = """
SELECT LOGDATE AS logDate, 'area' AS dimension, AREA AS value, count(*) AS dau FROM dau_store GROUP BY 1, 3
UNION ALL SELECT LOGDATE, 'os', OS, count(*) FROM dau_store GROUP BY 1, 3
UNION ALL SELECT LOGDATE, 'ch', CH, count(*) FROM dau_store GROUP BY 1, 3
UNION ALL SELECT LOGDATE, 'vs', VS, count(*) FROM dau_store GROUP BY 1, 3
"""


def dau_retention(spark: SparkSession, root: str) -> DataFrame:
    """Devices of each date that are active again one and seven days later."""
    return reports.retention(_dau(spark, root))


DAU_RETENTION_SQL = """
SELECT a.LOGDATE AS logDate, l.lag_days, count(*) AS active, count(b.MID) AS retained
FROM dau_store a CROSS JOIN (VALUES (1), (7)) l(lag_days)
LEFT JOIN dau_store b ON b.MID = a.MID
     AND b.LOGDATE = strftime(CAST(a.LOGDATE AS DATE) + l.lag_days, '%Y-%m-%d')
GROUP BY 1, 2
"""


def dau_approx_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct devices per ISO week, merged from daily HLL sketches of the landed logs."""
    return reports.weekly_from_sketches(reports.daily_sketches(_logs(spark, root)))


def dau_rolling_7d(spark: SparkSession, root: str) -> DataFrame:
    """Distinct devices active in the seven days ending on each stored date."""
    return reports.rolling_active(_dau(spark, root), 7)


DAU_ROLLING_7D_SQL = """
SELECT d.logDate, count(DISTINCT s.MID) AS active
FROM (SELECT DISTINCT LOGDATE AS logDate FROM dau_store) d
LEFT JOIN dau_store s ON TRY_CAST(s.LOGDATE AS DATE) BETWEEN TRY_CAST(d.logDate AS DATE) - 6 AND TRY_CAST(d.logDate AS DATE)
GROUP BY d.logDate
"""


def dau_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct devices per ISO week of the DAU table."""
    return reports.weekly_active(_dau(spark, root))


DAU_WEEKLY_SQL = """
SELECT strftime(date_trunc('week', TRY_CAST(LOGDATE AS DATE)), '%Y-%m-%d') AS week_start, count(DISTINCT MID) AS active
FROM dau_store WHERE TRY_CAST(LOGDATE AS DATE) IS NOT NULL GROUP BY 1
"""


def dau_monthly_new(spark: SparkSession, root: str) -> DataFrame:
    """Devices first seen in each month of the DAU table, and those active again within 30 days."""
    return reports.monthly_new_with_retention(_dau(spark, root), 30)


DAU_MONTHLY_NEW_SQL = """
WITH f AS (SELECT MID, TRY_CAST(min(LOGDATE) AS DATE) AS first_day FROM dau_store GROUP BY MID),
b AS (SELECT DISTINCT f.MID FROM f JOIN dau_store d ON d.MID = f.MID
      WHERE TRY_CAST(d.LOGDATE AS DATE) > f.first_day AND TRY_CAST(d.LOGDATE AS DATE) <= f.first_day + 30)
SELECT strftime(f.first_day, '%Y-%m') AS month, count(*) AS new_devices, count(b.MID) AS retained
FROM f LEFT JOIN b ON b.MID = f.MID WHERE f.first_day IS NOT NULL GROUP BY 1
"""


def dau_date_spans(spark: SparkSession, root: str) -> DataFrame:
    """Exact active and new devices between any two dates, from results kept per date.

    The stored table is loaded first and the landed logs after it, as late and
    new device-days.
    """
    kept = DeviceDates(work_dir(spark, "dau_date_spans"))
    kept.add(spark, _dau(spark, root).select(F.col("MID").alias("mid"), F.col("LOGDATE").alias("date")))
    kept.add(spark, dedup.valid_logs(_logs(spark, root)).select("mid", F.col("logDate").alias("date")))
    return kept.spans(spark)


DAU_DATE_SPANS_SQL = """
WITH k AS (SELECT LOGDATE AS d, MID FROM dau_store
           UNION SELECT strftime(epoch_ms(ts), '%Y-%m-%d'), mid FROM startup_logs WHERE mid IS NOT NULL AND ts IS NOT NULL),
dates AS (SELECT DISTINCT d FROM k), f AS (SELECT MID, min(d) AS first_date FROM k GROUP BY MID)
SELECT a.d AS from_date, b.d AS to_date, count(DISTINCT k.MID) AS devices,
       count(DISTINCT k.MID) FILTER (WHERE f.first_date >= a.d) AS new_devices
FROM dates a JOIN dates b ON a.d <= b.d JOIN k ON k.d BETWEEN a.d AND b.d JOIN f ON f.MID = k.MID
GROUP BY 1, 2
"""


def dau_users_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily active users beside daily active devices, from the landed logs."""
    return users.users_daily(dedup.valid_logs(_logs(spark, root)))


DAU_USERS_DAILY_SQL = f"""
WITH v AS (SELECT mid, uid, ts, {_DATE} AS d FROM startup_logs WHERE {_VALID}),
l AS (SELECT mid, ts, min(uid) AS uid FROM v WHERE uid IS NOT NULL GROUP BY mid, ts),
u AS (SELECT v.d, v.mid, coalesce(v.uid, l.uid) AS who FROM v ASOF LEFT JOIN l ON v.mid = l.mid AND v.ts >= l.ts)
SELECT d AS logDate, count(DISTINCT mid) AS devices, count(DISTINCT who) AS users,
       count(DISTINCT mid) - count(DISTINCT mid) FILTER (WHERE who IS NOT NULL) AS anonymous
FROM u GROUP BY d
"""
