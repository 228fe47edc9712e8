"""Ingestion jobs: decode raw records, backfill and upsert the DAU table, maintain it.

Each job takes ``(spark, root)`` like the report jobs. Jobs that write take
their output folder from :func:`beaconspark.session.work_dir`, a fresh folder
under the shared ``spark.checkpoint.dir``, and return the written result read
back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconspark.functions.time import log_date
from beaconspark.operators import backfill, reports, seen
from beaconspark.operators.dau_table import repaired
from beaconspark.operators.decode import decode_logs
from beaconspark.session import work_dir
from beaconspark.sources.dated_table import DatedTable
from beaconspark.sources.keyed_table import DauTable
from beaconspark.sources.tables import read_dau, read_table, table_path


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "startup_json")


def _logs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "startup_logs")


def _dau(spark: SparkSession, root: str) -> DataFrame:
    return read_dau(spark, table_path(root, "dau_store"))


def log_decode(spark: SparkSession, root: str) -> DataFrame:
    """Raw JSON start-up records as typed log rows, keyed by record id."""
    return decode_logs(_raw(spark, root), keep=("rec_id",)).valid


def log_decode_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Raw records that cannot become a log row, with their value unchanged."""
    return decode_logs(_raw(spark, root), keep=("rec_id",), reject_keep=("rec_id", "value")).rejected


# Start-up records with their JSON parsed once, the event time checked and the
# device id's presence flagged; the statements below build on it.
PARSED_RECORDS_SQL = """
WITH r AS (SELECT rec_id, value, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM startup_json),
p AS (SELECT rec_id, value, j, json_type(j) AS jt, json_type(j, '$.mid') AS mt, json_type(j, '$.ts') AS tt,
             json_extract_string(j, '$.ts') AS ts_text FROM r),
q AS (SELECT *, CASE WHEN tt IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(ts_text AS BIGINT)
                     WHEN tt = 'VARCHAR' AND regexp_full_match(ts_text, '[0-9]+') THEN TRY_CAST(ts_text AS BIGINT)
                END AS ts_ms,
             coalesce(jt = 'OBJECT' AND mt IS NOT NULL AND mt <> 'NULL', false) AS has_mid FROM p)
"""

LOG_DECODE_SQL = PARSED_RECORDS_SQL + """
SELECT rec_id, json_extract_string(j, '$.mid') AS mid, json_extract_string(j, '$.uid') AS uid,
       json_extract_string(j, '$.appid') AS appid, json_extract_string(j, '$.area') AS area,
       json_extract_string(j, '$.os') AS os, json_extract_string(j, '$.ch') AS ch,
       json_extract_string(j, '$.type') AS type, json_extract_string(j, '$.vs') AS vs,
       strftime(epoch_ms(ts_ms), '%Y-%m-%d') AS logDate, strftime(epoch_ms(ts_ms), '%H') AS logHour, ts_ms AS ts
FROM q WHERE has_mid AND ts_ms IS NOT NULL
"""

LOG_DECODE_REJECTS_SQL = PARSED_RECORDS_SQL + """
SELECT rec_id, value FROM q WHERE NOT (has_mid AND ts_ms IS NOT NULL)
"""


def dau_batch_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Load landed logs in one batch and add the device-days the DAU table lacks.

    Each run writes the stored table and the missing device-days to a fresh
    date-partitioned folder, with the rejects and the additions to the seen set
    beside them. The result therefore follows the inputs as they are now, and a
    run that died half-way leaves nothing that the next one builds on.
    """
    folder = work_dir(spark, "dau_batch_backfill")
    table = DauTable(f"{folder}/table")
    table.seed(spark, _dau(spark, root))
    backfill.backfill_append(spark, _logs(spark, root), table, folder)
    return table.read(spark)


_FIRST_UPPER = """
SELECT mid AS MID, uid AS UID, appid AS APPID, area AS AREA, os AS OS, ch AS CH, type AS TYPE, vs AS VS,
       logDate AS LOGDATE, logHour AS LOGHOUR, ts AS TS FROM (
  SELECT *, row_number() OVER (PARTITION BY mid, logDate ORDER BY ts, uid NULLS LAST, appid NULLS LAST,
         area NULLS LAST, os NULLS LAST, ch NULLS LAST, type NULLS LAST, vs NULLS LAST) AS rn
  FROM (SELECT mid, uid, appid, area, os, ch, type, vs, strftime(epoch_ms(ts), '%Y-%m-%d') AS logDate,
               strftime(epoch_ms(ts), '%H') AS logHour, ts
        FROM startup_logs WHERE mid IS NOT NULL AND ts IS NOT NULL))
WHERE rn = 1
"""

DAU_BATCH_BACKFILL_SQL = f"""
SELECT * FROM dau_store
UNION ALL
SELECT f.* FROM ({_FIRST_UPPER}) f ANTI JOIN dau_store d ON d.MID = f.MID AND d.LOGDATE = f.LOGDATE
"""


def backfill_date_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per event date: valid landed rows, and device-days the backfill adds."""
    return backfill.date_counts(_logs(spark, root), _dau(spark, root))


BACKFILL_DATE_COUNTS_SQL = """
WITH v AS (SELECT mid, strftime(epoch_ms(ts), '%Y-%m-%d') AS logDate FROM startup_logs
           WHERE mid IS NOT NULL AND ts IS NOT NULL)
SELECT logDate, count(*) AS n_in,
       count(DISTINCT mid) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dau_store d WHERE d.MID = v.mid AND d.LOGDATE = v.logDate)) AS n_new
FROM v GROUP BY logDate
"""


def dau_table_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Upsert each device-day's earliest landed row into the DAU table.

    Only the dates of the landed logs are written again.
    """
    table = DatedTable(work_dir(spark, "dau_table_upsert"))
    table.upsert(spark, _dau(spark, root))
    table.upsert(spark, backfill.backfill_candidates(_logs(spark, root)))
    return table.read(spark)


DAU_TABLE_UPSERT_SQL = f"""
SELECT * FROM ({_FIRST_UPPER})
UNION ALL
SELECT d.* FROM dau_store d ANTI JOIN ({_FIRST_UPPER}) f ON d.MID = f.MID AND d.LOGDATE = f.LOGDATE
"""


def dau_store_compact(spark: SparkSession, root: str, table: str = "dau_compacted") -> DataFrame:
    """Rewrite the DAU table into few files per date and swap it in atomically."""
    location = work_dir(spark, "dau_store_compact") + "/table"
    return backfill.swap_table(spark, table, _dau(spark, root), location).select(*_dau(spark, root).columns)


DAU_STORE_COMPACT_SQL = "SELECT * FROM dau_store"


def dau_store_repair(spark: SparkSession, root: str, table: str = "dau_repaired") -> DataFrame:
    """Derive date and hour from the event time again, one row per device-day, and swap the result in."""
    location = work_dir(spark, "dau_store_repair") + "/table"
    dau = _dau(spark, root)
    return backfill.swap_table(spark, table, repaired(dau), location).select(*dau.columns)


DAU_STORE_REPAIR_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY MID, LOGDATE ORDER BY TS, UID NULLS LAST, APPID NULLS LAST, AREA NULLS LAST,
                               OS NULLS LAST, CH NULLS LAST, TYPE NULLS LAST, VS NULLS LAST) AS rn
  FROM (SELECT MID, UID, APPID, AREA, OS, CH, TYPE, VS, coalesce(strftime(epoch_ms(TS), '%Y-%m-%d'), LOGDATE) AS LOGDATE,
               coalesce(strftime(epoch_ms(TS), '%H'), LOGHOUR) AS LOGHOUR, TS FROM dau_store))
WHERE rn = 1
"""


def dau_revisions(spark: SparkSession, root: str) -> DataFrame:
    """How each event date's active devices grow with every day of arrivals."""
    valid = decode_logs(_raw(spark, root), keep=("arrived",)).valid
    return reports.revisions(valid.select("mid", "logDate", log_date(F.unix_millis("arrived")).alias("as_of")))


DAU_REVISIONS_SQL = PARSED_RECORDS_SQL + """
, v AS (SELECT DISTINCT strftime(epoch_ms(ts_ms), '%Y-%m-%d') AS logDate, json_extract_string(j, '$.mid') AS mid,
               strftime(s.arrived, '%Y-%m-%d') AS as_of
        FROM q JOIN startup_json s USING (rec_id) WHERE has_mid AND ts_ms IS NOT NULL),
f AS (SELECT logDate, mid, min(as_of) AS as_of FROM v GROUP BY ALL),
g AS (SELECT d.logDate, d.as_of, count(f.mid) AS added
      FROM (SELECT DISTINCT logDate, as_of FROM v) d LEFT JOIN f USING (logDate, as_of) GROUP BY ALL)
SELECT logDate, as_of, added, CAST(sum(added) OVER (PARTITION BY logDate ORDER BY as_of) AS BIGINT) AS dau FROM g
"""


def seen_set_rebuild(spark: SparkSession, root: str, table: str = "seen_rebuilt") -> DataFrame:
    """Rebuild the per-day seen set from the DAU table and replace it as one unit."""
    location = work_dir(spark, "seen_set_rebuild") + "/seen"
    rebuilt = seen.rebuild_from_table(_dau(spark, root))
    return backfill.swap_table(spark, table, rebuilt, location, partition_col=None)


SEEN_SET_REBUILD_SQL = "SELECT DISTINCT 'DAU:' || LOGDATE AS set_key, LOGDATE AS logDate, MID AS mid FROM dau_store"
