"""Streaming jobs over a folder of tables, each run to the end of its input.

``startup_json`` (the start-up topic) and ``movie_actions`` (index requests)
are read as file streams with their declared schemas; in production the same
jobs read a Kafka topic (:func:`beaconspark.sources.stream.read_log_stream`)
with a processing-time trigger. Here each job drains the available input with
``availableNow``, then returns the table it keeps, read back from its folder
under ``spark.checkpoint.dir``.

Each job is a deployment keyed by its source folder: the first call seeds its
table and drains the input; later calls resume from the checkpoint, process
whatever arrived since, and read the outputs. The DAU job's monitoring views
(batch counts, previews, daily and hourly counts) read the same deployment
that ``dau_stream_job`` advances, as they would beside a running job.
"""

from __future__ import annotations

import time
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconspark.operators import reports, seen
from beaconspark.plans.ingest import LOG_DECODE_SQL, PARSED_RECORDS_SQL
from beaconspark.plans.movies import DOC_UPSERT_JSON_SQL
from beaconspark.plans.search import DUCK_TOKEN_PATTERN
from beaconspark.schemas import MOVIE_ACTION, ORDER, SEEN_STORED, TOPIC_RECORD
from beaconspark.session import deployment_dir
from beaconspark.sources.batch_folders import batch_underway, checkpoint_has_progress
from beaconspark.sources.stream import SMALL_ROW_GROUPS, is_folder, read_log_stream, read_table_stream
from beaconspark.sources.tables import read_dau, read_table, table_path
from beaconspark.streaming import dau_job, state_dedup
from beaconspark.streaming.doc_stream import (CollectionStream, start_collection_stream, start_record_copy,
                                             start_reject_stream)
from beaconspark.streaming.first_dates import FirstDateStream, new_devices_per_date, start_first_date_stream
from beaconspark.streaming.log_landing import LogLanding, start_log_landing
from beaconspark.streaming.order_days import OrderDays, start_order_days
from beaconspark.streaming.seen_stream import SeenSetStream, start_seen_stream
from beaconspark.streaming.title_stream import TitleStream, start_title_stream

DRAIN = {"availableNow": True}


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table_stream(spark, root, "startup_json", TOPIC_RECORD)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def run_dau_job(spark: SparkSession, root: str) -> dau_job.DauStreamPaths:
    """Advance the DAU stream job over ``startup_json``, which started from ``dau_store``."""
    paths = dau_job.DauStreamPaths(deployment_dir(spark, "dau_stream", root))
    base = read_dau(spark, table_path(root, "dau_store"))
    _run(dau_job.start_dau_stream(_records(spark, root), paths, base=base, trigger=DRAIN))
    return paths


def startup_stream_read(spark: SparkSession, root: str) -> DataFrame:
    """Every record's id and value text as delivered by the stream, nothing dropped."""
    out = deployment_dir(spark, "startup_stream_read", root)
    _run(start_record_copy(_records(spark, root), f"{out}/records", f"{out}/checkpoint", DRAIN))
    return spark.read.parquet(f"{out}/records")


STARTUP_STREAM_READ_SQL = "SELECT rec_id, value FROM startup_json"


def stream_decode_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Undecodable records quarantined continuously into their own folder."""
    out = deployment_dir(spark, "stream_decode_rejects", root)
    _run(start_reject_stream(_records(spark, root), f"{out}/rejects", f"{out}/checkpoint", DRAIN))
    return spark.read.parquet(f"{out}/rejects")


def stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One decoded row per device per event day across all batches, however late.

    The dedup state lives in Spark's state store, so a batch's cost follows the
    batch rather than everything stored so far.
    """
    out = deployment_dir(spark, "stream_dedup", root)
    _run(state_dedup.start_state_dedup(_records(spark, root), f"{out}/table", f"{out}/checkpoint", trigger=DRAIN))
    return state_dedup.read_dedup_table(spark, f"{out}/table")


def dau_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """The stored DAU table after the stream job has consumed the topic."""
    return dau_job.read_table(spark, run_dau_job(spark, root))


def dau_live_dashboard(spark: SparkSession, root: str, date: str = "2026-03-02") -> DataFrame:
    """The dashboard of one date from the table that the stream job keeps: totals as JSON, and hourly counts."""
    table = dau_job.read_table(spark, run_dau_job(spark, root))
    return reports.dau_hourly_map(table, date).select(
        "logDate", reports.totals_json(table, date).scalar().alias("json"), "hours")


# Active and new devices of the dashboard's date; which hour a device counts in may depend on batching.
LIVE_TOTALS_SQL = PARSED_RECORDS_SQL + """
, keys AS (SELECT MID, LOGDATE FROM dau_store
           UNION SELECT json_extract_string(j, '$.mid'), strftime(epoch_ms(ts_ms), '%Y-%m-%d') FROM q
           WHERE has_mid AND ts_ms IS NOT NULL)
SELECT count(*) FILTER (WHERE active), count(*) FILTER (WHERE first_date = '2026-03-02')
FROM (SELECT MID, min(LOGDATE) AS first_date, bool_or(LOGDATE = '2026-03-02') AS active FROM keys GROUP BY MID)
"""


def _arrivals(spark: SparkSession, root: str, out: str, files: int = 4) -> DataFrame:
    """The topic as a stream of several files in the order of arrival, one file per micro-batch.

    The files are written once for a deployment.
    """
    landing = f"{out}/arrivals"
    if not is_folder(spark, f"{landing}/done"):
        records = read_table(spark, root, "startup_json", TOPIC_RECORD)
        records.repartitionByRange(files, "arrived").write.options(**SMALL_ROW_GROUPS).mode("overwrite").parquet(f"{landing}/records")
        spark.range(0).write.parquet(f"{landing}/done")
    return read_log_stream(spark, "parquet", f"{landing}/records", max_files_per_trigger=1, schema=TOPIC_RECORD)


def _stop_after_a_batch(spark: SparkSession, query, checkpoint: str) -> None:
    """Stop a running query once it has committed a batch, wherever it is in the next one.

    The next one is planned by then. A stop while Spark plans it would join its
    file with the one after it, which may keep another record of a device-day.
    Without more input, the job reports a trigger without rows after some seconds.
    """
    while query.isActive:
        rows = [p["numInputRows"] for p in query.recentProgress]
        if any(rows) and (batch_underway(spark, checkpoint) or not rows[-1]):
            break
        time.sleep(0.1)
    query.stop()
    if query.exception():
        raise query.exception()


def _interrupted_job(spark: SparkSession, root: str, job: str, between=None) -> dau_job.DauStreamPaths:
    """Run the DAU job, stop it with input left, call ``between``, and resume it to the end of its input."""
    paths = dau_job.DauStreamPaths(deployment_dir(spark, job, root))
    records, base = _arrivals(spark, root, paths.root), read_dau(spark, table_path(root, "dau_store"))
    if not checkpoint_has_progress(spark, paths.checkpoint):
        query = dau_job.start_dau_stream(records, paths, base=base, trigger={"processingTime": "0 seconds"})
        _stop_after_a_batch(spark, query, paths.checkpoint)
    if between:
        between(spark, paths)
    _run(dau_job.start_dau_stream(records, paths, trigger=DRAIN))
    return paths


def stream_resume(spark: SparkSession, root: str) -> DataFrame:
    """The DAU table after the job was stopped with input left and resumed; a fresh start on it is refused."""
    paths = _interrupted_job(spark, root, "stream_resume")
    fresh = dau_job.DauStreamPaths(paths.root, checkpoint_dir=paths.root + "-fresh-checkpoint")
    try:
        dau_job.start_dau_stream(_arrivals(spark, root, paths.root), fresh, trigger=DRAIN)
    except dau_job.FreshCheckpointOnStartedTable:
        pass
    else:
        raise RuntimeError("a fresh checkpoint on a started table was not refused")
    return dau_job.read_table(spark, paths)


def dau_stream_compact(spark: SparkSession, root: str) -> DataFrame:
    """The DAU table of a job whose batches were compacted while it had input left, and again at the end."""
    paths = _interrupted_job(spark, root, "dau_stream_compact", dau_job.compact)
    dau_job.compact(spark, paths)
    return dau_job.read_table(spark, paths)


def dau_stream_first_start(spark: SparkSession, root: str, starting: datetime = datetime(2026, 3, 4, tzinfo=UTC)) -> DataFrame:
    """The DAU table of a job first started at ``starting`` on a topic already in use.

    Records that arrived earlier are never read; later ones are, however old
    their event time. A later call reads on from the stored position.
    """
    paths = dau_job.DauStreamPaths(deployment_dir(spark, f"dau_first_start-{starting.timestamp():.0f}", root))
    base = read_dau(spark, table_path(root, "dau_store"))
    _run(dau_job.start_dau_stream(_records(spark, root), paths, base=base, trigger=DRAIN, starting=starting))
    return dau_job.read_table(spark, paths)


# The device-days of the table; which record of a device-day is kept may depend on batching.
FIRST_START_KEYS_SQL = PARSED_RECORDS_SQL + """
SELECT MID, LOGDATE FROM dau_store
UNION SELECT json_extract_string(j, '$.mid'), strftime(epoch_ms(ts_ms), '%Y-%m-%d')
FROM q JOIN startup_json USING (rec_id)
WHERE has_mid AND ts_ms IS NOT NULL AND arrived >= TIMESTAMP '2026-03-04'
"""


def dau_stream_gap_fill(spark: SparkSession, root: str, lost: datetime = datetime(2026, 3, 3, tzinfo=UTC),
                        found: datetime = datetime(2026, 3, 5, tzinfo=UTC)) -> DataFrame:
    """The DAU table of a job that skipped the records between ``lost`` and ``found`` and had them filled in as it went on."""
    paths = dau_job.DauStreamPaths(deployment_dir(spark, f"dau_gap_fill-{lost.timestamp():.0f}-{found.timestamp():.0f}", root))
    skipped = (F.col("arrived") >= F.lit(lost)) & (F.col("arrived") < F.lit(found))
    records, base = _arrivals(spark, root, paths.root), read_dau(spark, table_path(root, "dau_store"))
    query = dau_job.start_dau_stream(records.where(~skipped), paths, base=base, trigger={"processingTime": "0 seconds"})
    try:
        dau_job.fill(read_table(spark, root, "startup_json", TOPIC_RECORD).where(skipped), paths)
        query.processAllAvailable()
    finally:
        query.stop()
    return dau_job.read_table(spark, paths)


def stream_land_logs(spark: SparkSession, root: str) -> DataFrame:
    """The start-up topic as the typed log table of batch jobs, each record once although the topic redelivers."""
    target = LogLanding(deployment_dir(spark, "stream_land_logs", root))
    _run(start_log_landing(_records(spark, root), target, trigger=DRAIN))
    return target.read(spark)


STREAM_LAND_LOGS_SQL = f"""
SELECT l.* EXCLUDE (rec_id) FROM ({LOG_DECODE_SQL}) l
JOIN (SELECT min(rec_id) AS rec_id FROM startup_json WHERE rec_id IN (SELECT rec_id FROM ({LOG_DECODE_SQL})) GROUP BY value)
USING (rec_id)
"""


def order_stream_daily(spark: SparkSession, root: str) -> DataFrame:
    """Orders, amount, buyers and first-time buyers per date, kept current as orders arrive."""
    target = OrderDays(deployment_dir(spark, "order_stream_daily", root))
    _run(start_order_days(read_table_stream(spark, root, "orders", ORDER), target, DRAIN))
    return target.read(spark)


ORDER_STREAM_DAILY_SQL = """
WITH o AS (SELECT strftime(o_orderdate, '%Y-%m-%d') AS d, o_custkey AS c, o_totalprice AS p FROM orders WHERE o_orderdate IS NOT NULL),
f AS (SELECT c, min(d) AS d FROM o WHERE c IS NOT NULL GROUP BY c)
SELECT o.d AS order_date, count(*) AS orders, coalesce(sum(p), 0) AS amount, count(DISTINCT o.c) AS buyers,
       count(DISTINCT f.c) AS new_buyers
FROM o LEFT JOIN f ON f.c = o.c AND f.d = o.d GROUP BY o.d
"""


def stream_batch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows in and rows kept for each micro-batch of the DAU stream job."""
    return dau_job.batch_counts(spark, run_dau_job(spark, root))


def stream_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first decoded rows of each micro-batch, for monitoring."""
    return dau_job.previews(spark, run_dau_job(spark, root))


def stream_dau_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily active devices kept current by the stream job, per event date."""
    return dau_job.daily_dau(spark, run_dau_job(spark, root))


STREAM_DAU_DAILY_SQL = PARSED_RECORDS_SQL + """
SELECT logDate, count(DISTINCT mid) AS dau FROM (
  SELECT LOGDATE AS logDate, MID AS mid FROM dau_store
  UNION ALL
  SELECT strftime(epoch_ms(ts_ms), '%Y-%m-%d'), json_extract_string(j, '$.mid') FROM q
  WHERE has_mid AND ts_ms IS NOT NULL)
GROUP BY logDate
"""


def stream_dau_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Newly active devices per date and hour, kept current by the stream job."""
    return dau_job.hourly_new(spark, run_dau_job(spark, root))


def stream_seen_update(spark: SparkSession, root: str) -> DataFrame:
    """The per-day seen set kept current from the start-up stream."""
    target = SeenSetStream(deployment_dir(spark, "stream_seen_update", root))
    base = seen.seen_pairs(read_table_stream(spark, root, "seen_devices", SEEN_STORED))
    _run(start_seen_stream(_records(spark, root), target, base, trigger=DRAIN))
    return target.read(spark)


STREAM_SEEN_UPDATE_SQL = PARSED_RECORDS_SQL + """
SELECT substr(set_key, instr(set_key, ':') + 1) AS logDate, member AS mid FROM seen_devices
UNION
SELECT strftime(epoch_ms(ts_ms), '%Y-%m-%d'), json_extract_string(j, '$.mid') FROM q WHERE has_mid AND ts_ms IS NOT NULL
"""


def stream_doc_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The movie collection after applying the index-action stream."""
    target = CollectionStream(deployment_dir(spark, "stream_doc_upsert", root))
    actions = read_table_stream(spark, root, "movie_actions", MOVIE_ACTION)
    _run(start_collection_stream(actions, target, read_table(spark, root, "movie_docs"), DRAIN))
    return target.read(spark)


def _titles(spark: SparkSession, root: str) -> TitleStream:
    """Advance the title terms and the title index over the index actions."""
    target = TitleStream(deployment_dir(spark, "stream_titles", root))
    actions = read_table_stream(spark, root, "movie_actions", MOVIE_ACTION)
    _run(start_title_stream(actions, target, read_table(spark, root, "movie_docs"), DRAIN))
    return target


def stream_title_terms(spark: SparkSession, root: str) -> DataFrame:
    """Documents, occurrences and newest year of every title term, kept current by differences."""
    return _titles(spark, root).terms(spark)


def stream_title_index(spark: SparkSession, root: str) -> DataFrame:
    """Every token of the present titles with its documents, kept current as an index."""
    return _titles(spark, root).index(spark)


_TITLES_SQL = f"""
WITH c AS ({DOC_UPSERT_JSON_SQL}),
t AS (SELECT _id, year, regexp_extract_all(lower(movie_name), '{DUCK_TOKEN_PATTERN}') AS tk FROM c WHERE movie_name IS NOT NULL),
u AS (SELECT _id, year, len(tk) AS n, unnest(tk) AS token FROM t)
"""
STREAM_TITLE_INDEX_SQL = _TITLES_SQL + "SELECT token, _id, count(*) AS tf, any_value(n) AS title_tokens FROM u GROUP BY token, _id"
STREAM_TITLE_TERMS_SQL = _TITLES_SQL + """
SELECT token, count(DISTINCT _id), count(*), CAST(max(year) AS DOUBLE) FROM u GROUP BY token
UNION ALL
SELECT '', count(DISTINCT _id), count(*), CAST(max(year) AS DOUBLE) FROM u HAVING count(*) > 0
"""


def stream_new_devices_daily(spark: SparkSession, root: str) -> DataFrame:
    """New devices per date kept current from the start-up stream, starting from ``dau_store``.

    Dates of the DAU job's table without a new device report 0.
    """
    target = FirstDateStream(deployment_dir(spark, "stream_first_dates", root))
    base = read_dau(spark, table_path(root, "dau_store"))
    _run(start_first_date_stream(_records(spark, root), target, base, trigger=DRAIN))
    counts = new_devices_per_date(target.read(spark))
    dates = dau_job.daily_dau(spark, run_dau_job(spark, root)).select("logDate")
    return (dates.join(counts, "logDate", "full_outer")
            .select("logDate", F.coalesce("new_mid", F.lit(0)).cast("bigint").alias("new_mid")))


STREAM_NEW_DEVICES_DAILY_SQL = PARSED_RECORDS_SQL + """
, keys AS (SELECT MID, LOGDATE FROM dau_store
           UNION SELECT json_extract_string(j, '$.mid'), strftime(epoch_ms(ts_ms), '%Y-%m-%d') FROM q
           WHERE has_mid AND ts_ms IS NOT NULL),
firsts AS (SELECT MID, min(LOGDATE) AS first_date FROM keys GROUP BY MID)
SELECT d.logDate, coalesce(c.n, 0) AS new_mid
FROM (SELECT DISTINCT LOGDATE AS logDate FROM keys) d
LEFT JOIN (SELECT first_date, count(*) AS n FROM firsts GROUP BY first_date) c ON c.first_date = d.logDate
"""
