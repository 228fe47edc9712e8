"""The DAU stream job: raw start-up records to the stored DAU table.

One streaming query per deployment. Each micro-batch carries two kinds of rows
into ``foreachBatch``: every record of the batch, with its validity and decoded
fields, and for each device-day that received rows its total so far, from the
state store (see :mod:`beaconspark.streaming.state_dedup`). The stored rows the
table started with are counted too, through a second stream source over the
table's base partition, so their device-days are never new.

The writer appends the new device-days to ``table/batch_id=<b>/LOGDATE=<d>``,
and writes beside them the seen set (``seen``), the invalid records
(``rejects``), the rows in and kept (``batch_counts``), new device-days per date
and hour (``hourly_new``) and the batch's first rows (``preview``).

The state is a key and a count per device-day (in RocksDB at scale), so a batch
costs state lookups for its own keys and never rereads the stored table; late
rows still add device-days for old dates, since state never expires. Every
output is one folder per batch, overwritten on replay; a replayed batch starts
from the same state, so it writes the same rows, and a restart resumes after
the last committed batch. The job refuses a fresh checkpoint on a table that
micro-batches have already written to. :func:`compact` merges the folders of
committed batches while the job is running or stopped.

A job that lost its position and restarted at the newest record has skipped
some. :func:`fill` hands them over through a folder that every job reads beside
the topic, so they pass the same state and the same writer: no device-day is
doubled or changed, whichever of the two brings it first, and the job's position
in the topic stays as it is.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from beaconspark import schemas
from beaconspark.operators.dau_table import to_dau_columns
from beaconspark.operators.decode import all_records, mark_records, valid_rows
from beaconspark.schemas import LOG_FIELDS
from beaconspark.sources.batch_folders import (BASE_BATCH, checkpoint_has_progress, last_committed, read_batch_folders,
                                               write_batch_folder)
from beaconspark.sources.batch_folders import compact as compact_folders
from beaconspark.sources.keyed_table import DauTable, KeyedAppend
from beaconspark.sources.stream import EARLIEST, SMALL_ROW_GROUPS, first_start, make_folder, read_log_stream, start_with_state
from beaconspark.streaming.state_dedup import KEY, first_of_new_keys, with_totals

PREVIEW_ROWS = 10

COUNTS = T.StructType([T.StructField("n_in", T.LongType()), T.StructField("n_new", T.LongType())])
HOURLY = T.StructType([T.StructField("logDate", T.StringType()), T.StructField("lh", T.StringType()),
                       T.StructField("n", T.LongType())])
REJECTS = T.StructType([T.StructField("rec_id", T.LongType()), T.StructField("value", T.StringType())])
PREVIEW = T.StructType([T.StructField("rank", T.IntegerType()), T.StructField("rec_id", T.LongType())]
                       + list(schemas.START_LOG.fields))
SEEN = T.StructType([T.StructField("set_key", T.StringType()), T.StructField("member", T.StringType()),
                     T.StructField("logDate", T.StringType())])


class FreshCheckpointOnStartedTable(RuntimeError):
    """A new checkpoint would restart batch numbering over already-written batches."""


@dataclass
class DauStreamPaths:
    """Folders of one DAU stream deployment; the table and checkpoint are a pair."""

    root: str
    checkpoint_dir: str | None = None

    @property
    def table(self) -> str:
        return f"{self.root}/table"

    @property
    def checkpoint(self) -> str:
        return self.checkpoint_dir or f"{self.root}/checkpoint"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def seen(self) -> str:
        return f"{self.root}/seen"

    @property
    def counts(self) -> str:
        return f"{self.root}/batch_counts"

    @property
    def hourly(self) -> str:
        return f"{self.root}/hourly_new"

    @property
    def fills(self) -> str:
        return f"{self.root}/fills"

    @property
    def preview(self) -> str:
        return f"{self.root}/preview"


def dau_store(paths: DauStreamPaths) -> KeyedAppend:
    """The stream-fed DAU table."""
    return DauTable(paths.table)


OBSERVED = "dau_records"


def dau_update_stream(raw: DataFrame, base: DataFrame | None, tz: str = "UTC") -> DataFrame:
    """One stream carrying, per micro-batch, its records and the totals of their device-days.

    Records have ``rec_id``, ``_ok``, the log fields if they are valid, and
    their ``value`` if not. Totals have ``mid``, ``logDate`` and ``_total``.
    """
    marked = mark_records(raw)
    keys = valid_rows(marked, tz=tz).select(*KEY)
    if base is not None:
        keys = keys.unionByName(base.select(F.col("MID").alias("mid"), F.col("LOGDATE").alias("logDate")))
    # Per-batch record counts also reach the query's progress reports, for monitoring.
    records = all_records(marked, tz=tz).observe(
        OBSERVED, F.count(F.lit(1)).alias("records"), F.count_if(F.col("ok")).alias("valid"))
    records = records.select("rec_id", F.when(~F.col("ok"), F.col("value")).alias("value"), F.col("ok").alias("_ok"),
                             *(F.col("log")[name].alias(name) for name in LOG_FIELDS))
    return with_totals(records, keys)


class DauBatchWriter:
    """The ``foreachBatch`` body: write new device-days and the batch's side outputs."""

    def __init__(self, paths: DauStreamPaths, preview_rows: int = PREVIEW_ROWS):
        self.paths = paths
        self.preview_rows = preview_rows
        self.table = dau_store(paths)

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        updates = updates.persist()
        try:
            logs = updates.where("_ok")
            self.table.write_batch(to_dau_columns(first_of_new_keys(updates.where("_ok OR _total IS NOT NULL"))), batch_id)
            new = self.table.batch_rows(spark, batch_id)
            write_batch_folder(updates.where("NOT _ok").select("rec_id", "value"), self.paths.rejects, batch_id)
            write_batch_folder(new.select(F.concat(F.lit(schemas.SEEN_PREFIX), F.col("LOGDATE")).alias("set_key"),
                                          F.col("MID").alias("member"), F.col("LOGDATE").alias("logDate")),
                               self.paths.seen, batch_id)
            counted = logs.select(F.lit(1).alias("n_in"), F.lit(0).alias("n_new")).union(new.select(F.lit(0), F.lit(1)))
            write_batch_folder(counted.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_in", "n_new"))),
                               self.paths.counts, batch_id)
            write_batch_folder(new.groupBy(F.col("LOGDATE").alias("logDate"), F.col("LOGHOUR").alias("lh"))
                               .agg(F.count(F.lit(1)).alias("n")), self.paths.hourly, batch_id)
            first = (logs.orderBy("ts", "rec_id").limit(self.preview_rows)
                     .withColumn("rank", F.row_number().over(Window.orderBy("ts", "rec_id")).cast("int")))
            write_batch_folder(first.select("rank", "rec_id", *LOG_FIELDS), self.paths.preview, batch_id)
        finally:
            updates.unpersist()


def start_dau_stream(raw: DataFrame, paths: DauStreamPaths, base: DataFrame | None = None,
                     tz: str = "UTC", trigger: dict | None = None, starting: str | datetime = EARLIEST) -> StreamingQuery:
    """Start the job over the raw record stream ``raw``.

    ``starting`` counts only at the first start, when no position is stored:
    records that arrived earlier are never read (``latest``: before now). It is
    kept with the deployment, so a restart reads on from the stored position.

    ``base`` seeds an empty table with its starting rows (the stored DAU table);
    once seeded, the base partition is read as a second stream source so that
    its device-days enter the dedup state in the first batch. ``trigger``
    defaults to a 5 second processing-time trigger; pass ``{"availableNow": True}``
    to drain the available input and stop.
    """
    spark = raw.sparkSession
    writer = DauBatchWriter(paths)
    if writer.table.is_started(spark) and not checkpoint_has_progress(spark, paths.checkpoint):
        raise FreshCheckpointOnStartedTable(
            f"{paths.table} already holds stream batches but {paths.checkpoint} has no progress; "
            "restarting batch numbers would overwrite them")
    if base is not None:
        if writer.table.is_started(spark) and writer.table.base_stream(spark) is None:
            raise ValueError(f"{paths.table} started without a base; a base can only be given at the first start")
        writer.table.seed(spark, base)
    base_stream = writer.table.base_stream(spark)
    start = first_start(spark, f"{paths.root}/first_start", starting)
    if start is not None:
        raw = raw.where(F.col("arrived") >= F.lit(start))
    make_folder(spark, paths.fills)
    fills = read_log_stream(spark, "parquet", paths.fills, schema=schemas.TOPIC_RECORD)
    raw = raw.select("rec_id", "value").unionByName(fills.select("rec_id", "value"))
    trigger = trigger or {"processingTime": "5 seconds"}
    return start_with_state(spark, dau_update_stream(raw, base_stream, tz).writeStream.outputMode("update")
                            .foreachBatch(writer)
                            .option("checkpointLocation", paths.checkpoint)
                            .trigger(**trigger))


def fill(records: DataFrame, paths: DauStreamPaths) -> None:
    """Hand ``records`` that the job skipped to it; it takes them up in its next batches, running or restarted.

    Records that the job or an earlier fill has read may be among them, so a
    fill that broke off is simply repeated, and its range may be a wide guess.
    """
    records.select(*schemas.TOPIC_RECORD.names).write.options(**SMALL_ROW_GROUPS).mode("append").parquet(paths.fills)


def read_table(spark: SparkSession, paths: DauStreamPaths) -> DataFrame:
    return dau_store(paths).read(spark)


def compact(spark: SparkSession, paths: DauStreamPaths, everything: bool = False) -> bool:
    """Merge the folders of all committed batches, the table's and the side outputs'.

    A batch that is being written is left alone, and the state keeps later
    records of compacted device-days out. False if nothing was left to merge.
    """
    through = last_committed(spark, paths.checkpoint)
    for path, schema in ((paths.rejects, REJECTS), (paths.seen, SEEN), (paths.counts, COUNTS), (paths.hourly, HOURLY),
                         (paths.preview, PREVIEW)):
        compact_folders(spark, path, schema, through, everything=everything)
    return dau_store(paths).compact(spark, through, everything)


def batch_counts(spark: SparkSession, paths: DauStreamPaths) -> DataFrame:
    """``(batch_id, n_in, n_new)`` of every committed batch."""
    return read_batch_folders(spark, paths.counts, COUNTS).select("batch_id", "n_in", "n_new")


def daily_dau(spark: SparkSession, paths: DauStreamPaths) -> DataFrame:
    """Current daily active devices: the base table's rows per date plus new device-days per batch.

    Reads only the base partition and the small per-batch hourly counts, never
    the stream-written rows.
    """
    hourly = hourly_new(spark, paths)
    return hourly.groupBy("logDate").agg(F.sum("ct").cast("bigint").alias("dau"))


def hourly_new(spark: SparkSession, paths: DauStreamPaths) -> DataFrame:
    """Current newly active devices per ``(logDate, lh)``, base rows included."""
    base = (dau_store(paths).stored(spark).where(F.col("batch_id") == BASE_BATCH)
            .groupBy(F.col("LOGDATE").alias("logDate"), F.col("LOGHOUR").alias("lh"))
            .agg(F.count(F.lit(1)).alias("n")))
    added = read_batch_folders(spark, paths.hourly, HOURLY).select("logDate", "lh", "n")
    return base.unionByName(added).groupBy("logDate", "lh").agg(F.sum("n").cast("bigint").alias("ct"))


def previews(spark: SparkSession, paths: DauStreamPaths) -> DataFrame:
    return read_batch_folders(spark, paths.preview, PREVIEW)


def rejects(spark: SparkSession, paths: DauStreamPaths) -> DataFrame:
    """Every invalid record once, also if a fill brought it again."""
    return read_batch_folders(spark, paths.rejects, REJECTS).select("rec_id", "value").dropDuplicates(["rec_id"])


def seen_pairs(spark: SparkSession, paths: DauStreamPaths) -> DataFrame:
    return read_batch_folders(spark, paths.seen, SEEN).select("set_key", "member")
