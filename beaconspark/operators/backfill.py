"""Batch loads into the DAU table and table maintenance.

A batch backfill keeps each device-day's earliest landed row and adds the
device-days the stored table lacks, as one more batch of the date-partitioned
table; the stored row always wins. Compaction and seen-set rebuilds swap a
catalog table to a freshly written location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconspark.operators import dau_table, dedup, seen
from beaconspark.sources.batch_folders import write_batch_folder
from beaconspark.sources.keyed_table import KeyedAppend
from beaconspark.sources.tables import write_by_date, write_table


def invalid_logs(logs: DataFrame) -> DataFrame:
    """Landed rows that cannot be counted: no device or no event time."""
    return logs.where(F.col("mid").isNull() | F.col("ts").isNull())


def backfill_candidates(logs: DataFrame, tz: str = "UTC") -> DataFrame:
    """Each device-day's earliest valid landed row, in the table's columns."""
    return dau_table.to_dau_columns(dedup.first_per_device_day(logs, tz))


def backfill_append(spark: SparkSession, logs: DataFrame, table: KeyedAppend, side: str,
                    tz: str = "UTC") -> int:
    """Add the device-days of ``logs`` missing from ``table`` as one more batch.

    The stored rows are never rewritten: the new device-days land in their own
    batch folder, so a backfill costs a scan of the logs and of the stored keys
    on the dates the logs touch. Rows without a device or an event time go to
    ``side/rejects`` and the added device-days to ``side/seen`` under the same
    batch id. A rerun appends an empty batch and leaves the table as it was.
    Returns the batch id used.
    """
    batch_id = table.next_batch(spark)
    write_batch_folder(invalid_logs(logs), f"{side}/rejects", batch_id)
    rows = dau_table.to_dau_columns(dedup.valid_logs(logs, tz))
    added = table.append(spark, rows, batch_id)
    pairs = added.select(F.col("LOGDATE").alias("logDate"), F.col("MID").alias("mid"))
    write_batch_folder(seen.to_stored(pairs), f"{side}/seen", batch_id)
    return batch_id


def date_counts(logs: DataFrame, stored: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per date: valid landed rows, and device-days a backfill would add.

    Rows are first reduced to one row per device-day with its row count, so the
    join with the stored keys sees unique keys on both sides.
    """
    valid = dedup.valid_logs(logs, tz)
    keys = valid.groupBy("mid", "logDate").agg(F.count(F.lit(1)).alias("n"))
    stored_keys = stored.select(F.col("MID").alias("mid"), F.col("LOGDATE").alias("logDate"),
                                F.lit(True).alias("_stored")).distinct()
    flagged = keys.join(stored_keys, ["mid", "logDate"], "left")
    return flagged.groupBy("logDate").agg(
        F.sum("n").cast("bigint").alias("n_in"),
        F.count_if(F.col("_stored").isNull()).alias("n_new"))


def swap_table(spark: SparkSession, name: str, df: DataFrame, location: str,
               partition_col: str | None = "LOGDATE") -> DataFrame:
    """Write ``df`` to a fresh ``location`` and point catalog table ``name`` at it.

    Readers resolve the table through the catalog, so they see the old files or
    the new ones, never a mix or a gap. The old files are left in place for
    readers still scanning them.
    """
    if partition_col:
        write_by_date(df, location, partition_col)
    else:
        write_table(df, location)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    quoted = location.replace("'", "\\'")
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{quoted}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet LOCATION '{quoted}'")
    return spark.table(name)
