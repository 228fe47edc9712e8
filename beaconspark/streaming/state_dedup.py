"""Stream dedup on Spark's state store: cost per batch grows with the batch, not the table.

One row per ``(mid, logDate)`` is kept across all batches with no limit on
lateness. The state holds only how many rows each device-day has had so far. In
update mode that total comes out for every device-day that received rows in a
batch; if the batch itself holds as many, the device-day is new, and its
earliest row is written. So the first batch that sees a device-day wins, and a
later batch with an earlier event never revises it. No clock is involved: the
totals follow the batches, and a replayed batch starts from the same state and
writes the same rows into its own folder.

State lookups are per key of the batch, so a batch never rereads the stored
table. The state is kept in RocksDB unless the session names another store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from beaconspark import schemas
from beaconspark.operators.decode import decode_logs
from beaconspark.operators.dedup import TIE_BREAK
from beaconspark.schemas import LOG_FIELDS
from beaconspark.sources.batch_folders import read_batch_folders, write_batch_folder
from beaconspark.sources.stream import start_with_state

KEY = ["mid", "logDate"]
TOTAL = "_total"


def with_totals(rows: DataFrame, seen: DataFrame) -> DataFrame:
    """A stream of ``rows`` beside the totals of every key that received some.

    ``seen`` has the key of each row, and those of rows that were there before.
    """
    totals = seen.groupBy(*KEY).agg(F.count(F.lit(1)).alias(TOTAL))
    return rows.unionByName(totals, allowMissingColumns=True)


def first_of_new_keys(batch: DataFrame) -> DataFrame:
    """The earliest row of each key whose rows have all come with this batch.

    Ties on ``ts`` go to the smallest tie-break fields, ascending with nulls
    last. Rows and totals meet in one aggregation with a map-side part, so a
    device that sends a third of the rows costs one row per task. What is
    compared holds the whole row, so that each field is sorted and sent once.
    """
    parts = [F.col("ts")] + [x for c in TIE_BREAK for x in (F.col(c).isNull().alias(f"{c}_null"), F.col(c))]
    parts += [F.col(c) for c in LOG_FIELDS if c not in ("ts", *TIE_BREAK, *KEY)]
    is_row = F.col(TOTAL).isNull()
    keys = batch.groupBy(*KEY).agg(
        F.max(TOTAL).alias(TOTAL), F.count_if(is_row).alias("_n"),
        F.min(F.when(is_row, F.struct(*parts))).alias("_row"))
    return keys.where(F.col(TOTAL) == F.col("_n")).select(*(c if c in KEY else f"_row.{c}" for c in LOG_FIELDS))


class NewRowWriter:
    """``foreachBatch`` sink: write the device-days first seen in this batch."""

    def __init__(self, table: str):
        self.table = table

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_batch_folder(first_of_new_keys(batch), self.table, batch_id)


def start_state_dedup(raw: DataFrame, table: str, checkpoint: str, tz: str = "UTC",
                      trigger: dict | None = None) -> StreamingQuery:
    """Decode raw start-up records and keep one row per device-day in ``table``."""
    valid = decode_logs(raw, tz=tz).valid
    trigger = trigger or {"processingTime": "5 seconds"}
    return start_with_state(raw.sparkSession, with_totals(valid, valid.select(*KEY)).writeStream.outputMode("update")
                            .foreachBatch(NewRowWriter(table))
                            .option("checkpointLocation", checkpoint)
                            .trigger(**trigger))


def read_dedup_table(spark: SparkSession, table: str) -> DataFrame:
    """Every device-day row written so far."""
    return read_batch_folders(spark, table, schemas.START_LOG).select(*LOG_FIELDS)
