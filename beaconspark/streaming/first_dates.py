"""Each device's first active date, kept current from the start-up stream.

A streaming aggregation keyed by device holds its earliest date seen so far
and the time of the batch that brought it. A device's row is written in the
batch where that earliest date arrived, so the versions written stay at about
one per device, however often it is active: readers take each device's earliest
version and count new devices per date from a table of devices rather than
device-days. If the clock stands still or goes back between two batches, a
version may be written again, which changes nothing.

The stored DAU table's first dates seed the folder's base version and enter
the state through a second stream source with the earliest possible batch
time, so they win ties and are only replaced by a strictly earlier date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from beaconspark.operators.decode import decode_logs
from beaconspark.sources.batch_folders import BASE_BATCH, list_batches, read_batch_folders, write_batch_folder
from beaconspark.sources.stream import start_with_state

FIRST_DATE = T.StructType([T.StructField("MID", T.StringType()), T.StructField("first_date", T.StringType())])


def _epoch() -> Column:
    return F.timestamp_seconds(F.lit(0))


class FirstDateStream:
    """Folders of a stream-fed per-device first-date table and its checkpoint."""

    def __init__(self, root: str):
        self.versions = f"{root}/first_dates"
        self.checkpoint = f"{root}/checkpoint"

    def seed(self, spark: SparkSession, dau: DataFrame) -> None:
        """Write the stored table's first date per device as the base version, once."""
        if BASE_BATCH in list_batches(spark, self.versions):
            return
        firsts = (dau.where(F.col("LOGDATE").isNotNull()).groupBy("MID")
                  .agg(F.min("LOGDATE").alias("first_date")))
        write_batch_folder(firsts, self.versions, BASE_BATCH)

    def base_stream(self, spark: SparkSession) -> DataFrame | None:
        if BASE_BATCH not in list_batches(spark, self.versions):
            return None
        return spark.readStream.schema(FIRST_DATE).parquet(f"{self.versions}/batch_id={BASE_BATCH}")

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        changed = updates.where((F.col("_win._at") == F.col("_now")) & (F.col("_win._at") > _epoch()))
        write_batch_folder(changed.select("MID", F.col("_win.first_date").alias("first_date")),
                           self.versions, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """``(mid, first_date)``: each device's earliest version."""
        versions = read_batch_folders(spark, self.versions, FIRST_DATE)
        return versions.groupBy(F.col("MID").alias("mid")).agg(F.min("first_date").alias("first_date"))


def start_first_date_stream(raw: DataFrame, target: FirstDateStream, base: DataFrame | None = None,
                            tz: str = "UTC", trigger: dict | None = None) -> StreamingQuery:
    """Keep ``target`` current from raw start-up records; ``base`` is the stored DAU table."""
    spark = raw.sparkSession
    if base is not None:
        target.seed(spark, base)
    dates = (decode_logs(raw, tz=tz).valid.where(F.col("logDate").isNotNull())
             .select(F.col("mid").alias("MID"), F.col("logDate").alias("first_date"))
             .withColumn("_arrival", F.current_timestamp()))
    base_stream = target.base_stream(spark)
    if base_stream is not None:
        dates = base_stream.withColumn("_arrival", _epoch()).unionByName(dates)
    win = F.struct(F.col("first_date"), F.col("_arrival").alias("_at"))
    state = dates.groupBy("MID").agg(F.min(win).alias("_win")).withColumn("_now", F.current_timestamp())
    trigger = trigger or {"processingTime": "5 seconds"}
    return start_with_state(raw.sparkSession, state.writeStream.outputMode("update").foreachBatch(target)
                            .option("checkpointLocation", target.checkpoint).trigger(**trigger))


def new_devices_per_date(firsts: DataFrame) -> DataFrame:
    """``(logDate, new_mid)``: devices whose first date is each date."""
    return firsts.groupBy(F.col("first_date").alias("logDate")).agg(F.count(F.lit(1)).alias("new_mid"))
