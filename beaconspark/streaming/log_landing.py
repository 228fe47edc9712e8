"""Land the start-up topic as the typed log table that batch jobs read.

The topic redelivers records, sometimes days later. A streaming
``dropDuplicates`` without a watermark remembers the digest of every value text
that has landed, so each text lands once and its state costs 32 bytes however
long the record is. Invalid records go to a folder of their own, as delivered.

Both outputs are one folder per micro-batch. A replayed batch starts from the
same state and writes the same rows into its own folder again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from beaconspark.operators.decode import mark_records, rejected_rows, valid_rows
from beaconspark.schemas import LOG_FIELDS, START_LOG
from beaconspark.sources.batch_folders import compact, last_committed, read_live, write_batch_folder
from beaconspark.sources.stream import start_with_state
from beaconspark.sources.tables import write_by_date
from beaconspark.streaming.dau_job import REJECTS


class LogLanding:
    """Folders of a stream-fed log table, its rejects and its checkpoint."""

    def __init__(self, root: str):
        self.table = f"{root}/logs"
        self.rejects = f"{root}/rejects"
        self.checkpoint = f"{root}/checkpoint"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_by_date(batch.where("_landed").select(*LOG_FIELDS), f"{self.table}/batch_id={batch_id}", "logDate")
            write_batch_folder(batch.where("NOT _landed").select("rec_id", "value"), self.rejects, batch_id)
        finally:
            batch.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        """Every landed row; a filter on ``logDate`` reads only its folders."""
        return read_live(spark, self.table, START_LOG).select(*LOG_FIELDS)

    def read_rejects(self, spark: SparkSession) -> DataFrame:
        return read_live(spark, self.rejects, REJECTS).select("rec_id", "value")

    def compact(self, spark: SparkSession) -> bool:
        """Merge the folders of committed batches into few files per date; False if there was nothing to merge."""
        through = last_committed(spark, self.checkpoint)
        compact(spark, self.rejects, REJECTS, through)
        return compact(spark, self.table, START_LOG, through, "logDate")


def start_log_landing(raw: DataFrame, target: LogLanding, tz: str = "UTC", trigger: dict | None = None) -> StreamingQuery:
    """Land every valid record of ``raw`` once per value text, under the date of its own event time."""
    marked = mark_records(raw)
    digest = marked.withColumn("_digest", F.unhex(F.sha2("value", 256)))
    landed = valid_rows(digest, keep=("_digest",), tz=tz).dropDuplicates(["_digest"]).drop("_digest")
    rejected = rejected_rows(marked, ("rec_id", "value"))
    both = landed.withColumn("_landed", F.lit(True)).unionByName(
        rejected.withColumn("_landed", F.lit(False)), allowMissingColumns=True)
    trigger = trigger or {"processingTime": "5 seconds"}
    return start_with_state(raw.sparkSession, both.writeStream.outputMode("append").foreachBatch(target)
                            .option("checkpointLocation", target.checkpoint).trigger(**trigger))
