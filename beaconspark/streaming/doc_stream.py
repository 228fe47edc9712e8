"""Continuous index requests for a document collection, and small stream sinks.

The stream-fed collection is a folder of versions: ``batch_id=-1`` holds the
documents it started with, and ``batch_id=<b>`` the winning accepted action of
micro-batch ``b`` per ``_id`` (with its ``action_seq``). Reading the collection
keeps, per ``_id``, the version with the largest ``action_seq`` (the base
counts as oldest). The result therefore does not depend on how actions are
batched, and a replayed batch overwrites its own folder with the same rows.
Rejected actions go to ``rejects/batch_id=<b>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from beaconspark.operators.decode import decode_logs
from beaconspark.operators.dedup import first_per_key
from beaconspark.operators.documents import check_actions, winners
from beaconspark.sources.batch_folders import list_batches, read_batch_folders, write_batch_folder

MOVIE_VERSION = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("action_seq", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("movie_name", T.StringType()),
    T.StructField("year", T.LongType()),
])
FIELDS = ["id", "name", "movie_name", "year"]


class CollectionStream:
    """Folders of a stream-fed collection and its checkpoint."""

    def __init__(self, root: str):
        self.root = root
        self.versions = f"{root}/collection"
        self.rejects = f"{root}/rejects"
        self.checkpoint = f"{root}/checkpoint"

    def seed(self, spark: SparkSession, docs: DataFrame) -> None:
        if -1 in list_batches(spark, self.versions):
            return
        base = docs.unionByName(spark.createDataFrame([], MOVIE_VERSION), allowMissingColumns=True)
        write_batch_folder(base.select(*MOVIE_VERSION.fieldNames()), self.versions, -1)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        checked = check_actions(batch)
        write_batch_folder(checked.rejected.select("action_seq", "_id", "body"), self.rejects, batch_id)
        write_batch_folder(winners(checked.accepted).select(*MOVIE_VERSION.fieldNames()), self.versions, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """The current collection: the newest version of each document."""
        versions = read_batch_folders(spark, self.versions, MOVIE_VERSION)
        order = [F.col("action_seq").desc_nulls_last(), F.col("batch_id").desc()]
        return first_per_key(versions, ["_id"], order).select("_id", *FIELDS)

    def read_rejects(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType([T.StructField("action_seq", T.LongType()), T.StructField("_id", T.StringType()),
                               T.StructField("body", T.StringType())])
        return read_batch_folders(spark, self.rejects, schema).select("action_seq", "_id", "body")


def start_collection_stream(actions: DataFrame, target: CollectionStream, base: DataFrame | None = None,
                            trigger: dict | None = None) -> StreamingQuery:
    """Apply a stream of index actions to a collection, checkpointed."""
    spark = actions.sparkSession
    if base is not None:
        target.seed(spark, base)
    trigger = trigger or {"processingTime": "5 seconds"}
    return (actions.writeStream.foreachBatch(target)
            .option("checkpointLocation", target.checkpoint)
            .trigger(**trigger).start())


def start_reject_stream(raw: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Quarantine undecodable start-up records into their own folder.

    The file sink records each batch's files in its metadata log, so a restart
    from the checkpoint writes no record twice.
    """
    rejected = decode_logs(raw, keep=("rec_id",), reject_keep=("rec_id", "value")).rejected
    trigger = trigger or {"processingTime": "5 seconds"}
    return (rejected.writeStream.format("parquet").option("path", path)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def start_record_copy(raw: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Deliver each record's id and value text, unchanged, to a file sink."""
    trigger = trigger or {"processingTime": "5 seconds"}
    return (raw.select("rec_id", "value").writeStream.format("parquet").option("path", path)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def console_preview(decoded: DataFrame, rows: int = 10, trigger: dict | None = None):
    """Print the first ``rows`` decoded rows of each micro-batch, for watching a job by eye.

    The checkable form of the same preview is the DAU job's ``preview`` folder.
    Returns the started query.
    """
    trigger = trigger or {"processingTime": "5 seconds"}
    return (decoded.writeStream.format("console").option("numRows", str(rows)).option("truncate", "false")
            .trigger(**trigger).start())
