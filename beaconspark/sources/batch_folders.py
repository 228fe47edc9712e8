"""Tables kept as one folder per micro-batch, and their compaction.

A stream writes ``batch_id=<b>`` and only ever overwrites that folder, so a
replayed batch rewrites the same rows. ``batch_id=-1`` may hold the rows that a
table started with.

A stream that starts a batch every few seconds leaves thousands of folders a
day. :func:`compact` merges those of committed batches into one more folder
(numbered from -2 down) and then publishes a list of the folders that are live.
Readers take the newest list and the batches after it. A list is an empty file
whose name says everything, so it appears in one step: a reader finds the old
folders or the new one, and a compaction that dies leaves a folder that no list
names. Replaced folders stay for readers that still scan them;
:func:`replaced_batches` names them for the storage's own clean-up.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COL = "batch_id"
BASE_BATCH = -1
_OF_BATCH = "_of_batch"     # the batch that a row of a merged folder came with
_LISTS = "_live"            # Spark's readers skip names with an underscore


class Live(NamedTuple):
    """Version of a list, the last batch that it covers, and the merged folders."""

    version: int
    through: int
    merged: tuple[int, ...]


def _names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it does not exist."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []


def list_batches(spark: SparkSession, path: str) -> list[int]:
    """Numbers of all folders under ``path``, live or not."""
    return sorted(int(n.split("=", 1)[1]) for n in _names(spark, path) if n.startswith(BATCH_COL + "="))


def live_list(spark: SparkSession, path: str) -> Live:
    """The newest list of live folders; without one nothing is merged yet."""
    lists = [tuple(map(int, n.split("-"))) for n in _names(spark, f"{path}/{_LISTS}") if not n.startswith(".")]
    version, through, *merged = max(lists, default=(0, -1))
    return Live(version, through, tuple(-m for m in merged))


def live_batches(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the folders that make up the table now."""
    live = live_list(spark, path)
    return [b for b in list_batches(spark, path) if b > live.through or b == BASE_BATCH or b in live.merged]


def replaced_batches(spark: SparkSession, path: str) -> list[int]:
    """Numbers of folders that new readers no longer need."""
    return sorted(set(list_batches(spark, path)) - set(live_batches(spark, path)))


def read_live(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of all live folders with the number of their folder as ``batch_id``."""
    full = T.StructType([*schema.fields, T.StructField(BATCH_COL, T.IntegerType())])
    live = live_batches(spark, path)
    if not live:
        return spark.createDataFrame([], full)
    # Named one by one, since a compaction may be writing its folder beside them.
    return spark.read.schema(full).option("basePath", path).parquet(*(f"{path}/{BATCH_COL}={b}" for b in live))


def write_batch_folder(df: DataFrame, path: str, batch_id: int) -> None:
    """Overwrite one batch's folder of a side output (rejects, counts, previews)."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_COL}={batch_id}")


def read_batch_folders(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every row of a side output with the batch that wrote it, compacted or not."""
    rows = read_live(spark, path, T.StructType([*schema.fields, T.StructField(_OF_BATCH, T.IntegerType())]))
    return rows.withColumn(BATCH_COL, F.coalesce(_OF_BATCH, BATCH_COL)).drop(_OF_BATCH)


def _last(spark: SparkSession, folder: str) -> int:
    return max((int(n) for n in _names(spark, folder) if n.isdigit()), default=-1)


def last_committed(spark: SparkSession, checkpoint: str) -> int:
    """The last batch that a stream has committed, or -1. A later one may still be written again."""
    return _last(spark, f"{checkpoint.rstrip('/')}/commits")


def checkpoint_has_progress(spark: SparkSession, checkpoint: str) -> bool:
    """True once a batch was planned, even if the job died before committing it.

    Spark runs such a batch again under the same number, so its folders are overwritten.
    """
    return _last(spark, f"{checkpoint.rstrip('/')}/offsets") >= 0


def batch_underway(spark: SparkSession, checkpoint: str) -> bool:
    """True while the last planned batch is not committed."""
    committed = last_committed(spark, checkpoint)
    return _last(spark, f"{checkpoint.rstrip('/')}/offsets") > committed


def compact(spark: SparkSession, path: str, schema: T.StructType, through: int, date_col: str | None = None,
            everything: bool = False) -> bool:
    """Merge the folders of batches up to ``through``; False if there was nothing to merge.

    ``through`` must be committed. Files are few for each value of ``date_col``.
    Earlier merged folders stay as they are unless ``everything`` is asked for,
    so a frequent compaction costs what the stream wrote since the last one.
    Only one compaction of a table may run at a time.
    """
    live, stored = live_list(spark, path), list_batches(spark, path)
    fresh = [b for b in stored if live.through < b <= through]
    merged = [b for b in stored if b in live.merged] if everything else []
    if not fresh and len(merged) < 2:
        return False
    full = T.StructType([*schema.fields, *(T.StructField(c, T.IntegerType()) for c in (_OF_BATCH, BATCH_COL))])
    rows = spark.read.schema(full).option("basePath", path).parquet(*(f"{path}/{BATCH_COL}={b}" for b in [*merged, *fresh]))
    rows = rows.withColumn(_OF_BATCH, F.coalesce(_OF_BATCH, BATCH_COL)).drop(BATCH_COL)
    number = min(*stored, BASE_BATCH) - 1
    dealt = rows.hint("rebalance", date_col) if date_col else rows.hint("rebalance")
    writer = dealt.write.partitionBy(date_col) if date_col else dealt.write
    writer.parquet(f"{path}/{BATCH_COL}={number}")
    kept = [b for b in live.merged if b not in merged]
    _publish(spark, path, Live(live.version + 1, max(live.through, through), (*kept, number)))
    return True


def _publish(spark: SparkSession, path: str, live: Live) -> None:
    name = "-".join(str(abs(n)) for n in (live.version, live.through, *live.merged))
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{_LISTS}/{name}")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(hpath, False).close()
