"""Stream sources for raw start-up records and index actions.

A Kafka topic is the production source: records arrive as key/value bytes
with their partition and offset, and the connector keeps the read position in
the query checkpoint. A landing folder of files (Parquet or JSON lines) with
the same record schema is the offline equivalent; new files form new
micro-batches. Either way the stream has a declared schema, never an inferred
one.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from beaconspark.schemas import TOPIC_RECORD
from beaconspark.session import ROCKSDB, STATE_STORE

START_TOPIC = "app_startup"
EARLIEST, LATEST = "earliest", "latest"
# For writing files that a stream reads: one file is then decoded by many tasks, not by one.
SMALL_ROW_GROUPS = {"parquet.block.size": str(8 << 20)}


def read_log_stream(spark: SparkSession, fmt: str = "kafka", path: str | None = None,
                    options: dict[str, str] | None = None, starting: str = "latest",
                    file_pattern: str | None = None, max_files_per_trigger: int | None = None,
                    schema=TOPIC_RECORD) -> DataFrame:
    """Subscribe to start-up records.

    ``fmt="kafka"`` reads the topic named in ``options`` (``subscribe``, default
    the start-up topic) from ``starting`` (``latest`` when no position is stored,
    or ``earliest``); a stored checkpoint position always takes precedence.
    File formats read ``path`` (optionally only files matching ``file_pattern``),
    ``max_files_per_trigger`` files per micro-batch, oldest first.
    """
    options = dict(options or {})
    if fmt == "kafka":
        options.setdefault("subscribe", START_TOPIC)
        options.setdefault("startingOffsets", starting)
        raw = spark.readStream.format("kafka").options(**options).load()
        return raw.select(
            (F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")).alias("rec_id"),
            F.col("topic"), F.col("partition").alias("partition_no"), F.col("offset").alias("offset_no"),
            F.col("timestamp").alias("arrived"), F.col("key").cast("string").alias("rec_key"),
            F.col("value").cast("string").alias("value"))
    reader = spark.readStream.schema(schema).options(**options)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.format(fmt).load(path)


def first_start(spark: SparkSession, folder: str, starting: str | datetime = LATEST) -> datetime | None:
    """The arrival time from which a deployment reads, decided at its first start; None for all records.

    ``starting`` is ``latest`` (now), ``earliest`` or a time (without a zone: UTC).
    The decision is stored in ``folder`` as the name of an empty file, which
    appears in one step. Later calls return it, whatever they ask for.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(conf)
    stored = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    named = next((n for n in sorted(stored) if not n.startswith(".")), None)
    if named is None:
        if isinstance(starting, datetime):
            named = str(round((starting if starting.tzinfo else starting.replace(tzinfo=UTC)).timestamp() * 1e6))
        elif starting in (EARLIEST, LATEST):
            named = EARLIEST if starting == EARLIEST else str(round(datetime.now(UTC).timestamp() * 1e6))
        else:
            raise ValueError(f"a stream starts at {EARLIEST!r}, {LATEST!r} or a time, not {starting!r}")
        fs.create(jvm.org.apache.hadoop.fs.Path(f"{folder}/{named}"), False).close()
    return None if named == EARLIEST else datetime.fromtimestamp(int(named) / 1e6, UTC)


def start_with_state(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream whose state never expires.

    Spark's default store holds several versions of the whole state on the
    executors' heap, so that memory would grow with every key ever seen. Unless
    the session names a store, the state goes to RocksDB on disk. A checkpoint
    that began with another store keeps it.
    """
    if spark.conf.get(STATE_STORE, None) is not None:
        return writer.start()
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.unset(STATE_STORE)


def is_folder(spark: SparkSession, path: str) -> bool:
    """True for a folder in whatever file system ``path`` names."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder, so that a stream can read it before anything lands there."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def read_table_stream(spark: SparkSession, root: str, name: str, schema,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` of folder ``root``: one file ``<name>.parquet``, or a folder of part files."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    if is_folder(spark, path):
        return read_log_stream(spark, "parquet", path, max_files_per_trigger=max_files_per_trigger, schema=schema)
    return read_log_stream(spark, "parquet", root, file_pattern=f"{name}.parquet",
                           max_files_per_trigger=max_files_per_trigger, schema=schema)
