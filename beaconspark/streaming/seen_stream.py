"""Keep the per-day seen set current from the start-up stream.

The set is the output of a streaming ``dropDuplicates`` on ``(logDate, mid)``
with no watermark: the state store remembers every pair ever seen, so a pair
is emitted once, nothing expires, and each batch costs lookups for its own
pairs. The stored set the job starts from enters as a second stream source,
so its pairs are emitted (and kept) once too. A file sink writes the pairs;
its commit log together with the checkpoint makes a replayed batch add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from beaconspark.operators.decode import decode_logs
from beaconspark.sources.stream import start_with_state

PAIRS = T.StructType([T.StructField("logDate", T.StringType()), T.StructField("mid", T.StringType())])


class SeenSetStream:
    """Folders of a stream-fed seen set and its checkpoint."""

    def __init__(self, root: str):
        self.path = f"{root}/seen"
        self.checkpoint = f"{root}/checkpoint"

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(PAIRS).parquet(self.path)


def start_seen_stream(raw: DataFrame, target: SeenSetStream, base_pairs: DataFrame | None = None,
                      tz: str = "UTC", trigger: dict | None = None) -> StreamingQuery:
    """Add each valid record's ``(logDate, mid)`` to the seen set.

    ``base_pairs`` is a stream of the stored pairs, unioned in so that they are
    part of the set and of the dedup state.
    """
    pairs = decode_logs(raw, tz=tz).valid.select("logDate", "mid")
    if base_pairs is not None:
        pairs = base_pairs.select("logDate", "mid").unionByName(pairs)
    trigger = trigger or {"processingTime": "5 seconds"}
    return start_with_state(raw.sparkSession, pairs.dropDuplicates(["logDate", "mid"]).writeStream.format("parquet")
                            .option("path", target.path).option("checkpointLocation", target.checkpoint)
                            .outputMode("append").trigger(**trigger))
