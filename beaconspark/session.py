"""Session settings and the shared work folder.

Jobs that write tables or checkpoints put them under the folder named by
``spark.checkpoint.dir``. On a cluster that setting names shared storage, so a
lost executor or a restarted job finds the same files. The library never picks
a machine-local folder itself; callers that run without the setting (tests,
a laptop) choose one with :func:`build_session` or ``setCheckpointDir``.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Settings every job here relies on: adaptive execution (coalescing, skew-join
# splitting, rebalanced writes) and dynamic partition overwrite, which makes a
# replayed batch rewrite exactly the partitions it wrote before.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Stream dedup state grows with every device-day ever seen; RocksDB keeps it
    # off the JVM heap.
    STATE_STORE: ROCKSDB,
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName("beaconspark")
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        settings["spark.checkpoint.dir"] = checkpoint_dir
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``. A local session without it uses the
    context's checkpoint directory or a scratch folder. On a cluster the
    function raises: a machine-local path is no shared folder, and the context's
    directory has another name in every application, so a restarted job would
    not find its tables.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root and not spark.sparkContext.getCheckpointDir():
        # DataFrame.checkpoint() writes under the context's directory; point it at the same folder.
        spark.sparkContext.setCheckpointDir(root)
    if not root and spark.sparkContext.master.startswith("local"):
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; a scratch
        # folder serves the same purpose there and nowhere else.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="beaconspark-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; jobs keep their tables and "
            "checkpoints there and find them again after a restart")
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{checkpoint_root(spark)}/beaconspark/{job}/{uuid.uuid4().hex}"


# Version of the on-disk layout of deployments; a new layout starts new deployments
# instead of resuming folders written in an older one.
LAYOUT_VERSION = "layout6"


def deployment_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder of the long-running deployment of ``job`` over ``source``.

    A stream job's table and checkpoint are a pair that outlives any one call:
    calling the job again for the same source resumes that deployment from its
    checkpoint instead of starting over.
    """
    key = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/beaconspark/{job}/{LAYOUT_VERSION}/{key}"
