"""Batch backfill: reruns change nothing, stored rows always win, and the side outputs add up."""

from __future__ import annotations

import tempfile

from beaconspark import schemas
from beaconspark.operators.backfill import backfill_append
from beaconspark.plans import ingest
from beaconspark.sources.batch_folders import read_batch_folders
from beaconspark.sources.keyed_table import DauTable
from tests.conftest import rows_of_spark
from tests.fixtures import core_logs


def test_rerun_changes_nothing(spark, root):
    first = rows_of_spark(ingest.dau_batch_backfill(spark, root))
    second = rows_of_spark(ingest.dau_batch_backfill(spark, root))
    assert first == second
    added = sum(r.n_new for r in ingest.backfill_date_counts(spark, root).collect())
    stored = spark.read.parquet(f"{root}/dau_store.parquet").count()
    assert sum(first.values()) == stored + added


def test_stored_row_wins_and_side_outputs(spark):
    folder = tempfile.mkdtemp(prefix="backfill-")
    table = DauTable(f"{folder}/table")
    stored = spark.createDataFrame(
        [("m1", "kept", "app", "north", "android", "web", "startup", "1.0", "2021-06-01", "12", 1622548800000)],
        schemas.DAU)
    table.seed(spark, stored)
    logs = spark.createDataFrame(core_logs() + [(None, "u9", None, None, None, None, None, None, None, None, 5)],
                                 schemas.START_LOG)
    first = backfill_append(spark, logs, table, folder)
    second = backfill_append(spark, logs, table, folder)
    rows = {(r.MID, r.LOGDATE): r.UID for r in table.read(spark).collect()}
    assert rows[("m1", "2021-06-01")] == "kept"
    assert len(rows) == 6
    seen = read_batch_folders(spark, f"{folder}/seen", schemas.SEEN_STORED)
    assert seen.where(f"batch_id = {first}").count() == 5
    assert seen.where(f"batch_id = {second}").count() == 0
    rejects = read_batch_folders(spark, f"{folder}/rejects", schemas.START_LOG)
    assert rejects.where(f"batch_id = {first}").count() == 1


def test_result_follows_the_stored_table(spark, root, tmp_path):
    import shutil
    for name in ("dau_store", "startup_logs"):
        shutil.copy(f"{root}/{name}.parquet", tmp_path / f"{name}.parquet")
    before = ingest.dau_batch_backfill(spark, str(tmp_path)).count()
    stored = spark.read.parquet(f"{root}/dau_store.parquet")
    more = stored.limit(1).withColumn("MID", stored["MID"].substr(1, 0))
    stored.unionByName(more).write.parquet(str(tmp_path / "more"))
    (tmp_path / "dau_store.parquet").unlink()
    (tmp_path / "more").rename(tmp_path / "dau_store.parquet")
    assert ingest.dau_batch_backfill(spark, str(tmp_path)).count() == before + 1
