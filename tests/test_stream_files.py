"""Files that a stream reads can be decoded by many tasks."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from beaconspark.plans.streams import _arrivals
from beaconspark.schemas import TOPIC_RECORD
from beaconspark.streaming import dau_job


def _topic(spark, rows: int):
    # Made-up records of about 1000 characters that do not repeat.
    text = F.concat(*(F.sha2(F.concat("id", F.lit(f"-{i}")), 512) for i in range(8)))
    return spark.range(rows).select(*(
        {"rec_id": F.col("id"), "arrived": F.timestamp_seconds("id"), "value": text}.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
        for f in TOPIC_RECORD))


def _row_groups(folder: str) -> list[int]:
    return [pq.ParquetFile(f).num_row_groups for f in glob.glob(f"{folder}/*.parquet")]


def test_a_batch_of_arrivals_has_several_row_groups(spark, tmp_path):
    _topic(spark, 80_000).write.parquet(f"{tmp_path}/startup_json.parquet")
    _arrivals(spark, str(tmp_path), f"{tmp_path}/job")
    groups = _row_groups(f"{tmp_path}/job/arrivals/records")
    assert len(groups) == 4 and min(groups) > 1


def test_filled_records_have_several_row_groups(spark, tmp_path):
    paths = dau_job.DauStreamPaths(str(tmp_path))
    dau_job.fill(_topic(spark, 20_000).coalesce(1), paths)
    assert min(_row_groups(paths.fills)) > 1
