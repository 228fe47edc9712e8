"""Exact distinct devices over any span of dates, from one small result per date.

Each device gets a number, and a date's devices are bits in blocks of 32768
numbers. A load adds numbers for devices it sees first and blocks for its own
device-days, whatever their date; older logs are not read again. Blocks of one
date from several loads are joined by OR.

A device counts in a span on the first of its dates there: the one whose
previous active date lies before the span. So one pass over the blocks counts
devices by date and previous date, and these counts answer every span.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beaconspark.sources.batch_folders import compact, list_batches, read_batch_folders, write_batch_folder

NUMBERS = T.StructType([T.StructField("mid", T.StringType()), T.StructField("number", T.LongType())])
BLOCKS = T.StructType([T.StructField("date", T.StringType()), T.StructField("block", T.LongType()),
                       T.StructField("devices", T.BinaryType())])
NEVER = ""

# Tasks carry this module's function with them, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _gaps(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Devices by date and previous date, from blocks that arrive in order of number and date."""
    block, last, dates = None, None, [NEVER]
    for frame in frames:
        rows = []
        for number, date, devices in zip(frame["block"], frame["date"], frame["devices"], strict=True):
            if number != block:
                block, last, dates = number, np.zeros(8 * len(devices), dtype=np.int32), [NEVER]
            bits = np.flatnonzero(np.unpackbits(np.frombuffer(devices, np.uint8)))
            counts = np.bincount(last[bits], minlength=len(dates))
            rows += [(date, dates[p], counts[p]) for p in np.flatnonzero(counts)]
            last[bits] = len(dates)
            dates.append(date)
        yield pd.DataFrame(rows, columns=["date", "previous", "n"])


class DeviceDates:
    """A folder that tells how many devices were active between any two dates."""

    def __init__(self, root: str):
        self.numbers, self.blocks = f"{root}/numbers", f"{root}/blocks"

    def add(self, spark: SparkSession, device_days: DataFrame) -> None:
        """Add the ``(mid, date)`` of a load; those that are known already change nothing, nulls are left out.

        A load that died half-way is overwritten by the next one.
        """
        batch = max(list_batches(spark, self.blocks), default=-1) + 1
        days = device_days.select("mid", "date").where("mid IS NOT NULL AND date IS NOT NULL").distinct()
        known = read_batch_folders(spark, self.numbers, NUMBERS).where(F.col("batch_id") < batch)
        first = known.agg(F.coalesce(F.max("number") + 1, F.lit(0))).first()[0]
        # Numbers are dense within each task, so that blocks are full.
        new = days.select("mid").distinct().join(known.select("mid"), "mid", "left_anti")
        write_batch_folder(new.withColumn("number", F.lit(first) + F.monotonically_increasing_id()), self.numbers, batch)
        numbers = read_batch_folders(spark, self.numbers, NUMBERS).where(F.col("batch_id") <= batch).select("mid", "number")
        blocks = days.join(numbers, "mid").groupBy("date", F.bitmap_bucket_number("number").alias("block")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("devices"))
        write_batch_folder(blocks, self.blocks, batch)

    def compact(self, spark: SparkSession) -> None:
        """Merge the folders of all loads."""
        through = max(list_batches(spark, self.blocks), default=-1)
        compact(spark, self.numbers, NUMBERS, through, everything=True)
        compact(spark, self.blocks, BLOCKS, through, everything=True)

    def gaps(self, spark: SparkSession) -> DataFrame:
        """``(date, previous, n)``: devices active on a date by the date they were active before, if any."""
        blocks = read_batch_folders(spark, self.blocks, BLOCKS).groupBy("block", "date").agg(F.bitmap_or_agg("devices").alias("devices"))
        counted = blocks.repartition("block").sortWithinPartitions("block", "date").mapInPandas(
            _gaps, "date string, previous string, n long")
        return counted.groupBy("date", "previous").agg(F.sum("n").alias("n"))

    def spans(self, spark: SparkSession) -> DataFrame:
        """``(from_date, to_date, devices, new_devices)`` for every pair of active dates.

        Works on a row per pair of dates, however many devices there are.
        """
        gaps = self.gaps(spark)
        dates = [r["date"] for r in gaps.select("date").distinct().orderBy("date").collect()]
        starts = F.array(*(F.struct(F.lit(d).alias("from_date"), F.lit(p).alias("previous")) for p, d in zip([NEVER, *dates], dates, strict=False))).cast(
            "array<struct<from_date:string,previous:string>>")
        days = gaps.groupBy("date").agg(F.sum(F.when(F.col("previous") == NEVER, F.col("n"))).alias("first_ever"))
        pairs = days.select("date", "first_ever", F.inline(F.filter(starts, lambda s: s["from_date"] <= F.col("date"))))
        by_start = Window.partitionBy("date").orderBy("from_date")
        counted = pairs.join(gaps, ["date", "previous"], "left").withColumn("entering", F.sum(F.coalesce("n", F.lit(0))).over(by_start))
        so_far = Window.partitionBy("from_date").orderBy("date")
        return counted.select("from_date", F.col("date").alias("to_date"), F.sum("entering").over(so_far).alias("devices"),
                              F.coalesce(F.sum("first_ever").over(so_far), F.lit(0)).alias("new_devices"))
