"""A table partitioned by date of which an upsert rewrites only the dates it touches.

Every write makes a new folder ``load=<n>/<date column>=<d>``. A list then says
for each date which load holds it now. Readers take the newest list, which
appears under its name in one step, so they see all changed dates or none. A
write that dies leaves a load that no list names. Loads are never changed once
written; dates that were replaced stay for readers that still scan them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beaconspark import schemas
from beaconspark.operators.dau_table import DAU_KEY
from beaconspark.sources.tables import write_by_date


class DatedTable:
    """Rows with unique ``keys``, of which ``date_col`` is one."""

    def __init__(self, path: str, schema: T.StructType = schemas.DAU, keys: list[str] = DAU_KEY, date_col: str = "LOGDATE"):
        self.path, self.schema, self.keys, self.date_col = path, schema, keys, date_col

    def _fs(self, spark: SparkSession, path: str) -> tuple:
        hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def _names(self, spark: SparkSession, path: str) -> list[str]:
        fs, hpath = self._fs(spark, path)
        return [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []

    def _lists(self, spark: SparkSession) -> list[int]:
        return sorted(int(n) for n in self._names(spark, f"{self.path}/_dates") if n.isdigit())

    def dates(self, spark: SparkSession) -> dict[str, int]:
        """The load that holds each date's folder now."""
        lists = self._lists(spark)
        if not lists:
            return {}
        fs, hpath = self._fs(spark, f"{self.path}/_dates/{lists[-1]}")
        held = fs.open(hpath)
        try:
            return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(held, "UTF-8"))
        finally:
            held.close()

    def _publish(self, spark: SparkSession, dates: dict[str, int]) -> None:
        version = max(self._lists(spark), default=0) + 1
        fs, draft = self._fs(spark, f"{self.path}/_dates/.{uuid.uuid4().hex}")
        out = fs.create(draft, False)
        out.write(bytearray(json.dumps(dates).encode()))
        out.close()
        _, final = self._fs(spark, f"{self.path}/_dates/{version}")
        if fs.exists(final) or not fs.rename(draft, final):
            raise RuntimeError(f"another write to {self.path} was published first; repeat this one")

    def _rows(self, spark: SparkSession, dates: dict[str, int]) -> DataFrame:
        if not dates:
            return spark.createDataFrame([], self.schema)
        paths = [f"{self.path}/load={load}/{date}" for date, load in dates.items()]
        return spark.read.schema(self.schema).option("basePath", self.path).parquet(*paths).select(*self.schema.fieldNames())

    def read(self, spark: SparkSession) -> DataFrame:
        return self._rows(spark, self.dates(spark))

    def upsert(self, spark: SparkSession, updates: DataFrame) -> list[str]:
        """Put every row of ``updates`` in place of the stored one with its key; the folders of the dates that changed.

        ``updates`` is computed once. Only stored rows of its own dates are read and written again.
        """
        load = max((int(n.split("=")[1]) for n in self._names(spark, self.path) if n.startswith("load=")), default=-1) + 1
        folder, before = f"{self.path}/load={load}", self.dates(spark)
        write_by_date(updates.select(*self.schema.fieldNames()), folder, self.date_col, mode="errorifexists")
        touched = [n for n in self._names(spark, folder) if n.startswith(f"{self.date_col}=")]
        again = {date: before[date] for date in touched if date in before}
        if again:
            new = self._rows(spark, dict.fromkeys(touched, load)).select(*(F.col(k).alias(f"_{k}") for k in self.keys))
            same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in self.keys]
            write_by_date(self._rows(spark, again).join(new, same, "left_anti"), folder, self.date_col, mode="append")
        self._publish(spark, before | dict.fromkeys(touched, load))
        return touched
