"""Readers and writers for the stored tables and collections.

Tables are Parquet. A folder of tables holds one ``<name>.parquet`` per
table. The DAU table is partitioned by ``LOGDATE`` when this library writes it,
and is always read with its declared schema so that partition discovery never
turns ``2026-03-01`` into a date or ``08`` into an integer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconspark import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """Read table ``name`` from the folder ``root``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_dau(spark: SparkSession, path: str) -> DataFrame:
    """Read a DAU table (flat or partitioned by ``LOGDATE``) with the declared schema.

    Columns keep their stored text; an empty folder gives no rows and the same
    columns. Extra bookkeeping columns of stream-written tables are dropped.
    """
    return (spark.read.schema(schemas.DAU)
            .parquet(path)
            .select(*schemas.DAU_COLUMNS))


def read_collection(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a whole document collection: a search with no query."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def write_by_date(df: DataFrame, path: str, date_col: str = "LOGDATE",
                  extra_partitions: tuple[str, ...] = (), mode: str = "overwrite") -> None:
    """Write ``df`` partitioned by date with few, evenly sized files per date.

    ``rebalance`` lets adaptive execution merge small date groups and split big
    ones, so a date of a billion rows is written by many tasks and a quiet date
    by one, instead of one task per date or one file per task and date.
    """
    parts = (date_col, *extra_partitions)
    (df.hint("rebalance", *parts)
       .write.mode(mode)
       .partitionBy(*parts)
       .parquet(path))


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def dates_of(df: DataFrame, date_col: str) -> list[str]:
    """Distinct dates present in ``df``.

    The result is bounded by the number of calendar days in the data, never by
    its row count; it is used to prune stored partitions to the dates a batch
    touches.
    """
    return [r[0] for r in df.select(date_col).distinct().where(F.col(date_col).isNotNull()).collect()]


def read_dau_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
                  partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
                  partitions: int = 1) -> DataFrame:
    """Read a DAU table kept in a SQL store, with the declared column types.

    Filters on ``LOGDATE`` are pushed to the store. With ``partition_column``
    (a numeric column such as ``TS``) and bounds, the read is split into
    ``partitions`` parallel range queries instead of one.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(partitions)))
    df = reader.load()
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.DAU.fields])
