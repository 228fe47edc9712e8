"""Tables where the first row per key wins, stored as one folder per batch.

Such a table is a folder of batch partitions, ``batch_id=<b>/<date>=<d>``,
plus an optional ``batch_id=-1`` base holding the rows the table started with
(see :mod:`beaconspark.sources.batch_folders`). A writer only ever overwrites
its own batch's folder, so a replayed batch rewrites the same rows.

Stream jobs decide the new rows of a micro-batch in the state store and hand
them to :meth:`KeyedAppend.write_batch`. Batch jobs use :meth:`KeyedAppend.append`,
which decides them from the table itself: for batch ``b`` it

1. keeps the batch's first row per key (smallest order, full tie-break),
2. drops keys already stored by the base or by batches before ``b``, reading
   only the dates the batch touches,
3. overwrites folder ``batch_id=<b>`` with the survivors.

Step 2 ignores batch ``b`` itself, so rerunning a batch changes nothing, and
late rows still add device-days for old dates. The lookup in step 2
broadcasts the batch's keys (size checked) and streams the stored keys of the
touched dates through a semi-join, so the stored table is scanned but never
shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconspark import schemas
from beaconspark.operators.dedup import TIE_BREAK, first_per_key
from beaconspark.operators.joins import fits
from beaconspark.sources.batch_folders import BASE_BATCH, BATCH_COL, compact, list_batches, live_list, read_live
from beaconspark.sources.tables import dates_of


@dataclass
class KeyedAppend:
    """A table fed by micro-batches where the first row per key wins.

    ``columns`` are the stored columns; ``keys`` the key columns among them;
    ``date_col`` the key column the table is partitioned and pruned by; and
    ``order`` the within-batch order deciding the winner.
    """

    path: str
    keys: list[str]
    date_col: str
    columns: list[str]
    order: list[Column] = field(default_factory=list)
    schema: object = None
    max_broadcast_rows: int = 5_000_000

    def stored(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Rows of the base and of batches before ``before`` (all when ``None``)."""
        df = read_live(spark, self.path, self.schema)
        if before is not None:
            df = df.where(F.col(BATCH_COL) < F.lit(before))
        return df

    def read(self, spark: SparkSession) -> DataFrame:
        """The table: every stored row, bookkeeping columns dropped."""
        return self.stored(spark).select(*self.columns)

    def next_batch(self, spark: SparkSession) -> int:
        """The id a batch job appends under: one past the last stored batch."""
        return max(BASE_BATCH, live_list(spark, self.path).through, *list_batches(spark, self.path)) + 1

    def compact(self, spark: SparkSession, through: int, everything: bool = False) -> bool:
        """Merge the folders of the batches up to ``through`` into few files per date."""
        return compact(spark, self.path, self.schema, through, self.date_col, everything)

    def is_started(self, spark: SparkSession) -> bool:
        """True once any micro-batch has written to the table."""
        return self.next_batch(spark) > 0

    def seed(self, spark: SparkSession, rows: DataFrame) -> None:
        """Write the rows the table starts with, once, as its base."""
        if BASE_BATCH in list_batches(spark, self.path):
            return
        self._write(rows.select(*self.columns), BASE_BATCH)

    def base_stream(self, spark: SparkSession) -> DataFrame | None:
        """The base partition read as a stream source, or ``None`` without a base."""
        if BASE_BATCH not in list_batches(spark, self.path):
            return None
        return spark.readStream.schema(self.schema).parquet(f"{self.path}/{BATCH_COL}={BASE_BATCH}")

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Overwrite batch ``batch_id``'s folder with ``rows``."""
        self._write(rows.select(*self.columns), batch_id)

    def batch_rows(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows stored by batch ``batch_id``."""
        folder = f"{self.path}/{BATCH_COL}={batch_id}"
        return spark.read.schema(self.schema).option("basePath", folder).parquet(folder).select(*self.columns)

    def _write(self, rows: DataFrame, batch_id: int) -> None:
        (rows.hint("rebalance", self.date_col).write.mode("overwrite")
         .partitionBy(self.date_col).parquet(f"{self.path}/{BATCH_COL}={batch_id}"))

    def firsts(self, batch: DataFrame) -> DataFrame:
        """The batch's first row per key."""
        if self.order:
            return first_per_key(batch, self.keys, self.order).select(*self.columns)
        return batch.select(*self.columns).dropDuplicates(self.keys)

    def unseen(self, spark: SparkSession, firsts: DataFrame, batch_id: int) -> DataFrame:
        """Rows of ``firsts`` whose key the base and batches before ``batch_id`` lack.

        Keys compare null-safely, so a row whose date could not be derived is
        still added once, not once per batch.
        """
        dates = dates_of(firsts, self.date_col)
        date = F.col(self.date_col)
        stored_keys = (self.stored(spark, before=batch_id)
                       .where(date.isin(dates) | date.isNull()).select(*self.keys))
        batch_keys = firsts.select(*self.keys)
        if fits(batch_keys, self.max_broadcast_rows):
            seen_keys = _join_null_safe(stored_keys, F.broadcast(batch_keys), self.keys, "left_semi")
            return _join_null_safe(firsts, F.broadcast(seen_keys), self.keys, "left_anti")
        return _join_null_safe(firsts, stored_keys, self.keys, "left_anti")

    def append(self, spark: SparkSession, batch: DataFrame, batch_id: int) -> DataFrame:
        """Write batch ``batch_id``'s new rows and return them, read back."""
        firsts = self.firsts(batch).persist()
        try:
            self._write(self.unseen(spark, firsts, batch_id), batch_id)
        finally:
            firsts.unpersist()
        return self.batch_rows(spark, batch_id)


def _join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Semi or anti join on ``keys`` where null equals null."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how)


def DauTable(path: str) -> KeyedAppend:
    """The DAU table in this layout: key ``(MID, LOGDATE)``, earliest ``TS`` wins.

    Ties on ``TS`` go to the smallest ``UID, APPID, AREA, OS, CH, TYPE, VS``,
    ascending with nulls last.
    """
    order = [F.col("TS").asc()] + [F.col(c.upper()).asc_nulls_last() for c in TIE_BREAK]
    return KeyedAppend(path, ["MID", "LOGDATE"], "LOGDATE", schemas.DAU_COLUMNS, order, schemas.DAU)
