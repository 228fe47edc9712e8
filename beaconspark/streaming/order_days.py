"""Daily order figures kept current while orders arrive in no order of date.

Each micro-batch adds two small things: its orders and amount per date, and the
pairs of buyer and date that no earlier batch had (a streaming
``dropDuplicates`` without a watermark). Readers add up the former and derive
buyers and first-time buyers from the latter, so an order that arrives late and
makes a customer's first date earlier moves that customer from one date to the
other without anything being written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from beaconspark.schemas import ORDER
from beaconspark.sources.batch_folders import compact, last_committed, read_live, write_batch_folder
from beaconspark.sources.stream import start_with_state

SUMS = T.StructType([T.StructField("order_date", T.StringType()), T.StructField("orders", T.LongType()),
                     T.StructField("amount", T.DoubleType())])
BUYERS = T.StructType([T.StructField("order_date", T.StringType()), T.StructField("o_custkey", T.LongType())])


class OrderDays:
    """Folders of the sums, the buyers and the orders without a date, and the checkpoint."""

    def __init__(self, root: str):
        self.sums = f"{root}/sums"
        self.buyers = f"{root}/buyers"
        self.undated = f"{root}/undated"
        self.checkpoint = f"{root}/checkpoint"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            orders = batch.where("NOT _buyer")
            sums = orders.where("order_date IS NOT NULL").groupBy("order_date").agg(
                F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("o_totalprice"), F.lit(0.0)).alias("amount"))
            write_batch_folder(sums, self.sums, batch_id)
            write_batch_folder(batch.where("_buyer").select(*BUYERS.names), self.buyers, batch_id)
            write_batch_folder(orders.where("order_date IS NULL").select(*ORDER.names), self.undated, batch_id)
        finally:
            batch.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        """``(order_date, orders, amount, buyers, new_buyers)`` of every date with an order."""
        sums = read_live(spark, self.sums, SUMS).groupBy("order_date").agg(
            F.sum("orders").alias("orders"), F.sum("amount").alias("amount"))
        pairs = read_live(spark, self.buyers, BUYERS)
        buyers = pairs.groupBy("order_date").agg(F.count(F.lit(1)).alias("buyers"))
        firsts = pairs.groupBy("o_custkey").agg(F.min("order_date").alias("order_date"))
        new = firsts.groupBy("order_date").agg(F.count(F.lit(1)).alias("new_buyers"))
        return sums.join(buyers, "order_date", "left").join(new, "order_date", "left").select(
            "order_date", "orders", "amount", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("buyers", "new_buyers")))

    def read_undated(self, spark: SparkSession) -> DataFrame:
        return read_live(spark, self.undated, ORDER).select(*ORDER.names)

    def compact(self, spark: SparkSession) -> None:
        """Merge the folders of committed batches."""
        through = last_committed(spark, self.checkpoint)
        for path, schema in ((self.sums, SUMS), (self.buyers, BUYERS), (self.undated, ORDER)):
            compact(spark, path, schema, through)


def start_order_days(orders: DataFrame, target: OrderDays, trigger: dict | None = None) -> StreamingQuery:
    """Keep ``target`` current from a stream of orders."""
    dated = orders.withColumn("order_date", F.date_format("o_orderdate", "yyyy-MM-dd"))
    buyers = dated.where("order_date IS NOT NULL AND o_custkey IS NOT NULL").select(*BUYERS.names).dropDuplicates(BUYERS.names)
    both = dated.withColumn("_buyer", F.lit(False)).unionByName(buyers.withColumn("_buyer", F.lit(True)), allowMissingColumns=True)
    trigger = trigger or {"processingTime": "5 seconds"}
    return start_with_state(orders.sparkSession, both.writeStream.outputMode("append").foreachBatch(target)
                            .option("checkpointLocation", target.checkpoint).trigger(**trigger))
