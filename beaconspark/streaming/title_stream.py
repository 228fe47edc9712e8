"""Title terms and a token index of a document collection, kept current while index requests arrive.

``titles`` holds each document's titles by action number. A batch joins its
documents with the titles stored by earlier batches, so a request that replaces
a document has the old title beside the new one. Both outputs change by
differences and nothing is counted again:

* ``terms``: per token and year, how many documents and occurrences came or
  went. Sums over all batches are the present figures. The newest year of a
  token is the largest with a document left, so it can fall.
* ``index``: the new entries of a document, and an empty one for each token that
  it lost. The last entry of a token and document counts. Folders per group of
  tokens let a search read only its own words.

All entries of a document lie in one batch's folder, which a replay overwrites.
A replay ignores what its own batch has stored, so it finds the same old titles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from beaconspark.functions.text import tokens
from beaconspark.operators.documents import check_actions, winners
from beaconspark.sources.batch_folders import BASE_BATCH, compact, last_committed, list_batches, read_batch_folders, write_batch_folder

GROUPS = 64             # folders of the index; a token always lies in the same one
ALL = ""                # stands for all tokens together
TITLES = T.StructType([T.StructField("_id", T.StringType()), T.StructField("action_seq", T.LongType()),
                       T.StructField("title", T.StringType()), T.StructField("year", T.StringType())])
TERMS = T.StructType([T.StructField("token", T.StringType()), T.StructField("year", T.LongType()),
                      T.StructField("docs", T.LongType()), T.StructField("occurrences", T.LongType())])
ENTRIES = T.StructType([T.StructField("token", T.StringType()), T.StructField("_id", T.StringType()), T.StructField("tf", T.LongType()),
                        T.StructField("title_tokens", T.LongType()), T.StructField("token_group", T.IntegerType())])


def _token_group() -> Column:
    return F.pmod(F.xxhash64("token"), F.lit(GROUPS)).cast("int")


def _words(changes: DataFrame) -> DataFrame:
    """How often each token stands in the old and the new title of a changed document; ``ALL`` stands once in a title with any.

    ``inline`` makes the tokens columns, so that each title is taken apart once.
    """
    year = lambda c: F.expr(f"try_cast({c} AS bigint)").alias(c)
    both = F.struct(tokens("old_title").alias("old_tk"), tokens("title").alias("tk"))
    docs = changes.select("_id", year("old_year"), year("year"), F.inline(F.array(both)))
    held = lambda tk, now: F.transform(F.when(F.size(tk) > 0, F.concat(F.array(F.lit(ALL)), tk)).otherwise(F.array().cast("array<string>")),
                                       lambda t: F.struct(t.alias("token"), F.lit(now).alias("now")))
    each = docs.select("_id", "old_year", "year", F.size("old_tk").alias("old_n"), F.size("tk").alias("n"),
                       F.inline(F.concat(held("old_tk", False), held("tk", True))))
    return each.groupBy("_id", "token", "old_year", "year", "old_n", "n").agg(
        F.count_if(~F.col("now")).alias("old_tf"), F.count_if("now").alias("tf"))


class TitleStream:
    """Folders of the titles, the terms and the index, and the stream's checkpoint."""

    def __init__(self, root: str):
        self.base, self.titles_path, self.terms_path, self.index_path, self.checkpoint = (
            f"{root}/{n}" for n in ("base", "titles", "terms", "index", "checkpoint"))

    def seed(self, spark: SparkSession, docs: DataFrame) -> None:
        """Keep the titles that the collection starts with, once."""
        if BASE_BATCH not in list_batches(spark, self.base):
            write_batch_folder(docs.select("_id", F.col("movie_name").alias("title")), self.base, BASE_BATCH)

    def _replaced(self, titles: DataFrame, batch_id: int) -> DataFrame:
        """Store the batch's last title of each document; return those that are new, with the title that each replaces."""
        spark = titles.sparkSession
        write_batch_folder(winners(titles).select(*TITLES.names), self.titles_path, batch_id)
        stored = read_batch_folders(spark, self.titles_path, TITLES)
        new = stored.where(F.col("batch_id") == batch_id).select(*TITLES.names)
        ids = new.select(F.col("_id").alias("new_id"))
        earlier = stored.where(F.col("batch_id") < batch_id).join(ids, F.col("_id").eqNullSafe(F.col("new_id")), "left_semi")
        old = winners(earlier).select(*(F.col(c).alias(f"old_{c}") for c in TITLES.names))
        return (new.join(old, F.col("_id").eqNullSafe(F.col("old__id")), "left")
                .where("old_action_seq IS NULL OR action_seq > old_action_seq"))

    def __call__(self, titles: DataFrame, batch_id: int) -> None:
        words = _words(self._replaced(titles, batch_id)).persist()
        try:
            whole = F.col("token") == ALL
            sides = [F.struct(F.col(year).alias("year"), F.when(F.col(tf) > 0, sign).otherwise(0).alias("docs"),
                              (F.when(whole & (F.col(tf) > 0), F.col(n)).otherwise(F.col(tf)) * sign).alias("occurrences"))
                     for sign, year, tf, n in ((-1, "old_year", "old_tf", "old_n"), (1, "year", "tf", "n"))]
            deltas = words.select("token", F.inline(F.array(*sides))).groupBy("token", "year").agg(
                F.sum("docs").alias("docs"), F.sum("occurrences").alias("occurrences"))
            write_batch_folder(deltas.where("docs != 0 OR occurrences != 0"), self.terms_path, batch_id)
            entries = words.where(~whole).select("token", "_id", "tf", F.when(F.col("tf") > 0, F.col("n").cast("long")).alias("title_tokens"))
            (entries.withColumn("token_group", _token_group()).hint("rebalance", "token_group").sortWithinPartitions("token_group", "token")
             .write.mode("overwrite").partitionBy("token_group").parquet(f"{self.index_path}/batch_id={batch_id}"))
        finally:
            words.unpersist()

    def terms(self, spark: SparkSession) -> DataFrame:
        """``(token, doc_count, occurrences, max_year)`` of every token in a present title; the empty token stands for all."""
        by_year = read_batch_folders(spark, self.terms_path, TERMS).groupBy("token", "year").agg(
            F.sum("docs").alias("docs"), F.sum("occurrences").alias("occurrences"))
        return by_year.groupBy("token").agg(
            F.sum("docs").alias("doc_count"), F.sum("occurrences").alias("occurrences"),
            F.max(F.when(F.col("docs") > 0, F.col("year"))).cast("double").alias("max_year")).where("doc_count > 0")

    def index(self, spark: SparkSession, wanted: list[str] | None = None) -> DataFrame:
        """``(token, _id, tf, title_tokens)`` of every document, or of those that hold one of the ``wanted`` tokens."""
        entries = read_batch_folders(spark, self.index_path, ENTRIES)
        if wanted is not None:
            groups = spark.createDataFrame([(t,) for t in wanted], "token string").select(_token_group()).distinct().collect()
            entries = entries.where(F.col("token_group").isin([g[0] for g in groups]) & F.col("token").isin(wanted))
        # Two numbers, not a struct of them, so that Spark can aggregate without a sort.
        last = entries.groupBy("token", "_id").agg(*(F.max_by(c, "batch_id").alias(c) for c in ("tf", "title_tokens")))
        return last.where("tf > 0")

    def compact(self, spark: SparkSession) -> None:
        """Merge the folders of all committed batches."""
        through = last_committed(spark, self.checkpoint)
        compact(spark, self.titles_path, TITLES, through)
        compact(spark, self.terms_path, TERMS, through)
        compact(spark, self.index_path, ENTRIES, through, "token_group")


def start_title_stream(actions: DataFrame, target: TitleStream, base: DataFrame | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Keep ``target`` current from a stream of index actions; ``base`` is the stored collection at the first start."""
    spark = actions.sparkSession
    if base is not None:
        target.seed(spark, base)
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias("title" if c == "movie_name" else c)
    titles = check_actions(actions).accepted.select("_id", "action_seq", text("movie_name"), text("year"))
    if BASE_BATCH in list_batches(spark, target.base):
        stored = spark.readStream.schema("_id string, title string").parquet(f"{target.base}/batch_id={BASE_BATCH}")
        titles = titles.union(stored.select("_id", F.lit(-1).cast("long"), F.coalesce("title", F.lit("")), F.lit("")))
    return (titles.writeStream.foreachBatch(target).option("checkpointLocation", target.checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"})).start())
