"""Answer a table of search requests against one collection in a single job.

Each request has ``match_text`` (null matches everything) and any number of
exact terms (null means no such filter), ``page_from``, ``page_size`` and
``facet_size``; the result per request is ``total``, the ranked ``hit_ids`` of
its page and its ``buckets`` (count and maximum age per class).

Text requests work like an inverted index built on the fly: documents are
exploded into their tokens, kept only for tokens some request asks for, and
joined with the request tokens. Only (request, matching document) pairs are
formed, never request x collection; they are written once, since totals,
buckets and pages all start from them.

Requests without text ask for a combination of terms, and all that ask for the
same one share its answer. A document belongs to one combination for each set of
fields that requests filter by, so it is counted that often, and no pairs of
requests and documents are formed.

Requests and request tokens are broadcast only after their size is checked.
Pages and buckets are cut to the largest ones asked for on each side of the
shuffle (``WindowGroupLimit``), so a request that matches a third of the
collection does not put its matches into one task.
"""

from __future__ import annotations

from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beaconspark.functions.text import tokens
from beaconspark.operators.joins import fits
from beaconspark.operators.search import B, K1, TOKENS
from beaconspark.session import work_dir

MAX_BROADCAST_ROWS = 2_000_000
BUCKETS_TYPE = "array<struct<key:string,doc_count:bigint,max_age:double>>"


def _text_hits(docs: DataFrame, requests: DataFrame, terms: dict[str, str]) -> DataFrame:
    """``(owner, _id, _facet, _metric, _score)`` of each text request's matches, scored by BM25."""
    has = F.size("_tk") > 0
    stats = docs.agg(F.count_if(has).alias("n"), F.avg(F.when(has, F.size("_tk"))).alias("avgdl")).first()
    asked = requests.where(F.col("match_text").isNotNull()).select(
        "owner", *terms, F.explode(F.array_distinct(tokens("match_text"))).alias("t"))
    small = fits(asked, MAX_BROADCAST_ROWS)
    wanted = asked.select("t").distinct()
    if small:
        asked, wanted = F.broadcast(asked), F.broadcast(wanted)
    fields = [f"_{name}" for name in terms]
    occurrences = docs.select("_id", *fields, "_facet", "_metric", F.size("_tk").alias("dl"), F.explode("_tk").alias("t")).join(
        wanted, "t", "left_semi")
    postings = occurrences.groupBy("_id", *fields, "_facet", "_metric", "dl", "t").agg(F.count(F.lit(1)).alias("tf"))
    # One row per requested token, so bounded by the request tokens checked above.
    doc_freq = postings.groupBy("t").agg(F.count(F.lit(1)).alias("nt"))
    if small:
        doc_freq = F.broadcast(doc_freq)
    idf = F.log(F.lit(1.0) + (F.lit(stats["n"]) - F.col("nt") + F.lit(0.5)) / (F.col("nt") + F.lit(0.5)))
    sat = F.col("tf") * F.lit(K1 + 1) / (
        F.col("tf") + F.lit(K1) * (F.lit(1 - B) + F.lit(B) * F.col("dl") / F.lit(stats["avgdl"])))
    pairs = postings.join(asked, "t")
    for name in terms:
        pairs = pairs.where(F.col(name).isNull() | (F.col(name) == F.col(f"_{name}")))
    return pairs.join(doc_freq, "t").groupBy("owner", "_id", "_facet", "_metric").agg(F.round(F.sum(idf * sat), 6).alias("_score"))


def _combination(terms: dict[str, str]) -> Column:
    """Which of the terms a request asks for, as a bit each."""
    return reduce(add, (F.col(name).isNotNull().cast("int") * (1 << i) for i, name in enumerate(terms)), F.lit(0))


def _term_hits(docs: DataFrame, requests: DataFrame, terms: dict[str, str]) -> DataFrame:
    """``(owner, _id, _facet, _metric)`` of the documents that each asked combination of terms selects."""
    asked = requests.where(F.col("match_text").isNull()).select("owner", *terms, _combination(terms).alias("asked")).distinct()
    # At most one number for each set of term fields.
    kinds = [r["asked"] for r in asked.select("asked").distinct().collect()]
    each = docs.withColumn("kind", F.explode(F.array(*map(F.lit, kinds)).cast("array<int>")))
    same = [F.col("kind") == F.col("asked")]
    for i, name in enumerate(terms):
        same.append(F.when(F.col("kind").bitwiseAND(1 << i) > 0, F.col(f"_{name}")).eqNullSafe(F.col(name)))
    return each.join(F.broadcast(asked) if fits(asked, MAX_BROADCAST_ROWS) else asked, reduce(and_, same)).select(
        "owner", "_id", "_facet", "_metric")


def _by_class(hits: DataFrame) -> DataFrame:
    return hits.groupBy("owner", F.col("_facet").alias("key")).agg(
        F.count(F.lit(1)).alias("doc_count"), F.max("_metric").cast("double").alias("max_age"))


def _first(rows: DataFrame, most: int, *order: Column) -> DataFrame:
    """At most ``most`` rows of each owner, numbered from 1."""
    rank = F.row_number().over(Window.partitionBy("owner").orderBy(*order))
    return rows.withColumn("rank", rank).where(F.col("rank") <= F.lit(most))


def search_requests(spark: SparkSession, docs: DataFrame, requests: DataFrame, field: str = "favo",
                    terms: dict[str, str] | None = None, facet: str = "class_id", max_of: str = "age") -> DataFrame:
    """Answer every request: ``(req_id, total, hit_ids, buckets)``.

    ``terms`` maps a request's term columns to the document fields that they
    must equal, by default ``sex_term`` to ``sex``.
    """
    terms = {"sex_term": "sex"} if terms is None else terms
    # Requests without text that ask for the same terms are answered by the first of them.
    alike = Window.partitionBy(F.col("match_text").isNull(), *terms)
    owner = F.when(F.col("match_text").isNull(), F.min("req_id").over(alike)).otherwise(F.col("req_id"))
    req = requests.select("req_id", "match_text", *terms, "page_from", "page_size", "facet_size").withColumn("owner", owner)
    bounds = requests.agg(F.count(F.lit(1)).alias("n"), F.max(F.col("page_from") + F.col("page_size")).alias("page"),
                          F.max("facet_size").alias("facets")).first()
    asking = F.broadcast(req) if bounds["n"] <= MAX_BROADCAST_ROWS else req

    held = docs.select("_id", *(F.col(f).alias(f"_{name}") for name, f in terms.items()), F.col(facet).alias("_facet"),
                       F.col(max_of).alias("_metric"), (F.col(TOKENS) if TOKENS in docs.columns else tokens(field)).alias("_tk"))
    scored = work_dir(spark, "search_requests")
    _text_hits(held, req, terms).write.parquet(scored)
    by_text, by_terms = spark.read.parquet(scored), _term_hits(held.drop("_tk"), req, terms)

    classes = _by_class(by_text).unionByName(_by_class(by_terms))
    totals = classes.groupBy("owner").agg(F.sum("doc_count").alias("total"))
    buckets = _first(classes.where(F.col("key").isNotNull()), bounds["facets"] or 0, F.desc("doc_count"), F.asc("key"))
    hits = _first(by_text.select("owner", "_id", "_score"), bounds["page"] or 0, F.desc("_score"), F.asc("_id")).drop("_score").unionByName(
        _first(by_terms.select("owner", "_id"), bounds["page"] or 0, F.asc("_id")))

    def listed(rows: DataFrame, wanted: Column, name: str, *columns: str) -> DataFrame:
        rows = rows.join(asking.select("owner", "req_id", "page_from", "page_size", "facet_size"), "owner").where(wanted)
        return rows.groupBy("req_id").agg(F.array_sort(F.collect_list(F.struct("rank", *columns))).alias(name))

    on_page = (F.col("rank") > F.col("page_from")) & (F.col("rank") <= F.col("page_from") + F.col("page_size"))
    bucket = lambda b: F.struct(*(b[c].alias(c) for c in ("key", "doc_count", "max_age")))
    return (req.select("req_id", "owner").join(totals, "owner", "left")
            .join(listed(hits, on_page, "hits", "_id"), "req_id", "left")
            .join(listed(buckets, F.col("rank") <= F.col("facet_size"), "buckets", "key", "doc_count", "max_age"), "req_id", "left")
            .select("req_id", F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
                    F.coalesce(F.transform("hits", lambda h: h["_id"]), F.array().cast("array<string>")).alias("hit_ids"),
                    F.coalesce(F.transform("buckets", bucket), F.array().cast(BUCKETS_TYPE)).alias("buckets")))
