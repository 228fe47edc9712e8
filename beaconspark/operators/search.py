"""Search over a document collection: filters, text match, BM25, paging, facets.

A request combines scoring ``must`` text matches with non-scoring exact-term
filters. Matching is token overlap (see :mod:`beaconspark.functions.text`).
Relevance is BM25 (Robertson and Zaragoza, 2009) with ``k1 = 1.2`` and
``b = 0.75``, summed over the distinct query tokens a document contains:

    ln(1 + (N - n + 0.5) / (n + 0.5)) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * dl / avgdl))

``N`` counts documents with at least one token, ``n`` those containing the
token, ``tf`` its occurrences in the document, ``dl`` the document's token
count and ``avgdl`` the mean ``dl`` over the ``N`` documents. Statistics cover
the whole collection before filters; scores are rounded to 6 places and ties
are broken by ``_id`` as text.

Corpus statistics are scalar subqueries: Spark computes them in one aggregate
and hands the values to every task, so scoring never shuffles the documents.
Facets and totals always cover every match, not the page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beaconspark.functions.text import match_any, term_frequency, tokens

K1 = 1.2
B = 0.75
TOKENS = "_tokens"


def with_tokens(docs: DataFrame, field: str = "favo", out: str = TOKENS) -> DataFrame:
    """Add the analysed token array of ``field``, unless the collection already stores it."""
    if out in docs.columns:
        return docs
    return docs.withColumn(out, tokens(field))


def index_collection(docs: DataFrame, path: str, field: str = "favo") -> None:
    """Write the collection with its analysed tokens stored beside the body.

    Searches over the written copy read the stored ``_tokens`` column instead of
    running the analyser again on every request.
    """
    with_tokens(docs, field).write.mode("overwrite").parquet(path)


def query_tokens(spark: SparkSession, text: str | None) -> list[str]:
    """Distinct tokens of a query text, analysed exactly as documents are."""
    if text is None:
        return []
    row = spark.range(1).select(F.array_distinct(tokens(F.lit(text)))).first()
    return list(row[0] or [])


def term(field: str, value: str) -> Column:
    """Exact, non-scoring equality on a field; a filter never keeps nulls, and the scan can apply it."""
    return F.col(field) == F.lit(value)


def match(doc_tokens: Column, query: list[str]) -> Column:
    """Token-overlap match against a literal query; no tokens matches nothing."""
    if not query:
        return F.lit(False)
    return match_any(doc_tokens, F.array(*[F.lit(t) for t in query]))


def _idf(n_docs: Column, df_t: Column) -> Column:
    return F.log(F.lit(1.0) + (n_docs - df_t + F.lit(0.5)) / (df_t + F.lit(0.5)))


def _saturation(tf: Column, dl: Column, avgdl: Column) -> Column:
    return tf * F.lit(K1 + 1) / (tf + F.lit(K1) * (F.lit(1 - B) + F.lit(B) * dl / avgdl))


def corpus_stats(docs: DataFrame, query: list[str], tok: str = TOKENS) -> dict[str, Column]:
    """``N``, ``avgdl`` and each query token's document frequency as scalar subqueries."""
    has = F.size(F.col(tok)) > 0
    stats = {
        "N": docs.agg(F.count_if(has)).scalar(),
        "avgdl": docs.agg(F.avg(F.when(has, F.size(F.col(tok))))).scalar(),
    }
    for i, t in enumerate(query):
        stats[f"n{i}"] = docs.agg(F.count_if(F.coalesce(F.array_contains(F.col(tok), F.lit(t)), F.lit(False)))).scalar()
    return stats


def bm25(docs: DataFrame, query: list[str], tok: str = TOKENS, stats_docs: DataFrame | None = None) -> Column:
    """BM25 score of each document for a literal query, rounded to 6 places.

    ``stats_docs`` is the whole collection the statistics come from; by default
    ``docs`` itself, which must then not be filtered yet.
    """
    stats = corpus_stats(stats_docs if stats_docs is not None else docs, query, tok)
    dl = F.size(F.col(tok))
    score = F.lit(0.0)
    for i, t in enumerate(query):
        tf = term_frequency(F.col(tok), t)
        part = _idf(stats["N"], stats[f"n{i}"]) * _saturation(tf, dl, stats["avgdl"])
        score = score + F.when(tf > 0, part).otherwise(F.lit(0.0))
    return F.round(score, 6)


def matched(docs: DataFrame, field: str, text: str | list[str] | None, spark: SparkSession,
            filters: list[Column] = (), score: bool = True) -> DataFrame:
    """Documents matching ``text`` on ``field`` and every filter, with ``_score``.

    A list holds several clauses: all of them must match, and their scores add
    up. ``text=None`` matches every document with score 1.0.
    """
    tokd = with_tokens(docs, field)
    if text is None:
        out = tokd.withColumn("_score", F.lit(1.0))
    else:
        clauses = [query_tokens(spark, t) for t in ([text] if isinstance(text, str) else text)]
        out = tokd
        if score:
            # A token that two clauses ask for counts in both.
            out = out.withColumn("_score", bm25(tokd, [t for clause in clauses for t in clause]))
        for clause in clauses:
            out = out.where(match(F.col(TOKENS), clause))
    for f in filters:
        out = out.where(f)
    return out.drop(TOKENS)


def total_hits(hits: DataFrame) -> DataFrame:
    return hits.agg(F.count(F.lit(1)).alias("total"))


def terms(hits: DataFrame, field: str, max_of: str | None = None) -> DataFrame:
    """One bucket per non-null value of ``field``: document count, optional max."""
    aggs = [F.count(F.lit(1)).alias("doc_count")]
    if max_of:
        aggs.append(F.max(max_of).cast("double").alias("max_" + max_of))
    return hits.where(F.col(field).isNotNull()).groupBy(F.col(field).alias("key")).agg(*aggs)


def top_buckets(buckets: DataFrame, size: int = 10) -> DataFrame:
    """The ``size`` largest buckets by count, then key, numbered from 1."""
    top = buckets.orderBy(F.desc("doc_count"), F.asc("key")).limit(size)
    return top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("doc_count"), F.asc("key"))).cast("int"))


def page(hits: DataFrame, offset: int = 0, size: int = 10) -> DataFrame:
    """Ranks ``offset+1`` to ``offset+size`` by score descending, then ``_id``."""
    order = [F.desc("_score"), F.asc("_id")]
    top = hits.orderBy(*order).offset(offset).limit(size) if offset else hits.orderBy(*order).limit(size)
    return top.withColumn("rank", (F.row_number().over(Window.orderBy(*order)) + F.lit(offset)).cast("int"))


def as_hits(docs: DataFrame, index: str, body: list[str], doc_type: str = "_doc") -> DataFrame:
    """Search hits: index, type, id and the body as a struct."""
    return docs.select(F.lit(index).alias("_index"), F.lit(doc_type).alias("_type"), "_id",
                       F.struct(*body).alias("_source"))


def _sorted_array(rows: DataFrame, sort_key: list[Column], fields: list[str]) -> Column:
    """Scalar subquery: the rows as an array of structs, in ``sort_key`` order."""
    packed = F.struct(*[k.alias(f"_k{i}") for i, k in enumerate(sort_key)],
                      *[F.col(f) for f in fields])
    arr = F.array_sort(F.collect_list(packed))
    body = F.transform(arr, lambda x: F.struct(*[x[f].alias(f) for f in fields]))
    return rows.agg(body).scalar()


def search(docs: DataFrame, spark: SparkSession, field: str, text: str | list[str] | None,
           filters: list[Column] = (), facet: str = "class_id", max_of: str = "age",
           offset: int = 0, size: int = 10, facet_size: int = 10,
           hit_fields: list[str] = ("_id", "_score", "sex", "favo", "class_id", "age")) -> DataFrame:
    """One request: ``total``, a ``hits`` page and ``buckets`` over all matches, as one row."""
    hits = matched(docs, field, text, spark, list(filters))
    hit_page = page(hits, offset, size)
    hit_arr = _sorted_array(hit_page, [F.col("rank")], list(hit_fields))
    buckets = top_buckets(terms(hits, facet, max_of), facet_size).withColumnRenamed("max_" + max_of, "max_age")
    bucket_arr = _sorted_array(buckets, [F.col("rank")], ["key", "doc_count", "max_age"])
    return total_hits(hits).select("total", hit_arr.alias("hits"), bucket_arr.alias("buckets"))
