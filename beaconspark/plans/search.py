"""Search jobs over the ``student`` collection (``student_docs``).

The collection's body fields are ``sex`` (exact term), ``favo`` (free text of
hobbies), ``class_id`` (exact term, the facet) and ``age`` (the facet metric).
Each job takes ``(spark, root)`` and search parameters as keywords.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beaconspark.functions.text import tokens
from beaconspark.operators import search as S
from beaconspark.operators.documents import explode_fields
from beaconspark.operators.search_batch import search_requests
from beaconspark.sources.tables import read_collection, read_table, table_path

INDEX = "student"
BODY = ["sex", "favo", "class_id", "age"]
QUERY_TEXT = "洗澡"
SEX_TERM = "male"
CLAUSES = ("洗澡", "跑步")


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return read_collection(spark, table_path(root, "student_docs"))


def doc_scan(spark: SparkSession, root: str) -> DataFrame:
    """The whole collection: a search with no query."""
    return _docs(spark, root).select("_id", *BODY)


DOC_SCAN_SQL = "SELECT _id, sex, favo, class_id, age FROM student_docs"


def doc_fields(spark: SparkSession, root: str) -> DataFrame:
    """Each document's non-null body fields as ``(_id, field, value)`` rows."""
    return explode_fields(_docs(spark, root), BODY)


DOC_FIELDS_SQL = """
SELECT _id, 'sex' AS field, sex AS value FROM student_docs WHERE sex IS NOT NULL
UNION ALL SELECT _id, 'favo', favo FROM student_docs WHERE favo IS NOT NULL
UNION ALL SELECT _id, 'class_id', class_id FROM student_docs WHERE class_id IS NOT NULL
UNION ALL SELECT _id, 'age', CAST(age AS VARCHAR) FROM student_docs WHERE age IS NOT NULL
"""


def doc_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Each document's hobby text analysed into match and scoring tokens."""
    return _docs(spark, root).select("_id", tokens("favo").alias("tokens"))


# The same analysis in DuckDB's (RE2) regular-expression syntax.
DUCK_TOKEN_PATTERN = r"\p{Han}|(?:[^\P{L}\p{Han}]|\p{N})+"
_TK = f"regexp_extract_all(lower(favo), '{DUCK_TOKEN_PATTERN}')"
DOC_TOKENS_SQL = f"SELECT _id, {_TK} AS tokens FROM student_docs"


def search_term(spark: SparkSession, root: str, value: str = SEX_TERM) -> DataFrame:
    """Documents whose exact ``sex`` equals the value, unscored."""
    return _docs(spark, root).where(S.term("sex", value)).select("_id")


SEARCH_TERM_SQL = f"SELECT _id FROM student_docs WHERE sex = '{SEX_TERM}'"


def search_match(spark: SparkSession, root: str, text: str = QUERY_TEXT) -> DataFrame:
    """Documents whose hobby text shares a token with the query."""
    return S.matched(_docs(spark, root), "favo", text, spark, score=False).select("_id")


_QT = f"regexp_extract_all(lower('{QUERY_TEXT}'), '{DUCK_TOKEN_PATTERN}')"
_MATCHED = f"""
WITH d AS (SELECT *, {_TK} AS tk FROM student_docs)
SELECT * FROM d WHERE len(list_intersect(tk, {_QT})) > 0
"""
SEARCH_MATCH_SQL = f"SELECT _id FROM ({_MATCHED})"


def search_hits(spark: SparkSession, root: str, text: str = QUERY_TEXT) -> DataFrame:
    """Matching documents as hits with index, type, id and body."""
    hits = S.matched(_docs(spark, root), "favo", text, spark, score=False)
    return S.as_hits(hits, INDEX, BODY)


def search_total(spark: SparkSession, root: str, text: str = QUERY_TEXT) -> DataFrame:
    """The number of matching documents, ignoring paging."""
    return S.total_hits(S.matched(_docs(spark, root), "favo", text, spark, score=False))


SEARCH_TOTAL_SQL = f"SELECT count(*) AS total FROM ({_MATCHED})"


def search_relevance(spark: SparkSession, root: str, text: str = QUERY_TEXT) -> DataFrame:
    """BM25 score of every matching document."""
    return S.matched(_docs(spark, root), "favo", text, spark).select("_id", "_score")


_SCORED = f"""
WITH d AS (SELECT *, {_TK} AS tk FROM student_docs),
s AS (SELECT count(*) FILTER (WHERE len(tk) > 0) AS N, avg(len(tk)) FILTER (WHERE len(tk) > 0) AS avgdl FROM d),
q AS (SELECT DISTINCT unnest({_QT}) AS t),
n AS (SELECT q.t, count(*) AS nt FROM q JOIN d ON list_contains(d.tk, q.t) GROUP BY q.t),
m AS (SELECT d.*, q.t, len(list_filter(d.tk, lambda x: x = q.t)) AS tf FROM d JOIN q ON list_contains(d.tk, q.t))
SELECT m._id, any_value(m.sex) AS sex, any_value(m.favo) AS favo, any_value(m.class_id) AS class_id,
       any_value(m.age) AS age,
       round(sum(ln(1 + (s.N - n.nt + 0.5) / (n.nt + 0.5)) * m.tf * 2.2
                 / (m.tf + 1.2 * (0.25 + 0.75 * len(m.tk) / s.avgdl))), 6) AS _score
FROM m JOIN n USING (t) CROSS JOIN s GROUP BY m._id
"""
SEARCH_RELEVANCE_SQL = f"SELECT _id, _score FROM ({_SCORED})"


def search_bool(spark: SparkSession, root: str, text: str = QUERY_TEXT, sex: str = SEX_TERM) -> DataFrame:
    """A scoring text match combined with a non-scoring exact-term filter."""
    return S.matched(_docs(spark, root), "favo", text, spark, [S.term("sex", sex)]).select("_id", "_score")


SEARCH_BOOL_SQL = f"SELECT _id, _score FROM ({_SCORED}) WHERE sex = '{SEX_TERM}'"


def search_page(spark: SparkSession, root: str, text: str = QUERY_TEXT, offset: int = 0, size: int = 2) -> DataFrame:
    """One page of ranked hits."""
    hits = S.matched(_docs(spark, root), "favo", text, spark)
    return S.page(hits, offset, size).select("rank", "_id", "_score")


SEARCH_PAGE_SQL = f"""
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY _score DESC, _id) AS INTEGER) AS rank, _id, _score
               FROM ({_SCORED})) WHERE rank BETWEEN 1 AND 2
"""


def facet_terms(spark: SparkSession, root: str) -> DataFrame:
    """One bucket per class value of the whole collection, with its count."""
    return S.terms(_docs(spark, root), "class_id")


FACET_TERMS_SQL = "SELECT class_id AS key, count(*) AS doc_count FROM student_docs WHERE class_id IS NOT NULL GROUP BY 1"


def facet_terms_max(spark: SparkSession, root: str, text: str = QUERY_TEXT) -> DataFrame:
    """Class buckets of the matching documents with count and maximum age."""
    hits = S.matched(_docs(spark, root), "favo", text, spark, score=False)
    return S.terms(hits, "class_id", "age")


FACET_TERMS_MAX_SQL = f"""
SELECT class_id AS key, count(*) AS doc_count, CAST(max(age) AS DOUBLE) AS max_age
FROM ({_MATCHED}) WHERE class_id IS NOT NULL GROUP BY 1
"""


def facet_top_buckets(spark: SparkSession, root: str, size: int = 10) -> DataFrame:
    """The largest class buckets of the whole collection, ranked."""
    return S.top_buckets(S.terms(_docs(spark, root), "class_id"), size).select("rank", "key", "doc_count")


FACET_TOP_BUCKETS_SQL = """
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY doc_count DESC, key) AS INTEGER) AS rank, key, doc_count
               FROM (SELECT class_id AS key, count(*) AS doc_count FROM student_docs
                     WHERE class_id IS NOT NULL GROUP BY 1)) WHERE rank <= 10
"""


def student_search_faceted(spark: SparkSession, root: str, text: str = QUERY_TEXT,
                           offset: int = 0, size: int = 2, facet_size: int = 10) -> DataFrame:
    """Total, first page of ranked hits and class buckets for one hobby query."""
    return S.search(_docs(spark, root), spark, "favo", text, offset=offset, size=size, facet_size=facet_size)


def search_faceted_with_term(spark: SparkSession, root: str, text: str = QUERY_TEXT, sex: str = SEX_TERM,
                             offset: int = 0, size: int = 2, facet_size: int = 10) -> DataFrame:
    """The faceted hobby search with the exact ``sex`` filter attached."""
    return S.search(_docs(spark, root), spark, "favo", text, [S.term("sex", sex)],
                    offset=offset, size=size, facet_size=facet_size)


def student_search_clauses(spark: SparkSession, root: str, texts: tuple[str, ...] = CLAUSES,
                           offset: int = 0, size: int = 2, facet_size: int = 10) -> DataFrame:
    """The faceted hobby search with several texts that must all match and all score."""
    return S.search(_docs(spark, root), spark, "favo", list(texts), offset=offset, size=size, facet_size=facet_size)


def student_facets_all(spark: SparkSession, root: str, facet_size: int = 10) -> DataFrame:
    """Whole-collection search with no query: total and the largest class buckets."""
    return S.search(_docs(spark, root), spark, "favo", None, size=0, facet_size=facet_size).select(
        "total", "buckets")


def student_search_batch(spark: SparkSession, root: str) -> DataFrame:
    """Answer every stored search request in one job."""
    return search_requests(spark, _docs(spark, root), read_table(spark, root, "search_requests"))


def _faceted_sql(extra_filter: str = "", scored: str = _SCORED) -> str:
    return f"""
WITH m AS (SELECT * FROM ({scored}) WHERE TRUE {extra_filter}),
h AS (SELECT list(struct_pack(_id := _id, _score := _score, sex := sex, favo := favo, class_id := class_id,
                              age := age) ORDER BY _score DESC, _id) AS hits
      FROM (SELECT * FROM m ORDER BY _score DESC, _id LIMIT 2)),
b AS (SELECT list(struct_pack(key := key, doc_count := doc_count, max_age := max_age) ORDER BY doc_count DESC, key)
             AS buckets
      FROM (SELECT class_id AS key, count(*) AS doc_count, CAST(max(age) AS DOUBLE) AS max_age FROM m
            WHERE class_id IS NOT NULL GROUP BY 1 ORDER BY doc_count DESC, key LIMIT 10))
SELECT (SELECT count(*) FROM m) AS total, coalesce(h.hits, []) AS hits, coalesce(b.buckets, []) AS buckets
FROM h, b
"""


STUDENT_SEARCH_FACETED_SQL = _faceted_sql()
_TEXTS = ", ".join(f"(regexp_extract_all(lower('{t}'), '{DUCK_TOKEN_PATTERN}'))" for t in CLAUSES)
_ALL_CLAUSES = f"""
WITH d AS (SELECT *, {_TK} AS tk FROM student_docs),
s AS (SELECT count(*) FILTER (WHERE len(tk) > 0) AS N, avg(len(tk)) FILTER (WHERE len(tk) > 0) AS avgdl FROM d),
c AS (SELECT ts, row_number() OVER () AS i FROM (VALUES {_TEXTS}) v(ts)),
q AS (SELECT DISTINCT i, unnest(ts) AS t FROM c),
n AS (SELECT u.t, count(*) AS nt FROM (SELECT DISTINCT t FROM q) u JOIN d ON list_contains(d.tk, u.t) GROUP BY u.t),
m AS (SELECT d.*, q.i, q.t, len(list_filter(d.tk, lambda x: x = q.t)) AS tf FROM d JOIN q ON list_contains(d.tk, q.t))
SELECT m._id, any_value(m.sex) AS sex, any_value(m.favo) AS favo, any_value(m.class_id) AS class_id,
       any_value(m.age) AS age,
       round(sum(ln(1 + (s.N - n.nt + 0.5) / (n.nt + 0.5)) * m.tf * 2.2
                 / (m.tf + 1.2 * (0.25 + 0.75 * len(m.tk) / s.avgdl))), 6) AS _score
FROM m JOIN n USING (t) CROSS JOIN s GROUP BY m._id HAVING count(DISTINCT m.i) = {len(CLAUSES)}
"""
STUDENT_SEARCH_CLAUSES_SQL = _faceted_sql(scored=_ALL_CLAUSES)
SEARCH_FACETED_WITH_TERM_SQL = _faceted_sql(f"AND sex = '{SEX_TERM}'")

STUDENT_FACETS_ALL_SQL = """
SELECT (SELECT count(*) FROM student_docs) AS total,
       coalesce((SELECT list(struct_pack(key := key, doc_count := doc_count, max_age := max_age)
                             ORDER BY doc_count DESC, key)
                 FROM (SELECT class_id AS key, count(*) AS doc_count, CAST(max(age) AS DOUBLE) AS max_age
                       FROM student_docs WHERE class_id IS NOT NULL GROUP BY 1
                       ORDER BY doc_count DESC, key LIMIT 10)), []) AS buckets
"""

SEARCH_HITS_SQL = f"""
SELECT 'student' AS _index, '_doc' AS _type, _id,
       struct_pack(sex := sex, favo := favo, class_id := class_id, age := age) AS _source
FROM ({_MATCHED})
"""

STUDENT_SEARCH_BATCH_SQL = f"""
WITH d AS (SELECT _id, sex, class_id, age, {_TK} AS tk FROM student_docs),
s AS (SELECT count(*) FILTER (WHERE len(tk) > 0) AS N, avg(len(tk)) FILTER (WHERE len(tk) > 0) AS avgdl FROM d),
rt AS (SELECT DISTINCT req_id, unnest(regexp_extract_all(lower(match_text), '{DUCK_TOKEN_PATTERN}')) AS t
       FROM search_requests WHERE match_text IS NOT NULL),
nt AS (SELECT u.t, count(*) AS nt FROM (SELECT DISTINCT t FROM rt) u JOIN d ON list_contains(d.tk, u.t) GROUP BY u.t),
tp AS (SELECT rt.req_id, d._id,
              round(sum(ln(1 + (s.N - nt.nt + 0.5) / (nt.nt + 0.5)) * len(list_filter(d.tk, lambda x: x = rt.t)) * 2.2
                        / (len(list_filter(d.tk, lambda x: x = rt.t)) + 1.2 * (0.25 + 0.75 * len(d.tk) / s.avgdl))), 6)
              AS _score
       FROM rt JOIN d ON list_contains(d.tk, rt.t) JOIN nt ON nt.t = rt.t CROSS JOIN s GROUP BY rt.req_id, d._id),
m AS (SELECT r.req_id, d._id, d.sex, d.class_id, d.age, tp._score FROM search_requests r
        JOIN tp ON tp.req_id = r.req_id JOIN d ON d._id = tp._id
      WHERE r.sex_term IS NULL OR d.sex = r.sex_term
      UNION ALL
      SELECT r.req_id, d._id, d.sex, d.class_id, d.age, 1.0 FROM search_requests r JOIN d ON TRUE
      WHERE r.match_text IS NULL AND (r.sex_term IS NULL OR d.sex = r.sex_term)),
ranked AS (SELECT m.*, row_number() OVER (PARTITION BY m.req_id ORDER BY _score DESC, _id) AS rk FROM m),
hits AS (SELECT ranked.req_id, list(_id ORDER BY rk) AS hit_ids FROM ranked JOIN search_requests r USING (req_id)
         WHERE rk > r.page_from AND rk <= r.page_from + r.page_size GROUP BY ranked.req_id),
bk AS (SELECT req_id, class_id AS key, count(*) AS doc_count, CAST(max(age) AS DOUBLE) AS max_age FROM m
       WHERE class_id IS NOT NULL GROUP BY 1, 2),
bkr AS (SELECT bk.*, row_number() OVER (PARTITION BY bk.req_id ORDER BY doc_count DESC, key) AS rk FROM bk),
buckets AS (SELECT bkr.req_id, list(struct_pack(key := key, doc_count := doc_count, max_age := max_age) ORDER BY rk)
                   AS buckets
            FROM bkr JOIN search_requests r USING (req_id) WHERE rk <= r.facet_size GROUP BY bkr.req_id),
totals AS (SELECT req_id, count(*) AS total FROM m GROUP BY req_id)
SELECT r.req_id, coalesce(t.total, 0) AS total, coalesce(h.hit_ids, []) AS hit_ids, coalesce(b.buckets, []) AS buckets
FROM search_requests r LEFT JOIN totals t USING (req_id) LEFT JOIN hits h USING (req_id) LEFT JOIN buckets b USING (req_id)
"""


def search_requests_multi_term(spark: SparkSession, root: str) -> DataFrame:
    """Answer every stored request that filters by sex and class at once."""
    return search_requests(spark, _docs(spark, root), read_table(spark, root, "search_term_requests"),
                           terms={"sex_term": "sex", "class_term": "class_id"})


SEARCH_REQUESTS_MULTI_TERM_SQL = f"""
WITH d AS (SELECT _id, sex, class_id, age, {_TK} AS tk FROM student_docs),
s AS (SELECT count(*) FILTER (WHERE len(tk) > 0) AS N, avg(len(tk)) FILTER (WHERE len(tk) > 0) AS avgdl FROM d),
rt AS (SELECT DISTINCT req_id, unnest(regexp_extract_all(lower(match_text), '{DUCK_TOKEN_PATTERN}')) AS t
       FROM search_term_requests WHERE match_text IS NOT NULL),
nt AS (SELECT u.t, count(*) AS nt FROM (SELECT DISTINCT t FROM rt) u JOIN d ON list_contains(d.tk, u.t) GROUP BY u.t),
tp AS (SELECT rt.req_id, d._id,
              round(sum(ln(1 + (s.N - nt.nt + 0.5) / (nt.nt + 0.5)) * len(list_filter(d.tk, lambda x: x = rt.t)) * 2.2
                        / (len(list_filter(d.tk, lambda x: x = rt.t)) + 1.2 * (0.25 + 0.75 * len(d.tk) / s.avgdl))), 6)
              AS _score
       FROM rt JOIN d ON list_contains(d.tk, rt.t) JOIN nt ON nt.t = rt.t CROSS JOIN s GROUP BY rt.req_id, d._id),
m AS (SELECT r.req_id, d._id, d.sex, d.class_id, d.age, tp._score FROM search_term_requests r
        JOIN tp ON tp.req_id = r.req_id JOIN d ON d._id = tp._id
      WHERE (r.sex_term IS NULL OR d.sex = r.sex_term) AND (r.class_term IS NULL OR d.class_id = r.class_term)
      UNION ALL
      SELECT r.req_id, d._id, d.sex, d.class_id, d.age, 1.0 FROM search_term_requests r JOIN d ON TRUE
      WHERE r.match_text IS NULL AND (r.sex_term IS NULL OR d.sex = r.sex_term)
        AND (r.class_term IS NULL OR d.class_id = r.class_term)),
ranked AS (SELECT m.*, row_number() OVER (PARTITION BY m.req_id ORDER BY _score DESC, _id) AS rk FROM m),
hits AS (SELECT ranked.req_id, list(_id ORDER BY rk) AS hit_ids FROM ranked JOIN search_term_requests r USING (req_id)
         WHERE rk > r.page_from AND rk <= r.page_from + r.page_size GROUP BY ranked.req_id),
bk AS (SELECT req_id, class_id AS key, count(*) AS doc_count, CAST(max(age) AS DOUBLE) AS max_age FROM m
       WHERE class_id IS NOT NULL GROUP BY 1, 2),
bkr AS (SELECT bk.*, row_number() OVER (PARTITION BY bk.req_id ORDER BY doc_count DESC, key) AS rk FROM bk),
buckets AS (SELECT bkr.req_id, list(struct_pack(key := key, doc_count := doc_count, max_age := max_age) ORDER BY rk)
                   AS buckets
            FROM bkr JOIN search_term_requests r USING (req_id) WHERE rk <= r.facet_size GROUP BY bkr.req_id),
totals AS (SELECT req_id, count(*) AS total FROM m GROUP BY req_id)
SELECT r.req_id, coalesce(t.total, 0) AS total, coalesce(h.hit_ids, []) AS hit_ids, coalesce(b.buckets, []) AS buckets
FROM search_term_requests r LEFT JOIN totals t USING (req_id) LEFT JOIN hits h USING (req_id) LEFT JOIN buckets b USING (req_id)
"""
