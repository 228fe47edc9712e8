"""Search jobs agree with their SQL statements over the sf0.01 tables."""

from __future__ import annotations

import pytest

from beaconspark.plans import search as S
from tests.conftest import assert_same_rows

CASES = [
    (S.doc_scan, S.DOC_SCAN_SQL),
    (S.doc_fields, S.DOC_FIELDS_SQL),
    (S.doc_tokens, S.DOC_TOKENS_SQL),
    (S.search_term, S.SEARCH_TERM_SQL),
    (S.search_match, S.SEARCH_MATCH_SQL),
    (S.search_total, S.SEARCH_TOTAL_SQL),
    (S.search_relevance, S.SEARCH_RELEVANCE_SQL),
    (S.search_bool, S.SEARCH_BOOL_SQL),
    (S.search_page, S.SEARCH_PAGE_SQL),
    (S.facet_terms, S.FACET_TERMS_SQL),
    (S.facet_terms_max, S.FACET_TERMS_MAX_SQL),
    (S.facet_top_buckets, S.FACET_TOP_BUCKETS_SQL),
    (S.student_search_faceted, S.STUDENT_SEARCH_FACETED_SQL),
    (S.search_faceted_with_term, S.SEARCH_FACETED_WITH_TERM_SQL),
    (S.student_search_clauses, S.STUDENT_SEARCH_CLAUSES_SQL),
    (S.student_facets_all, S.STUDENT_FACETS_ALL_SQL),
    (S.search_hits, S.SEARCH_HITS_SQL),
    (S.student_search_batch, S.STUDENT_SEARCH_BATCH_SQL),
    (S.search_requests_multi_term, S.SEARCH_REQUESTS_MULTI_TERM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, root, duck, job, sql):
    assert_same_rows(job(spark, root), duck, sql)
