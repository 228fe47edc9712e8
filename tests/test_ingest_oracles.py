"""Ingestion jobs agree with their SQL statements over the sf0.01 tables."""

from __future__ import annotations

import pytest

from beaconspark.plans import ingest as I
from tests.conftest import assert_same_rows

CASES = [
    (I.log_decode, I.LOG_DECODE_SQL),
    (I.log_decode_rejects, I.LOG_DECODE_REJECTS_SQL),
    (I.dau_batch_backfill, I.DAU_BATCH_BACKFILL_SQL),
    (I.backfill_date_counts, I.BACKFILL_DATE_COUNTS_SQL),
    (I.dau_table_upsert, I.DAU_TABLE_UPSERT_SQL),
    (I.dau_store_repair, I.DAU_STORE_REPAIR_SQL),
    (I.dau_revisions, I.DAU_REVISIONS_SQL),
    (I.dau_store_compact, I.DAU_STORE_COMPACT_SQL),
    (I.seen_set_rebuild, I.SEEN_SET_REBUILD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, root, duck, job, sql):
    assert_same_rows(job(spark, root), duck, sql)
