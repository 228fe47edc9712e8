"""Activity jobs agree with their SQL statements over the sf0.01 tables."""

from __future__ import annotations

import pytest

from beaconspark.plans import activity as A
from tests.conftest import assert_same_rows

CASES = [
    (A.dau_total, A.DAU_TOTAL_SQL),
    (A.dau_hourly, A.DAU_HOURLY_SQL),
    (A.dau_hourly_map, A.DAU_HOURLY_MAP_SQL),
    (A.new_devices, A.NEW_DEVICES_SQL),
    (A.realtime_totals, A.REALTIME_TOTALS_SQL),
    (A.realtime_totals_json, A.REALTIME_TOTALS_JSON_SQL),
    (A.dau_daily_series, A.DAU_DAILY_SERIES_SQL),
    (A.new_devices_daily, A.NEW_DEVICES_DAILY_SQL),
    (A.device_first_seen, A.DEVICE_FIRST_SEEN_SQL),
    (A.dau_daily_from_logs, A.DAU_DAILY_FROM_LOGS_SQL),
    (A.dau_hourly_all_dates, A.DAU_HOURLY_ALL_DATES_SQL),
    (A.dau_hourly_local_tz, A.DAU_HOURLY_LOCAL_TZ_SQL),
    (A.first_per_device_day, A.FIRST_PER_DEVICE_DAY_SQL),
    (A.log_date_hour, A.LOG_DATE_HOUR_SQL),
    (A.dau_projection, A.DAU_PROJECTION_SQL),
    (A.dau_table_scan, A.DAU_TABLE_SCAN_SQL),
    (A.dau_date_filter, A.DAU_DATE_FILTER_SQL),
    (A.dau_store_audit, A.DAU_STORE_AUDIT_SQL),
    (A.seen_set_add, A.SEEN_SET_ADD_SQL),
    (A.seen_set_members, A.SEEN_SET_MEMBERS_SQL),
    (A.unseen_anti_join, A.UNSEEN_ANTI_JOIN_SQL),
    (A.unseen_broadcast_anti_join, A.UNSEEN_BROADCAST_ANTI_JOIN_SQL),
    (A.seen_store_drift, A.SEEN_STORE_DRIFT_SQL),
    (A.dau_by_dimension, A.DAU_BY_DIMENSION_SQL),
    (A.dau_retention, A.DAU_RETENTION_SQL),
    (A.dau_rolling_7d, A.DAU_ROLLING_7D_SQL),
    (A.dau_weekly, A.DAU_WEEKLY_SQL),
    (A.dau_monthly_new, A.DAU_MONTHLY_NEW_SQL),
    (A.dau_date_spans, A.DAU_DATE_SPANS_SQL),
    (A.dau_users_daily, A.DAU_USERS_DAILY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, root, duck, job, sql):
    assert_same_rows(job(spark, root), duck, sql)
