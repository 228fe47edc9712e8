"""Properties and brute-force comparisons for jobs whose result SQL cannot pin down.

Generated inputs are made up by hypothesis for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from beaconspark import schemas
from beaconspark.operators import dedup, reports
from beaconspark.operators.dau_table import to_dau_columns
from beaconspark.operators import search as S
from beaconspark.plans import activity, streams
from beaconspark.sources.keyed_table import DauTable
from tests.conftest import data_root

DAY = 86_400_000
MIDS = ["m1", "m2", "M1", " m1", "m3"]
UIDS = [None, "u1", "u2", "U1"]

log_rows = st.lists(st.tuples(
    st.sampled_from(MIDS + [None]), st.sampled_from(UIDS), st.sampled_from(["a", "b", None]),
    st.integers(min_value=-2 * DAY, max_value=5 * DAY)), min_size=0, max_size=40)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _as_logs(spark, rows):
    full = [(m, u, a, None, None, None, None, None, "bad", "99", ts) for m, u, a, ts in rows]
    return spark.createDataFrame(full, schemas.START_LOG)


def _brute_first(rows):
    """Earliest row per (mid, UTC date), ties by uid then appid, nulls last."""
    best = {}
    for m, u, a, ts in rows:
        if m is None:
            continue
        day = (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ts)).strftime("%Y-%m-%d")
        key = (ts, u is None, u or "", a is None, a or "")
        if (m, day) not in best or key < best[(m, day)][0]:
            best[(m, day)] = (key, (m, u, a, day, ts))
    return {v[1] for v in best.values()}


@SETTINGS
@given(rows=log_rows)
def test_first_per_device_day_equals_brute_force(spark, rows):
    got = {(r.mid, r.uid, r.appid, r.logDate, r.ts) for r in dedup.first_per_device_day(_as_logs(spark, rows)).collect()}
    assert got == _brute_first(rows)


@SETTINGS
@given(rows=log_rows)
def test_hours_sum_to_daily_devices(spark, rows):
    logs = _as_logs(spark, rows)
    daily = {r.logDate: r.dau for r in reports.daily_from_logs(logs).collect()}
    hourly = {}
    for r in reports.hourly_new_from_logs(logs).collect():
        hourly[r.logDate] = hourly.get(r.logDate, 0) + r.ct
    assert hourly == daily


@SETTINGS
@given(rows=log_rows, cut=st.integers(min_value=0, max_value=40))
def test_device_days_do_not_depend_on_batching(spark, rows, cut):
    folder = tempfile.mkdtemp(prefix="batching-")
    table = DauTable(f"{folder}/table")
    valid = [r for r in rows if r[0] is not None]
    for b, part in enumerate([valid[:cut], valid[cut:]]):
        table.append(spark, to_dau_columns(dedup.valid_logs(_as_logs(spark, part))), b)
    keys = [(r.MID, r.LOGDATE) for r in table.read(spark).collect()]
    assert len(keys) == len(set(keys))
    assert set(keys) == {(m, d) for m, _, _, d, _ in _brute_first(valid)}


def test_pages_do_not_overlap_and_cover_every_match(spark):
    docs = spark.read.parquet(os.path.join(data_root("sf0.01"), "student_docs.parquet"))
    hits = S.matched(docs, "favo", "洗澡 跑步", spark)
    total = hits.count()
    seen = []
    size = 700
    for offset in range(0, total, size):
        seen += [r._id for r in S.page(hits, offset, size).collect()]
    assert len(seen) == total == len(set(seen))
    one = S.search(docs, spark, "favo", "洗澡 跑步", offset=0, size=3).first()
    far = S.search(docs, spark, "favo", "洗澡 跑步", offset=50, size=3).first()
    assert one.total == far.total == total and one.buckets == far.buckets


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_approximate_daily_devices_within_bounds(spark, scale):
    root = data_root(scale)
    exact = {r.logDate: r.dau for r in activity.dau_daily_from_logs(spark, root).collect()}
    approx = {r.logDate: r.dau_approx for r in activity.dau_approx_daily(spark, root).collect()}
    assert set(exact) == set(approx)
    for day, n in exact.items():
        if n < 100:
            assert approx[day] == n, day
        else:
            assert abs(approx[day] - n) <= 0.05 * n, day


def test_stream_hourly_and_preview_agree_with_the_table(spark):
    root = data_root("sf0.01")
    table = streams.dau_stream_job(spark, root)
    want = {}
    for r in table.groupBy("LOGDATE", "LOGHOUR").count().collect():
        want[(r.LOGDATE, r.LOGHOUR)] = r["count"]
    got = {(r.logDate, r.lh): r.ct for r in streams.stream_dau_hourly(spark, root).collect()}
    assert got == want
    preview = streams.stream_preview(spark, root).orderBy("batch_id", "rank").collect()
    assert [r.rank for r in preview if r.batch_id == 0] == list(range(1, 11))
    ts = [r.ts for r in preview if r.batch_id == 0]
    assert ts == sorted(ts)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_weekly_sketches_within_bounds(spark, scale):
    import duckdb
    root = data_root(scale)
    exact = dict(duckdb.sql(
        f"SELECT strftime(date_trunc('week', epoch_ms(ts)), '%Y-%m-%d'), count(DISTINCT mid) "
        f"FROM '{root}/startup_logs.parquet' WHERE mid IS NOT NULL AND ts IS NOT NULL GROUP BY 1").fetchall())
    approx = {r.week_start: r.dau_approx for r in activity.dau_approx_weekly(spark, root).collect()}
    assert set(approx) == set(exact)
    for week, n in exact.items():
        assert approx[week] == n if n < 100 else abs(approx[week] - n) <= 0.05 * n, week


# Made-up start-up records: valid, malformed and oddly typed, generated by hypothesis.
_scalar = st.one_of(st.none(), st.booleans(), st.integers(-2**70, 2**70), st.text(max_size=6))
_ts = st.one_of(st.integers(-2**70, 2**70), st.text(alphabet="0123456789-e.a٣ ", max_size=8),
                st.none(), st.floats(allow_nan=False, allow_infinity=False), st.booleans())
_record = st.fixed_dictionaries({}, optional={
    "mid": st.one_of(st.none(), st.booleans(), st.integers(-10**6, 10**6), st.text(max_size=5)),
    "MID": st.text(max_size=3), "ts": _ts, "uid": _scalar, "vs": _scalar, "extra": _scalar})


def _expected(value):
    import json
    try:
        doc = json.loads(value, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (ValueError, TypeError):
        return None
    if not isinstance(doc, dict) or doc.get("mid") is None:
        return None
    ts = doc.get("ts")
    if isinstance(ts, bool) or ts is None:
        return None
    if isinstance(ts, str):
        if not (ts.isascii() and ts.isdigit()):
            return None
        ts = int(ts)
    if not isinstance(ts, int) or not -2**63 <= ts < 2**63:
        return None
    mid = doc["mid"]
    mid = json.dumps(mid) if not isinstance(mid, str) else mid
    return mid, ts


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(docs=st.lists(st.tuples(_record, st.sampled_from(["plain", "spaced", "cut", "array"])), max_size=30))
def test_decode_equals_a_json_reference_check(spark, docs):
    import json
    from beaconspark.operators.decode import decode_logs
    values = []
    for doc, shape in docs:
        text = json.dumps(doc, separators=(",", ":"), ensure_ascii=False)
        if shape == "spaced":
            text = "  " + json.dumps(doc) + " "
        elif shape == "cut":
            text = text[: max(1, len(text) // 2)]
        elif shape == "array":
            text = "[" + text + "]"
        values.append(text)
    raw = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "rec_id long, value string")
    out = decode_logs(raw, keep=("rec_id",), reject_keep=("rec_id", "value"))
    got = {r.rec_id: (r.mid, r.ts) for r in out.valid.collect()}
    rejected = {r.rec_id for r in out.rejected.collect()}
    for i, v in enumerate(values):
        want = _expected(v)
        if want is None:
            assert i in rejected and i not in got, v
        else:
            assert got.get(i) == want, v
