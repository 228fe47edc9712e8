"""Golden results on small hand-made rows: decoding, dedup, seen set, reports, search, upserts."""

from __future__ import annotations

import json

import pytest

from beaconspark import schemas
from beaconspark.operators import dau_table, dedup, reports, seen
from beaconspark.operators import search as S
from beaconspark.operators.decode import decode_logs
from beaconspark.operators.search_batch import search_requests
from tests.fixtures import STUDENTS, core_logs


@pytest.fixture(scope="module")
def logs(spark):
    return spark.createDataFrame(core_logs(), schemas.START_LOG)


# --- decoding -----------------------------------------------------------------------------

# Records made up for the test, several deliberately broken.
DECODE_CASES = [
    ('{"mid":"a","ts":"5"}', ("a", 5, "1970-01-01")),
    ('{"mid":1,"ts":5,"extra":true}', ("1", 5, "1970-01-01")),
    ('{"mid":"a","ts":5,"logDate":"1999-01-01"}', ("a", 5, "1970-01-01")),
    ('  {"mid":"a","ts":1622535300000}  ', ("a", 1622535300000, "2021-06-01")),
    ('{"mid":"a","ts":-5}', ("a", -5, "1969-12-31")),
    ('{"mid":"a"}', None), ('{"ts":5}', None), ('{bad', None), ('', None), (None, None),
    ('[]', None), ('[{"mid":"a","ts":5}]', None), ('"text"', None), ('{"MID":"a","ts":5}', None),
    ('{"mid":null,"ts":5}', None), ('{"mid":"a","ts":"abc"}', None), ('{"mid":"a","ts":""}', None),
    ('{"mid":"a","ts":"17e11"}', None), ('{"mid":"a","ts":17e11}', None), ('{"mid":"a","ts":1.5}', None),
    ('{"mid":"a","ts":"-5"}', None), ('{"mid":"a","ts":null}', None),
]


def test_decode_cases(spark):
    raw = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(DECODE_CASES)], "rec_id long, value string")
    out = decode_logs(raw, keep=("rec_id",), reject_keep=("rec_id", "value"))
    valid = {r.rec_id: (r.mid, r.ts, r.logDate) for r in out.valid.collect()}
    rejected = {r.rec_id for r in out.rejected.collect()}
    for i, (_, want) in enumerate(DECODE_CASES):
        if want is None:
            assert i in rejected and i not in valid, DECODE_CASES[i]
        else:
            assert valid.get(i) == want and i not in rejected, DECODE_CASES[i]


def test_decode_keeps_other_scalars_as_json_text(spark):
    raw = spark.createDataFrame([(1, '{"mid":"a","ts":5,"uid":true,"vs":2,"os":"  iOS "}')], "rec_id long, value string")
    row = decode_logs(raw, keep=("rec_id",)).valid.first()
    assert (row.uid, row.vs, row.os) == ("true", "2", "  iOS ")


# --- dedup and time zones -----------------------------------------------------------------

def test_one_batch_utc(logs):
    got = {(r.mid, r.uid, r.logDate, r.logHour) for r in dedup.first_per_device_day(logs).collect()}
    assert got == {("m1", "u6", "2021-06-01", "07"), ("m2", "u3", "2021-06-01", "23"),
                   ("m3", "u4", "2021-06-01", "08"), ("m5", "u7", "2021-06-01", "16"),
                   ("m2", "u3", "2021-06-02", "00"), ("m4", "u3", "2021-06-02", "10")}


def test_one_batch_shanghai(logs):
    got = {(r.mid, r.uid, r.logDate, r.logHour) for r in dedup.first_per_device_day(logs, "Asia/Shanghai").collect()}
    assert got == {("m1", "u6", "2021-06-01", "15"), ("m3", "u4", "2021-06-01", "16"),
                   ("m2", "u3", "2021-06-02", "07"), ("m4", "u3", "2021-06-02", "18"),
                   ("m5", "u7", "2021-06-02", "00")}


def test_ties_prefer_non_null_fields(spark):
    rows = [("d", None, "b", None, None, None, None, None, None, None, 10),
            ("d", "z", "b", None, None, None, None, None, None, None, 10),
            ("d", "z", "a", None, None, None, None, None, None, None, 10)]
    out = dedup.first_per_device_day(spark.createDataFrame(rows, schemas.START_LOG)).collect()
    assert [(r.uid, r.appid) for r in out] == [("z", "a")]


# --- seen set -----------------------------------------------------------------------------

def test_seen_filters(spark, logs):
    stored = spark.createDataFrame([("DAU:2021-06-02", "m2")], schemas.SEEN_STORED)
    valid = dedup.valid_logs(logs)
    assert seen.drop_seen(valid, seen.seen_pairs(stored)).count() == 8
    assert seen.drop_seen_on(valid, stored, "2021-06-02").count() == 7


def test_add_seen_is_idempotent(spark, logs):
    start = seen.seen_pairs(spark.createDataFrame([("DAU:2021-06-02", "m2")], schemas.SEEN_STORED))
    once = seen.add_seen(start, dedup.valid_logs(logs))
    twice = seen.add_seen(once, dedup.valid_logs(logs))
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == 6


# --- reports over the three-batch table ---------------------------------------------------

THREE_BATCH = [("m1", "u2", "2021-06-01", "08"), ("m2", "u3", "2021-06-01", "23"), ("m3", "u4", "2021-06-01", "08"),
               ("m5", "u7", "2021-06-01", "16"), ("m2", "u3", "2021-06-02", "00"), ("m4", "u3", "2021-06-02", "10")]


@pytest.fixture(scope="module")
def dau(spark):
    rows = [(m, u, "app", "north", "android", "web", "startup", "1.0", d, h, 0) for m, u, d, h in THREE_BATCH]
    return spark.createDataFrame(rows, schemas.DAU)


@pytest.mark.parametrize("date,total,new,hours", [
    ("2021-06-01", 4, 4, {"08": 2, "16": 1, "23": 1}),
    ("2021-06-02", 2, 1, {"00": 1, "10": 1}),
    ("2021-06-03", 0, 0, {}),
])
def test_reports(dau, date, total, new, hours):
    assert reports.dau_total(dau, date).first().dau == total
    assert reports.new_devices(dau, date).first().new_mid == new
    assert reports.dau_hourly_map(dau, date).first().hours == hours
    assert sum(r.ct for r in reports.dau_hourly(dau, date).collect()) == total
    labelled = [tuple(r) for r in reports.realtime_totals(dau, date).collect()]
    assert labelled == [("dau", "新增日活", total), ("new_mid", "新增设备", new)]


def test_totals_json_text(dau):
    text = reports.totals_json(dau, "2021-06-02").first().json
    assert text == '[{"id":"dau","name":"新增日活","value":2},{"id":"new_mid","name":"新增设备","value":1}]'
    assert json.loads(text)[1]["value"] == 1


def test_upsert_is_idempotent(spark, dau, logs):
    updates = dau_table.to_dau_columns(dedup.first_per_device_day(logs))
    once = dau_table.upsert_rows(dau, updates)
    twice = dau_table.upsert_rows(once, updates)
    assert sorted(once.collect()) == sorted(twice.collect())


# --- search -------------------------------------------------------------------------------

@pytest.fixture(scope="module")
def students(spark):
    return spark.createDataFrame(STUDENTS, schemas.STUDENT)


def _scores(df):
    return {r._id: r._score for r in df.collect()}


def test_match_with_facets(spark, students):
    hits = S.matched(students, "favo", "洗澡", spark)
    assert _scores(hits) == {"1": 1.852824, "3": 1.384977, "4": 0.926412, "7": 0.926412}
    buckets = {tuple(r) for r in S.terms(hits, "class_id", "age").collect()}
    assert buckets == {("c2", 2, 30.0), ("c1", 1, 20.0)}
    first = [r._id for r in S.page(hits, 0, 2).collect()]
    second = [r._id for r in S.page(hits, 2, 2).collect()]
    assert first == ["1", "3"] and second == ["4", "7"]


def test_term_filter_adds_no_score(spark, students):
    hits = S.matched(students, "favo", "洗澡", spark, [S.term("sex", "male")])
    assert _scores(hits) == {"1": 1.852824, "4": 0.926412, "7": 0.926412}
    hits = S.matched(students, "favo", "山羊人像画", spark, [S.term("sex", "famale")])
    assert _scores(hits) == {"2": 5.845348, "6": 1.303477}


def test_no_query_facets(spark, students):
    row = S.search(students, spark, "favo", None, size=0).first()
    assert row.total == 7
    assert [tuple(b) for b in row.buckets] == [("c2", 3, 30.0), ("c1", 2, 22.0), ("c3", 1, None)]


def test_query_without_tokens_matches_nothing(spark, students):
    assert S.matched(students, "favo", " ,, ", spark).count() == 0


def test_batch_search_equals_single_searches(spark, students):
    requests = spark.createDataFrame([
        (1, "洗澡", None, 0, 2, 10), (2, "洗澡", "male", 1, 2, 1), (3, None, None, 0, 3, 2),
        (4, None, "famale", 1, 5, 10), (5, "   ", None, 0, 2, 10), (6, "山羊人像画", "famale", 0, 1, 10),
        (7, "unknown", "male", 0, 2, 10)], schemas.SEARCH_REQUEST)
    got = {r.req_id: (r.total, list(r.hit_ids), [tuple(b) for b in r.buckets])
           for r in search_requests(spark, students, requests).collect()}
    for r in requests.collect():
        filters = [S.term("sex", r.sex_term)] if r.sex_term is not None else []
        one = S.search(students, spark, "favo", r.match_text, filters, offset=r.page_from, size=r.page_size,
                       facet_size=r.facet_size).first()
        want = (one.total, [h._id for h in one.hits], [tuple(b) for b in one.buckets])
        assert got[r.req_id] == want, r


# --- documents ----------------------------------------------------------------------------


def test_hot_key_split_equals_plain_anti_join(spark):
    from beaconspark.operators.joins import anti_join_split
    # One key holds most rows; the threshold is lowered so that it counts as hot.
    left = spark.createDataFrame([("d1", "hot", i) for i in range(50)] + [("d1", "a", 1), ("d2", "b", 2),
                                  ("d1", None, 3)], "logDate string, mid string, n int")
    right = spark.createDataFrame([("d1", "a"), ("d3", "hot")], "logDate string, mid string")
    split = anti_join_split(left, right, ["logDate", "mid"], min_rows=10)
    plain = left.join(right, ["logDate", "mid"], "left_anti")
    assert sorted(split.collect(), key=str) == sorted(plain.collect(), key=str)
    right_hot = spark.createDataFrame([("d1", "hot")], "logDate string, mid string")
    assert anti_join_split(left, right_hot, ["logDate", "mid"], min_rows=10).count() == 3


def test_event_times_out_of_range_give_null_dates(spark):
    from beaconspark.functions.time import with_date_hour
    df = spark.createDataFrame([(0,), (-1,), (9_000_000_000_000_000_000,), (None,)], "ts long")
    for tz in ("UTC", "Asia/Shanghai"):
        rows = [(r.logDate, r.logHour) for r in with_date_hour(df, tz).collect()]
        assert rows[2] == (None, None) and rows[3] == (None, None)
    utc = [(r.logDate, r.logHour) for r in with_date_hour(df).collect()]
    assert utc[:2] == [("1970-01-01", "00"), ("1969-12-31", "23")]


def test_indexed_collection_searches_the_same(spark, students):
    import tempfile
    from beaconspark.operators.search import index_collection
    path = tempfile.mkdtemp(prefix="indexed-") + "/student"
    index_collection(students, path)
    indexed = spark.read.parquet(path)
    plain = S.search(students, spark, "favo", "洗澡", offset=0, size=3).first()
    again = S.search(indexed, spark, "favo", "洗澡", offset=0, size=3).first()
    assert plain == again
    requests = spark.createDataFrame([(1, "洗澡", "male", 0, 2, 10), (2, None, None, 0, 3, 2)], schemas.SEARCH_REQUEST)
    assert sorted(search_requests(spark, students, requests).collect()) == \
        sorted(search_requests(spark, indexed, requests).collect())


# Made-up documents for the analyser and exact-term cases.
EDGE_DOCS = [
    ("10", "male", "Ｃosplay ÉTÉ don't well-being snake_case a.b　かな漢字", "c3", 1),
    ("11", "Male", "COSPLAY", "C3", 2),
    ("12", "MALE", None, " c3", 3),
    ("13", " male", "!!! ,,, ", "Ｃ3", None),
    ("9", "male", "", None, 5),
]


@pytest.fixture(scope="module")
def edge_docs(spark):
    return spark.createDataFrame(EDGE_DOCS, schemas.STUDENT)


def test_analyser_edge_cases(spark, edge_docs):
    from beaconspark.functions.text import tokens
    got = {r._id: r.t for r in edge_docs.select("_id", tokens("favo").alias("t")).collect()}
    assert got["10"] == ["ｃosplay", "été", "don", "t", "well", "being", "snake", "case", "a", "b", "かな", "漢", "字"]
    assert got["11"] == ["cosplay"]
    assert got["12"] is None
    assert got["13"] == [] and got["9"] == []


def test_exact_terms_and_buckets(spark, edge_docs):
    assert [r._id for r in edge_docs.where(S.term("sex", "male")).collect()] == ["10", "9"]
    keys = {r.key: r.doc_count for r in S.terms(edge_docs, "class_id").collect()}
    assert keys == {"c3": 1, "C3": 1, " c3": 1, "Ｃ3": 1}


def test_match_is_any_token_and_case_blind(spark, edge_docs, students):
    assert sorted(r._id for r in S.matched(edge_docs, "favo", "cosplay", spark, score=False).collect()) == ["11"]
    assert sorted(r._id for r in S.matched(edge_docs, "favo", "COSPLAY", spark, score=False).collect()) == ["11"]
    washes = sorted(r._id for r in S.matched(students, "favo", "洗澡", spark, score=False).collect())
    assert washes == ["1", "3", "4", "7"]
    assert S.matched(edge_docs, "favo", "", spark).count() == 0


# --- strict JSON --------------------------------------------------------------------------

def test_only_whole_json_objects_are_records(spark):
    # Made-up and deliberately damaged records.
    good = ['{"mid":"a","ts":5}', ' {"mid":7,"ts":"5"} ']
    bad = ['{"mid":"a","ts":5} garbage', '{"mid":"a","ts":5}{"mid":"b","ts":6}', '{"mid":"a","ts":5},{"mid":"b","ts":6}',
           "{'mid':'a','ts':5}", '{"mid":NaN,"ts":5}', '{"mid":"a","ts":"5\\n"}', '[]', '[{"mid":"a","ts":5}]', '', 'null', '5',
           '{"mid":"a","ts":5}],[{"mid":"b","ts":6}', '{"mid":"a"', '{"mid":"a","ts":5},{"~end":1}] junk', '{"mid":"a","ts":5},{"~end":"1"}]']
    raw = spark.createDataFrame([(i, v) for i, v in enumerate(good + bad)], "rec_id long, value string")
    decoded = decode_logs(raw, keep=("rec_id",))
    assert sorted(r.rec_id for r in decoded.valid.collect()) == [0, 1]
    assert decoded.rejected.count() == len(bad)
