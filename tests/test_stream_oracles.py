"""Stream jobs, drained over the sf0.01 tables, agree with batch SQL statements."""

from __future__ import annotations

from collections import Counter

import pytest

from beaconspark.plans import ingest as I
from beaconspark.plans import streams as ST
from beaconspark.session import deployment_dir
from beaconspark.sources.tables import read_dau
from beaconspark.streaming import dau_job
from tests.conftest import assert_same_rows, rows_of_duck, rows_of_spark


def test_dashboard_reads_the_live_table(spark, root, duck):
    row = ST.dau_live_dashboard(spark, root).first()
    active, new = duck.execute(ST.LIVE_TOTALS_SQL).fetchone()
    assert row["json"] == (f'[{{"id":"dau","name":"新增日活","value":{active}}},'
                           f'{{"id":"new_mid","name":"新增设备","value":{new}}}]')
    assert active > 0 and sum(row["hours"].values()) == active
    unknown = ST.dau_live_dashboard(spark, root, "1999-01-01").first()
    assert unknown["hours"] == {} and '"value":0},' in unknown["json"]


_VALID_KEYS = I.PARSED_RECORDS_SQL + """
SELECT DISTINCT json_extract_string(j, '$.mid') AS mid, strftime(epoch_ms(ts_ms), '%Y-%m-%d') AS d
FROM q WHERE has_mid AND ts_ms IS NOT NULL
"""


def test_dau_stream_job_keeps_store_and_adds_each_device_day_once(spark, root, duck):
    table = ST.dau_stream_job(spark, root)
    keys = rows_of_spark(table.select("MID", "LOGDATE"))
    assert max(keys.values()) == 1
    want = rows_of_duck(duck, f"SELECT MID, LOGDATE FROM dau_store UNION SELECT mid, d FROM ({_VALID_KEYS})")
    assert set(keys) == set(want)
    stored = rows_of_duck(duck, "SELECT * FROM dau_store")
    assert not (stored - rows_of_spark(table))
    # Each added row is one of its device-day's own decoded records.
    added = table.join(spark.read.parquet(f"{root}/dau_store.parquet").select("MID", "LOGDATE"),
                       ["MID", "LOGDATE"], "left_anti").select(*table.columns)
    decoded = I.log_decode(spark, root).drop("rec_id").toDF(*[c.upper() for c in table.columns])
    assert added.subtract(decoded).count() == 0


def test_stream_dedup_has_one_row_per_valid_device_day(spark, root, duck):
    rows = ST.stream_dedup(spark, root)
    keys = rows_of_spark(rows.select("mid", "logDate"))
    assert max(keys.values()) == 1
    assert set(keys) == set(rows_of_duck(duck, _VALID_KEYS))


@pytest.mark.parametrize("job", [ST.stream_resume, ST.dau_stream_compact])
def test_interrupted_job_equals_uninterrupted_run(spark, root, tmp_path, job):
    got = rows_of_spark(job(spark, root))
    records = ST._arrivals(spark, root, deployment_dir(spark, job.__name__, root))
    paths = dau_job.DauStreamPaths(str(tmp_path))
    base = read_dau(spark, f"{root}/dau_store.parquet")
    dau_job.start_dau_stream(records, paths, base=base, trigger=ST.DRAIN).awaitTermination()
    assert dau_job.batch_counts(spark, paths).count() == 4
    assert got == rows_of_spark(dau_job.read_table(spark, paths))
    # Called again, the job has nothing left to read and changes nothing.
    assert got == rows_of_spark(job(spark, root))


def test_first_start_reads_only_later_arrivals(spark, root, duck):
    table = ST.dau_stream_first_start(spark, root)
    assert rows_of_spark(table.select("MID", "LOGDATE")) == rows_of_duck(duck, ST.FIRST_START_KEYS_SQL)
    assert not rows_of_duck(duck, "SELECT * FROM dau_store") - rows_of_spark(table)


def test_filled_gap_leaves_one_row_per_device_day(spark, root, duck):
    table = rows_of_spark(ST.dau_stream_gap_fill(spark, root))
    keys = Counter((r[0], r[8]) for r in table.elements())
    want = rows_of_duck(duck, f"SELECT MID, LOGDATE FROM dau_store UNION SELECT mid, d FROM ({_VALID_KEYS})")
    assert keys == want and not rows_of_duck(duck, "SELECT * FROM dau_store") - table
    # Called again, the same records are filled in a second time, which changes nothing.
    assert table == rows_of_spark(ST.dau_stream_gap_fill(spark, root))


def test_batch_counts_add_up(spark, root):
    counts = ST.stream_batch_counts(spark, root).collect()
    decoded = I.log_decode(spark, root).count()
    assert sum(r.n_in for r in counts) == decoded
    assert all(r.n_new <= r.n_in for r in counts)


def test_dau_job_quarantines_exactly_the_rejected_records(spark, root, duck):
    paths = ST.run_dau_job(spark, root)
    assert_same_rows(dau_job.rejects(spark, paths), duck, I.LOG_DECODE_REJECTS_SQL)
    seen = rows_of_spark(dau_job.seen_pairs(spark, paths))
    assert sum(seen.values()) == sum(r.n_new for r in dau_job.batch_counts(spark, paths).collect())


@pytest.fixture(scope="module")
def odd_duck():
    import duckdb
    from tests.conftest import TABLES, data_root
    root = data_root("odd")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    yield con
    con.close()


def test_stream_jobs_on_odd_tables(spark, odd_duck):
    from tests.conftest import data_root
    root = data_root("odd")
    table = ST.dau_stream_job(spark, root)
    keys = rows_of_spark(table.select("MID", "LOGDATE"))
    assert max(keys.values()) == 1
    want = rows_of_duck(odd_duck, f"SELECT MID, LOGDATE FROM dau_store UNION SELECT mid, d FROM ({_VALID_KEYS})")
    assert set(keys) == set(want)
    assert not (rows_of_duck(odd_duck, "SELECT * FROM dau_store") - rows_of_spark(table))
    dedup_keys = rows_of_spark(ST.stream_dedup(spark, root).select("mid", "logDate"))
    assert max(dedup_keys.values()) == 1 and set(dedup_keys) == set(rows_of_duck(odd_duck, _VALID_KEYS))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_new_devices_equal_the_final_table(spark, scale):
    from beaconspark.operators import reports
    from tests.conftest import data_root
    root = data_root(scale)
    got = rows_of_spark(ST.stream_new_devices_daily(spark, root))
    table = dau_job.read_table(spark, ST.run_dau_job(spark, root))
    assert got == rows_of_spark(reports.new_devices_daily(table))
