"""The DAU stream job over hand-made micro-batches: order, restart, replay, empty batch."""

from __future__ import annotations

import os
import re
import shutil
import tempfile
from datetime import UTC, datetime, timedelta

import pytest

from beaconspark import schemas
from beaconspark.schemas import TOPIC_RECORD
from beaconspark.session import STATE_STORE
from beaconspark.sources import batch_folders
from beaconspark.sources.stream import first_start, read_log_stream
from beaconspark.streaming import dau_job
from tests.fixtures import core_records, write_landing_file

THREE_BATCH_ROWS = {
    ("m1", "u2", "2021-06-01", "08"), ("m2", "u3", "2021-06-01", "23"), ("m3", "u4", "2021-06-01", "08"),
    ("m5", "u7", "2021-06-01", "16"), ("m2", "u3", "2021-06-02", "00"), ("m4", "u3", "2021-06-02", "10"),
}


def _stream(spark, landing):
    return read_log_stream(spark, "parquet", landing, max_files_per_trigger=1, schema=TOPIC_RECORD)


def _rows(spark, paths):
    return {(r.MID, r.UID, r.LOGDATE, r.LOGHOUR) for r in dau_job.read_table(spark, paths).collect()}


def _drain(spark, landing, paths):
    q = dau_job.start_dau_stream(_stream(spark, landing), paths, trigger={"availableNow": True})
    q.awaitTermination()
    assert q.exception() is None


@pytest.fixture()
def run_dir():
    path = tempfile.mkdtemp(prefix="dau-stream-")
    yield path


def _land(landing, batch, when):
    records = [r for r in core_records() if r["batch"] == batch]
    write_landing_file(landing, f"batch-{batch}.parquet", records, when)


def test_state_is_kept_off_the_heap_without_a_session_setting(spark, run_dir):
    landing, paths = os.path.join(run_dir, "landing"), dau_job.DauStreamPaths(os.path.join(run_dir, "job"))
    _land(landing, 0, 1_000_000)
    named = spark.conf.get(STATE_STORE)
    spark.conf.unset(STATE_STORE)
    try:
        _drain(spark, landing, paths)
        assert spark.conf.get(STATE_STORE, None) is None
    finally:
        spark.conf.set(STATE_STORE, named)
    with open(os.path.join(paths.checkpoint, "offsets", "0")) as planned:
        assert "RocksDBStateStoreProvider" in planned.read()


def test_three_batches_in_one_run(spark, run_dir):
    landing = os.path.join(run_dir, "landing")
    for b in range(3):
        _land(landing, b, 1_000_000 + b)
    paths = dau_job.DauStreamPaths(os.path.join(run_dir, "job"))
    _drain(spark, landing, paths)
    assert _rows(spark, paths) == THREE_BATCH_ROWS
    counts = sorted(tuple(r) for r in dau_job.batch_counts(spark, paths).collect())
    assert counts == [(0, 5, 3), (1, 3, 2), (2, 2, 1)]
    seen = {tuple(r) for r in dau_job.seen_pairs(spark, paths).collect()}
    assert ("DAU:2021-06-01", "m5") in seen and len(seen) == 6
    daily = {r.logDate: r.dau for r in dau_job.daily_dau(spark, paths).collect()}
    assert daily == {"2021-06-01": 4, "2021-06-02": 2}


def test_progress_reports_record_counts(spark, run_dir):
    landing = os.path.join(run_dir, "landing")
    _land(landing, 0, 1_000_000)
    paths = dau_job.DauStreamPaths(os.path.join(run_dir, "job"))
    q = dau_job.start_dau_stream(_stream(spark, landing), paths, trigger={"availableNow": True})
    q.awaitTermination()
    metrics = q.lastProgress["observedMetrics"][dau_job.OBSERVED]
    assert (metrics["records"], metrics["valid"]) == (5, 5)


def test_restart_after_each_batch_gives_same_table(spark, run_dir):
    landing = os.path.join(run_dir, "landing")
    paths = dau_job.DauStreamPaths(os.path.join(run_dir, "job"))
    for b in range(3):
        _land(landing, b, 1_000_000 + b)
        _drain(spark, landing, paths)
    assert _rows(spark, paths) == THREE_BATCH_ROWS


def test_replayed_batch_changes_nothing(spark, run_dir):
    landing = os.path.join(run_dir, "landing")
    for b in range(3):
        _land(landing, b, 1_000_000 + b)
    paths = dau_job.DauStreamPaths(os.path.join(run_dir, "job"))
    _drain(spark, landing, paths)
    before = sorted(tuple(r) for r in dau_job.read_table(spark, paths).collect())
    # A copy of the checkpoint without batch 2's commit makes the restart run it again.
    replay = dau_job.DauStreamPaths(paths.root, checkpoint_dir=os.path.join(run_dir, "replay-checkpoint"))
    shutil.copytree(paths.checkpoint, replay.checkpoint,
                    ignore=lambda folder, names: ["2", ".2.crc"] if folder.endswith("commits") else [])
    _drain(spark, landing, replay)
    assert sorted(tuple(r) for r in dau_job.read_table(spark, paths).collect()) == before
    assert len(dau_job.batch_counts(spark, paths).collect()) == 3


def test_empty_batch_adds_nothing(spark, run_dir):
    landing = os.path.join(run_dir, "landing")
    _land(landing, 0, 1_000_000)
    write_landing_file(landing, "empty.parquet", [], 1_000_001)
    paths = dau_job.DauStreamPaths(os.path.join(run_dir, "job"))
    _drain(spark, landing, paths)
    counts = sorted(tuple(r) for r in dau_job.batch_counts(spark, paths).collect())
    assert counts == [(0, 5, 3), (1, 0, 0)]


def test_fresh_checkpoint_on_started_table_is_refused(spark, run_dir):
    landing = os.path.join(run_dir, "landing")
    _land(landing, 0, 1_000_000)
    paths = dau_job.DauStreamPaths(os.path.join(run_dir, "job"))
    _drain(spark, landing, paths)
    fresh = dau_job.DauStreamPaths(paths.root, checkpoint_dir=os.path.join(run_dir, "fresh-checkpoint"))
    with pytest.raises(dau_job.FreshCheckpointOnStartedTable):
        dau_job.start_dau_stream(_stream(spark, landing), fresh, trigger={"availableNow": True})


def test_base_rows_win_over_stream_rows(spark, run_dir):
    landing = os.path.join(run_dir, "landing")
    _land(landing, 0, 1_000_000)
    paths = dau_job.DauStreamPaths(os.path.join(run_dir, "job"))
    base = spark.createDataFrame(
        [("m1", "stored", "app", "north", "android", "web", "startup", "1.0", "2021-06-01", "12", 1622548800000)],
        "MID string, UID string, APPID string, AREA string, OS string, CH string, TYPE string, VS string, "
        "LOGDATE string, LOGHOUR string, TS bigint")
    q = dau_job.start_dau_stream(_stream(spark, landing), paths, base=base, trigger={"availableNow": True})
    q.awaitTermination()
    rows = _rows(spark, paths)
    assert ("m1", "stored", "2021-06-01", "12") in rows
    assert not any(r[0] == "m1" and r[1] != "stored" for r in rows)
    counts = [tuple(r) for r in dau_job.batch_counts(spark, paths).collect()]
    assert counts == [(0, 5, 2)]


def test_rows_without_a_date_are_added_once(spark, run_dir):
    from tests.fixtures import core_json
    landing = os.path.join(run_dir, "landing")
    # Made-up record whose event time lies beyond year 9999, sent in two batches.
    far = core_json("m9", "u9", 9_000_000_000_000_000_000)
    for b in range(2):
        write_landing_file(landing, f"far-{b}.parquet", [{"rec_id": 100 + b, "value": far}], 1_000_000 + b)
    paths = dau_job.DauStreamPaths(os.path.join(run_dir, "job"))
    _drain(spark, landing, paths)
    rows = dau_job.read_table(spark, paths).where("MID = 'm9'").collect()
    assert len(rows) == 1 and rows[0].LOGDATE is None


def _state_rows(spark, table):
    from beaconspark.streaming.state_dedup import read_dedup_table
    return {(r.mid, r.uid, r.logDate, r.logHour) for r in read_dedup_table(spark, table).collect()}


def _state_drain(spark, landing, table, checkpoint):
    from beaconspark.streaming.state_dedup import start_state_dedup
    q = start_state_dedup(_stream(spark, landing), table, checkpoint, trigger={"availableNow": True})
    q.awaitTermination()
    assert q.exception() is None


def test_state_dedup_three_batches(spark, run_dir):
    landing = os.path.join(run_dir, "landing")
    for b in range(3):
        _land(landing, b, 1_000_000 + b)
    table, checkpoint = os.path.join(run_dir, "table"), os.path.join(run_dir, "checkpoint")
    _state_drain(spark, landing, table, checkpoint)
    assert _state_rows(spark, table) == THREE_BATCH_ROWS


def test_state_dedup_restart_and_replay(spark, run_dir):
    landing = os.path.join(run_dir, "landing")
    table, checkpoint = os.path.join(run_dir, "table"), os.path.join(run_dir, "checkpoint")
    for b in range(3):
        _land(landing, b, 1_000_000 + b)
        _state_drain(spark, landing, table, checkpoint)
    assert _state_rows(spark, table) == THREE_BATCH_ROWS
    replay = os.path.join(run_dir, "replay-checkpoint")
    shutil.copytree(checkpoint, replay,
                    ignore=lambda folder, names: ["2", ".2.crc"] if folder.endswith("commits") else [])
    _state_drain(spark, landing, table, replay)
    assert _state_rows(spark, table) == THREE_BATCH_ROWS


def test_seen_stream_adds_each_pair_once(spark, run_dir):
    from beaconspark.streaming.seen_stream import SeenSetStream, start_seen_stream
    landing = os.path.join(run_dir, "landing")
    base_dir = os.path.join(run_dir, "base")
    spark.createDataFrame([("2021-06-02", "m2"), ("2021-05-31", "m0")], "logDate string, mid string") \
        .write.parquet(base_dir)
    base = spark.readStream.schema("logDate string, mid string").parquet(base_dir)
    target = SeenSetStream(os.path.join(run_dir, "seen"))
    for b in range(3):
        _land(landing, b, 1_000_000 + b)
        q = start_seen_stream(_stream(spark, landing), target, base, trigger={"availableNow": True})
        q.awaitTermination()
    pairs = [tuple(r) for r in target.read(spark).collect()]
    assert len(pairs) == len(set(pairs)) == 7
    assert ("2021-05-31", "m0") in pairs and ("2021-06-01", "m5") in pairs


def test_first_dates_follow_late_earlier_events(spark, run_dir):
    from beaconspark.sources.batch_folders import read_batch_folders
    from beaconspark.streaming.first_dates import FIRST_DATE, FirstDateStream, start_first_date_stream
    from tests.fixtures import core_json
    landing = os.path.join(run_dir, "landing")
    # Made-up device m7: seen on 06-03, then a late event from 06-01, then 06-02.
    for b, ts in enumerate([1622700000000, 1622530800000, 1622620800000]):
        write_landing_file(landing, f"m7-{b}.parquet", [{"rec_id": b, "value": core_json("m7", "u7", ts)}],
                           1_000_000 + b)
    target = FirstDateStream(os.path.join(run_dir, "firsts"))
    for b in range(3):
        q = start_first_date_stream(_stream(spark, landing), target, trigger={"availableNow": True})
        q.awaitTermination()
    assert [tuple(r) for r in target.read(spark).collect()] == [("m7", "2021-06-01")]
    versions = sorted((r.batch_id, r.first_date) for r in read_batch_folders(spark, target.versions, FIRST_DATE)
                      .collect())
    assert versions == [(0, "2021-06-03"), (1, "2021-06-01")]


def test_json_lines_landing_folder(spark, run_dir):
    import json
    from tests.fixtures import core_records
    landing = os.path.join(run_dir, "json-landing")
    os.makedirs(landing)
    for b in range(3):
        path = os.path.join(landing, f"batch-{b}.json")
        with open(path, "w", encoding="utf-8") as out:
            for r in core_records():
                if r["batch"] == b:
                    out.write(json.dumps({k: r[k] for k in ("rec_id", "topic", "partition_no", "offset_no",
                                                            "rec_key", "value")}) + "\n")
        os.utime(path, (1_000_000 + b, 1_000_000 + b))
    stream = read_log_stream(spark, "json", landing, max_files_per_trigger=1, schema=TOPIC_RECORD)
    paths = dau_job.DauStreamPaths(os.path.join(run_dir, "job"))
    q = dau_job.start_dau_stream(stream, paths, trigger={"availableNow": True})
    q.awaitTermination()
    assert _rows(spark, paths) == THREE_BATCH_ROWS


def test_console_preview_runs(spark, run_dir):
    from beaconspark.operators.decode import decode_logs
    from beaconspark.streaming.doc_stream import console_preview
    landing = os.path.join(run_dir, "landing")
    _land(landing, 0, 1_000_000)
    decoded = decode_logs(_stream(spark, landing), keep=("rec_id",)).valid
    q = console_preview(decoded, rows=3, trigger={"availableNow": True})
    q.awaitTermination()
    assert q.exception() is None and q.lastProgress["numInputRows"] == 5


def test_tables_of_part_files_are_streamed_whole(spark, root, tmp_path):
    from beaconspark.plans import streams
    for name in ("startup_json", "seen_devices", "dau_store"):
        spark.read.parquet(f"{root}/{name}.parquet").repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (streams.startup_stream_read, streams.stream_dedup, streams.stream_seen_update, streams.dau_stream_job):
        assert job(spark, str(tmp_path)).count() == job(spark, root).count(), job.__name__


def test_restart_after_a_crash_before_the_first_commit(spark, run_dir, monkeypatch):
    landing = os.path.join(run_dir, "landing")
    _land(landing, 0, 1_000_000)
    paths = dau_job.DauStreamPaths(os.path.join(run_dir, "job"))
    write = dau_job.write_batch_folder

    def dies(df, path, batch_id):
        if path == paths.preview:
            raise RuntimeError("killed")
        write(df, path, batch_id)

    monkeypatch.setattr(dau_job, "write_batch_folder", dies)
    with pytest.raises(Exception, match="killed"):
        _drain(spark, landing, paths)
    monkeypatch.setattr(dau_job, "write_batch_folder", write)
    _drain(spark, landing, paths)
    assert len(_rows(spark, paths)) == 3


def _table(spark, paths):
    return sorted(tuple(r) for r in dau_job.read_table(spark, paths).collect())


def _side_outputs(spark, paths):
    return [sorted(map(str, f(spark, paths).collect())) for f in (
        dau_job.batch_counts, dau_job.hourly_new, dau_job.previews, dau_job.rejects, dau_job.seen_pairs)]


def test_compaction_between_batches_changes_nothing(spark, run_dir):
    landing, never = os.path.join(run_dir, "landing"), os.path.join(run_dir, "uncompacted")
    paths, plain = (dau_job.DauStreamPaths(os.path.join(run_dir, name)) for name in ("job", "plain"))
    base = spark.createDataFrame(
        [("m1", "stored", "app", "north", "android", "web", "startup", "1.0", "2021-06-01", "12", 1622548800000)], schemas.DAU)
    for job in (paths, plain):
        dau_job.dau_store(job).seed(spark, base)
    for b in range(3):
        _land(landing, b, 1_000_000 + b)
        _land(never, b, 1_000_000 + b)
        _drain(spark, landing, paths)
        _drain(spark, never, plain)
        assert dau_job.compact(spark, paths, everything=b == 2)
        assert _table(spark, paths) == _table(spark, plain)
        assert _side_outputs(spark, paths) == _side_outputs(spark, plain)
    assert not dau_job.compact(spark, paths)
    live = batch_folders.live_batches(spark, paths.table)
    assert live == [-4, -1] and set(batch_folders.replaced_batches(spark, paths.table)) == {-3, -2, 0, 1, 2}
    # Redelivered records of compacted device-days stay out.
    _land(landing, 0, 1_000_009)
    write_landing_file(landing, "again.parquet", [r for r in core_records()], 1_000_010)
    before = _table(spark, paths)
    _drain(spark, landing, paths)
    assert _table(spark, paths) == before


def test_crash_in_a_compaction_changes_nothing(spark, run_dir, monkeypatch):
    landing = os.path.join(run_dir, "landing")
    paths = dau_job.DauStreamPaths(os.path.join(run_dir, "job"))
    for b in range(2):
        _land(landing, b, 1_000_000 + b)
    _drain(spark, landing, paths)
    before = _table(spark, paths)

    def dies(*args):
        raise RuntimeError("killed")

    with monkeypatch.context() as m:
        m.setattr(batch_folders, "_publish", dies)
        with pytest.raises(RuntimeError, match="killed"):
            dau_job.dau_store(paths).compact(spark, 1)
    assert _table(spark, paths) == before
    assert dau_job.compact(spark, paths) and _table(spark, paths) == before
    _land(landing, 2, 1_000_002)
    _drain(spark, landing, paths)
    assert _rows(spark, paths) == THREE_BATCH_ROWS


def test_uncommitted_batch_is_not_compacted(spark, run_dir):
    landing = os.path.join(run_dir, "landing")
    paths = dau_job.DauStreamPaths(os.path.join(run_dir, "job"))
    for b in range(3):
        _land(landing, b, 1_000_000 + b)
    _drain(spark, landing, paths)
    # As if the job had died before it committed its last batch.
    died = dau_job.DauStreamPaths(paths.root, checkpoint_dir=os.path.join(run_dir, "died"))
    shutil.copytree(paths.checkpoint, died.checkpoint,
                    ignore=lambda folder, names: ["2", ".2.crc"] if folder.endswith("commits") else [])
    assert dau_job.compact(spark, died)
    assert batch_folders.live_batches(spark, paths.table) == [-2, 2]
    _drain(spark, landing, died)
    assert _rows(spark, paths) == THREE_BATCH_ROWS


def test_first_start_is_kept_with_the_deployment(spark, run_dir):
    landing = os.path.join(run_dir, "landing")
    paths = dau_job.DauStreamPaths(os.path.join(run_dir, "job"))
    start = datetime(2021, 6, 2, 12, tzinfo=UTC)
    times = [start - timedelta(seconds=1), start, start + timedelta(days=1)]

    def arrive(batch):
        records = [dict(r, arrived=times[batch]) for r in core_records() if r["batch"] == batch]
        write_landing_file(landing, f"batch-{batch}.parquet", records, 1_000_000 + batch)

    for b, starting in enumerate([start, "earliest", "latest"]):
        arrive(b)
        q = dau_job.start_dau_stream(_stream(spark, landing), paths, trigger={"availableNow": True}, starting=starting)
        q.awaitTermination()
    # Batch 0 arrived before the start; the late event of batch 2 did not.
    assert _rows(spark, paths) == {("m1", "u6", "2021-06-01", "07"), ("m2", "u3", "2021-06-02", "00"),
                                   ("m4", "u3", "2021-06-02", "10"), ("m5", "u7", "2021-06-01", "16")}


def test_latest_start_skips_what_is_there(spark, run_dir):
    assert first_start(spark, f"{run_dir}/a", "earliest") is None
    now = first_start(spark, f"{run_dir}/b")
    assert abs(datetime.now(UTC) - now) < timedelta(minutes=5) and first_start(spark, f"{run_dir}/b", "earliest") == now
    with pytest.raises(ValueError, match="yesterday"):
        first_start(spark, f"{run_dir}/c", "yesterday")


@pytest.mark.parametrize("step", [0, -3600])
def test_a_clock_that_stands_still_or_goes_back(spark, run_dir, step):
    """The batch times in the checkpoint are set by hand, then all batches after the first run again."""
    from beaconspark.streaming.first_dates import FirstDateStream, start_first_date_stream
    landing = os.path.join(run_dir, "landing")
    for b in range(3):
        _land(landing, b, 1_000_000 + b)
    paths, firsts = dau_job.DauStreamPaths(os.path.join(run_dir, "job")), FirstDateStream(os.path.join(run_dir, "firsts"))

    def first_dates(checkpoint):
        firsts.checkpoint = checkpoint
        start_first_date_stream(_stream(spark, landing), firsts, trigger={"availableNow": True}).awaitTermination()
        return sorted(map(tuple, firsts.read(spark).collect()))

    _drain(spark, landing, paths)
    dates = first_dates(firsts.checkpoint)
    for checkpoint, run in ((paths.checkpoint, lambda c: _drain(spark, landing, dau_job.DauStreamPaths(paths.root, checkpoint_dir=c))),
                            (firsts.checkpoint, first_dates)):
        for replayed in (1, 2):
            copy = f"{checkpoint}-{replayed}"
            shutil.copytree(checkpoint, copy, ignore=lambda folder, names, replayed=replayed: [
                n for n in names if n.strip(".").split(".")[0].isdigit() and (
                    folder.endswith("commits") and int(n.strip(".").split(".")[0]) >= replayed
                    or folder.endswith("offsets") and int(n.strip(".").split(".")[0]) > replayed or n.endswith(".crc"))])
            first, last = (os.path.join(copy, "offsets", str(n)) for n in (replayed - 1, replayed))
            at = int(re.search(r'"batchTimestampMs":(\d+)', open(first).read())[1]) + 1000 * step
            text = re.sub(r'"batchTimestampMs":\d+', f'"batchTimestampMs":{at}', open(last).read())
            with open(last, "w") as out:
                out.write(text)
            run(copy)
    assert _rows(spark, paths) == THREE_BATCH_ROWS
    assert sorted(map(tuple, firsts.read(spark).collect())) == dates
