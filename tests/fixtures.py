"""Small hand-made inputs for golden tests.

All rows here are made up for the tests: device, user and document values are
invented and stand for nothing real.
"""

from __future__ import annotations

import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

BASE_RECORD = {"uid": None, "appid": "app", "area": "north", "os": "android", "ch": "web",
               "type": "startup", "vs": "1.0"}

# The ten core start-up events, in arrival order: (batch, mid, uid, ts).
CORE_EVENTS = [
    (0, "m1", "u1", 1622539800000),  # 2021-06-01 09:30, arrives first but is not the earliest
    (0, "m1", "u2", 1622535300000),  # 08:15, earliest in the batch; a second user on one device
    (0, "m2", "u3", 1622591999999),  # 23:59:59.999, last millisecond of the day
    (0, "m3", "u5", 1622534400000),  # 08:00, tie on ts; loses
    (0, "m3", "u4", 1622534400000),  # 08:00, tie on ts; wins on uid
    (1, "m1", "u6", 1622530800000),  # 07:00, earlier event in a later batch
    (1, "m2", "u3", 1622592000000),  # 2021-06-02 00:00, same device, next day
    (1, "m4", "u3", 1622628000000),  # 2021-06-02 10:00, same user, second device
    (2, "m5", "u7", 1622563200000),  # 2021-06-01 16:00, late, unseen device
    (2, "m2", "u3", 1622592000000),  # exact redelivery
]


def core_json(mid: str, uid: str, ts: int) -> str:
    record = dict(BASE_RECORD, mid=mid, uid=uid, ts=ts)
    return json.dumps(record, separators=(",", ":"))


def core_records() -> list[dict]:
    """Raw topic records for the core events, numbered in arrival order."""
    return [{"rec_id": i, "topic": "app_startup", "partition_no": 0, "offset_no": i, "arrived": None,
             "rec_key": mid, "value": core_json(mid, uid, ts), "batch": b}
            for i, (b, mid, uid, ts) in enumerate(CORE_EVENTS)]


def core_logs() -> list[tuple]:
    """The core events as landed log rows (stored logDate/logHour deliberately wrong)."""
    return [(mid, uid, "app", "north", "android", "web", "startup", "1.0", "1999-01-01", "99", ts)
            for _, mid, uid, ts in CORE_EVENTS]


_RECORD_TYPE = pa.schema([("rec_id", pa.int64()), ("topic", pa.string()), ("partition_no", pa.int32()),
                          ("offset_no", pa.int64()), ("arrived", pa.timestamp("us", tz="UTC")),
                          ("rec_key", pa.string()), ("value", pa.string())])


def write_landing_file(folder: str, name: str, records: list[dict], mtime: float) -> str:
    """Write one file of raw records into a landing folder with a given modification time."""
    os.makedirs(folder, exist_ok=True)
    cols = {f.name: [r.get(f.name) for r in records] for f in _RECORD_TYPE}
    path = os.path.join(folder, name)
    pq.write_table(pa.table(cols, schema=_RECORD_TYPE), path)
    os.utime(path, (mtime, mtime))
    return path


STUDENTS = [
    ("1", "male", "洗澡", "c1", 20),
    ("2", "famale", "山羊人像画", "c1", 22),
    ("3", "famale", "洗澡,跑步", "c2", 25),
    ("4", "male", "洗车", "c2", 30),
    ("5", "male", "篮球", "c3", None),
    ("6", "famale", "人文", "c2", 21),
    ("7", "male", "泡澡", None, 40),
]
