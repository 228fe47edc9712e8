"""Distinct devices per span of dates while loads come in, against plain sets."""

from __future__ import annotations

import random

import pytest

from beaconspark.operators import date_spans
from beaconspark.operators.date_spans import DeviceDates


def expected(pairs: set) -> dict:
    dates = sorted({d for _, d in pairs})
    first = {m: min(d for n, d in pairs if n == m) for m in {m for m, _ in pairs}}
    spans = {}
    for i, a in enumerate(dates):
        for b in dates[i:]:
            held = {m for m, d in pairs if a <= d <= b}
            spans[a, b] = (len(held), sum(first[m] >= a for m in held))
    return spans


def test_late_days_and_repeated_loads(spark, tmp_path):
    r = random.Random(4)
    kept, every = DeviceDates(str(tmp_path)), set()
    for load in range(4):
        rows = [(f"m{r.randrange(60)}", f"2026-03-{r.randrange(1, 4 + 2 * load):02d}") for _ in range(50)]
        every |= set(rows)
        kept.add(spark, spark.createDataFrame([*rows, *rows[:9], (None, "2026-03-01"), ("m1", None)], "mid string, date string"))
        if load == 2:
            kept.compact(spark)
        got = {(x.from_date, x.to_date): (x.devices, x.new_devices) for x in kept.spans(spark).collect()}
        assert got == expected(every)


def test_load_that_died_half_way_is_repeated(spark, tmp_path, monkeypatch):
    kept = DeviceDates(str(tmp_path))
    days = spark.createDataFrame([("a", "2026-03-01"), ("b", "2026-03-02")], "mid string, date string")

    def dies(df, path, batch_id, write=date_spans.write_batch_folder):
        if path == kept.blocks:
            raise RuntimeError("killed")
        write(df, path, batch_id)

    with monkeypatch.context() as m, pytest.raises(RuntimeError, match="killed"):
        m.setattr(date_spans, "write_batch_folder", dies)
        kept.add(spark, days)
    kept.add(spark, days)
    assert {(x.from_date, x.to_date): x.devices for x in kept.spans(spark).collect()} == {
        ("2026-03-01", "2026-03-01"): 1, ("2026-03-01", "2026-03-02"): 2, ("2026-03-02", "2026-03-02"): 1}


def test_no_loads(spark, tmp_path):
    kept = DeviceDates(str(tmp_path))
    kept.add(spark, spark.createDataFrame([], "mid string, date string"))
    assert kept.spans(spark).collect() == []
