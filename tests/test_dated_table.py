"""Upserts into a table partitioned by date: what changes, and what stays as it is."""

from __future__ import annotations

from pathlib import Path

import pytest

from beaconspark import schemas
from beaconspark.sources.dated_table import DatedTable


def day(mid: str, date: str | None, uid: str) -> tuple:
    """A made-up device-day."""
    return (mid, uid, "app", "north", "android", "web", "startup", "1.0", date, "08", 5)


def files(path) -> dict:
    return {str(p): p.stat().st_mtime_ns for p in Path(path).rglob("*.parquet")}


def rows(spark, table) -> set:
    return {(r.MID, r.LOGDATE, r.UID) for r in table.read(spark).collect()}


@pytest.fixture()
def table(spark, tmp_path):
    made = DatedTable(str(tmp_path / "dau"))
    assert rows(spark, made) == set()
    made.upsert(spark, spark.createDataFrame([day(m, d, "old") for m in "ab" for d in ("2026-03-01", "2026-03-02", None)], schemas.DAU))
    return made


def test_only_changed_dates_are_written(spark, table):
    before, held = files(table.path), table.dates(spark)
    updates = spark.createDataFrame([day("b", "2026-03-02", "new"), day("c", "2026-03-02", "new"), day("a", "2026-03-04", "new")], schemas.DAU)
    assert sorted(table.upsert(spark, updates)) == ["LOGDATE=2026-03-02", "LOGDATE=2026-03-04"]
    want = {("a", "2026-03-01", "old"), ("b", "2026-03-01", "old"), ("a", None, "old"), ("b", None, "old"), ("a", "2026-03-02", "old"),
            ("b", "2026-03-02", "new"), ("c", "2026-03-02", "new"), ("a", "2026-03-04", "new")}
    assert rows(spark, table) == want
    after = files(table.path)
    assert before.items() <= after.items() and not [f for f in after.keys() - before.keys() if "2026-03-01" in f or "HIVE" in f]
    assert table.dates(spark)["LOGDATE=2026-03-01"] == held["LOGDATE=2026-03-01"]
    table.upsert(spark, updates)
    assert rows(spark, table) == want


def test_rows_without_a_date_are_replaced_too(spark, table):
    table.upsert(spark, spark.createDataFrame([day("a", None, "new")], schemas.DAU))
    assert {r for r in rows(spark, table) if r[1] is None} == {("a", None, "new"), ("b", None, "old")}


def test_readers_see_all_dates_of_an_upsert_or_none(spark, table, monkeypatch):
    def dies(*args):
        raise RuntimeError("killed")

    updates = spark.createDataFrame([day("a", d, "new") for d in ("2026-03-01", "2026-03-02")], schemas.DAU)
    open_before, before = table.read(spark), rows(spark, table)
    with monkeypatch.context() as m, pytest.raises(RuntimeError, match="killed"):
        m.setattr(table, "_publish", dies)
        table.upsert(spark, updates)
    assert rows(spark, table) == before
    table.upsert(spark, updates)
    assert {(r.MID, r.LOGDATE, r.UID) for r in open_before.collect()} == before != rows(spark, table)
