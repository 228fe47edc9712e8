"""Physical plans: pruning and pushdown reach the scan, heavy steps stay JVM-side and shuffle-lean."""

from __future__ import annotations

import contextlib
import io
import os
import tempfile

import pytest

from beaconspark.operators.dau_table import on_date
from beaconspark.plans import activity, search
from beaconspark.sources.tables import read_dau, table_path, write_by_date


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def test_first_row_per_device_day_is_limited_before_the_shuffle(spark, root):
    plan = plan_of(activity.first_per_device_day(spark, root))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_report_reads_only_the_columns_it_needs(spark, root):
    plan = plan_of(activity.dau_total(spark, root))
    assert "ReadSchema: struct<LOGDATE:string>" in plan
    assert "EqualTo(LOGDATE,2026-03-01)" in plan


def test_date_filter_prunes_partitions(spark, root):
    folder = tempfile.mkdtemp(prefix="dau-by-date-")
    path = os.path.join(folder, "dau")
    write_by_date(read_dau(spark, table_path(root, "dau_store")), path)
    df = on_date(read_dau(spark, path), "2026-03-01")
    plan = plan_of(df)
    assert "PartitionFilters: [isnotnull(LOGDATE" in plan and "2026-03-01" in plan
    assert df.count() == read_dau(spark, table_path(root, "dau_store")).where("LOGDATE = '2026-03-01'").count()
    assert dict(read_dau(spark, path).dtypes)["LOGHOUR"] == "string"


def test_scoring_does_not_shuffle_documents(spark, root):
    plan = plan_of(search.search_relevance(spark, root))
    main = plan.split("===== Subqueries =====")[0]
    assert "Exchange hashpartitioning" not in main


def test_empty_dau_table_reads_with_declared_columns(spark):
    folder = tempfile.mkdtemp(prefix="dau-empty-")
    df = read_dau(spark, folder)
    assert df.count() == 0
    assert [c for c, _ in df.dtypes] == ["MID", "UID", "APPID", "AREA", "OS", "CH", "TYPE", "VS",
                                         "LOGDATE", "LOGHOUR", "TS"]


def test_batch_lookup_reads_only_touched_dates_and_earlier_batches(spark):
    from beaconspark import schemas
    from beaconspark.sources.keyed_table import DauTable

    folder = tempfile.mkdtemp(prefix="keyed-")
    table = DauTable(f"{folder}/table")
    rows = [("m1", "u", "a", "r", "o", "c", "t", "v", d, "01", 0) for d in ("2021-06-01", "2021-06-02")]
    table.seed(spark, spark.createDataFrame(rows, schemas.DAU))
    stored = table.stored(spark, before=3).where("LOGDATE IN ('2021-06-02')")
    plan = plan_of(stored)
    assert "PartitionFilters: [isnotnull(batch_id" in plan and "LOGDATE" in plan.split("PartitionFilters:")[1]
    assert stored.count() == 1
