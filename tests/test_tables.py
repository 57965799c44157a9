"""Table writes, the single-month reload and the resumable refresh run."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile

from pyspark.sql import functions as F

from riskledger.plans.history import SNAPSHOT_COLUMNS, monthly_snapshot
from riskledger.plans.refresh import completed_stages, reload_month, run_refresh, snapshot_reload
from riskledger.plans.register import RegisterChain, lifecycle_status
from riskledger.sinks.tables import overwrite_merge_schema, overwrite_table, replace_period, write_partitioned
from tests.compare import diff, norm


def rows(df, cols=None):
    df = df.select(*cols) if cols else df
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def fresh_dir():
    return tempfile.mkdtemp(prefix="riskledger-table-")


def test_merge_schema_keeps_old_columns(spark):
    path = os.path.join(fresh_dir(), "t")
    spark.createDataFrame([(1, "x")], "a int, b string").write.parquet(path)
    overwrite_merge_schema(spark.createDataFrame([(2, "y")], "a int, c string"), path)
    df = spark.read.parquet(path)
    assert df.columns == ["a", "b", "c"]
    assert [tuple(r) for r in df.collect()] == [(2, None, "y")]


def test_overwrite_enforces_schema(spark):
    path = os.path.join(fresh_dir(), "t")
    overwrite_table(spark.createDataFrame([(1,)], "a int"), path)
    try:
        overwrite_table(spark.createDataFrame([("x",)], "a string"), path)
    except ValueError:
        pass
    else:
        raise AssertionError("a write with another schema must fail")


def test_replace_period_touches_one_month(spark):
    path = os.path.join(fresh_dir(), "t")
    base = spark.createDataFrame([(2025, 1, "r1", "a"), (2025, 2, "r1", "b")],
                                 "year_ref int, month_ref int, record_id string, v string")
    write_partitioned(base, path)
    update = spark.createDataFrame([(2025, 2, "r1", "B"), (2025, 2, "r2", "C")],
                                   "year_ref int, month_ref int, record_id string, v string")
    assert replace_period(update, path, 2025, 2)
    assert not replace_period(update, path, 2025, 3)
    got = sorted((r.year_ref, r.month_ref, r.record_id, r.v) for r in spark.read.parquet(path).collect())
    assert got == [(2025, 1, "r1", "a"), (2025, 2, "r1", "B"), (2025, 2, "r2", "C")]


def test_reload_replaces_only_the_chosen_month(spark, small_dir):
    cutoff = dt.datetime(2025, 6, 1)
    table = os.path.join(fresh_dir(), "snapshot")
    got = snapshot_reload(spark, small_dir, cutoff, 2025, 5, table=table)
    before = RegisterChain(spark, small_dir, risk_filter=F.col("loaded_at") < F.lit(cutoff)).snapshot
    full = RegisterChain(spark, small_dir).snapshot
    in_month = (F.col("year_ref") == 2025) & (F.col("month_ref") == 5)
    assert rows(got.filter(~in_month)) == rows(before.filter(~in_month).select(*SNAPSHOT_COLUMNS))
    assert rows(got.filter(in_month)) == rows(full.filter(in_month).select(*SNAPSHOT_COLUMNS))


def test_reloading_every_changed_month_gives_the_full_snapshot(spark, small_dir):
    """Months whose register rows all loaded before the cutoff are equal in
    the stored and the full snapshot, so reloading every month that has a
    row loaded after the cutoff must give the full snapshot."""
    cutoff = dt.datetime(2026, 5, 1)
    table = os.path.join(fresh_dir(), "snapshot")
    snapshot_reload(spark, small_dir, cutoff, 2026, 4, table=table)
    late = RegisterChain(spark, small_dir, risk_filter=F.col("loaded_at") >= F.lit(cutoff)).historical
    months = sorted({(r.y, r.m) for r in late.filter(F.col("update_date").isNotNull()).select(
        F.year("update_date").alias("y"), F.month("update_date").alias("m")).distinct().collect()})
    assert months
    for y, m in months:
        reload_month(spark, small_dir, table, y, m)
    full = RegisterChain(spark, small_dir).snapshot
    got = spark.read.parquet(table).select(*SNAPSHOT_COLUMNS)
    a, b = diff(rows(got), rows(full.select(*SNAPSHOT_COLUMNS)))
    assert not a and not b, (a, b)


def test_refresh_resumes_after_a_stop(spark, small_dir):
    clock = dt.datetime(2026, 7, 1)
    stopped = os.path.join(fresh_dir(), "wh")
    assert run_refresh(spark, small_dir, stopped, clock=clock, stop_after="unified") is None
    assert completed_stages(spark, stopped) == ["historical", "api", "action_plan", "unified"]
    resumed = run_refresh(spark, small_dir, stopped, clock=clock)
    assert completed_stages(spark, stopped) == ["historical", "api", "action_plan", "unified", "monthly", "status"]
    straight = run_refresh(spark, small_dir, os.path.join(fresh_dir(), "wh"), clock=clock)
    a, b = diff(rows(resumed), rows(straight))
    assert not a and not b
    a, b = diff(rows(straight), rows(RegisterChain(spark, small_dir).status()))
    assert not a and not b


def test_plans_go_on_with_the_source_that_loaded(spark, small_dir):
    """A landing folder without the REST action responses still yields the
    CSV actions; with neither source the job fails clearly."""
    import shutil

    from riskledger.plans.refresh import StageFailed

    partial = fresh_dir()
    for name in ("risk_records", "cell_pages", "plan_csv_lines", "units", "label_aliases"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), partial)
    plans = RegisterChain(spark, partial).plans
    assert plans.count() > 0
    assert {r.data_source for r in plans.select("data_source").distinct().collect()} == {"CSV"}
    empty = fresh_dir()
    try:
        RegisterChain(spark, empty).plans
    except StageFailed:
        pass
    else:
        raise AssertionError("no action source must fail")


def test_replacing_a_month_with_new_columns_keeps_old_months(spark):
    from riskledger.sinks.tables import read_partitioned

    path = os.path.join(fresh_dir(), "t")
    base = spark.createDataFrame([(2025, 1, "r1"), (2025, 2, "r1")], "year_ref int, month_ref int, record_id string")
    write_partitioned(base, path)
    wider = spark.createDataFrame([(2025, 2, "r1", "x")], "year_ref int, month_ref int, record_id string, note string")
    assert replace_period(wider, path, 2025, 2)
    got = sorted((r.year_ref, r.month_ref, r.record_id, r.note) for r in read_partitioned(spark, path).collect())
    assert got == [(2025, 1, "r1", None), (2025, 2, "r1", "x")]


def test_next_run_computes_anew_and_replaces_its_month(spark, small_dir):
    """A run with another clock takes in rows that landed after the first
    run; with a period only that month of the stored snapshot changes."""
    import shutil

    earlier, warehouse = fresh_dir(), os.path.join(fresh_dir(), "wh")
    for name in ("cell_pages", "plan_pages", "plan_csv_lines"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), earlier)
    landed = spark.read.parquet(os.path.join(small_dir, "risk_records.parquet"))
    landed.filter("loaded_at < '2025-06-01'").write.parquet(os.path.join(earlier, "risk_records.parquet"))
    run_refresh(spark, earlier, warehouse, clock=dt.datetime(2025, 6, 1))
    status = run_refresh(spark, small_dir, warehouse, clock=dt.datetime(2025, 7, 1), period=(2025, 5))

    stored = spark.read.parquet(os.path.join(warehouse, "monthly")).select(*SNAPSHOT_COLUMNS)
    before, full = (RegisterChain(spark, d).snapshot.select(*SNAPSHOT_COLUMNS) for d in (earlier, small_dir))
    in_month = (F.col("year_ref") == 2025) & (F.col("month_ref") == 5)
    assert rows(stored.filter(in_month)) == rows(full.filter(in_month)) != rows(before.filter(in_month))
    assert rows(stored.filter(~in_month)) == rows(before.filter(~in_month))
    assert rows(status) == rows(lifecycle_status(stored))


def test_month_filter_sits_below_the_deduplication(spark, small_dir):
    month = monthly_snapshot(RegisterChain(spark, small_dir).snapshot_versions, (2025, 12))
    plan = month._jdf.queryExecution().optimizedPlan().toString()
    picks = [m.start() for m in re.finditer(r"\+- Window \[row_number", plan)]  # the month's pick, then that of each version
    assert plan.index("2025-12-01 00:00:00") > picks[1]
