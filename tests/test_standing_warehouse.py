"""Monthly loads of one warehouse, the dashboard table and the audit of the
stored tables agree with full computations."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from riskledger.plans import jobs, monthly_load
from riskledger.plans.history import SNAPSHOT_COLUMNS
from riskledger.plans.register import RegisterChain
from tests import brute_force as bf
from tests.compare import diff, norm


def rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def same(got, want):
    a, b = diff(got, want)
    assert not a and not b, (a, b)


def check_tables(spark, root, warehouse, until=None):
    """The stored tables are those of a full computation over the rows seen."""
    chain = RegisterChain(spark, root, risk_filter=None if until is None else F.col("loaded_at") < F.lit(until))
    same(rows(monthly_load.stored_snapshot(spark, warehouse)), rows(chain.snapshot.select(*SNAPSHOT_COLUMNS)))
    same(rows(monthly_load.stored_status(spark, warehouse)), rows(chain.status()))


def month_files(warehouse):
    return {os.path.relpath(os.path.join(d, f), warehouse) for d, _, names in os.walk(os.path.join(warehouse, "snapshot"))
            for f in names if f.endswith(".parquet")}


def test_each_load_equals_a_full_computation(spark, small_dir):
    warehouse = os.path.join(tempfile.mkdtemp(prefix="riskledger-wh-"), "wh")
    loaded = [r["loaded_at"].replace(tzinfo=None) for r in bf.load(small_dir, "risk_records")]
    months = [r["update_date"] for r in bf.historical(small_dir)]
    before, instants = dt.datetime.min, (dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1), None)
    kept = set()
    for run, until in enumerate(instants, 1):
        monthly_load.monthly_load(spark, small_dir, warehouse, until)
        check_tables(spark, small_dir, warehouse, until)
        last = monthly_load.load_log(spark, warehouse).orderBy(F.col("run").desc()).first()
        new = [m for at, m in zip(loaded, months) if before <= at < (until or dt.datetime.max)]
        touched = {(m.year, m.month) for m in new if m is not None}
        assert (last.run, last.new_rows, last.months_touched) == (run, len(new), len(touched))
        files = month_files(warehouse)
        if run == 2:  # every other month's files are those of the first load
            for f in kept ^ files:
                year, month = (int(part.split("=")[1]) for part in f.split("/")[1:3])
                assert (year, month) in touched
        kept, before = files, until
    monthly_load.monthly_load(spark, small_dir, warehouse)
    last = monthly_load.load_log(spark, warehouse).orderBy(F.col("run").desc()).first()
    assert last.new_rows == 0 and month_files(warehouse) == kept


def test_stopped_load_and_missing_source(spark, small_dir, monkeypatch):
    landing = tempfile.mkdtemp(prefix="riskledger-landing-")
    for name in ("risk_records", "cell_pages", "plan_csv_lines"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), landing)
    warehouse = os.path.join(landing, "wh")
    monthly_load.monthly_load(spark, landing, warehouse, dt.datetime(2026, 1, 1))
    assert monthly_load.load_log(spark, warehouse).first().failed_sources == ["plan_pages"]
    status = monthly_load.lifecycle_status
    monkeypatch.setattr(monthly_load, "lifecycle_status", lambda *_: 1 / 0)
    try:
        monthly_load.monthly_load(spark, landing, warehouse)
    except ZeroDivisionError:
        pass
    assert monthly_load.load_log(spark, warehouse).count() == 1
    monkeypatch.setattr(monthly_load, "lifecycle_status", status)
    monthly_load.monthly_load(spark, landing, warehouse)
    check_tables(spark, landing, warehouse)


def test_audit_of_stored_tables(spark, small_dir):
    got = jobs.stored_table_audit(spark, small_dir).collect()
    cutoff = dt.datetime(2026, 1, 1)
    full = RegisterChain(spark, small_dir)
    before = RegisterChain(spark, small_dir, risk_filter=F.col("loaded_at") < F.lit(cutoff))
    month = (F.col("year_ref") == 2025) & (F.col("month_ref") == 12)
    stored = before.snapshot.filter(~month).union(full.snapshot.filter(month))

    def keyed(df):
        return {(r["record_id"], r["month_ref"] if "year_ref" not in r else dt.date(r["year_ref"], r["month_ref"], 1)): r
                for r in (x.asDict() for x in df.collect())}

    from riskledger.plans.register import lifecycle_status
    want = []
    for name, a, b in (("snapshot", keyed(stored), keyed(full.snapshot)), ("status", keyed(lifecycle_status(stored)), keyed(full.status()))):
        for k in a.keys() | b.keys():
            if k not in a or k not in b:
                want.append((name, *k, "missing" if k in b else "extra", []))
            elif a[k] != b[k]:
                want.append((name, *k, "changed", sorted(c for c in a[k] if a[k][c] != b[k][c])))
    assert want and sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_reloaded_tables_have_no_drift(spark, small_dir):
    chain = RegisterChain(spark, small_dir)
    tables = {"snapshot": chain.snapshot, "status": chain.status()}
    assert monthly_load.warehouse_drift(tables, tables).isEmpty()
