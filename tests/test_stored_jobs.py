"""Jobs that load a table leave it in the warehouse they are given, and loading
it again changes nothing."""

from __future__ import annotations

import pytest

from riskledger.plans import jobs
from riskledger.plans.register import RegisterChain
from riskledger.sources.plans import csv_plan_records

TABLES = {
    "historical_register_ingest": ("historical", "historical"), "cell_page_ingest": ("api", "api"),
    "action_plan_ingest": ("action_plan", "plans"), "unified_risk_history": ("unified", "unified"),
    "monthly_snapshot_full": ("monthly", "snapshot"), "risk_lifecycle_status": ("status", "status"),
    "register_quarantine": ("historical_quarantine", None), "action_plan_upsert": ("actions", None),
    "plan_csv_validation": ("plan_csv_quarantine", None), "risk_lifecycle_status_ordinal": ("status_ordinal", None)}


@pytest.mark.parametrize("job", TABLES)
def test_table_is_stored(spark, small_dir, mid_dir, tmp_path, job):
    name, stage = TABLES[job]
    if job == "plan_csv_validation":  # the small exports have no malformed line
        small_dir = mid_dir
    for _ in range(2):
        got = getattr(jobs, job)(spark, small_dir, warehouse=str(tmp_path)).drop("processing_timestamp")
        table = spark.read.parquet(f"{tmp_path}/{name}").select(got.columns)
        assert table.count() == got.count() > 0
        assert got.exceptAll(table).isEmpty()
        if stage:
            want = getattr(RegisterChain(spark, small_dir), stage)
            want = (want() if callable(want) else want).select(got.columns)
            assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_malformed_lines_are_not_loaded(spark, mid_dir, tmp_path):
    malformed = jobs.plan_csv_validation(spark, mid_dir, warehouse=str(tmp_path))
    every = csv_plan_records(spark.read.parquet(f"{mid_dir}/plan_csv_lines.parquet"))
    assert spark.read.parquet(f"{tmp_path}/plan_csv_validated").count() == every.count() - malformed.count()
