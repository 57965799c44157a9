"""The register as known at an instant keeps versions that are delivered
again later; rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from riskledger.plans.audits import register_as_of
from riskledger.plans.history import history_candidates
from riskledger.sources.register import historical_register


def test_copy_delivered_later_hides_nothing(spark):
    columns = ("line_id", "source_file", "loaded_at", "plant", "item", "risk_before", "risk_after", "update_date", "plan_id",
               "saf_code", "risk_score", "segment", "area", "description")
    days = [(1, "2024-12-02", "2024-12-01"), (2, "2025-02-02", "2024-12-01"), (3, "2025-02-02", "2025-01-15")]
    raw = spark.createDataFrame(
        [(i, "f", dt.datetime.fromisoformat(loaded), "Plant A", "7", "High", None, updated, None, None, None, None, f"area {i}", None)
         for i, loaded, updated in days],
        ", ".join(f"{c} {'long' if c == 'line_id' else 'timestamp' if c == 'loaded_at' else 'string'}" for c in columns))
    found = register_as_of(history_candidates(historical_register(raw), None), dt.datetime(2025, 1, 1)).collect()
    assert [(r.record_id, r.line_id, r.area, r.versions_known) for r in found] == [("PLA_7", 1, "area 1", 1)]
