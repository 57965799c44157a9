"""Lifecycle classification on a hand-worked table, in both comparison
directions, plus the dense timeline against the sparse classification."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riskledger.operators.timeline import classify_lifecycle, dense_timeline

# Observed record-months of 2025 (record, month, level); horizon is May.
OBSERVED = [
    ("R1", 1, 2), ("R1", 2, 2), ("R1", 3, 1), ("R1", 4, 4), ("R1", 5, 4),
    ("R2", 1, 3), ("R2", 4, 3),
    ("R3", 3, None), ("R3", 4, None), ("R3", 5, 2),
    ("R4", 2, 2), ("R4", 3, None),
    ("R5", 5, 4),
]

SEVERITY = {
    ("R1", 1): ("NEW", 2), ("R1", 2): ("UNCHANGED", 2), ("R1", 3): ("NEW", 1), ("R1", 4): ("MITIGATED", 4),
    ("R1", 5): ("UNCHANGED", 4),
    ("R2", 1): ("NEW", 3), ("R2", 2): ("DELETED", 3), ("R2", 4): ("UNCHANGED", 3), ("R2", 5): ("DELETED", 3),
    ("R3", 3): ("NEW", None), ("R3", 4): ("NEW", None), ("R3", 5): ("NEW", 2),
    ("R4", 2): ("NEW", 2), ("R4", 3): ("UNCHANGED", 2), ("R4", 4): ("DELETED", 2),
    ("R5", 5): ("NEW", 4),
}


def months_frame(spark):
    rows = [(r, dt.date(2025, m, 1), None if lv is None else f"L{lv}", lv, "Plant A") for r, m, lv in OBSERVED]
    return spark.createDataFrame(rows, "record_id string, month_ref date, risk string, risk_level int, plant string")


def status_map(df):
    return {(r.record_id, r.month_ref.month): (r.status, r.risk_class_filled) for r in df.collect()}


def test_severity_direction(spark):
    got = status_map(classify_lifecycle(months_frame(spark), "severity"))
    assert got == SEVERITY


def test_ordinal_direction_swaps_only_changed_levels(spark):
    got = status_map(classify_lifecycle(months_frame(spark), "ordinal"))
    want = dict(SEVERITY)
    want[("R1", 3)] = ("MITIGATED", 1)
    want[("R1", 4)] = ("NEW", 4)
    assert got == want


def test_codes_weights_and_presence(spark):
    rows = classify_lifecycle(months_frame(spark)).collect()
    codes = {"NEW": 1, "UNCHANGED": 2, "MITIGATED": 3, "DELETED": 4}
    for r in rows:
        assert r.status_code == codes[r.status]
        assert r.weight == (1 if r.status in ("NEW", "UNCHANGED") else -1)
        assert r.status_id == ("INACTIVE" if r.status == "DELETED" else "ACTIVE")
        assert r.plant == "Plant A"


def test_dense_grid_rebuilds_the_sparse_statuses(spark):
    """Classifying the dense grid month by month gives the same rows."""
    dense = dense_timeline(months_frame(spark)).collect()
    assert len(dense) == 5 + 5 + 3 + 4 + 1
    derived = {}
    for r in dense:
        cur, prev = r.risk_class_filled, r.risk_class_prev
        if r.is_present and prev is None:
            s = "NEW"
        elif r.is_present and cur is not None and cur > prev:
            s = "MITIGATED"
        elif r.is_present and cur is not None and cur < prev:
            s = "NEW"
        elif not r.is_present and r.is_present_prev:
            s = "DELETED"
        elif r.is_present and cur == prev:
            s = "UNCHANGED"
        else:
            continue
        derived[(r.record_id, r.month_ref.month)] = (s, cur)
    assert derived == SEVERITY


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_independent_of_partitioning(spark, parts):
    base = status_map(classify_lifecycle(months_frame(spark)))
    shuffled = months_frame(spark).repartition(parts).orderBy(F.rand(seed=parts))
    assert status_map(classify_lifecycle(shuffled)) == base


def test_grid_formulation_matches(spark, mid_dir):
    """The dense timeline from observed rows equals the full grid joined to
    observations, forward filled and lagged."""
    from riskledger.operators.timeline import dense_timeline_by_grid
    from riskledger.plans.register import RegisterChain, snapshot_months
    from tests.compare import diff, norm

    months = snapshot_months(RegisterChain(spark, mid_dir).snapshot)
    a = sorted((tuple(norm(x) for x in r) for r in dense_timeline(months).collect()), key=repr)
    b = sorted((tuple(norm(x) for x in r) for r in dense_timeline_by_grid(months).collect()), key=repr)
    x, y = diff(a, b)
    assert not x and not y
