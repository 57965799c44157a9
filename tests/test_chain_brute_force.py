"""The register chain agrees with a plain-Python statement of it, stage by
stage, on the sample tables and on the copy with odd rows (NULLs, repeated
rows and repeated keys)."""

from __future__ import annotations

import pytest

from riskledger.plans.register import RegisterChain
from tests import brute_force as bf
from tests.compare import diff, norm

API_COLS = ["source_unit", "row_id", "activity", "created_at", "risk_score", "location", "item", "risk_before",
            "risk_after", "plan_id", "area"]
PLAN_COLS = ["plant", "plan_id", "objective", "action", "owner", "status", "due_date", "completion_date",
             "updated_at", "data_source"]
SNAP_COLS = ["record_id", "plant", "plant_code", "year_ref", "month_ref", "update_date", "risk", "risk_level",
             "saf_category", "segment", "area", "data_source", "join_plan_id", "action_status"]
STATUS_COLS = ["record_id", "plant", "month_ref", "risk_effective", "risk_class_filled", "status_id", "status",
               "status_code", "weight"]
DENSE_COLS = ["record_id", "month_ref", "is_present", "risk_level_observed", "risk_class_filled", "risk_effective",
              "risk_class_prev", "is_present_prev"]
UNIFIED_COLS = ["record_id", "plant", "plant_code", "item", "data_source", "update_date", "risk_before", "risk_after",
                "risk", "plan_id", "saf_code", "risk_score", "segment", "area", "loaded_at", "line_id", "row_id",
                "join_plan_id", "objective", "action", "owner", "action_status"]


def rows_of(df, cols):
    return sorted((tuple(norm(x) for x in r) for r in df.select(*cols).collect()), key=repr)


def py_rows(rows, cols):
    return sorted((tuple(norm(r[c]) for c in cols) for r in rows), key=repr)


def check(got, want):
    a, b = diff(got, want)
    assert not a and not b, f"spark-only {a}\npython-only {b}"


@pytest.fixture(scope="module", params=["mid", "odd"])
def folder(request, mid_dir, odd_dir):
    return mid_dir if request.param == "mid" else odd_dir


@pytest.fixture(scope="module")
def chain(spark, folder):
    return RegisterChain(spark, folder)


def test_api_rows(chain, folder):
    check(rows_of(chain.api, API_COLS), py_rows(bf.api(folder), API_COLS))


def test_plan_rows(chain, folder):
    check(rows_of(chain.plans, PLAN_COLS), py_rows(bf.plans(folder), PLAN_COLS))


def test_unified_rows(chain, folder):
    check(rows_of(chain.unified, UNIFIED_COLS), py_rows(bf.unified(folder), UNIFIED_COLS))


def test_snapshot_rows(chain, folder):
    check(rows_of(chain.snapshot, SNAP_COLS), py_rows(bf.snapshot(folder), SNAP_COLS))


@pytest.mark.parametrize("direction", ["severity", "ordinal"])
def test_status_rows(chain, folder, direction):
    snap = bf.snapshot(folder)
    check(rows_of(chain.status(direction), STATUS_COLS), py_rows(bf.status(snap, direction), STATUS_COLS))


def test_dense_rows(chain, folder):
    check(rows_of(chain.dense, DENSE_COLS), py_rows(bf.dense(bf.snapshot(folder)), DENSE_COLS))
