"""Owner workload, plan effectiveness, restated figures and the agreement of
sources equal plain computations."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from riskledger.plans import jobs
from riskledger.plans.register import RegisterChain
from tests import brute_force as bf
from tests.compare import diff, norm


def same(df, want):
    got = sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)
    a, b = diff(got, sorted((tuple(norm(x) for x in w) for w in want), key=repr))
    assert not a and not b, f"spark-only {a}\npython-only {b}"


def month(t):
    return None if t is None else dt.date(t.year, t.month, 1)


@pytest.fixture(scope="module", params=["mid", "odd"])
def folder(request, mid_dir, odd_dir):
    return mid_dir if request.param == "mid" else odd_dir


@pytest.fixture(scope="module")
def chain(spark, folder):
    return RegisterChain(spark, folder)


def low(v):
    return (v is not None, v or "")


def test_owner_workload(spark, folder, chain):
    versions = defaultdict(list)
    for r in chain.plans_lineage.collect():
        if r.action is not None and r.updated_at is not None:
            versions[(None if r.plant is None else r.plant.strip(" ").upper(), r.plan_id, r.action)].append(r)
    epoch = dt.datetime(1, 1, 1)

    def oldest_first(r):
        return (r.updated_at, r.data_source == "API", r.fetched_at or epoch, r.file_name or "", r.line_no or 0)

    want = defaultdict(lambda: [0, 0])
    for found in versions.values():
        # Equal versions: the smallest (status, owner, dates) comes last.
        found.sort(key=lambda r: (low(r.status), low(r.owner), r.due_date or epoch, r.completion_date or epoch), reverse=True)
        found.sort(key=oldest_first)
        m = max(dt.date(2019, 1, 1), month(found[0].updated_at))
        while m <= dt.date(2026, 6, 1):
            r = [r for r in found if month(r.updated_at) <= m][-1]
            status = r.status or ""
            if not status.startswith("Completed") and status != "Cancelled" and (r.completion_date is None or month(r.completion_date) > m):
                want[(r.owner, m)][0] += 1
                want[(r.owner, m)][1] += r.due_date is not None and month(r.due_date) <= m
            m = bf.add_month(m)
    same(jobs.plan_owner_workload(spark, folder), [(*k, *v) for k, v in want.items()])


def best_versions(rows, limit=None):
    found = {}
    for r in rows:
        if r["record_id"] is None or r["update_date"] is None or not bf.clean_id(r["record_id"]):
            continue
        key = (bf.clean_id(r["record_id"]), month(r["update_date"]))
        if limit and r["loaded_at"].replace(tzinfo=None) >= dt.datetime.combine(bf.add_month(key[1], 2), dt.time()):
            continue
        rank = (-r["update_date"].timestamp(), *bf.version_rank(r))
        if key not in found or rank < found[key][0]:
            found[key] = (rank, bf.level(r["risk"]), r["plant_code"])
    return found


def test_restated_kpis(spark, folder):
    rows = [r for r in bf.candidates(folder) if r["data_source"] == "CSV"]
    now, then = best_versions(rows), best_versions(rows, limit=True)
    want = defaultdict(lambda: [0] * 5)
    for key, (_, level, _) in now.items():
        old = then.get(key)
        for i, value in enumerate((old is not None, True, old is not None and old[1] in (1, 2), level in (1, 2), old is not None and old[1] != level)):
            want[key[1]][i] += value
    same(jobs.restated_kpis(spark, folder), [(m, *v) for m, v in want.items()])


def test_source_agreement(spark, folder):
    rows = bf.candidates(folder)
    csv, api = (best_versions([r for r in rows if r["data_source"] == s]) for s in ("CSV", "API"))
    want = defaultdict(lambda: [0] * 7)
    for key in csv.keys() | api.keys():
        counts = want[((csv.get(key) or api[key])[2], key[1])]
        counts[0] += key in csv
        counts[1] += key in api
        if key in csv and key in api:
            a, b = csv[key][1], api[key][1]
            counts[2] += 1
            counts[3 if a == b else 6 if a is None or b is None else 4 if a < b else 5] += 1
    same(jobs.source_agreement(spark, folder), [(*k, *v) for k, v in want.items()])
