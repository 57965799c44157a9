"""Audits of plants, labels and scores against plain-Python computations over
the rows that they are given."""

from __future__ import annotations

import math
import statistics
from collections import Counter, defaultdict

import pytest

from riskledger.plans import audits
from riskledger.plans.register import RegisterChain
from tests import brute_force as bf
from tests.test_audits_brute_force import py, rows, same


@pytest.fixture(scope="module", params=["mid", "odd"])
def chain(request, spark, mid_dir, odd_dir):
    return RegisterChain(spark, mid_dir if request.param == "mid" else odd_dir)


@pytest.fixture(scope="module")
def candidates(chain):
    return chain.candidates.select("plant", "plant_code", "record_id", "update_date").collect()


@pytest.fixture(scope="module")
def versions(chain):
    return chain.versions.select("plant_code", "risk_score", "risk", "risk_before", "risk_after", "update_date").collect()


def grouped(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def test_plant_codes(chain, candidates):
    plants = grouped(candidates, lambda r: r.plant)
    sharing = Counter(bf.plant_code(plant) for plant in plants)
    same(rows(audits.plant_code_audit(chain.candidates)), py(
        (plant, bf.plant_code(plant), len(found), len({r.record_id for r in found} - {None}), sharing[bf.plant_code(plant)])
        for plant, found in plants.items()))


def test_risk_labels(chain):
    found = Counter()
    for table in (chain.historical, chain.api):
        for before, after in table.select("risk_before", "risk_after").collect():
            found.update([("risk_before", before), ("risk_after", after)])
    same(rows(audits.risk_label_audit(chain.historical, chain.api)),
         py((column, label, bf.level(label), n) for (column, label), n in found.items()))


def test_score_statistics(chain, versions):
    groups = grouped((r for r in versions if r.risk_score is not None), lambda r: (r.plant_code, bf.level(r.risk)))
    got = {(r.plant_code, r.risk_level): r[2:] for r in audits.risk_score_stats(chain.versions).collect()}
    assert got.keys() == groups.keys()
    for key, found in groups.items():
        scores = [r.risk_score for r in found]
        n, low, high, mean, spread = got[key]
        assert (n, low, high) == (len(scores), min(scores), max(scores))
        assert mean == pytest.approx(statistics.fmean(scores))
        assert spread is None if n == 1 else spread == pytest.approx(statistics.stdev(scores), abs=1e-9)


def test_score_quantiles_have_nearly_the_right_rank(chain, versions):
    groups = grouped((r for r in versions if r.risk_score is not None), lambda r: r.plant_code)
    got = {r.plant_code: r[1:] for r in audits.risk_score_quantiles(chain.versions).collect()}
    assert got.keys() == groups.keys()
    for plant, found in groups.items():
        scores = sorted(r.risk_score for r in found)
        n, *values = got[plant]
        assert n == len(scores)
        for share, value in zip((0.10, 0.25, 0.50, 0.75, 0.90), values, strict=True):
            ranks = [at for at, score in enumerate(scores, 1) if score == value]
            assert ranks and min(ranks) - 0.01 * n <= math.ceil(share * n) <= max(ranks) + 0.01 * n


def test_control_effectiveness(chain, versions):
    steps = defaultdict(list)
    for r in versions:
        before, after = bf.level(r.risk_before), bf.level(r.risk_after)
        if before and after:
            steps[r.plant_code, r.update_date and r.update_date.date().replace(day=1)].append(after - before)
    same(rows(audits.control_effectiveness(chain.versions)), py(
        (*key, len(found), sum(s > 0 for s in found), sum(s == 0 for s in found), sum(s < 0 for s in found),
         sum(found) / len(found)) for key, found in steps.items()))


def test_distinct_records_are_about_right(chain, candidates):
    exact = defaultdict(set)
    for r in candidates:
        if r.record_id is not None and r.update_date is not None:
            exact[r.plant_code, r.update_date.date().replace(day=1)].add(r.record_id)
    got = {(r.plant_code, r.month_ref): r.approx_records for r in audits.approx_distinct_records(chain.candidates).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[key] - len(found)) <= max(2, 0.05 * len(found)) for key, found in exact.items())
