"""Validity periods, broken plan ids, the mitigation curve, shared words,
pseudonyms and alerts equal plain computations."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations, groupby

import pytest

from riskledger.operators.pseudonyms import PRIVATE_COLUMNS
from riskledger.plans import jobs
from riskledger.plans.register import RegisterChain
from riskledger.sources.tables import read_table
from riskledger.streaming import jobs as streams
from riskledger.streaming.alerts import CriticalAlerts, merged_batches
from tests import brute_force as bf
from tests.test_followup import same


@pytest.fixture(scope="module", params=["mid", "odd"])
def folder(request, mid_dir, odd_dir):
    return mid_dir if request.param == "mid" else odd_dir


def dated(rows):
    """Rows of known records and dates, with cleaned ids and levels."""
    return [dict(r, record_id=bf.clean_id(r["record_id"]), risk_level=bf.level(r["risk"]))
            for r in rows if r["record_id"] is not None and r["update_date"] is not None]


def register_rows(folder):
    """Register rows as in the unified history, with their descriptions."""
    texts = iter([r["description"] for r in bf.historical(folder) if r["risk_before"] is not None])
    return [dict(r, description=next(texts)) for r in bf.candidates(folder) if r["data_source"] == "CSV"]


def test_validity_periods(spark, folder):
    state = ("risk_level", "plan_id", "segment", "area")
    best = {}
    for r in dated(bf.candidates(folder)):
        rank = (*bf.version_rank(r), *[bf.nf(r[c]) for c in state])
        key = (r["record_id"], r["update_date"])
        if key not in best or rank < best[key][0]:
            best[key] = (rank, tuple(r[c] for c in state))
    want = []
    for record, versions in groupby(sorted(best), key=lambda k: k[0]):
        runs = [list(run) for _, run in groupby(versions, key=lambda k: best[k][1])]
        ends = [run[0][1] for run in runs[1:]] + [None]
        want += [(record, run[0][1], end, *best[run[0]][1], len(run)) for run, end in zip(runs, ends)]
    assert len(want) < len(best)
    same(jobs.record_validity_history(spark, folder), want)


def test_broken_plan_references(spark, folder):
    known = {p["plan_id"] for p in bf.plans(folder)} - {"unknown", None}
    used = defaultdict(list)
    for r in bf.candidates(folder):
        if r["plan_id"] is not None and r["plan_id"] not in known:
            used[r["plan_id"]].append(r["record_id"])
    want = [(plan, len(ids), len(set(ids) - {None}), sorted(k for k in known if bf.clean_id(k) == bf.clean_id(plan)))
            for plan, ids in used.items()]
    same(jobs.broken_plan_references(spark, folder), want)


def test_mitigation_curve(spark, folder):
    levels, plants = defaultdict(dict), {}
    for r in bf.snapshot(folder):
        plants[r["record_id"]] = min(plants.get(r["record_id"], "ZZZ"), r["plant_code"])
        if r["risk_level"] is not None:
            levels[r["record_id"]][r["year_ref"] * 12 + r["month_ref"]] = r["risk_level"]
    followed = defaultdict(list)
    for record, months in levels.items():
        critical = [m for m in months if months[m] <= 2]
        if critical:
            better = [m for m in months if m > min(critical) and months[m] > 2]
            followed[plants[record]].append((min(better or [max(months)]) - min(critical), bool(better)))
    want = []
    for plant, spans in followed.items():
        left = 1.0
        for month in sorted({m for m, done in spans if done}):
            at_risk, done = sum(m >= month for m, _ in spans), sum(s == (month, True) for s in spans)
            left *= 1 - done / at_risk
            want.append((plant, month, at_risk, done, left))
    same(jobs.mitigation_curve(spark, folder), want)


def test_recurring_issues(spark, folder):
    newest = {}
    for r in dated(register_rows(folder)):
        rank = (r["update_date"], r["loaded_at"].timestamp(), r["line_id"])
        if r["record_id"] not in newest or rank > newest[r["record_id"]][0]:
            newest[r["record_id"]] = (rank, r)
    words, pairs = Counter(), defaultdict(list)
    for _, r in newest.values():
        text = unicodedata.normalize("NFD", (r["description"] or "").lower())
        found = sorted(set(re.findall("[a-z0-9]+", "".join(c for c in text if not unicodedata.combining(c)))))
        words.update(found)
        for pair in combinations(found, 2):
            pairs[pair].append(r)
    want = [(a, b, len(rows), sum(r["risk_level"] in (1, 2) for r in rows), len({r["area"] for r in rows} - {None}),
             len(rows) * len(newest) / (words[a] * words[b])) for (a, b), rows in pairs.items() if len(rows) >= 3]
    assert want
    same(jobs.recurring_issues(spark, folder, min_records=3), want)


def expected_alerts(folder):
    current, want = {}, []
    rows = [r for r in dated(register_rows(folder)) if r["risk_level"] is not None]
    for r in sorted(rows, key=lambda r: (r["loaded_at"], r["line_id"])):
        date, level = current.get(r["record_id"], (r["update_date"], None))
        if r["update_date"] >= date:
            current[r["record_id"]] = (r["update_date"], r["risk_level"])
            if r["risk_level"] <= 2 and level in (None, 3, 4):
                want.append((r["line_id"], r["record_id"], r["loaded_at"], r["risk_level"], level, r["plan_id"], r["area"]))
    return want


def test_alerts(spark, folder):
    same(streams.critical_risk_alerts(spark, folder), expected_alerts(folder))


def test_alerts_do_not_depend_on_batches(spark, small_dir, tmp_path):
    rows = read_table(spark, small_dir, "risk_records")
    loads = sorted(r[0] for r in rows.select("loaded_at").distinct().collect())
    cuts = [loads[len(loads) * i // 5] for i in range(5)] + [None]
    alerts = CriticalAlerts(spark, str(tmp_path))
    for number, (start, end) in enumerate(zip(cuts, cuts[1:])):
        batch = rows.filter(rows.loaded_at >= start)
        batch = batch if end is None else batch.filter(rows.loaded_at < end)
        alerts.process(batch, number)
        if number in (0, 3):  # handled again after a restart
            alerts.process(batch, number)
    same(alerts.alerts(), expected_alerts(small_dir))


def test_merged_batches_cover_each_batch_once():
    for last in range(40):
        covered = [b for m in merged_batches(last) for b in range(m & (m + 1), m + 1)]
        assert sorted(covered) == list(range(last + 1))


def test_pseudonyms_keep_counts_and_joins(spark, folder, tmp_path):
    chain = RegisterChain(spark, folder)
    copy = jobs.anonymized_dataset(spark, folder, secret="made up for the test", warehouse=str(tmp_path / "a"))
    again = jobs.anonymized_dataset(spark, folder, secret="made up for the test", warehouse=str(tmp_path / "b"))
    other = jobs.anonymized_dataset(spark, folder, warehouse=str(tmp_path / "c"))
    assert copy.dtypes == chain.plans.dtypes
    assert sorted(map(repr, copy.collect())) == sorted(map(repr, again.collect()))
    tables = {"snapshot": chain.snapshot, "status": chain.status(), "action_plan": chain.plans}
    for name, original in tables.items():
        stored = spark.read.parquet(str(tmp_path / "a" / name))
        assert stored.columns == original.columns
        for column in original.columns:
            before, after = (Counter(r[0] for r in t.select(column).collect()) for t in (original, stored))
            if column in PRIVATE_COLUMNS:
                assert sorted(before.values()) == sorted(after.values()) and before[None] == after[None]
                assert not (before.keys() & after.keys()) - {None, "unknown"}
            else:
                assert before == after
    assert not {r.owner for r in copy.collect()} & {r.owner for r in other.collect()} - {None}

    def planned(snapshot, plans):
        return snapshot.join(plans, snapshot.join_plan_id == plans.plan_id).count()

    assert planned(spark.read.parquet(str(tmp_path / "a" / "snapshot")), copy) == planned(chain.snapshot, chain.plans)
