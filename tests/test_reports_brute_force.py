"""Reports over the snapshot, the status table and the action table agree
with plain-Python computations over the plain-Python chain."""

from __future__ import annotations

import datetime as dt
import statistics
from collections import Counter, defaultdict

import pytest

from riskledger.plans import audits, reports
from riskledger.plans.register import RegisterChain
from tests import brute_force as bf
from tests.compare import diff, norm


def rows(df, cols=None):
    df = df.select(*cols) if cols else df
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def py(items):
    return sorted((tuple(norm(x) for x in t) for t in items), key=repr)


def same(got, want):
    a, b = diff(got, want)
    assert not a and not b, f"spark-only {a}\npython-only {b}"


@pytest.fixture(scope="module")
def chain(spark, mid_dir):
    return RegisterChain(spark, mid_dir)


@pytest.fixture(scope="module")
def snap(mid_dir):
    return bf.snapshot(mid_dir)


@pytest.fixture(scope="module")
def status(snap):
    return bf.status(snap)


@pytest.fixture(scope="module")
def plans(mid_dir):
    return bf.plans(mid_dir)


def month(r):
    return dt.date(r["year_ref"], r["month_ref"], 1)


def crit(level):
    return level in (1, 2)


def mi(d):
    return d.year * 12 + d.month


def test_lifecycle_summary(chain, status):
    agg = defaultdict(Counter)
    for r in status:
        agg[r["month_ref"]][r["status"]] += 1
        agg[r["month_ref"]]["w"] += r["weight"]
    want = [(m, c["NEW"], c["UNCHANGED"], c["MITIGATED"], c["DELETED"],
             c["NEW"] + c["UNCHANGED"] + c["MITIGATED"] + c["DELETED"], c["w"]) for m, c in agg.items()]
    same(rows(reports.lifecycle_summary(chain.status())), py(want))


def test_executive_kpis(chain, snap):
    agg = defaultdict(list)
    for r in snap:
        agg[month(r)].append(r)
    want = []
    for m, rs in agg.items():
        n = len({r["record_id"] for r in rs})
        c = len({r["record_id"] for r in rs if crit(r["risk_level"])})
        p = len({r["record_id"] for r in rs if r["join_plan_id"] is not None})
        want.append((m, n, c, c / n, p / n))
    same(rows(reports.executive_kpis(chain.snapshot)), py(want))


def test_period_over_period(chain, snap):
    counts = Counter((r["plant_code"], month(r)) for r in snap)
    last = max(month(r) for r in snap)
    want = []
    for code in {k[0] for k in counts}:
        m = min(k[1] for k in counts if k[0] == code)
        prev = 0
        first = True
        while m <= last:
            n = counts.get((code, m), 0)
            p = 0 if first else prev
            want.append((code, m, n, p, n - p, (n - p) / p if p else None))
            prev, first = n, False
            m = bf.add_month(m)
    same(rows(reports.period_over_period(chain.snapshot)), py(want))


def test_critical_concentrations(chain, snap):
    per = defaultdict(set)
    for r in snap:
        if crit(r["risk_level"]):
            per[(r["plant_code"], r["area"])].add(r["record_id"])
    want = []
    for code in {k[0] for k in per}:
        areas = sorted(((len(v), a) for (c, a), v in per.items() if c == code),
                       key=lambda t: (-t[0], t[1] is None, (t[1] or "").encode()))
        for i, (n, a) in enumerate(areas[:5], 1):
            want.append((code, i, a, n))
    same(rows(reports.critical_concentrations(chain.snapshot)), py(want))


def test_unplanned_and_time_to_mitigation(chain, snap):
    by = defaultdict(list)
    for r in snap:
        by[r["record_id"]].append(r)
    unplanned, ttm = [], []
    for rid, rs in by.items():
        rs.sort(key=month)
        last = rs[-1]
        if crit(last["risk_level"]) and last["join_plan_id"] is None:
            unplanned.append((rid, last["plant_code"], last["area"], month(last), last["risk_level"],
                              mi(month(last)) - mi(month(rs[0])) + 1))
        cs = [month(r) for r in rs if crit(r["risk_level"])]
        if cs:
            since = cs[0]
            later = [month(r) for r in rs if r["risk_level"] in (3, 4) and month(r) > since]
            at = later[0] if later else None
            ttm.append((rid, rs[0]["plant_code"], since, at, (mi(at) - mi(since)) if at else None, at is None))
    same(rows(reports.unplanned_critical_risks(chain.snapshot)), py(unplanned))
    same(rows(reports.time_to_mitigation(chain.snapshot)), py(ttm))


def test_record_lifespans_and_timelines(chain, snap, status):
    by = defaultdict(list)
    for r in snap:
        by[r["record_id"]].append(month(r))
    levels = {(r["record_id"], month(r)): r["risk_level"] for r in snap}
    dels = Counter(r["record_id"] for r in status if r["status"] == "DELETED")
    want = []
    for rid, ms in by.items():
        ms.sort()
        seen = set(ms)
        returns = sum(1 for m in ms[1:] if bf.add_month(m, -1) not in seen)
        want.append((rid, ms[0], ms[-1], len(ms), mi(ms[-1]) - mi(ms[0]) + 1, dels[rid], returns,
                     levels[(rid, ms[-1])]))
    same(rows(reports.record_lifespans(chain.snapshot, chain.status())), py(want))
    hist = defaultdict(list)
    for r in status:
        hist[r["record_id"]].append((r["month_ref"], r["risk_class_filled"], r["status"]))
    tl = [(rid, tuple(sorted(h)), len(h), sorted(h)[-1][2]) for rid, h in hist.items()]
    same(rows(reports.record_timelines(chain.status())), py(tl))


def test_critical_disappearances_and_new_critical(chain, snap, status):
    active = defaultdict(list)
    for r in status:
        if r["status_id"] == "ACTIVE":
            active[r["record_id"]].append(r["month_ref"])
    want = [(r["record_id"], r["plant"], r["month_ref"], r["risk_class_filled"],
             any(m > r["month_ref"] for m in active[r["record_id"]]))
            for r in status if r["status"] == "DELETED" and crit(r["risk_class_filled"])]
    same(rows(reports.critical_disappearances(chain.status())), py(want))
    srow = {(r["record_id"], month(r)): r for r in snap}
    nc = []
    for r in status:
        if r["status"] == "NEW" and crit(r["risk_class_filled"]):
            s = srow[(r["record_id"], r["month_ref"])]
            nc.append((r["record_id"], r["month_ref"], s["plant_code"], s["area"], r["risk_class_filled"],
                       s["join_plan_id"] is not None, s["action_status"]))
    same(rows(reports.new_critical_risks(chain.status(), chain.snapshot)), py(nc))


def test_lifecycle_spikes(chain, status):
    per = defaultdict(Counter)
    for r in status:
        per[r["plant"]][r["month_ref"]] += r["status"] == "NEW"
    last = max(m for c in per.values() for m in c)
    want = []
    for plant, c in per.items():
        series, m = [], min(c)
        while m <= last:
            series.append((m, c.get(m, 0)))
            m = bf.add_month(m)
        for i, (m, n) in enumerate(series):
            if i < 6:
                continue
            prev = [x for _, x in series[max(0, i - 12):i]]
            mean, sd = statistics.mean(prev), statistics.stdev(prev)
            if sd and (n - mean) / sd >= 3:
                want.append((plant, m, n, mean, sd, (n - mean) / sd))
    same(rows(reports.lifecycle_spikes(reports.lifecycle_by_plant(chain.status()))), py(want))


def test_level_transitions_and_diff(chain, snap):
    dense = bf.dense(snap)
    trans = Counter((r["month_ref"], r["risk_class_prev"], r["risk_class_filled"]) for r in dense
                    if r["is_present"] and r["risk_class_prev"] is not None)
    tot = Counter()
    for (m, f, _), n in trans.items():
        tot[(m, f)] += n
    want = [(m, f, t, n, n / tot[(m, f)]) for (m, f, t), n in trans.items()]
    same(rows(reports.level_transition_matrix(chain.dense)), py(want))
    b = max(r["month_ref"] for r in dense)
    a = bf.add_month(b, -1)
    at = {(r["record_id"], r["month_ref"]): r for r in dense if r["month_ref"] in (a, b)}
    out = []
    for rid in {k[0] for k in at}:
        ra, rb = at.get((rid, a)), at.get((rid, b))
        pa, pb = bool(ra and ra["is_present"]), bool(rb and rb["is_present"])
        la, lb = ra and ra["risk_class_filled"], rb and rb["risk_class_filled"]
        if pb and not pa:
            ch = "appeared"
        elif pa and not pb:
            ch = "disappeared"
        elif la is not None and lb is not None:
            ch = "worsened" if lb < la else "improved" if lb > la else "same"
        else:
            ch = "same" if la is None and lb is None else "changed"
        out.append((rid, pa, pb, la, lb, ch))
    same(rows(reports.snapshot_diff(chain.dense)), py(out))


def test_plan_links(chain, mid_dir, plans):
    uni = bf.unified(mid_dir)
    refs = {r["plan_id"] for r in bf.versions(mid_dir) if r["plan_id"] is not None}
    orphans = defaultdict(list)
    for r in plans:
        if r["plan_id"] != "unknown" and r["plan_id"] not in refs:
            orphans[(r["plant"], r["plan_id"])].append(r["updated_at"])
    want = [(p, pid, len(v), max((x for x in v if x is not None), default=None)) for (p, pid), v in orphans.items()]
    same(rows(audits.orphan_action_plans(chain.plans, chain.versions)), py(want))
    per = defaultdict(list)
    for r in plans:
        if r["plan_id"] != "unknown":
            per[r["plan_id"]].append(r)
    risk = defaultdict(list)
    for r in uni:
        if r["join_plan_id"] is not None:
            risk[r["join_plan_id"]].append(r["record_id"])
    fan = [(pid, len(v), len({x["action"] for x in v if x["action"] is not None}),
            len({x["plant"] for x in v if x["plant"] is not None}), len(risk[pid]),
            len({x for x in risk[pid] if x is not None})) for pid, v in per.items() if len(v) > 1]
    same(rows(audits.plan_fanout(chain.plans, chain.unified)), py(fan))


def test_monthly_trend(chain, snap):
    n = Counter((month(r), r["plant_code"], r["risk_level"]) for r in snap)
    same(rows(reports.monthly_trend(chain.snapshot)), py((*k, v) for k, v in n.items()))


def test_risk_group_mix(chain, snap):
    mix = defaultdict(lambda: [0] * 5)
    for r in snap:
        mix[r["saf_category"], month(r)][(r["risk_level"] or 5) - 1] += 1
    same(rows(reports.risk_group_mix(chain.snapshot)), py((*k, *v) for k, v in mix.items()))


def test_risk_distribution(chain, snap):
    groups = defaultdict(list)
    for r in snap:
        place = r["plant_code"], r["segment"], r["area"]
        for level in range(4):
            groups[(*place[:3 - level], *[None] * level, level)].append(r["record_id"])
    same(rows(reports.risk_distribution(chain.snapshot)), py((*k, len(set(v)), len(v)) for k, v in groups.items()))


DRILLDOWN = ("plant_code", "segment", "area", "risk", "risk_level", "update_date", "join_plan_id", "action_status")


def drilldown(snap):
    latest = {r["record_id"]: r for r in sorted(snap, key=month)}
    return [(i, month(r), *(r[c] for c in DRILLDOWN)) for i, r in latest.items()]


def test_record_drilldown(chain, snap):
    same(rows(reports.record_drilldown(chain.snapshot)), py(drilldown(snap)))
    plant = Counter(r["plant_code"] for r in snap).most_common(1)[0][0]
    first, last = dt.date(2025, 2, 1), dt.date(2025, 9, 1)
    part = [r for r in snap if r["plant_code"] == plant and first <= month(r) <= last]
    assert part
    same(rows(reports.record_drilldown(chain.snapshot, plant_code=plant, months=(first, last))), py(drilldown(part)))


def test_audit_sample(chain, snap):
    every = {(r[2], r[0], r[1], r[6], r[4]) for r in drilldown(snap)}
    draw = lambda seed: [tuple(r) for r in reports.audit_sample(reports.record_drilldown(chain.snapshot), 25, seed).collect()]
    got = draw(7)
    assert set(got) <= every and len({r[1] for r in got}) == len(got)
    assert Counter(r[0] for r in got) == {p: min(25, n) for p, n in Counter(r[0] for r in every).items()}
    assert sorted(got, key=repr) == sorted(draw(7), key=repr) != sorted(draw(8), key=repr)
