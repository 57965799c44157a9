"""Audits of the REST crawls, CSV exports, register copies and actions agree
with plain-Python computations over the raw tables."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict

import pytest

from riskledger.plans import audits, reports
from riskledger.plans.register import RegisterChain
from riskledger.sources import plans as plan_source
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


@pytest.fixture(scope="module", params=["mid", "odd"])
def folder(request, mid_dir, odd_dir):
    return mid_dir if request.param == "mid" else odd_dir


@pytest.fixture(scope="module")
def chain(spark, folder):
    return RegisterChain(spark, folder)


def test_cells_inventory_health_and_duplicates(chain, folder):
    cells = bf.cells(folder)
    same(rows(chain.cells), py((c["batch_id"], c["source_unit"], c["page"], c["row_pos"], c["cell_pos"],
                                c["row_id"], c["header"], c["header_slug"], c["value"]) for c in cells))
    inv = defaultdict(list)
    for c in cells:
        inv[(c["source_unit"], c["header"])].append(c)
    want = [(u, h, cs[0]["header_slug"], len(cs), len({(c["batch_id"], c["page"], c["row_pos"]) for c in cs}),
             min(c["batch_id"] for c in cs), max(c["batch_id"] for c in cs)) for (u, h), cs in inv.items()]
    same(rows(audits.cell_header_inventory(chain.cells)), py(want))

    pages = bf.load(folder, "cell_pages")
    per = defaultdict(list)
    for p in pages:
        per[(p["batch_id"], p["source_unit"])].append(p)
    ncells = Counter((c["batch_id"], c["source_unit"]) for c in cells)

    def empty(p):
        return p["body"] is None or p["body"].strip(" ") in ("", "[]")

    health = []
    for (b, u), ps in per.items():
        top = max(ps, key=lambda p: p["page"])
        state = ("error" if top["http_status"] != 200 else "complete" if empty(top)
                 else "capped" if top["page"] == 100 else "open")
        health.append((b, u, len(ps), sum(p["http_status"] == 200 for p in ps),
                       sum(p["http_status"] != 200 for p in ps), sum(p["http_status"] == 200 and empty(p) for p in ps),
                       top["page"], ncells[(b, u)], state, top["http_status"]))
    same(rows(audits.crawl_health_report(chain.table("cell_pages"), chain.cells)), py(health))

    occ = defaultdict(list)
    for c in cells:
        if c["row_id"] is not None:
            occ[(c["source_unit"], c["row_id"])].append(c)
    dup = []
    for k, cs in occ.items():
        copies = {(c["batch_id"], c["page"], c["row_pos"]) for c in cs}
        if len(copies) > 1:
            vals = defaultdict(set)
            for c in cs:
                if c["value"] is not None:
                    vals[c["header_slug"]].add(c["value"])
            dup.append((*k, len(copies), len({(c["batch_id"], c["page"]) for c in cs}),
                        any(len(v) > 1 for v in vals.values())))
    same(rows(audits.api_duplicate_rows(chain.cells)), py(dup))


def test_csv_mapping_and_validation(chain, folder):
    lines = bf.load(folder, "plan_csv_lines")
    files = defaultdict(dict)
    for r in lines:
        files[r["file_name"]][r["line_no"]] = r["line"]
    mapping, bad = [], []
    for f, ls in files.items():
        if 1 not in ls:
            continue
        header = bf.split_line(ls[1])
        data = [n for n, line in ls.items() if n > 1 and line.strip(" ") != ""]
        targets = [bf.ALIASES.get(bf.header_key(h.strip(" "))) for h in header]
        for i, h in enumerate(header):
            t = targets[i]
            if t is not None and t in targets[i + 1:]:
                t = None
            raw = re.findall(r';("(?:[^"]|"")*"|"(?:[^"]|"")*$|[^;]*)', ";" + ls[1])[i]
            mapping.append((f, i + 1, raw, bf.slug(raw), t, len(data)))
        for n in data:
            line = ls[n]
            fields = re.findall(r';("(?:[^"]|"")*"|"(?:[^"]|"")*$|[^;]*)', ";" + line)
            opened = any(x.startswith('"') and not re.fullmatch(r'"(?:[^"]|"")*"', x) for x in fields)
            if opened:
                bad.append((f, n, "open_quote", len(fields), len(header), line))
            elif len(fields) != len(header):
                bad.append((f, n, "field_count", len(fields), len(header), line))
    same(rows(plan_source.csv_header_mapping(chain.table("plan_csv_lines"))), py(mapping))
    same(rows(plan_source.validate_csv_lines(chain.table("plan_csv_lines"))), py(bad))


def test_conflicting_versions_and_collisions(chain, folder):
    cands = bf.candidates(folder)
    groups = defaultdict(list)
    for r in cands:
        if r["data_source"] == "CSV" and r["record_id"] is not None and r["update_date"] is not None:
            groups[(r["record_id"], r["update_date"])].append(r)
    want = []
    for k, rs in groups.items():
        variants = {(r["risk_before"], r["risk_after"], r["plan_id"]) for r in rs}
        if len(variants) > 1:
            kept = max(rs, key=lambda r: (r["loaded_at"], r["line_id"]))["line_id"]
            want.append((*k, len(rs), len(variants), kept, tuple(sorted(r["line_id"] for r in rs))))
    same(rows(audits.conflicting_versions(chain.candidates)), py(want))
    by = defaultdict(list)
    for r in cands:
        if r["record_id"] is not None:
            by[bf.clean_id(r["record_id"])].append(r)
    coll = []
    for cid, rs in by.items():
        plants = {r["plant"] for r in rs}
        if len(plants) > 1:
            coll.append((cid, tuple(sorted(p for p in plants if p is not None)), len(plants),
                         len({r["item"] for r in rs}), len(rs)))
    same(rows(audits.record_id_collisions(chain.candidates)), py(coll))


def test_standardize_labels(chain, folder):
    aliases = sorted(bf.load(folder, "label_aliases"), key=lambda a: a["alias_id"])
    table = {}
    for a in aliases:
        table.setdefault((a["kind"], bf.slug(a["alias"].strip(" "))), a["canonical"])

    def std(v, kind):
        if v is None:
            return None
        return table.get((kind, bf.slug(v.strip(" "))), v)

    want = [(r["line_id"], std(r["plant"], "plant"), std(r["risk_before"], "risk"), std(r["risk_after"], "risk"),
             std(r["area"], "area")) for r in bf.load(folder, "risk_records")]
    same(rows(audits.standardize_labels(chain.risk_records, chain.table("label_aliases"))), py(want))


def test_scorecard_and_rollups(chain, folder):
    snap = bf.snapshot(folder)
    status = bf.status(snap)
    plans = bf.plans(folder)
    months = defaultdict(list)
    for r in snap:
        months[(r["plant_code"], dt.date(r["year_ref"], r["month_ref"], 1))].append(r)
    st = Counter()
    for r in status:
        st[(r["record_id"].split("_")[0], r["month_ref"], r["status"])] += 1
    want = []
    for (code, m), rs in months.items():
        nxt = bf.add_month(m)
        open_ = [p for p in plans if bf.plant_code(p["plant"]) == code and p["updated_at"] is not None
                 and p["updated_at"] < dt.datetime(nxt.year, nxt.month, 1)
                 and not (p["status"] or "").startswith("Completed")
                 and p["status"] != "Cancelled"]
        over = [p for p in open_ if p["due_date"] is not None and p["due_date"] < dt.datetime(m.year, m.month, 1)]
        want.append((code, m, len(rs), sum(r["risk_level"] in (1, 2) for r in rs), st[(code, m, "NEW")],
                     st[(code, m, "MITIGATED")], st[(code, m, "DELETED")], len(open_), len(over)))
    same(rows(reports.plant_monthly_scorecard(chain.snapshot, chain.status(), chain.plans)), py(want))

    units = {u["unit_name"].strip(" ").lower(): (u["unit_name"], u["region"]) for u in bf.load(folder, "units")}
    latest = {}
    for r in snap:
        k = (r["year_ref"], r["month_ref"])
        if r["record_id"] not in latest or k > latest[r["record_id"]][0]:
            latest[r["record_id"]] = (k, r)
    agg = Counter()
    for _, r in latest.values():
        name, region = units.get((r["plant"] or "").strip(" ").lower(), (None, None)) if r["plant"] else (None, None)
        c = r["risk_level"] in (1, 2)
        for key in ((region, name, 0), (region, None, 1), (None, None, 2)):
            agg[key + ("n",)] += 1
            agg[key + ("c",)] += c
    roll = [(k[0], k[1], k[2], n, agg[k[:3] + ("c",)]) for k, n in agg.items() if k[3] == "n"]
    same(rows(reports.region_risk_rollup(chain.snapshot, chain.table("units"))), py(roll))


def test_source_quality_report(chain, folder):
    raw = bf.load(folder, "risk_records")
    typed = bf.historical(folder)
    content = ["plant", "item", "risk_before", "risk_after", "update_date", "plan_id", "saf_code", "risk_score",
               "segment", "area", "description", "data_source"]
    rows_csv = len(raw)
    exact = rows_csv - len({tuple(t[c] for c in content) for t in typed})
    ver = [(t["plant"], t["item"], t["update_date"]) for t in typed
           if t["plant"] is not None and t["item"] is not None and t["update_date"] is not None]
    csv = ("CSV", rows_csv, sum(r["item"] is None for r in raw), sum(r["risk_before"] is None for r in raw),
           sum(r["update_date"] is not None and t["update_date"] is None for r, t in zip(raw, typed)),
           sum(r["update_date"] is None for r in raw),
           sum(r["risk_score"] is not None and t["risk_score"] is None for r, t in zip(raw, typed)),
           exact, len(ver) - len(set(ver)))
    got = {r[0]: r for r in rows(audits.source_quality_report(chain.historical_with_raw, chain.merged_cells))}
    assert got["CSV"] == norm(csv)
    assert got["API"][1] >= len(bf.api(folder))
    assert json.dumps(sorted(got)) == json.dumps(["API", "CSV"])
