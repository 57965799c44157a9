"""A plain-Python statement of the register chain, row by row, used to check
the Spark jobs on small tables. It is written independently of the library
(no shared helpers) and favours obviousness over speed."""

from __future__ import annotations

import datetime as dt
import json
import re
import unicodedata
from collections import defaultdict

import pyarrow.parquet as pq

DATE_LAYOUTS = (
    (r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"),
    (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S"),
    (r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}", "%Y-%m-%dT%H:%M:%S"),
    (r"\d{2}/\d{2}/\d{4}", "%d/%m/%Y"),
)


def load(folder, name):
    t = pq.read_table(f"{folder}/{name}.parquet")
    rows = t.to_pylist()
    for r in rows:
        for k, v in r.items():
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                r[k] = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return rows


def parse_ts(s):
    if s is None:
        return None
    t = s.strip(" ")
    for pat, fmt in DATE_LAYOUTS:
        if re.fullmatch(pat, t):
            try:
                return dt.datetime.strptime(t, fmt)
            except ValueError:
                return None
    return None


def parse_num(s):
    if s is None:
        return None
    t = s.replace(",", ".")
    return float(t) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t) else None


def slug(s):
    if s is None:
        return None
    t = unicodedata.normalize("NFD", s.lower())
    t = "".join(c for c in t if not unicodedata.combining(c))
    return re.sub(r"[^a-z0-9]+", "_", t).strip("_")


def level(s):
    if s is None:
        return None
    for label, n in (("Very High", 1), ("High", 2), ("Medium", 3), ("Low", 4)):
        if label in s:
            return n
    return None


def plant_code(p):
    if p is None:
        return "UNK"
    u = p.strip(" ").upper()
    if re.search(r"\bA\b", u):
        return "PLA"
    if re.search(r"\bB\b", u):
        return "PLB"
    return "UNK"


def historical(folder):
    out = []
    for r in load(folder, "risk_records"):
        r = dict(r)
        r["update_date"] = parse_ts(r["update_date"])
        r["risk_score"] = parse_num(r["risk_score"])
        r["data_source"] = "CSV"
        out.append(r)
    return out


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return v if isinstance(v, str) else json.dumps(v)


def cells(folder):
    out = []
    for p in load(folder, "cell_pages"):
        if p["http_status"] != 200 or p["body"] is None:
            continue
        try:
            doc = json.loads(p["body"], parse_float=str, parse_int=str)
        except ValueError:
            continue
        if not isinstance(doc, list):
            continue
        rows = []

        def walk(a):
            if a and isinstance(a[0], dict) and ("header" in a[0] or "value" in a[0]):
                rows.append(a)
                return
            for x in a:
                if isinstance(x, list):
                    walk(x)

        walk(doc)
        for rp, row in enumerate(rows):
            rid = None
            for c in row:
                if isinstance(c, dict) and "header" in c and c.get("row_id") not in (None, ""):
                    rid = text(c["row_id"])
                    break
            for cp, c in enumerate(row):
                if isinstance(c, dict) and "header" in c:
                    out.append(dict(batch_id=p["batch_id"], source_unit=p["source_unit"], page=p["page"], row_pos=rp,
                                    cell_pos=cp, row_id=rid, header=text(c["header"]),
                                    header_slug=slug(text(c["header"])), value=text(c.get("value"))))
    return out


def api(folder):
    groups = defaultdict(list)
    for c in cells(folder):
        k = (c["source_unit"], "id", c["row_id"]) if c["row_id"] is not None else (
            c["source_unit"], "pos", c["batch_id"], c["page"], c["row_pos"])
        groups[k].append(c)
    out = []
    for k, cs in groups.items():
        cs.sort(key=lambda c: (c["batch_id"], c["page"], c["row_pos"], c["cell_pos"]))
        vals = {}
        for c in cs:
            column = "item" if c["header_slug"] == "item_n" else c["header_slug"]
            if c["value"] is not None and column not in vals:
                vals[column] = c["value"]
        row = dict(source_unit=k[0], row_id=cs[0]["row_id"],
                   created_at=parse_ts(vals.get("creation_date")), risk_score=parse_num(vals.get("risk_score")))
        for s in ("activity", "location", "item", "risk_before", "risk_after", "plan_id", "area"):
            row[s] = vals.get(s)
        if row["created_at"] is not None:
            out.append(row)
    return out


def split_line(line):
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(line[j])
                j += 1
            if j >= n:
                fields.append("".join(buf))
                return fields
            fields.append("".join(buf))
            k = line.find(";", j + 1)
            if k < 0:
                return fields
            i = k + 1
        else:
            k = line.find(";", i)
            if k < 0:
                fields.append(line[i:])
                return fields
            fields.append(line[i:k])
            i = k + 1


ALIASES = {"PLANT": "plant", "PLAN": "plan_id", "PLAN_ID": "plan_id", "OBJECTIVE": "objective", "GOAL": "objective",
           "ACTION": "action", "OWNER": "owner", "PERSONINCHARGE": "owner", "STATUS": "status",
           "DUE_DATE": "due_date", "DEADLINE": "due_date", "COMPLETION_DATE": "completion_date",
           "CONCLUSION": "completion_date", "UPDATED_AT": "updated_at", "UPDATE": "updated_at"}
TARGETS = ("plant", "plan_id", "objective", "action", "owner", "status", "due_date", "completion_date", "updated_at")


def header_key(h):
    t = unicodedata.normalize("NFKD", h)
    t = "".join(c for c in t if ord(c) < 128)
    return t.upper().strip()


def collapse(s):
    return None if s is None else re.sub(r"[ \t\n\r\f\v]+", " ", s).strip(" ")


def plans(folder):
    out = []
    for p in load(folder, "plan_pages"):
        if p["http_status"] != 200 or p["body"] is None:
            continue
        try:
            arr = json.loads(p["body"])
        except ValueError:
            continue
        if not isinstance(arr, list):
            continue
        for o in arr:
            if not isinstance(o, dict):
                continue
            def g(k, o=o):
                return None if o.get(k) is None else text(o.get(k))

            out.append(dict(plant=p["source_unit"], plan_id=g("plan_id"), objective=g("description"),
                            action=g("action"), owner=g("owner"), status=g("status"), due_date=g("due_date"),
                            completion_date=g("completion_date"), updated_at=g("created_at"), data_source="API"))
    lines = load(folder, "plan_csv_lines")
    files = defaultdict(dict)
    for r in lines:
        files[r["file_name"]][r["line_no"]] = r["line"]
    for f, ls in files.items():
        if 1 not in ls:
            continue
        pos = {}
        for i, h in enumerate(split_line(ls[1])):
            t = ALIASES.get(header_key(h.strip(" ")))
            if t:
                pos[t] = i
        for no, line in ls.items():
            if no == 1 or line.strip(" ") == "":
                continue
            fs = [x.strip(" ") or None for x in split_line(line)]
            row = {t: (fs[pos[t]] if t in pos and pos[t] < len(fs) else None) for t in TARGETS}
            row["data_source"] = "CSV"
            out.append(row)
    for r in out:
        r["owner"] = collapse(r["owner"])
        r["status"] = collapse(r["status"])
        r["plan_id"] = r["plan_id"] if r["plan_id"] is not None else "unknown"
        for c in ("due_date", "completion_date", "updated_at"):
            r[c] = parse_ts(r[c])
    return out


def candidates(folder):
    rows = []
    for r in historical(folder):
        rows.append(dict(plant=r["plant"], item=r["item"], data_source="CSV", update_date=r["update_date"],
                         risk_before=r["risk_before"], risk_after=r["risk_after"], plan_id=r["plan_id"],
                         saf_code=r["saf_code"], risk_score=r["risk_score"], segment=r["segment"], area=r["area"],
                         loaded_at=r["loaded_at"], line_id=r["line_id"], row_id=None))
    for r in api(folder):
        rows.append(dict(plant=r["source_unit"], item=r["item"], data_source="API", update_date=r["created_at"],
                         risk_before=r["risk_before"], risk_after=r["risk_after"], plan_id=r["plan_id"],
                         saf_code=None, risk_score=r["risk_score"], segment=None, area=r["area"],
                         loaded_at=None, line_id=None, row_id=r["row_id"]))
    out = []
    for r in rows:
        if r["risk_before"] is None:
            continue
        code = plant_code(r["plant"])
        r = dict(r, plant_code=code, record_id=None if r["item"] is None else f"{code}_{r['item']}",
                 risk=r["risk_after"] if r["risk_after"] is not None else r["risk_before"])
        out.append(r)
    return out


def version_rank(r):
    return (0 if r["data_source"] == "CSV" else 1,
            -(r["loaded_at"].timestamp()) if r["loaded_at"] else float("inf"),
            -r["line_id"] if r["line_id"] is not None else float("inf"),
            (0, r["row_id"]) if r["row_id"] is not None else (1, ""))


def versions(folder):
    groups = defaultdict(list)
    out = []
    for r in candidates(folder):
        if r["record_id"] is None:
            out.append(r)
        else:
            groups[(r["record_id"], r["update_date"])].append(r)
    for g in groups.values():
        best = min(g, key=version_rank)
        ties = [r for r in g if version_rank(r) == version_rank(best)]
        if len(ties) > 1:
            best = dict(best, _tied=True)
        out.append(best)
    return out


def unified(folder):
    by_plan = defaultdict(list)
    for p in plans(folder):
        by_plan[p["plan_id"]].append(p)
    out = []
    for v in versions(folder):
        matches = by_plan.get(v["plan_id"], []) if v["plan_id"] is not None else []
        if not matches:
            out.append(dict(v, join_plan_id=None, objective=None, action=None, owner=None, action_status=None))
        for p in matches:
            out.append(dict(v, join_plan_id=p["plan_id"], objective=p["objective"], action=p["action"],
                            owner=p["owner"], action_status=p["status"]))
    return out


def clean_id(s):
    t = re.sub("[\r\n\t ]", "", s).strip(" ").upper()
    return t.replace(".", "").replace(",", "")


def nf(v):
    return (0, v) if v is None else (1, v)


def snapshot(folder):
    groups = defaultdict(list)
    for r in unified(folder):
        if r["record_id"] is None or r["update_date"] is None:
            continue
        cid = clean_id(r["record_id"])
        if cid == "":
            continue
        groups[(cid, r["update_date"].year, r["update_date"].month)].append(dict(r, record_id=cid))
    out = []
    for (cid, y, m), g in groups.items():
        def rank(r):
            return (-r["update_date"].timestamp(), *version_rank(r),
                    *[nf(r[c]) for c in ("join_plan_id", "action", "owner", "objective", "action_status")])
        best = min(g, key=rank)
        out.append(dict(record_id=cid, plant=best["plant"], plant_code=best["plant_code"], year_ref=y, month_ref=m,
                        update_date=best["update_date"], risk=best["risk"], risk_level=level(best["risk"]),
                        saf_category=None if best["saf_code"] is None else best["saf_code"][:3],
                        segment=best["segment"], area=best["area"], data_source=best["data_source"],
                        join_plan_id=best["join_plan_id"], action_status=best["action_status"]))
    return out


def add_month(d, n=1):
    k = d.year * 12 + d.month - 1 + n
    return dt.date(k // 12, k % 12 + 1, 1)


def dense(snap):
    obs = defaultdict(dict)
    for r in snap:
        obs[r["record_id"]][dt.date(r["year_ref"], r["month_ref"], 1)] = r
    horizon = max(m for d in obs.values() for m in d)
    out = []
    for rid, months in obs.items():
        m = min(months)
        cur = eff = plant = None
        prev_row = None
        while m <= horizon:
            r = months.get(m)
            if r is not None:
                if r["risk_level"] is not None:
                    cur = r["risk_level"]
                if r["risk"] is not None:
                    eff = r["risk"]
                if r["plant"] is not None:
                    plant = r["plant"]
            row = dict(record_id=rid, month_ref=m, is_present=True if r is not None else None,
                       risk_level_observed=r["risk_level"] if r is not None else None,
                       risk_class_filled=cur, risk_effective=eff, plant=plant,
                       risk_class_prev=prev_row["risk_class_filled"] if prev_row else None,
                       is_present_prev=prev_row["is_present"] if prev_row else None)
            out.append(row)
            prev_row = row
            m = add_month(m)
    return out


def status(snap, direction="severity"):
    out = []
    for r in dense(snap):
        cur, prev, present = r["risk_class_filled"], r["risk_class_prev"], r["is_present"]
        s = None
        if present and prev is None:
            s = "NEW"
        elif present and cur is not None and cur > prev:
            s = "MITIGATED" if direction == "severity" else "NEW"
        elif present and cur is not None and cur < prev:
            s = "NEW" if direction == "severity" else "MITIGATED"
        elif not present and r["is_present_prev"]:
            s = "DELETED"
        elif present and cur == prev:
            s = "UNCHANGED"
        if s is None:
            continue
        out.append(dict(record_id=r["record_id"], plant=r["plant"], month_ref=r["month_ref"],
                        risk_effective=r["risk_effective"], risk_class_filled=cur,
                        status_id="ACTIVE" if present else "INACTIVE", status=s,
                        status_code={"NEW": 1, "UNCHANGED": 2, "MITIGATED": 3, "DELETED": 4}[s],
                        weight=1 if s in ("NEW", "UNCHANGED") else -1))
    return out
