"""Action records with differing fields; all of them are made up for the test."""

from __future__ import annotations

import json

from riskledger.plans.jobs import plan_record_table
from riskledger.sources.records import load_plan_records
from tests import brute_force as bf

PAGE = "batch_id long, source_unit string, http_status int, body string"


def test_every_field_of_every_record(spark, tmp_path):
    bodies = ['[{"a": 1.50, "b c": null, "a": 2.50, "A": true}, 5, null, "text", [1]]', '[{"z`": {"k": [1.50, "2"]}, "position": "", "é.f": 1e3}, {}]',
              '{"a": 1}', "broken", None]
    pages = spark.createDataFrame([(i, "P", 200, b) for i, b in enumerate(bodies)] + [(9, "P", 500, '[{"lost": 1}]')], PAGE)
    rows = {(r.batch_id, r.position): {f.name: f.value for f in r.fields} for r in load_plan_records(pages, str(tmp_path / "t")).collect()}
    names = ["A", "a", "b c", "position", "z`", "é.f"]
    assert all([*r] == names for r in rows.values())
    assert rows[1, 0].pop("z`") == '{"k":[1.50,"2"]}'
    found = {k: {n: v for n, v in r.items() if v is not None} for k, r in rows.items()}
    assert found == {(0, 0): {"A": "true", "a": "2.50"}, (1, 0): {"position": "", "é.f": "1e3"}, (1, 1): {}}


def test_new_fields_are_added(spark, tmp_path):
    table = str(tmp_path / "t")
    for body in ('[{"old": 1}]', '[{"new": 2}]', "[]"):
        load_plan_records(spark.createDataFrame([(1, "P", 200, body)], PAGE), table).collect()
    assert spark.read.parquet(table).columns == ["batch_id", "source_unit", "position", "old", "new"]


def test_given_responses(spark, mid_dir):
    want, names = {}, set()
    for p in bf.load(mid_dir, "plan_pages"):
        if p["http_status"] == 200 and p["body"] is not None and isinstance(found := json.loads(p["body"], parse_float=str, parse_int=str), list):
            for i, record in enumerate(found):
                if isinstance(record, dict):
                    want[p["batch_id"], p["source_unit"], i] = record
                    names |= record.keys()
    got = {(r.batch_id, r.source_unit, r.position): [tuple(f) for f in r.fields] for r in plan_record_table(spark, mid_dir).collect()}
    assert got == {k: [(n, r.get(n)) for n in sorted(names)] for k, r in want.items()}
