"""The paged REST data source: retries, stop rules, page cap, and keys kept
out of the rows. Responses are scripted; no server is involved."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from riskledger.sources.landing import crawl_log, land_pages, replay
from riskledger.sources.rest import register

ROW = json.dumps([[{"header": "Item", "value": "1", "row_id": 1}]])


def read(spark, tmp_path, script, **opts):
    path = tmp_path / "script.json"
    path.write_text(json.dumps(script))
    register(spark)
    # Made-up credentials for the test.
    tenants = {u: {"api_key": f"secret-{u}", "tenant_key": f"tk-{u}"} for u in script}
    reader = (spark.read.format("rest_pages").option("url", "https://example.invalid/risks")
              .option("unit_in_path", "true").option("tenants", json.dumps(tenants)).option("transport", "tests.rest_script:scripted")
              .option("transport.script", str(path)).option("backoff_scale", "0"))
    for k, v in opts.items():
        reader = reader.option(k, v)
    return reader.load()


def test_retry_stop_and_cap(spark, tmp_path):
    script = {
        "A": {"1": [[503, None], [503, None], [200, ROW]], "2": [[200, "[]"]]},
        "B": {"1": [[200, ROW]], "2": [[401, None]]},
        "C": {"*": [[200, ROW]]},
    }
    df = read(spark, tmp_path, script, max_pages="3")
    rows = sorted((r.source_unit, r.page or 0, r.http_status or 0, r.error or "") for r in df.collect())
    assert rows == [
        ("A", 1, 200, ""), ("A", 2, 200, ""),
        ("B", 1, 200, ""), ("B", 2, 401, "HTTP 401"),
        ("C", 0, 0, "page cap reached"), ("C", 1, 200, ""), ("C", 2, 200, ""), ("C", 3, 200, ""),
    ]
    text = " ".join(str(v) for r in df.collect() for v in r)
    assert "secret-" not in text and "tk-" not in text


def test_single_response_mode(spark, tmp_path):
    script = {"P": {"1": [[200, json.dumps([{"plan_id": "PLAN - 1"}])]]}}
    df = read(spark, tmp_path, script, paged="false")
    rows = df.collect()
    assert len(rows) == 1 and rows[0].http_status == 200 and rows[0].error is None


def test_all_pages_until_one_without_cells(spark, tmp_path):
    script = {"A": {**{str(p): [[200, ROW]] for p in range(1, 151)}, "151": [[200, '[[], 5, [{"Header": "x"}]]']], "*": [[200, ROW]]}}
    rows = read(spark, tmp_path, script).collect()
    assert sorted(r.page for r in rows) == [*range(1, 152)]
    assert all(r.error is None for r in rows)


def test_landed_crawl_is_replayed_without_asking(spark, tmp_path):
    script = {"A": {"1": [[200, ROW]], "2": [[503, "busy"]]}, "B": {"1": [[200, '{"data": []}']]}}
    warehouse = str(tmp_path / "landing")
    for batch in (1, 2):
        land_pages(read(spark, tmp_path, script).withColumn("batch_id", F.lit(batch).cast("long")), warehouse, "cells")
    before = sorted(map(tuple, replay(spark, warehouse).collect()), key=repr)
    assert [(*r[1:5], *r[6:]) for r in before] == [
        (b, *r) for b in (1, 2) for r in (("A", 1, 200, ROW, None), ("A", 2, 503, "busy", "error"), ("B", 1, 200, '{"data": []}', "no_cells"))]
    assert crawl_log(spark, warehouse).count() == 4
    assert "secret-" not in str(before) and "tk-" not in str(before)
    script = {"A": {"1": [[401, None]]}}
    land_pages(read(spark, tmp_path, script).withColumn("batch_id", F.lit(2).cast("long")), warehouse, "cells")
    assert sorted(map(tuple, replay(spark, warehouse).collect()), key=repr) == before
