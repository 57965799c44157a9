"""Record clusters against union-find, model accuracy on held-out rows,
the forecast's shape, and the register stream against the batch chain."""

from __future__ import annotations

import os
import tempfile
from collections import Counter, defaultdict

from pyspark.sql import Observation
from pyspark.sql import functions as F

from riskledger.operators.graph import record_plan_clusters
from riskledger.plans import models
from riskledger.plans.register import RegisterChain
from riskledger.streaming.register import RegisterStream
from tests import brute_force as bf
from tests.compare import diff, norm


def rows(df, cols=None):
    df = df.select(*cols) if cols else df
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def test_clusters_match_union_find(spark, small_dir):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    edges = {(r["record_id"], r["plan_id"]) for r in bf.versions(small_dir)
             if r["record_id"] is not None and r["plan_id"] is not None}
    for rec, plan in edges:
        parent[find(("r", rec))] = find(("p", plan))
    members = defaultdict(set)
    plans = defaultdict(set)
    for rec, plan in edges:
        members[find(("r", rec))].add(rec)
        plans[find(("r", rec))].add(plan)
    want = []
    for root, recs in members.items():
        for rec in recs:
            want.append((rec, min(recs, key=lambda s: s.encode()), len(recs), len(plans[root])))
    got = rows(record_plan_clusters(RegisterChain(spark, small_dir).versions))
    a, b = diff(got, sorted((tuple(norm(x) for x in t) for t in want), key=repr))
    assert not a and not b


def test_level_model_beats_the_majority_class(spark, mid_dir):
    hist = RegisterChain(spark, mid_dir).historical
    _, acc = models.train_level_model(hist)
    accuracy, held_out = acc.collect()[0]
    feats = models.register_features(hist).filter(F.col("level").isNotNull())
    counts = Counter(r.level for r in feats.select("level").collect())
    majority = max(counts.values()) / sum(counts.values())
    assert held_out > 100
    assert accuracy >= majority


def test_delay_model_beats_the_majority_class_after_observed_metrics(spark, mid_dir):
    spark.range(3).observe(Observation(), F.count(F.lit(1)).alias("rows")).collect()
    plans = RegisterChain(spark, mid_dir).plans
    model, accuracy = models.train_delay_model(plans)
    done = plans.filter("due_date IS NOT NULL AND completion_date IS NOT NULL")
    late = done.agg(F.avg((F.to_date("completion_date") > F.to_date("due_date")).cast("double"))).first()[0]
    share, held_out = accuracy.first()
    assert held_out > 50
    # Within two standard errors of the class shares of the held-out rows.
    assert share >= max(late, 1 - late) - 2 * (late * (1 - late) / held_out) ** 0.5


def test_delay_model_and_forecast(spark, mid_dir):
    chain = RegisterChain(spark, mid_dir)
    out = models.predict_delays(chain.plans).collect()
    assert out and all(0.0 <= r.late_probability <= 1.0 for r in out)
    fc = models.critical_count_forecast(chain.snapshot, horizon=3).collect()
    per_plant = Counter(r.plant_code for r in fc)
    assert set(per_plant.values()) == {3}
    assert all(r.forecast >= 0 for r in fc)


def _land(df, landing, cond):
    df.filter(cond).coalesce(1).write.mode("append").parquet(landing)


def test_register_stream_resumes_and_equals_batch(spark, small_dir):
    """Arrival files are built here from the sample table, one per span of
    load years (oldest first). The stream stops after two files; a third
    arrives and the restarted stream continues from its checkpoint."""
    base = tempfile.mkdtemp(prefix="riskledger-stream-")
    landing = os.path.join(base, "landing")
    raw = spark.read.parquet(os.path.join(small_dir, "risk_records.parquet"))
    year = F.year("loaded_at")
    _land(raw, landing, year <= 2021)
    _land(raw, landing, year.between(2022, 2024))
    chain = RegisterChain(spark, small_dir)
    stream = RegisterStream(spark, os.path.join(base, "tables"), chain.plans, chain.api)
    checkpoint = os.path.join(base, "checkpoint")

    def source():
        return spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).parquet(landing)

    stream.run(source(), checkpoint)
    early = RegisterChain(spark, small_dir, risk_filter=year <= 2024)
    a, b = diff(rows(stream.snapshot()), rows(early.snapshot))
    assert not a and not b
    _land(raw, landing, year >= 2025)
    stream.run(source(), checkpoint)
    a, b = diff(rows(stream.snapshot()), rows(chain.snapshot))
    assert not a and not b
    a, b = diff(rows(stream.status()), rows(chain.status()))
    assert not a and not b
