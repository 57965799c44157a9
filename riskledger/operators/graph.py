"""Connected components of large graphs.

Every node is linked to the smallest node among its neighbours, turn by turn
for its larger and its smaller neighbours. Paths shrink by a constant factor
at least, so a chain of millions of nodes needs a few dozen rounds, and the
graph ends as stars around the smallest node of each component. Edges are
checkpointed to the shared checkpoint folder every round, which keeps the
lineage short and lets a lost executor's work be recovered from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskledger.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for ``a, b`` pairs of one orderable type, where the
    component is named by its smallest node. Repeated pairs, pairs of either
    direction and loops are fine; rows with a null are ignored."""
    checkpoint_root(edges.sparkSession)
    edges = edges.select("a", "b").filter("a IS NOT NULL AND b IS NOT NULL")
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    edges = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    nodes = nodes.checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        # Larger neighbours move to the smallest one ...
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        edges = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # ... and then the smaller ones, with the node itself.
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = (edges.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a <> b")
                 .union(low.select("a", F.col("low").alias("b"))).distinct().checkpoint())
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.join(stars, "node", "left").withColumn("component", F.coalesce("component", "node"))


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``left, label`` where label is the smallest ``left`` id of the
    component; ``edges`` holds ``left, right`` pairs (duplicates allowed)."""
    edges = edges.select(left, right).distinct()
    # Left nodes that share a right node are linked through its smallest one.
    first = edges.groupBy(right).agg(F.min(left).alias("b"))
    links = edges.join(first, right).select(F.col(left).alias("a"), "b")
    return connected_components(links).select(F.col("node").alias(left), F.col("component").alias("label"))


def record_plan_clusters(versions: DataFrame) -> DataFrame:
    """Records linked through shared plan ids: ``record_id, cluster_id,
    cluster_records, cluster_plans``. Records without a plan id are
    absent."""
    edges = versions.filter(F.col("record_id").isNotNull() & F.col("plan_id").isNotNull()).select(
        "record_id", "plan_id")
    labels = bipartite_components(edges, "record_id", "plan_id")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_records"))
    plans = (edges.join(labels, "record_id").groupBy("label")
             .agg(F.count_distinct("plan_id").alias("cluster_plans")))
    return (labels.join(sizes, "label").join(plans, "label")
            .select("record_id", F.col("label").alias("cluster_id"), "cluster_records", "cluster_plans"))
