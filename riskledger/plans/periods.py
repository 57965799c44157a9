"""The periods during which a record's level, plan and place stayed the same."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskledger.functions import risk_level
from riskledger.operators.pick import first_per_group
from riskledger.plans.history import snapshot_candidates, version_order

STATE = ("risk_level", "plan_id", "segment", "area")


def merge_runs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Join neighbouring rows (by ``valid_from``) of a group that have the same
    ``state``; their ``versions`` are added up."""
    order = Window.partitionBy(*keys).orderBy("valid_from")
    changed = ~F.lag("state").over(order).eqNullSafe(F.col("state"))
    runs = rows.withColumn("changed", changed.cast("int")).withColumn("run", F.sum("changed").over(order))
    return runs.groupBy(*keys, "run").agg(
        F.min("valid_from").alias("valid_from"), F.first("state").alias("state"), F.sum("versions").alias("versions")).drop("run")


def validity_periods(candidates: DataFrame) -> DataFrame:
    """One row per record and period, from all delivered versions.

    Of copies of a version one counts. A state that returns later starts a new
    period. Runs are found within each month first and then joined across
    months, so a record with very many versions is spread over its months."""
    rows = snapshot_candidates(candidates).withColumn("risk_level", risk_level("risk"))
    order = [*version_order(), *[F.col(c).asc_nulls_first() for c in STATE]]
    versions = first_per_group(rows, ["record_id", "update_date"], order, tie_break=False).select(
        "record_id", F.trunc("update_date", "month").alias("month"), F.col("update_date").alias("valid_from"),
        F.struct(*STATE).alias("state"), F.lit(1).cast("long").alias("versions"))
    periods = merge_runs(merge_runs(versions, ["record_id", "month"]), ["record_id"])
    following = F.lead("valid_from").over(Window.partitionBy("record_id").orderBy("valid_from"))
    return periods.select("record_id", "valid_from", following.alias("valid_to"), *[f"state.{c}" for c in STATE], "versions")
