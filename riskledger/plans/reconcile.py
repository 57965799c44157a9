"""What the snapshot says with other rows: as known earlier, or from one source
alone. Action plans play no part here."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskledger.functions import is_critical, month_start
from riskledger.plans.history import dedup_versions, history_candidates, monthly_snapshot, rate, snapshot_candidates

PLAN_FIELDS = ("join_plan_id", "objective", "action", "owner", "action_status")


def restated_kpis(historical: DataFrame) -> DataFrame:
    """Records and critical records per month, as first reported and now.

    A month is reported from the rows loaded by the end of the month after
    it. Each record-month keeps its newest version twice, of all rows and of
    those, in one aggregation; no snapshot is made per month."""
    rows = rate(snapshot_candidates(history_candidates(historical, None)))
    month = month_start("year_ref", "month_ref")
    version = F.struct("update_date", "loaded_at", "line_id", F.col("risk_level").alias("level"))
    in_time = F.col("loaded_at") < F.add_months(month, 2).cast("timestamp")
    records = rows.groupBy("record_id", month.alias("month_ref")).agg(
        F.max(version).alias("now"), F.max(F.when(in_time, version)).alias("then"))
    known = F.col("then").isNotNull()
    return records.groupBy("month_ref").agg(
        F.count_if(known).alias("records_reported"), F.count(F.lit(1)).alias("records_now"),
        F.count_if(is_critical(F.col("then.level"))).alias("critical_reported"),
        F.count_if(is_critical(F.col("now.level"))).alias("critical_now"),
        F.count_if(known & ~F.col("then.level").eqNullSafe(F.col("now.level"))).alias("relevelled"))


def source_snapshot(historical: DataFrame | None, api: DataFrame | None) -> DataFrame:
    """The monthly snapshot of some sources, without plans."""
    versions = dedup_versions(history_candidates(historical, api))
    return monthly_snapshot(versions.withColumns({c: F.lit(None).cast("string") for c in PLAN_FIELDS}))


def source_agreement(historical: DataFrame, api: DataFrame) -> DataFrame:
    """Per plant and month, the records that each source has and how their
    levels compare. Every record-month is met once, by a full join."""
    csv, rest = (snap.select("record_id", "plant_code", month_start("year_ref", "month_ref").alias("month_ref"),
                             F.struct("risk_level").alias(side))
                 for snap, side in ((source_snapshot(historical, None), "csv"), (source_snapshot(None, api), "api")))
    met = csv.join(rest, ["record_id", "month_ref", "plant_code"], "full")
    a, b = F.col("csv.risk_level"), F.col("api.risk_level")
    both = F.col("csv").isNotNull() & F.col("api").isNotNull()
    return met.groupBy("plant_code", "month_ref").agg(
        F.count("csv").alias("csv_records"), F.count("api").alias("api_records"), F.count_if(both).alias("in_both"),
        F.count_if(both & a.eqNullSafe(b)).alias("same_level"), F.count_if(both & (a < b)).alias("csv_more_severe"),
        F.count_if(both & (a > b)).alias("api_more_severe"), F.count_if(both & (a.isNull() != b.isNull())).alias("rated_in_one"))
