"""Unified version history and the monthly snapshot.

Flow: typed CSV rows and API rows are aligned and unioned, record ids are
derived, each (record_id, update_date) version is kept once, action plans
are attached, and the snapshot keeps each cleaned record's latest version
per calendar month with its risk level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskledger.functions import (
    clean_key,
    code_category,
    effective_risk,
    plant_code,
    record_id,
    risk_level,
)
from riskledger.operators.pick import first_per_group

# Columns of the unified history, in order.
UNIFIED_COLUMNS = (
    "record_id", "plant", "plant_code", "item", "data_source", "update_date", "year_ref", "month_ref",
    "risk_before", "risk_after", "risk", "plan_id", "saf_code", "risk_score", "segment", "area",
    "loaded_at", "line_id", "row_id", "join_plan_id", "objective", "action", "owner", "action_status",
)

# Columns of the monthly snapshot, in order.
SNAPSHOT_COLUMNS = (
    "record_id", "plant", "plant_code", "year_ref", "month_ref", "update_date", "risk", "risk_level",
    "saf_category", "segment", "area", "data_source", "join_plan_id", "action_status",
)

def _source_row(api: DataFrame):
    """Lineage key of an API row: tenant and merge key when known, else the
    tenant and row id, else a hash of the whole row."""
    if "merge_key" in api.columns:
        key = F.col("merge_key")
    else:
        key = F.coalesce(F.col("row_id"), F.sha2(F.to_json(F.struct(*[F.col(c) for c in api.columns])), 256))
    return F.concat_ws(":", F.col("source_unit"), key).alias("source_row")


def align_sources(historical: DataFrame | None, api: DataFrame | None) -> DataFrame:
    """CSV and API risk rows on one schema: API rows take ``plant`` from
    their unit and ``update_date`` from their creation date."""
    parts = []
    if historical is not None:
        parts.append(historical.select(
            "plant", "item", F.lit("CSV").alias("data_source"), "update_date", "risk_before", "risk_after",
            "plan_id", "saf_code", "risk_score", "segment", "area", "loaded_at", "line_id",
            F.lit(None).cast("string").alias("row_id"), F.lit(None).cast("string").alias("source_row")))
    if api is not None:
        parts.append(api.select(
            F.col("source_unit").alias("plant"), "item", F.lit("API").alias("data_source"),
            F.col("created_at").alias("update_date"), "risk_before", "risk_after", "plan_id",
            F.lit(None).cast("string").alias("saf_code"), "risk_score",
            F.lit(None).cast("string").alias("segment"), "area",
            F.lit(None).cast("timestamp").alias("loaded_at"), F.lit(None).cast("long").alias("line_id"),
            "row_id", _source_row(api)))
    if not parts:
        raise ValueError("no risk source loaded")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def derive_versions(rows: DataFrame, columns=("segment", "area", "loaded_at", "line_id", "row_id", "source_row")) -> DataFrame:
    """Rows with a rated-or-not inherent risk, plus plant code, record id,
    effective risk and period columns; ``columns`` are carried along. Rows with
    NULL ``risk_before`` are dropped."""
    rows = rows.filter(F.col("risk_before").isNotNull())
    code = plant_code("plant")
    return rows.select(
        record_id(code, F.col("item")).alias("record_id"), "plant", code.alias("plant_code"), "item",
        "data_source", "update_date",
        F.year("update_date").alias("year_ref"), F.month("update_date").alias("month_ref"),
        "risk_before", "risk_after", effective_risk("risk_after", "risk_before").alias("risk"),
        "plan_id", "saf_code", "risk_score", *columns)


def version_order():
    """Preference among copies of one version: CSV first, then the latest
    load, the highest line id, the smallest REST row id."""
    return [
        F.when(F.col("data_source") == "CSV", 0).otherwise(1).asc(),
        F.col("loaded_at").desc_nulls_last(),
        F.col("line_id").desc_nulls_last(),
        F.col("row_id").asc_nulls_last(),
    ]


def history_candidates(historical: DataFrame | None, api: DataFrame | None) -> DataFrame:
    """Unified rows before deduplication and the plan join."""
    return derive_versions(align_sources(historical, api))


def dedup_versions(candidates: DataFrame) -> DataFrame:
    """One row per (record_id, update_date); rows without a record id all
    stay, since they cannot be told apart as versions of one record. Such
    rows get their own window partition through their lineage key (CSV line
    id, or REST tenant and row key), so one window does both."""
    lineage = F.when(F.col("record_id").isNull(), F.coalesce(
        F.concat(F.lit("csv:"), F.col("line_id").cast("string")),
        F.concat(F.lit("api:"), F.col("source_row"))))
    keyed = candidates.withColumn("_lineage", lineage)
    return first_per_group(keyed, ["record_id", "update_date", "_lineage"], version_order()).drop("_lineage")


def attach_plans(versions: DataFrame, plans: DataFrame, normalize_keys: bool = False) -> DataFrame:
    """Left join on exact ``plan_id``: each matching action yields a row,
    NULL plan ids match nothing. With ``normalize_keys`` both sides are
    compared after :func:`clean_key` (stray spaces, case). The join is an
    equi-join that AQE turns into a broadcast when the action table is
    measured small at runtime, else a sort-merge join on the key, with skewed
    key partitions of the history split."""
    p = plans.select(
        F.col("plan_id").alias("join_plan_id"), "objective", "action", "owner",
        F.col("status").alias("action_status"))
    if not normalize_keys:
        return versions.join(p, versions["plan_id"] == p["join_plan_id"], "left")
    v = versions.withColumn("_plan_key", clean_key("plan_id"))
    p = p.withColumn("_plan_key_r", clean_key("join_plan_id"))
    return v.join(p, v["_plan_key"] == p["_plan_key_r"], "left").drop("_plan_key", "_plan_key_r")


def first_actions(plans: DataFrame) -> DataFrame:
    """The one action of each plan that the snapshot can show. Its order ends
    with the smallest plan fields, so the plan's other actions need not be
    joined to every version."""
    fields = plans.select("plan_id", "objective", "action", "owner", "status").filter(F.col("plan_id").isNotNull())
    return first_per_group(fields, ["plan_id"], [F.col(c).asc_nulls_first() for c in ("action", "owner", "objective", "status")])


def unified_history(historical: DataFrame | None, api: DataFrame | None, plans: DataFrame) -> DataFrame:
    """Deduplicated, plan-enriched version history."""
    versions = dedup_versions(history_candidates(historical, api)).drop("source_row")
    return attach_plans(versions, plans).select(*UNIFIED_COLUMNS)


def snapshot_order():
    """Preference within a record-month: latest version, CSV before API,
    latest load, highest line id, smallest row id, then the smallest plan
    fields (NULLs first)."""
    return [
        F.col("update_date").desc_nulls_last(),
        *version_order(),
        *[F.col(c).asc_nulls_first() for c in ("join_plan_id", "action", "owner", "objective", "action_status")],
    ]


def snapshot_candidates(unified: DataFrame) -> DataFrame:
    """Unified rows with the cleaned record id, dated and keyed."""
    cleaned = unified.withColumn("record_id", clean_key("record_id"))
    return cleaned.filter(F.col("record_id").isNotNull() & (F.col("record_id") != "")
                          & F.col("update_date").isNotNull())


def rate(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "risk_level": risk_level("risk"),
        "saf_category": code_category("saf_code"),
    })


def monthly_snapshot(unified: DataFrame, period: tuple[int, int] | None = None) -> DataFrame:
    """Latest version of each cleaned record per calendar month, rated.

    With ``period=(year, month)`` only that month is computed. The filter is
    on ``update_date``, a key of the deduplication too, so Catalyst pushes it
    below both windows."""
    cand = snapshot_candidates(unified)
    if period is not None:
        year, month = period
        start, end = (F.lit(f"{y:04d}-{m:02d}-01").cast("timestamp") for y, m in (period, (year + month // 12, month % 12 + 1)))
        cand = cand.filter((F.col("update_date") >= start) & (F.col("update_date") < end))
    best = first_per_group(cand, ["record_id", "year_ref", "month_ref"], snapshot_order())
    return rate(best).select(*SNAPSHOT_COLUMNS)
