"""Resumable end-to-end refresh and the single-month snapshot reload.

Each stage of :func:`run_refresh` writes its tables under a warehouse folder
and is complete once all of them are written and the run log says so. A run
is known by its clock, period and direction: the same run started again goes
on with its first incomplete stage and ends with the same tables as an
uninterrupted one, while a new run computes every stage anew.
"""

from __future__ import annotations

import datetime as _dt
import logging
import os
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from riskledger.operators.timeline import ORDINAL, SEVERITY
from riskledger.plans.audits import register_quarantine
from riskledger.plans.history import (
    SNAPSHOT_COLUMNS,
    UNIFIED_COLUMNS,
    attach_plans,
    dedup_versions,
    history_candidates,
    monthly_snapshot,
)
from riskledger.plans.register import RegisterChain, lifecycle_status
from riskledger.session import ensure_utc, work_path
from riskledger.sinks.tables import (
    overwrite_merge_schema,
    overwrite_replace_schema,
    overwrite_table,
    path_exists,
    read_partitioned,
    replace_period,
    write_if_nonempty,
    write_partitioned,
)
from riskledger.sources.cells import cell_page_errors
from riskledger.sources.plans import action_plan_ingest, validate_csv_lines
from riskledger.sources.register import register_with_raw

STAGES = ("historical", "api", "action_plan", "unified", "monthly", "status")
RUN_LOG = "run string, stage string, completed_at timestamp, seconds double"

LOG = logging.getLogger("riskledger.refresh")

SNAPSHOT_SCHEMA = StructType([
    StructField("record_id", StringType()), StructField("plant", StringType()),
    StructField("plant_code", StringType()), StructField("year_ref", IntegerType()),
    StructField("month_ref", IntegerType()), StructField("update_date", TimestampType()),
    StructField("risk", StringType()), StructField("risk_level", IntegerType()),
    StructField("saf_category", StringType()), StructField("segment", StringType()),
    StructField("area", StringType()), StructField("data_source", StringType()),
    StructField("join_plan_id", StringType()), StructField("action_status", StringType()),
])


class StageFailed(RuntimeError):
    """A stage could not load any of its sources."""


def load_available(loaders: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
    """Run each source loader; keep the ones that load (their schema is
    resolved, so a missing path fails here), log the others with their error,
    and fail clearly when none did."""
    loaded, errors = {}, {}
    for name, load in loaders.items():
        try:
            df = load()
            df.schema
            loaded[name] = df
        except Exception as exc:
            errors[name] = f"{type(exc).__name__}: {exc}"
            LOG.warning("source %s skipped: %s", name, errors[name])
    if not loaded:
        raise StageFailed(f"no source loaded: {errors}")
    return loaded


def _log(spark: SparkSession, warehouse: str, run: str, stage: str, clock: _dt.datetime, seconds: float) -> None:
    row = spark.createDataFrame([(run, stage, clock, float(seconds))], RUN_LOG)
    row.write.mode("append").parquet(os.path.join(warehouse, "_run_log"))
    LOG.info("stage %s done in %.1f s", stage, seconds)


def run_refresh(spark: SparkSession, root: str, warehouse: str, clock: _dt.datetime | None = None,
                period: tuple[int, int] | None = None, direction: str = SEVERITY,
                stop_after: str | None = None) -> DataFrame:
    """Run historical, API, action-plan, unified, monthly and status stages
    in order, each writing its table under ``warehouse``; stages that this
    run has completed before are skipped. ``clock`` stamps processing times and the run log;
    ``period`` makes the monthly stage an incremental one-month load (the
    status table is always recomputed in full). ``stop_after`` ends the run
    after that stage. Returns the status table, or None when the run ended
    before it."""
    ensure_utc(spark)
    clock = clock or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    paths = {s: os.path.join(warehouse, s) for s in STAGES}
    raw = RegisterChain(spark, root, run_time=clock)
    run = f"{clock.isoformat()} {period or 'all months'} {direction}"
    done = completed_stages(spark, warehouse, run)

    def historical() -> None:
        src = load_available({"csv": lambda: raw.table("risk_records")})
        typed = register_with_raw(src["csv"])
        overwrite_table(typed.drop("raw_update_date", "raw_risk_score"), paths["historical"])
        overwrite_replace_schema(register_quarantine(typed), os.path.join(warehouse, "historical_quarantine"))

    def api() -> None:
        pages = load_available({"rest": lambda: raw.table("cell_pages")})["rest"]
        cell_page_errors(pages).write.mode("overwrite").parquet(os.path.join(warehouse, "api_errors"))
        overwrite_replace_schema(raw.api, paths["api"])

    def action_plan() -> None:
        src = load_available({"rest": lambda: raw.table("plan_pages"), "csv": lambda: raw.table("plan_csv_lines")})
        if "rest" in src:
            failed = src["rest"].filter((F.col("http_status") != 200) | F.col("body").isNull())
            overwrite_replace_schema(failed.drop("body"), os.path.join(warehouse, "action_plan_errors"))
        if "csv" in src:
            overwrite_replace_schema(validate_csv_lines(src["csv"]), os.path.join(warehouse, "plan_csv_quarantine"))
        overwrite_merge_schema(action_plan_ingest(src.get("rest"), src.get("csv")), paths["action_plan"])

    def unified() -> None:
        hist = spark.read.parquet(paths["historical"])
        api_rows = spark.read.parquet(paths["api"])
        plans = spark.read.parquet(paths["action_plan"])
        counted = Observation("unified_union")
        versions = history_candidates(hist, api_rows).observe(counted, F.count(F.lit(1)).alias("rows"))
        unified = attach_plans(dedup_versions(versions).drop("source_row"), plans).select(*UNIFIED_COLUMNS)
        overwrite_merge_schema(unified, paths["unified"])
        LOG.info("unified history: %s rows after the union", counted.get.get("rows"))

    def monthly() -> None:
        uni = spark.read.parquet(paths["unified"])
        if period is None:
            snap = monthly_snapshot(uni)
            write_if_nonempty(snap, lambda d: write_partitioned(d, paths["monthly"]))
        else:
            replace_period(monthly_snapshot(uni, period), paths["monthly"], *period)

    def status() -> None:
        snap = spark.createDataFrame([], SNAPSHOT_SCHEMA)  # nothing is stored while no month has rows
        if path_exists(spark, paths["monthly"]):
            snap = read_partitioned(spark, paths["monthly"], SNAPSHOT_SCHEMA)
        overwrite_replace_schema(lifecycle_status(snap, ORDINAL), os.path.join(warehouse, "status_ordinal"))
        overwrite_replace_schema(lifecycle_status(snap, direction), paths["status"])

    for name, build in zip(STAGES, (historical, api, action_plan, unified, monthly, status)):
        if name not in done:
            started = time.perf_counter()
            build()
            _log(spark, warehouse, run, name, clock, time.perf_counter() - started)
        if stop_after == name and name != STAGES[-1]:
            return None
    return spark.read.parquet(paths["status"])


def completed_stages(spark: SparkSession, warehouse: str, run: str | None = None) -> list[str]:
    """The stages that ``run`` has completed, or any run when none is given."""
    path = os.path.join(warehouse, "_run_log")
    if not path_exists(spark, path):
        return []
    log = spark.read.schema(RUN_LOG).parquet(path)
    if run is not None:
        log = log.filter(F.col("run") == run)
    found = {r.stage for r in log.select("stage").distinct().collect()}
    return [s for s in STAGES if s in found]


DEFAULT_CUTOFF = _dt.datetime(2026, 1, 1)
DEFAULT_RELOAD_MONTH = (2025, 12)


def reload_month(spark: SparkSession, root: str, table: str, year: int, month: int) -> bool:
    """Recompute one month of the stored snapshot at ``table`` from all
    rows and replace only that partition; untouched when the month has no
    rows. Returns whether it wrote."""
    snap = monthly_snapshot(RegisterChain(spark, root).snapshot_versions, (year, month))
    return replace_period(snap, table, year, month)


def snapshot_reload(spark: SparkSession, root: str, cutoff=DEFAULT_CUTOFF, year: int = DEFAULT_RELOAD_MONTH[0],
                    month: int = DEFAULT_RELOAD_MONTH[1], table: str | None = None) -> DataFrame:
    """Store the snapshot as known from register rows loaded before
    ``cutoff`` (other sources whole), then reload month (``year``,
    ``month``) from all rows, and return the stored table."""
    ensure_utc(spark)
    table = table or work_path(spark, "snapshot_reload", fresh=True)
    before = RegisterChain(spark, root, risk_filter=F.col("loaded_at") < F.lit(cutoff).cast("timestamp"))
    write_partitioned(before.snapshot, table)
    reload_month(spark, root, table, year, month)
    return read_partitioned(spark, table, SNAPSHOT_SCHEMA).select(*SNAPSHOT_COLUMNS)
