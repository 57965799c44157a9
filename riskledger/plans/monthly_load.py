"""The monthly load of a standing warehouse.

Every load finds out by itself which register rows have arrived since the last
one, adds them to the stored history, replaces the snapshot months that they
belong to, and brings the status table up to date. The load log holds how far
the register was read; it is written last, so a load that was stopped starts
over with the same rows and ends with the same tables.

REST rows and action plans can change any month. They are parsed again, and
all months with them, only when their raw tables differ from those of the
last load.

Tables of a warehouse: ``history`` (typed register rows by load and month),
``api`` and ``plans`` (by load), ``snapshot``, ``status``, ``actions`` and
``loads``.
"""

from __future__ import annotations

import datetime as _dt
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskledger.operators.compare import group_digests, table_drift
from riskledger.plans.actions import store_action_table
from riskledger.plans.history import (
    SNAPSHOT_COLUMNS,
    UNIFIED_COLUMNS,
    attach_plans,
    dedup_versions,
    first_actions,
    history_candidates,
    monthly_snapshot,
)
from riskledger.plans.refresh import SNAPSHOT_SCHEMA, load_available
from riskledger.plans.register import lifecycle_status
from riskledger.session import ensure_utc
from riskledger.sinks.tables import overwrite_replace_schema, path_exists, replace_partitions, write_partitioned
from riskledger.sources.cells import api_table, extract_cells, merge_cell_rows
from riskledger.sources.plans import action_plan_ingest, action_plan_lineage
from riskledger.sources.register import historical_register
from riskledger.sources.tables import read_table

MONTH = ("year_ref", "month_ref")
LOADS = ("run int, run_at timestamp, new_rows long, months_touched long, snapshot_rows long, status_rows long, "
         "failed_sources array<string>, read_until long, others string, others_from int")
HISTORY = ("line_id long, source_file string, loaded_at timestamp, plant string, item string, risk_before string, "
           "risk_after string, update_date timestamp, plan_id string, saf_code string, risk_score double, segment string, "
           "area string, description string, data_source string, year_ref int, month_ref int")
OTHERS = ("cell_pages", "plan_pages", "plan_csv_lines")
#: The instants of the first two loads of a cycle; the last one has no bound.
DEFAULT_INSTANTS = (_dt.datetime(2026, 1, 1), _dt.datetime(2026, 2, 1))


def load_log(spark: SparkSession, warehouse: str) -> DataFrame:
    """All finished loads, with the sources that each could not read."""
    path = os.path.join(warehouse, "loads")
    return spark.read.schema(LOADS).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], LOADS)


def stored_snapshot(spark: SparkSession, warehouse: str) -> DataFrame:
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(os.path.join(warehouse, "snapshot")).select(*SNAPSHOT_COLUMNS)


def stored_status(spark: SparkSession, warehouse: str) -> DataFrame:
    return spark.read.parquet(os.path.join(warehouse, "status"))


def stored_actions(spark: SparkSession, warehouse: str) -> DataFrame:
    return spark.read.parquet(os.path.join(warehouse, "actions"))


def _fingerprint(tables: dict[str, DataFrame]) -> str:
    return " ".join(f"{name}:{r.rows}:{r.digest}" for name, df in sorted(tables.items()) for r in group_digests(df, []).collect())


def _store_others(tables: dict[str, DataFrame], warehouse: str, run: int) -> None:
    spark = next(iter(tables.values())).sparkSession
    if "cell_pages" in tables:
        rows = api_table(merge_cell_rows(extract_cells(tables["cell_pages"])), keep=("merge_key",))
        overwrite_replace_schema(rows, os.path.join(warehouse, "api", f"load={run}"))
    plans = [tables.get("plan_pages"), tables.get("plan_csv_lines")]
    if any(p is not None for p in plans):
        overwrite_replace_schema(action_plan_ingest(*plans), os.path.join(warehouse, "plans", f"load={run}"))
        store_action_table(action_plan_lineage(*plans), os.path.join(warehouse, "actions"))


def monthly_load(spark: SparkSession, root: str, warehouse: str, run_at: _dt.datetime | None = None) -> None:
    """Load what has arrived before ``run_at`` (UTC; default: everything) and
    was not loaded yet.

    A source that cannot be read is skipped and named in the load log; the
    rows stored from it before stay in use. A load without new rows leaves
    the snapshot and the status table as they are.
    """
    ensure_utc(spark)
    last = load_log(spark, warehouse).orderBy(F.col("run").desc()).first()
    run, mark = (last.run + 1, last.read_until) if last else (1, None)
    sources = load_available({name: (lambda name=name: read_table(spark, root, name)) for name in ("risk_records", *OTHERS)})

    arrived = F.unix_micros("loaded_at")
    until = None if run_at is None else (run_at - _dt.datetime(1970, 1, 1)) // _dt.timedelta(microseconds=1)
    history, months, new_rows = os.path.join(warehouse, "history"), [], 0
    if "risk_records" in sources:
        seen: Column = F.lit(True) if mark is None else arrived >= mark
        new = sources["risk_records"].filter(seen if until is None else seen & (arrived < until))
        typed = historical_register(new).withColumns({"year_ref": F.year("update_date"), "month_ref": F.month("update_date")})
        part = os.path.join(history, f"load={run}")
        write_partitioned(typed.select(*StructType.fromDDL(HISTORY).names), part)
        found = spark.read.schema(HISTORY).parquet(part).groupBy(*MONTH).agg(
            F.count(F.lit(1)).alias("rows"), F.max(arrived).alias("latest")).collect()  # one row per calendar month
        new_rows = sum(r.rows for r in found)
        months = [r.year_ref * 12 + r.month_ref for r in found if r.year_ref is not None]
        bounds = [mark, until] if until is not None else [mark, *(r.latest + 1 for r in found)]
        mark = max((b for b in bounds if b is not None), default=None)

    others = {name: df for name, df in sources.items() if name in OTHERS}
    state = _fingerprint(others)
    others_from, everything = (last.others_from, False) if last and last.others == state else (run, True)
    if everything and others:
        _store_others(others, warehouse, run)

    snapshot, status = os.path.join(warehouse, "snapshot"), os.path.join(warehouse, "status")
    if months or everything:
        def newest(name: str) -> DataFrame | None:
            """The latest stored state of a source; an unreadable one keeps its last."""
            path = os.path.join(warehouse, name)
            kept = [n for n in range(others_from, 0, -1) if path_exists(spark, os.path.join(path, f"load={n}"))][:1]
            return spark.read.parquet(os.path.join(path, f"load={kept[0]}")) if kept else None

        typed = spark.read.schema(HISTORY).parquet(history) if path_exists(spark, history) else None
        month = F.col("year_ref") * 12 + F.col("month_ref")
        if typed is not None and not everything:
            typed = typed.filter(month.isin(months))  # reads only the folders of these months
        versions = history_candidates(typed, newest("api"))
        if not everything:
            versions = versions.filter(month.isin(months))
        plans = newest("plans")
        if plans is None:
            plans = spark.createDataFrame([], "plan_id string, objective string, action string, owner string, status string")
        rows = monthly_snapshot(attach_plans(dedup_versions(versions), first_actions(plans)).select(*UNIFIED_COLUMNS))
        (write_partitioned if everything else replace_partitions)(rows, snapshot)
        overwrite_replace_schema(lifecycle_status(stored_snapshot(spark, warehouse)), status)

    row = (run, None, new_rows, len(months), stored_snapshot(spark, warehouse).count(), stored_status(spark, warehouse).count(),
           sorted({"risk_records", *OTHERS} - sources.keys()), mark, state, others_from)
    at = F.lit(None if run_at is None else run_at.isoformat(sep=" ")).cast("timestamp")
    spark.createDataFrame([row], LOADS).withColumn("run_at", at).write.mode("append").parquet(os.path.join(warehouse, "loads"))


def load_cycle(spark: SparkSession, root: str, warehouse: str,
               instants: Sequence[_dt.datetime] = DEFAULT_INSTANTS) -> DataFrame:
    """A load at each instant and one without bound; one row per load."""
    for run_at in (*instants, None):
        monthly_load(spark, root, warehouse, run_at)
    return load_log(spark, warehouse).select("run", "run_at", "new_rows", "months_touched", "snapshot_rows", "status_rows")


def warehouse_drift(stored: dict[str, DataFrame], fresh: dict[str, DataFrame]) -> DataFrame:
    """Where the stored tables ``snapshot`` and ``status`` differ from freshly
    computed ones: ``table_name, record_id, month_ref, drift,
    changed_columns``. Months that agree are not compared row by row."""
    month = F.make_date(*MONTH, F.lit(1)).alias("month_ref")
    snapshot = table_drift(stored["snapshot"], fresh["snapshot"], ["record_id", *MONTH], MONTH)
    status = table_drift(stored["status"], fresh["status"], ["record_id", "month_ref"], ["month_ref"])
    return snapshot.select(F.lit("snapshot").alias("table_name"), "record_id", month, "drift", "changed_columns").union(
        status.select(F.lit("status").alias("table_name"), "record_id", "month_ref", "drift", "changed_columns"))
