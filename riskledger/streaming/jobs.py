"""Stream jobs over a landing folder. Each takes what its tables hold, keeps
its own tables and progress in a new folder, and returns the maintained table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskledger.plans.register import RegisterChain
from riskledger.session import work_path
from riskledger.sources.tables import stream_table
from riskledger.streaming.alerts import CriticalAlerts
from riskledger.streaming.cells import CellPageStream
from riskledger.streaming.plans import ActionStream, line_events, page_events
from riskledger.streaming.register import RegisterStream


def _register(spark: SparkSession, root: str) -> RegisterStream:
    base = work_path(spark, "register-stream", fresh=True)
    chain = RegisterChain(spark, root)
    register = RegisterStream(spark, f"{base}/tables", chain.plans, chain.api)
    register.run(stream_table(spark, root, "risk_records"), f"{base}/checkpoint")
    return register


def register_stream_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The monthly snapshot, kept current as register rows arrive."""
    return _register(spark, root).snapshot()


def lifecycle_status_stream(spark: SparkSession, root: str) -> DataFrame:
    """The lifecycle status table, kept current as register rows arrive."""
    return _register(spark, root).status()


def cell_page_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The wide API table, kept current as REST cell pages arrive."""
    base = work_path(spark, "cell-stream", fresh=True)
    cells = CellPageStream(spark, f"{base}/tables")
    cells.run(stream_table(spark, root, "cell_pages"), f"{base}/checkpoint")
    return cells.table()


def action_plan_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The current action table, kept current as REST responses and CSV export
    lines arrive."""
    base = work_path(spark, "action-stream", fresh=True)
    actions = ActionStream(spark, f"{base}/tables")
    events = page_events(stream_table(spark, root, "plan_pages")).unionByName(
        line_events(stream_table(spark, root, "plan_csv_lines")))
    actions.run(events, f"{base}/checkpoint")
    return actions.table()


def critical_risk_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One alert for each arriving register row that makes a record critical."""
    base = work_path(spark, "alert-stream", fresh=True)
    alerts = CriticalAlerts(spark, f"{base}/tables")
    alerts.run(stream_table(spark, root, "risk_records"), f"{base}/checkpoint")
    return alerts.alerts()
