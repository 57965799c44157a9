"""Continuous maintenance of the monthly snapshot and the lifecycle status
table from a stream of register export rows.

Each micro-batch adds its best row per record and month; the best of these is
the snapshot's row, so a late row updates the month it belongs to. The batch
then adds the whole status history of the records that it changed. When it
moves the horizon (the latest month of all) forward, these include the records
observed in the old horizon month, which may now count as deleted. A record's
status is what the last batch said about it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskledger.functions import month_start
from riskledger.operators.pick import first_per_group
from riskledger.operators.timeline import SEVERITY, STATUS_COLUMNS, classify_lifecycle
from riskledger.plans.history import (
    SNAPSHOT_COLUMNS,
    UNIFIED_COLUMNS,
    attach_plans,
    dedup_versions,
    first_actions,
    history_candidates,
    rate,
    snapshot_candidates,
    snapshot_order,
)
from riskledger.plans.register import snapshot_months
from riskledger.sources.register import historical_register
from riskledger.streaming.state import BATCH, BatchTable, consume

# The number under which the rows of the static API table are stored.
STATIC = -1


def best_rows(rows: DataFrame) -> DataFrame:
    """The snapshot's row per record and month, with every unified column, so
    that ties break as in the snapshot itself."""
    return first_per_group(rows.select(*UNIFIED_COLUMNS), ["record_id", "year_ref", "month_ref"], snapshot_order())


class RegisterStream:
    """Maintains ``<warehouse>/snapshot``, ``<warehouse>/horizon`` and
    ``<warehouse>/status``.

    ``plans`` and ``api`` are the static action-plan and API tables; the
    stream carries raw register rows."""

    def __init__(self, spark: SparkSession, warehouse: str, plans: DataFrame, api: DataFrame,
                 direction: str = SEVERITY):
        self.plans, self.api, self.direction = plans, api, direction
        self.months = BatchTable(spark, os.path.join(warehouse, "snapshot"))
        self.horizons = BatchTable(spark, os.path.join(warehouse, "horizon"), "horizon date")
        self.states = BatchTable(spark, os.path.join(warehouse, "status"))
        self.actions = BatchTable(spark, os.path.join(warehouse, "plan_actions"))

    def add_versions(self, versions: DataFrame, batch_id: int) -> None:
        joined = attach_plans(versions, self.actions.rows().drop(BATCH))
        self.months.add(best_rows(snapshot_candidates(joined)), batch_id)
        rows = self.months.rows(batch_id + 1).withColumn("month", month_start("year_ref", "month_ref"))
        new = rows.filter(F.col(BATCH) == batch_id)
        before = self.horizons.rows(batch_id).agg(F.max("horizon")).first()[0]
        latest = new.agg(F.max("month")).first()[0]
        self.horizons.add(new.agg(F.max("month").alias("horizon")), batch_id)
        horizon = max((month for month in (before, latest) if month), default=None)
        changed = new.select("record_id")
        if before and horizon > before:
            changed = changed.union(rows.filter(F.col("month") == F.lit(before)).select("record_id"))
        snapshot = rate(best_rows(rows.join(changed, "record_id", "left_semi")))
        self.states.add(classify_lifecycle(snapshot_months(snapshot), self.direction, F.lit(horizon).cast("date")), batch_id)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.add_versions(history_candidates(historical_register(batch), None), batch_id)

    def run(self, stream: DataFrame, checkpoint: str, available_now: bool = True):
        """Consume ``stream`` (raw register rows). The static tables are stored
        first, so that no micro-batch parses their sources again."""
        if not self.states.has(STATIC):
            self.actions.add(first_actions(self.plans), STATIC)
            self.add_versions(dedup_versions(history_candidates(None, self.api)), STATIC)
        return consume(stream, self.process, checkpoint, available_now)

    def snapshot(self) -> DataFrame:
        return rate(best_rows(self.months.rows())).select(*SNAPSHOT_COLUMNS)

    def status(self) -> DataFrame:
        last = F.rank().over(Window.partitionBy("record_id").orderBy(F.col(BATCH).desc()))
        return self.states.rows().withColumn("age", last).filter("age = 1").select(*STATUS_COLUMNS)
