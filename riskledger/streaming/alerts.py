"""Alerts for records that an arriving register row makes critical.

A record's current level is that of its row with the latest update date; of
equal dates the row that arrived last counts. An alert is raised once, when the
current level becomes critical, so a late row with an older date raises none.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskledger.functions import is_critical, risk_level
from riskledger.plans.history import history_candidates, snapshot_candidates
from riskledger.sources.register import historical_register
from riskledger.streaming.state import BATCH, BatchTable, consume

ALERT_COLUMNS = ("line_id", "record_id", "alerted_at", "risk_level", "previous_level", "plan_id", "area")

# What is known of a record's current level. The greatest of these is current.
STATE = "state struct<update_date: timestamp, batch: int, loaded_at: timestamp, line_id: bigint, risk_level: int>"

# Lines of one load that are put in order together.
LINES_PER_CHUNK = 100_000


def merged_batches(last: int, first: int = 0) -> list[int]:
    """The micro-batches whose stored states cover those from ``first`` to
    ``last``. The states of batch b also hold those of the batches from
    b & (b + 1) on, so there are never more than log2(last) + 1."""
    found = []
    while last >= first:
        found.append(last)
        last = (last & (last + 1)) - 1
    return found


class CriticalAlerts:
    """Maintains ``<warehouse>/alerts`` and ``<warehouse>/levels``."""

    def __init__(self, spark: SparkSession, warehouse: str):
        self.raised = BatchTable(spark, os.path.join(warehouse, "alerts"))
        self.levels = BatchTable(spark, os.path.join(warehouse, "levels"), f"record_id string, {STATE}")

    def _states(self, last: int, first: int = 0) -> DataFrame:
        return self.levels.rows().filter(F.col(BATCH).isin(merged_batches(last, first))).select("record_id", "state")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Add a micro-batch. Its rows are ordered by load and line.

        The rows of a record are compared in chunks of bounded size, each of
        which starts from the greatest state before it, so that a record with
        very many rows does not meet in one task."""
        rows = snapshot_candidates(history_candidates(historical_register(batch), None))
        rows = rows.withColumn("risk_level", risk_level("risk")).filter("risk_level IS NOT NULL").select(
            "record_id",
            F.struct("loaded_at", F.floor(F.col("line_id") / LINES_PER_CHUNK).alias("part")).alias("chunk"),
            F.struct("loaded_at", "line_id", "update_date", "risk_level", "plan_id", "area").alias("row"),
            F.struct("update_date", F.lit(batch_id).alias("batch"), "loaded_at", "line_id", "risk_level").alias("state"))
        last = rows.groupBy("record_id", "chunk").agg(F.max("state").alias("state"))

        earlier = self._states(batch_id - 1).join(rows.select("record_id"), "record_id", "left_semi")
        by_chunk = Window.partitionBy("record_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
        starts = (earlier.groupBy("record_id").agg(F.max("state").alias("state")).unionByName(last, allowMissingColumns=True)
                  .withColumn("state", F.max("state").over(by_chunk)).filter("chunk IS NOT NULL"))

        by_row = Window.partitionBy("record_id", "chunk").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
        compared = (rows.unionByName(starts, allowMissingColumns=True)
                    .withColumn("previous", F.max("state").over(by_row)).filter("row IS NOT NULL"))
        newer = F.col("row.update_date") >= F.col("previous.update_date")
        alerts = compared.filter(is_critical("row.risk_level") & (
            F.col("previous").isNull() | (newer & ~is_critical("previous.risk_level"))))
        self.raised.add(alerts.select(
            "row.line_id", "record_id", F.col("row.loaded_at").alias("alerted_at"), "row.risk_level",
            F.col("previous.risk_level").alias("previous_level"), "row.plan_id", "row.area"), batch_id)

        merged = last.select("record_id", "state").unionByName(self._states(batch_id - 1, batch_id & (batch_id + 1)))
        self.levels.add(merged.groupBy("record_id").agg(F.max("state").alias("state")), batch_id)

    def run(self, stream: DataFrame, checkpoint: str, available_now: bool = True):
        return consume(stream, self.process, checkpoint, available_now)

    def alerts(self) -> DataFrame:
        return self.raised.rows().select(*ALERT_COLUMNS)
