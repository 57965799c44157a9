"""Streaming upsert of action records from REST responses and CSV export
lines into the current action table.

Both sources are read as one stream (REST responses and CSV lines mapped onto
one schema). Each micro-batch adds the versions of actions that it delivers,
and the current action table is derived from all of them. The lines of a CSV
export can be read once its header line is there; those that arrive earlier
wait for it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.plans.actions import action_plan_upsert
from riskledger.sources.plans import action_plan_lineage
from riskledger.streaming.state import BATCH, BatchTable, consume

LINE_SCHEMA = "file_name string, line_no int, line string"


def page_events(pages: DataFrame) -> DataFrame:
    return pages.select(F.lit("rest").alias("kind"), "batch_id", "source_unit", "http_status", "fetched_at", "body",
                        F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("int").alias("line_no"),
                        F.lit(None).cast("string").alias("line"))


def line_events(lines: DataFrame) -> DataFrame:
    return lines.select(F.lit("csv").alias("kind"), F.lit(None).cast("long").alias("batch_id"),
                        F.lit(None).cast("string").alias("source_unit"), F.lit(None).cast("int").alias("http_status"),
                        F.lit(None).cast("timestamp").alias("fetched_at"), F.lit(None).cast("string").alias("body"),
                        "file_name", "line_no", "line")


class ActionStream:
    """Maintains ``<warehouse>/action_versions``, with the header lines and the
    waiting lines of CSV exports beside it."""

    def __init__(self, spark: SparkSession, warehouse: str):
        self.versions = BatchTable(spark, os.path.join(warehouse, "action_versions"))
        self.headers = BatchTable(spark, os.path.join(warehouse, "csv_headers"), LINE_SCHEMA)
        self.waiting = BatchTable(spark, os.path.join(warehouse, "csv_waiting"), LINE_SCHEMA)

    def readable_lines(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """The lines of this batch whose header is known and earlier ones that
        waited for a header of this batch, with these headers."""
        headers = lines.filter(F.col("line_no") == 1)
        known = self.headers.rows(batch_id).drop(BATCH)
        self.headers.add(headers, batch_id)
        self.waiting.add(lines.join(headers.unionByName(known), "file_name", "left_anti"), batch_id)
        waited = self.waiting.rows(batch_id).drop(BATCH).join(headers, "file_name", "left_semi")
        return lines.unionByName(waited).unionByName(known.join(lines, "file_name", "left_semi"))

    def process(self, events: DataFrame, batch_id: int) -> None:
        pages = events.filter(F.col("kind") == "rest").select(
            "batch_id", "source_unit", "http_status", "fetched_at", "body")
        lines = events.filter(F.col("kind") == "csv").select("file_name", "line_no", "line")
        self.versions.add(action_plan_lineage(pages, self.readable_lines(lines, batch_id)), batch_id)

    def run(self, stream: DataFrame, checkpoint: str, available_now: bool = True):
        return consume(stream, self.process, checkpoint, available_now)

    def table(self) -> DataFrame:
        return action_plan_upsert(self.versions.rows().drop(BATCH))
