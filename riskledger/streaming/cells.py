"""Streaming ingest of REST cell pages into the wide API table.

Each micro-batch adds, per source row and header slug, its first non-NULL
value in (batch_id, page, row_pos, cell_pos) order. The table takes the first
of these, so pages may arrive in any order: a value first seen on a later page
fills a NULL, and an earlier non-NULL value is never overwritten. Failed pages
go to an error table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.operators.pick import first_per_group
from riskledger.sources.cells import (
    API_COLUMNS,
    API_TEXT_COLUMNS,
    api_table,
    cell_page_errors,
    column_slug,
    extract_cells,
)
from riskledger.streaming.state import BATCH, BatchTable, consume

SLUGS = ("creation_date", "risk_score") + API_TEXT_COLUMNS
ROW_KEY = ("source_unit", "merge_key")


def keyed_cells(cells: DataFrame) -> DataFrame:
    """Cells with the merge key of their source row (the tenant's row id, or
    the row's own position when it has none) and the slug of their column."""
    key = (F.when(F.col("row_id").isNotNull(), F.concat(F.lit("id:"), F.col("row_id")))
           .otherwise(F.concat_ws(":", F.lit("pos"), F.col("batch_id").cast("string"), F.col("page").cast("string"),
                                  F.col("row_pos").cast("string"))))
    return cells.withColumns({"merge_key": key, "header_slug": column_slug()})


def first_values(cells: DataFrame) -> DataFrame:
    """Per row key and slug, the first non-NULL value in page order."""
    order = [F.col(c).asc() for c in ("batch_id", "page", "row_pos", "cell_pos")]
    return first_per_group(cells, [*ROW_KEY, "header_slug"], order, tie_break=False)


def widen(values: DataFrame) -> DataFrame:
    """Long (row key, slug, value) rows to one row per source row."""
    return values.groupBy(*ROW_KEY).agg(
        F.first("row_id", ignorenulls=True).alias("row_id"),
        *[F.max(F.when(F.col("header_slug") == s, F.col("value"))).alias(s) for s in SLUGS])


class CellPageStream:
    """Maintains ``<warehouse>/cells`` and ``<warehouse>/cell_errors``."""

    def __init__(self, spark: SparkSession, warehouse: str):
        self.values = BatchTable(spark, os.path.join(warehouse, "cells"))
        self.failed = BatchTable(spark, os.path.join(warehouse, "cell_errors"))

    def process(self, pages: DataFrame, batch_id: int) -> None:
        self.failed.add(cell_page_errors(pages), batch_id)
        cells = keyed_cells(extract_cells(pages)).filter(F.col("value").isNotNull() & F.col("header_slug").isin(*SLUGS))
        self.values.add(first_values(cells), batch_id)

    def run(self, stream: DataFrame, checkpoint: str, available_now: bool = True):
        return consume(stream, self.process, checkpoint, available_now)

    def table(self) -> DataFrame:
        return api_table(widen(first_values(self.values.rows())), None).select(*API_COLUMNS)

    def errors(self) -> DataFrame:
        return self.failed.rows().drop(BATCH)
