"""The paged REST cell source: raw pages to cells to one wide row per
source row.

A page body is a JSON array whose rows are lists of ``{header, value,
row_id}`` cells, nested to any depth. Walking arbitrary nesting is the one
step Spark's built-in JSON functions cannot express without a fixed depth,
so it runs as a small ``mapInArrow`` helper over the page partitions;
header slugs, merging and typing stay in the JVM.
"""

from __future__ import annotations

import itertools
import json
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskledger.functions import parse_decimal_comma, parse_register_timestamp, slugify

CELL_SCHEMA = ("batch_id long, source_unit string, page int, row_pos int, cell_pos int, "
               "row_id string, header string, value string")
CELL_COLUMNS = [column.split()[0] for column in CELL_SCHEMA.split(",")]
CELLS_AT_ONCE = 10_000

# Slugs that become the columns of the wide API table, in output order.
API_TEXT_COLUMNS = ("activity", "location", "item", "risk_before", "risk_after", "plan_id", "area")
# Headers that fill another header's column ('Item Nº' is the item).
SLUG_SYNONYMS = {"item_n": "item"}
API_COLUMNS = ("source_unit", "row_id", "activity", "created_at", "risk_score", "location", "item",
               "risk_before", "risk_after", "plan_id", "area", "processing_timestamp")


def _text(v) -> str | None:
    """A JSON scalar as written; numbers arrive as their source text."""
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def _is_row(node) -> bool:
    return (isinstance(node, list) and len(node) > 0 and isinstance(node[0], dict)
            and ("header" in node[0] or "value" in node[0]))


def page_rows(body: str | None) -> list[list]:
    """Rows of one page body in document order.

    An array whose first element is an object with ``header`` or ``value``
    is a row; other arrays are descended; objects and scalars outside rows
    yield nothing, and so does a body that is not a JSON array.
    """
    if body is None:
        return []
    try:
        doc = json.loads(body, parse_float=str, parse_int=str)
    except ValueError:
        return []
    if not isinstance(doc, list):
        return []
    rows, stack = [], [doc]
    while stack:
        node = stack.pop()
        if _is_row(node):
            rows.append(node)
        else:
            stack.extend(child for child in reversed(node) if isinstance(child, list))
    return rows


def row_key(row: list) -> str | None:
    """The row's id: the first cell ``row_id`` that is neither NULL nor
    ``''`` (0 is a valid id)."""
    for cell in row:
        if isinstance(cell, dict) and "header" in cell:
            rid = cell.get("row_id")
            if rid is not None and rid != "":
                return _text(rid)
    return None


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The cells of all pages as rows of ``CELL_SCHEMA``, one page parsed at a time."""
    for batch in batches:
        for batch_id, unit, page, body in zip(*batch.columns):
            place = batch_id.as_py(), unit.as_py(), page.as_py()
            for row_pos, row in enumerate(page_rows(body.as_py())):
                rid = row_key(row)
                for cell_pos, cell in enumerate(row):
                    if isinstance(cell, dict) and "header" in cell:
                        yield *place, row_pos, cell_pos, rid, _text(cell.get("header")), _text(cell.get("value"))


def _explode_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cells leave in small batches, so memory does not grow with the pages of a partition."""
    whole, text = pa.int32(), pa.string()
    types = (pa.int64(), text, whole, whole, whole, text, text, text)
    for cells in itertools.batched(_cells(batches), CELLS_AT_ONCE):
        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*cells), types)), CELL_COLUMNS)


def usable_pages(pages: DataFrame) -> DataFrame:
    """Pages that came back with HTTP 200 and a body."""
    return pages.filter((F.col("http_status") == 200) & F.col("body").isNotNull())


def extract_cells(pages: DataFrame) -> DataFrame:
    """One row per object cell with a ``header`` key, at any nesting depth:
    batch_id, source_unit, page, row_pos, cell_pos, row_id, header,
    header_slug, value."""
    src = usable_pages(pages).select("batch_id", "source_unit", "page", "body")
    cells = src.mapInArrow(_explode_pages, CELL_SCHEMA)
    return cells.select("batch_id", "source_unit", "page", "row_pos", "cell_pos", "row_id", "header",
                        slugify("header").alias("header_slug"), "value")


def column_slug(slug: str = "header_slug") -> Column:
    """The wide table's column that a header slug fills."""
    return F.coalesce(F.create_map(*[F.lit(x) for pair in SLUG_SYNONYMS.items() for x in pair])[F.col(slug)], F.col(slug))


def merge_cell_rows(cells: DataFrame, slugs=("creation_date", "risk_score") + API_TEXT_COLUMNS) -> DataFrame:
    """Long cells to one wide row per source row.

    Rows with the same (source_unit, row_id) merge across pages and crawls;
    rows without an id stay on their own. Per merged row and column the value
    is the first non-NULL one in (batch_id, page, row_pos, cell_pos) order.
    A top-1 window per (row, slug) picks it (reduced map-side), and the
    pivot gathers the few slugs of a row into a map with a hash-based
    ``collect_list`` aggregation, so no pivot-value discovery job runs.
    Cells with other headers or none leave their row in place.
    """
    key = (F.when(F.col("row_id").isNotNull(), F.concat(F.lit("id:"), F.col("row_id")))
           .otherwise(F.concat_ws(":", F.lit("pos"), F.col("batch_id").cast("string"), F.col("page").cast("string"),
                                  F.col("row_pos").cast("string"))))
    keyed = cells.select("source_unit", key.alias("merge_key"), "row_id", column_slug().alias("header_slug"), "value",
                         "batch_id", "page", "row_pos", "cell_pos")
    w = Window.partitionBy("source_unit", "merge_key", "header_slug").orderBy(
        F.col("value").isNull().asc(), "batch_id", "page", "row_pos", "cell_pos")
    first = keyed.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    rows = first.groupBy("source_unit", "merge_key").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("header_slug").isin(*slugs), F.struct("header_slug", "value")))).alias("_cells"))
    row_id = F.when(F.col("merge_key").startswith("id:"), F.expr("substring(merge_key, 4)"))
    return rows.select("source_unit", "merge_key", row_id.alias("row_id"),
                       *[F.col("_cells").getItem(s).alias(s) for s in slugs])


def api_table(merged: DataFrame, run_time=None, drop_undated: bool = True, keep: tuple = ()) -> DataFrame:
    """Type the merged rows into the API silver table (``keep`` names extra
    columns to carry along)."""
    stamp = F.current_timestamp() if run_time is None else F.lit(run_time).cast("timestamp")
    out = merged.select(
        "source_unit", "row_id", "activity",
        parse_register_timestamp("creation_date").alias("created_at"),
        parse_decimal_comma("risk_score").alias("risk_score"),
        "location", "item", "risk_before", "risk_after", "plan_id", "area",
        stamp.alias("processing_timestamp"), *keep)
    if drop_undated:
        out = out.filter(F.col("created_at").isNotNull())
    return out


def cell_page_ingest(pages: DataFrame, run_time=None) -> DataFrame:
    """Raw cell pages to the API silver table (one wide row per source row,
    rows without a parseable creation date dropped)."""
    return api_table(merge_cell_rows(extract_cells(pages)), run_time)


def cell_page_errors(pages: DataFrame) -> DataFrame:
    """Side table of failed fetches: non-200 pages and 200 pages without a
    body."""
    bad = (F.col("http_status") != 200) | F.col("body").isNull()
    return pages.filter(bad).select(
        "batch_id", "source_unit", "page", "http_status", "fetched_at",
        F.when(F.col("http_status") != 200, F.concat(F.lit("HTTP "), F.col("http_status").cast("string")))
        .otherwise(F.lit("empty body")).alias("error"))


# The page walker runs in Python workers; ship this module's code with the
# task instead of requiring the package to be installed on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
