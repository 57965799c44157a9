"""The raw page tables and the log of crawls.

Answers of a REST source are written once, as received, and parsed from the
tables. The log has one row per crawl, with its last page and why it ended, so
a crawl can be replayed without asking the source again, and a landing job
that starts over asks only for the crawls that are missing.

A batch of crawls is landed as a whole: landing it again replaces it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.sinks.tables import path_exists, replace_partitions
from riskledger.sources.cells import extract_cells

CRAWL = ("batch_id", "source_unit")
#: The raw table of each source. Only the risk source has pages.
TABLES = {"cells": "cell_pages", "plans": "plan_pages"}
COLUMNS = {"cells": "batch_id long, source_unit string, page int, http_status int, fetched_at timestamp, body string",
           "plans": "batch_id long, source_unit string, http_status int, fetched_at timestamp, body string"}
LOG = "source string, batch_id long, source_unit string, last_page int, pages long, landed_at timestamp, end_reason string"


def landed_pages(spark: SparkSession, warehouse: str, source: str) -> DataFrame:
    path = os.path.join(warehouse, TABLES[source])
    return spark.read.schema(COLUMNS[source]).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], COLUMNS[source])


def crawl_log(spark: SparkSession, warehouse: str) -> DataFrame:
    path = os.path.join(warehouse, "crawl_log")
    return spark.read.schema(LOG).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], LOG)


def not_landed(crawls: DataFrame, warehouse: str, source: str) -> DataFrame:
    """The rows of ``crawls`` whose batch still has to be asked for."""
    done = crawl_log(crawls.sparkSession, warehouse).filter(F.col("source") == source).select("batch_id").distinct()
    return crawls.join(done, "batch_id", "left_anti")


def land_pages(answers: DataFrame, warehouse: str, source: str) -> None:
    """Write the answers of whole batches to the source's raw table, failed
    ones included, and then their crawls to the log. The source is asked once:
    everything after the write reads the table."""
    spark = answers.sparkSession
    columns = [f.name for f in landed_pages(spark, warehouse, source).schema]
    batches = not_landed(answers.filter(F.col("page").isNotNull()), warehouse, source)
    replace_partitions(batches.select(*columns), os.path.join(warehouse, TABLES[source]), by=("batch_id",))

    pages = not_landed(landed_pages(spark, warehouse, source), warehouse, source)
    if source == "plans":
        pages = pages.withColumn("page", F.lit(1))
    crawls = pages.groupBy(*CRAWL).agg(F.max("page").alias("last_page"), F.count(F.lit(1)).alias("pages"), F.max("fetched_at").alias("landed_at"))
    ends = pages.join(crawls, list(CRAWL)).filter("page = last_page")
    reason = F.when(~F.col("http_status").eqNullSafe(F.lit(200)), "error")
    if source == "cells":
        filled = extract_cells(ends).select(*CRAWL).distinct().withColumn("filled", F.lit(True))
        ends = ends.join(filled, list(CRAWL), "left")
        reason = reason.when(F.col("filled").isNull(), "no_cells")
    log = ends.select(F.lit(source).alias("source"), *CRAWL, "last_page", "pages", "landed_at", reason.alias("end_reason"))
    replace_partitions(log, os.path.join(warehouse, "crawl_log"), by=("source", "batch_id"))


def replay(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every landed answer in the order it came, from the tables alone:
    ``source, batch_id, source_unit, page, http_status, fetched_at, body,
    end_reason``, the last one for the answer that ended its crawl."""
    pages = landed_pages(spark, warehouse, "cells").withColumn("source", F.lit("cells")).unionByName(
        landed_pages(spark, warehouse, "plans").withColumns({"source": F.lit("plans"), "page": F.lit(1)}))
    log = crawl_log(spark, warehouse).select("source", *CRAWL, F.col("last_page").alias("page"), "end_reason")
    return pages.join(log, ["source", *CRAWL, "page"], "left").select(
        "source", *CRAWL, "page", "http_status", "fetched_at", "body", "end_reason")
