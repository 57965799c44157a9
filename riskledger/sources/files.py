"""Delimited export files as the plants deliver them.

A quoted field may span lines, so a line alone does not tell whether it begins
a record: that depends on all quotes before it in the file. Spark's reader
solves this with one task per file. Here files are split like any text. Each
block counts its quotes; a running sum over the blocks of a file tells where
each begins inside a quoted field, and only the lines of records that do span
lines are brought together. Every file has its own header, in any column order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskledger.functions import slugify
from riskledger.session import ensure_utc
from riskledger.sinks.tables import overwrite_table
from riskledger.sources.plans import field_text, split_fields
from riskledger.sources.register import historical_register

REGISTER_COLUMNS = ("plant", "item", "risk_before", "risk_after", "update_date", "plan_id", "saf_code", "risk_score", "segment",
                    "area", "description")


def file_records(spark: SparkSession, path: str) -> DataFrame:
    """``file, source_file, record_no, record``: the records of all files under
    ``path`` in order, their line breaks and quotes unchanged.

    ``source_file`` is the file's name, or that of its folder where exports
    lie in folders ``source_file=<name>``. Blank lines are no records."""
    lines = spark.read.option("lineSep", "\n").text(path)
    name = F.col("source_file").cast("string") if "source_file" in lines.columns else F.url_decode("_metadata.file_name")
    lines = lines.select(
        F.col("_metadata.file_path").alias("file"), name.alias("source_file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), "value",
        (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"))
    in_block = Window.partitionBy("file", "block").orderBy("at")
    before = F.sum("quotes").over(in_block.rowsBetween(Window.unboundedPreceding, -1))
    lines = lines.withColumn("odd", F.coalesce(before, F.lit(0)) % 2)

    # One row per block of a file. Which of its lines begin records is known
    # once all blocks before it are.
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(
        F.sum("quotes").alias("quotes"), F.count_if(F.col("odd") == 0).alias("even"), F.count_if(F.col("odd") == 1).alias("uneven"))
    blocks = blocks.withColumn("open", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)
    begun = F.sum(F.when(F.col("open") == 0, F.col("even")).otherwise(F.col("uneven"))).over(earlier)
    blocks = blocks.select("file", "block", "open", F.coalesce(begun, F.lit(0)).alias("begun"))

    begins = F.col("odd") == F.col("open")
    lines = lines.join(blocks, ["file", "block"]).withColumn("begins", begins).withColumn(
        "record_no", F.col("begun") + F.sum(F.col("begins").cast("long")).over(in_block))
    alone = F.col("begins") & (F.col("quotes") % 2 == 0)
    parts = F.array_sort(F.collect_list(F.struct("block", "at", "value")))
    spanning = lines.filter(~alone).groupBy("file", "source_file", "record_no").agg(
        F.array_join(F.transform(parts, lambda p: p["value"]), "\n").alias("record"))
    records = lines.filter(alone).select("file", "source_file", "record_no", F.col("value").alias("record")).union(spanning)
    # Outside quotes, a carriage return belongs to the line end.
    ended = F.when(F.col("record").endswith("\r"), F.expr("left(record, length(record) - 1)")).otherwise(F.col("record"))
    return records.withColumn("record", ended).filter("record <> ''")


def read_export_files(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """``source_file`` and the given columns of all records, as text.

    A file's first record is its header; columns are found by their
    snake-cased name. Text stays as it is; an empty field and a column that
    the file lacks are NULL."""
    records = file_records(spark, path)
    headers = records.groupBy("file").agg(F.min(F.struct("record_no", "record")).alias("first"))
    names = F.transform(split_fields("first.record"), lambda f: slugify(field_text(f)))
    headers = headers.select("file", F.col("first.record_no").alias("header_no"), names.alias("names"))
    data = records.join(headers, "file").filter("record_no > header_no").withColumn(
        "fields", F.transform(split_fields("record"), field_text))

    def field(column: str):
        place = F.array_position("names", F.lit(column)).cast("int")
        return F.when(place > 0, F.try_element_at("fields", F.when(place > 0, place))).alias(column)

    return data.select("source_file", *map(field, columns))


def load_register_files(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Replace the typed register table by the records of all export files
    under ``path`` and return it."""
    ensure_utc(spark)
    overwrite_table(historical_register(read_export_files(spark, path, REGISTER_COLUMNS)), table)
    return spark.read.parquet(table)
