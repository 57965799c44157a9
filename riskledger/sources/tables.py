"""Reading the landed tables and delimited exports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from riskledger.session import ensure_utc

# Raw tables of a landing folder, one Parquet file or folder each.
RAW_TABLES = ("risk_records", "cell_pages", "plan_pages", "plan_csv_lines", "units", "label_aliases")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of a landing folder (``<root>/<name>.parquet``).

    Parquet keeps column pruning and filter pushdown available to every
    later step."""
    ensure_utc(spark)
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def stream_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of a landing folder as a stream of the files it has and
    of those that arrive later."""
    schema = read_table(spark, root, name).schema
    # As a pattern the path may name a folder or a single file.
    return spark.readStream.schema(schema).parquet(os.path.join(root, f"{{{name}}}.parquet"))


def read_delimited(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read a headered delimited export with every field as text.

    Blank lines are skipped and empty fields are NULL; no schema inference,
    so a stray value never changes a column's type."""
    return (spark.read.option("header", True).option("sep", sep)
            .option("inferSchema", False).option("quote", '"').option("escape", '"')
            .csv(path))


def read_json_records(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read landed JSON records whose keys differ from record to record; the
    table has the union of their keys (missing keys are NULL). Pass
    ``schema`` to skip inference on large inputs."""
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def spread_scan(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan that Spark can only split into fewer partitions than
    the cluster has task slots (a file with one row group, say) over that
    many partitions, so the CPU-heavy parsing that follows runs in
    parallel. A scan that is already split finer is left untouched, so at
    large scale this adds no shuffle."""
    spark = df.sparkSession
    want = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)
