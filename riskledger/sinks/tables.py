"""Path-based Parquet table writes with the semantics of the silver and
gold layers: schema enforcement, schema replacement, schema merge,
partitioned full loads, single-period replacement and key-based merges.

Parquet has no transaction log, so a replaced partition or table is not
atomic; every writer below only ever writes rows computed from the sources
(never reads and rewrites the same path in one plan, except
:func:`merge_by_key`, which checkpoints the merged rows first).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskledger.operators.pick import first_per_group
from riskledger.session import checkpoint_root, work_path


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _jvm_fs(spark, path)
    return bool(fs.exists(hpath))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself made in this run."""
    fs, hpath = _jvm_fs(spark, path)
    fs.delete(hpath, True)


def table_complete(spark: SparkSession, path: str) -> bool:
    """True when a write to ``path`` committed (its ``_SUCCESS`` marker
    exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def stored_schema(spark: SparkSession, path: str) -> StructType | None:
    if not table_complete(spark, path):
        return None
    return spark.read.parquet(path).schema


def _same_columns(a: StructType, b: StructType) -> bool:
    return [(f.name, f.dataType.simpleString()) for f in a.fields] == \
        [(f.name, f.dataType.simpleString()) for f in b.fields]


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace all rows; the stored schema is enforced (the write fails when
    the new rows do not have exactly the stored columns and types)."""
    old = stored_schema(df.sparkSession, path)
    if old is not None and not _same_columns(old, df.schema):
        raise ValueError(f"schema mismatch for {path}: stored {old.simpleString()} "
                         f"but writing {df.schema.simpleString()}")
    df.write.mode("overwrite").parquet(path)


def overwrite_replace_schema(df: DataFrame, path: str) -> None:
    """Replace rows and schema."""
    df.write.mode("overwrite").parquet(path)


def overwrite_merge_schema(df: DataFrame, path: str) -> None:
    """Replace rows; columns only in the stored schema are kept (as NULL),
    new columns are added after them."""
    old = stored_schema(df.sparkSession, path)
    if old is not None:
        empty = df.sparkSession.createDataFrame([], old)
        df = empty.unionByName(df, allowMissingColumns=True)
    df.write.mode("overwrite").parquet(path)


def write_if_nonempty(df: DataFrame, write: Callable[[DataFrame], None]) -> bool:
    """Run ``write`` on the rows of ``df`` unless there are none; returns
    whether it wrote. The rows are checkpointed first, so the plan behind
    them runs once for the check and the write."""
    checkpoint_root(df.sparkSession)
    rows = df.checkpoint(eager=True)
    if rows.isEmpty():
        return False
    write(rows)
    return True


def _rebalance(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Cluster rows by the partition columns with the ``REBALANCE`` hint:
    AQE splits a heavy partition value (one month holding a large share of
    the rows) into advisory-size tasks and merges small ones, so each
    partition folder gets a few reasonably sized files at any scale."""
    return df.hint("rebalance", *by)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str] = ("year_ref", "month_ref")) -> None:
    """Full load of a table partitioned by ``by`` (every partition
    replaced)."""
    _rebalance(df, by).write.mode("overwrite").partitionBy(*by).parquet(path)


def replace_partitions(df: DataFrame, path: str, by: Sequence[str] = ("year_ref", "month_ref")) -> None:
    """Replace exactly the partitions present in ``df`` and leave every other
    partition as stored (dynamic partition overwrite); new columns are
    accepted and readers merge schemas."""
    (_rebalance(df, by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))


def replace_period(df: DataFrame, path: str, year: int, month: int,
                   by: Sequence[str] = ("year_ref", "month_ref")) -> bool:
    """Incremental load of one (year, month): only that partition is
    replaced; nothing is written when the period has no rows."""
    rows = df.filter((F.col(by[0]) == year) & (F.col(by[1]) == month))
    return write_if_nonempty(rows, lambda d: replace_partitions(d, path, by))


def read_partitioned(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a partitioned table, merging the schemas of its files; with
    ``schema`` the columns are returned in that order and type."""
    df = spark.read.option("mergeSchema", "true").parquet(path)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) if f.name in df.columns
                       else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def merge_by_key(df: DataFrame, path: str, key: Sequence[str], newest_first: Sequence[Column],
                 drop: Sequence[str] = ()) -> DataFrame:
    """Upsert ``df`` into the table at ``path`` by ``key``: for each key the
    first row under ``newest_first`` (over stored and new rows) wins, and
    the ``drop`` helper columns are removed before writing. The merged rows
    are checkpointed to the shared checkpoint folder before the overwrite so
    the write never reads the files it replaces. Returns the stored table."""
    spark = df.sparkSession
    merged = df
    if table_complete(spark, path):
        stored = spark.read.parquet(path)
        merged = first_per_group(stored.unionByName(df, allowMissingColumns=True), list(key), list(newest_first))
    checkpoint_root(spark)
    merged = merged.drop(*drop).checkpoint(eager=True)
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stored_table(rows: DataFrame, name: str, warehouse: str | None = None,
                 write: Callable[[DataFrame, str], None] = overwrite_table) -> DataFrame:
    """Write ``rows`` as the table ``name`` of a warehouse (default: a fresh
    one in the shared folder) and return what is stored."""
    spark = rows.sparkSession
    path = f"{warehouse or work_path(spark, 'warehouse', fresh=True)}/{name}"
    write(rows, path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
