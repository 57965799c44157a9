"""Removes lines that an earlier document already has.

The hashes of all lines seen so far lie in sorted runs, each line with the
first document that holds it. A new batch of documents is merged against the
runs, and the lines that none of them has become a run of their own. When a
level has collected several runs, they are merged into one run of the next
level, so that a long history stays in few files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.llm.columns import BLANKS, lower_ascii
from riskledger.llm.digest_index import id_ranges
from riskledger.session import work_path
from riskledger.sinks.tables import path_exists, remove_own_folder

HASH = ["h1", "h2"]


def split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_hashes(docs: DataFrame, shortest: int) -> DataFrame:
    """``id, text_hash, position, h1, h2`` per line of ``id, text`` rows. The
    128-bit hash is of the trimmed line with A-Z lower-cased; lines of fewer
    than ``shortest`` characters have no ``h2`` and match nothing."""
    lines = docs.select("id", F.xxhash64("text").alias("text_hash"), F.posexplode(split_lines(F.col("text"))).alias("position", "line"))
    key = lower_ascii(F.btrim("line", F.lit(BLANKS)))
    lines = lines.select("id", "text_hash", "position", key.alias("key"))
    long = F.char_length("key") >= shortest
    return lines.select(
        "id", "text_hash", "position",
        F.when(long, F.xxhash64("key")).otherwise(F.xxhash64("id", "position")).alias("h1"),
        F.when(long, F.xxhash64(F.lit("second"), "key")).alias("h2"))


class LineRuns:
    """Sorted runs of ``h1, h2, owner`` under a folder of their own. Runs that
    an earlier session left there are opened and added to.

    ``fanout`` runs of a level are merged into one of the next. Each run is
    dealt into ``buckets``, by default as many as the session has shuffle
    partitions: a bucket is then one file, written and merged by one task. A
    log beside the runs tells their levels and which ones were merged, so a run
    counts once it is complete."""

    LOG = "name string, level int, buckets int, merged array<string>"

    def __init__(self, spark: SparkSession, path: str, fanout: int = 3, buckets: int | None = None):
        self.spark, self.path, self.fanout = spark, path, fanout
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: dict[str, int] = {}
        self.made: set[str] = set()
        log = spark.read.schema(self.LOG).parquet(f"{path}/log").collect() if path_exists(spark, f"{path}/log") else []
        gone = {name for run in log for name in run.merged}
        for run in log:
            if run.name not in gone:
                self.levels[run.name], self.buckets = run.level, run.buckets
        location = path.replace("'", "\\'")
        for name in self.levels:
            spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (h1 BIGINT, h2 BIGINT, owner BIGINT) USING parquet CLUSTERED BY (h1, h2) "
                      f"SORTED BY (h1, h2) INTO {self.buckets} BUCKETS LOCATION '{location}/{name}'")

    def _write(self, rows: DataFrame, level: int, merged: list[str]) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        (rows.repartition(self.buckets, *HASH).write.format("parquet").bucketBy(self.buckets, *HASH).sortBy(*HASH)
         .option("path", f"{self.path}/{name}").saveAsTable(name))
        self.spark.createDataFrame([(name, level, self.buckets, merged)], self.LOG).coalesce(1).write.mode("append").parquet(f"{self.path}/log")
        self.made.add(name)
        self.levels[name] = level
        for old in merged:
            del self.levels[old]
            self.spark.sql(f"DROP TABLE IF EXISTS {old}")
            if old in self.made:  # those of earlier sessions are left to their owner
                remove_own_folder(self.spark, f"{self.path}/{old}")
        full = [run for run, own in self.levels.items() if own == level]
        if len(full) >= self.fanout:
            self._write(self.rows(full), level + 1, full)

    def rows(self, names: list[str] | None = None) -> DataFrame:
        """The runs as plain files, for joins that may have to split hot lines."""
        return self.spark.read.schema("h1 long, h2 long, owner long").parquet(
            *(f"{self.path}/{name}" for name in names or self.levels))

    def add(self, lines: DataFrame) -> None:
        """Take in the lines of documents that come after all earlier ones."""
        new = lines.filter(F.col("h2").isNotNull()).groupBy(*HASH).agg(F.min("id").alias("owner"))
        for name in self.levels:
            new = new.join(self.spark.table(name).hint("merge"), HASH, "left_anti")
        self._write(new, 0, [])

    def close(self) -> None:
        """Take the runs out of the catalog; their files stay."""
        for name in self.levels:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def drop_known_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     shortest: int = 10, batches: int = 4, history: str | None = None) -> DataFrame:
    """All rows and columns of ``docs``, where each text has lost every line
    that a document with a smaller id has too, with ``n_lines`` before that
    and ``n_dropped``.

    Lines are compared trimmed and with A-Z lower-cased, and those of fewer
    than ``shortest`` characters always stay. Repeats within a document stay.
    A null or empty text is one empty line. Rows with equal ids count as one
    document. A document without an id loses the lines that any other has.
    Input columns named ``n_lines`` or ``n_dropped`` are replaced.

    With ``history``, a folder that keeps the runs, texts also lose the lines
    of documents that earlier calls took in; ids must then grow from call to
    call. Taking in the same documents again changes nothing.
    """
    spark = docs.sparkSession
    names = [c for c in docs.columns if c not in (text_column, "n_lines", "n_dropped")]
    docs = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].cast("string").alias("text"),
                       F.struct(*(docs[c] for c in names)).alias("row"))
    stored = work_path(spark, "line-hashes", fresh=True)
    line_hashes(docs, shortest).write.parquet(stored)
    lines = spark.read.parquet(stored)
    runs = LineRuns(spark, history or work_path(spark, "line-runs", fresh=True))
    for part in id_ranges(docs, "id", batches):
        runs.add(lines.filter(part))
    runs.close()
    known = lines.join(runs.rows(), HASH, "left")
    flags = known.select(
        "id", "text_hash", F.struct("position", (F.col("h2").isNull() | F.col("owner").eqNullSafe(F.col("id"))).alias("stays")).alias("line"))
    flags = flags.groupBy(F.coalesce("id", F.lit(-1)).alias("key"), F.col("id").isNull().alias("no_id"), "text_hash").agg(
        F.array_sort(F.collect_set("line"))["stays"].alias("stays"))
    docs = docs.withColumns({"key": F.coalesce("id", F.lit(-1)), "no_id": F.col("id").isNull(), "text_hash": F.xxhash64("text")})
    found = docs.join(flags, ["key", "no_id", "text_hash"])
    return found.select(
        "row.*",
        F.array_join(F.filter(split_lines(F.col("text")), lambda line, at: F.get("stays", at)), "\n").alias(text_column),
        F.size("stays").cast("long").alias("n_lines"),
        F.size(F.filter("stays", lambda stays: ~stays)).cast("long").alias("n_dropped"))
