"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A new batch is reduced to
one row per digest, merged against the index without moving the index, and
what is new is appended. Each digest keeps the document that brought it
first; of equal texts within a batch, the one with the largest id. Feeding
the newest documents first therefore keeps the newest copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.llm.columns import lower_ascii
from riskledger.session import work_path
from riskledger.sinks.tables import path_exists


def text_digest(text: Column) -> Column:
    """SHA-256 of a text after lower-casing A-Z; a null is an empty text."""
    return F.unhex(F.sha2(lower_ascii(F.coalesce(text, F.lit(""))).cast("binary"), 256))


class DigestIndex:
    """The index table ``name`` with its files under ``path``. An index that an
    earlier session left there is opened and added to, under any name.

    The number of buckets is fixed when the index is made: choose it so that a
    bucket of the final index fits a task. By default it is the session's
    number of shuffle partitions, so that each batch adds one file to a
    bucket."""

    def __init__(self, spark: SparkSession, name: str, path: str, buckets: int | None = None):
        self.spark, self.name, self.path = spark, name, path
        layout = f"{path}/_layout"  # not read as a part of the table
        if not path_exists(spark, layout):
            count = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            spark.createDataFrame([(count,)], "buckets int").write.parquet(layout)
        self.buckets = spark.read.parquet(layout).first().buckets
        location = path.replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'")

    def _append(self, rows: DataFrame) -> None:
        (rows.repartition(self.buckets, "digest").write.mode("append").format("parquet")
         .bucketBy(self.buckets, "digest").sortBy("digest").option("path", self.path).saveAsTable(self.name))

    def rows(self) -> DataFrame:
        """``digest, keep_id``, one row per distinct text."""
        return self.spark.table(self.name)

    def add(self, batch: DataFrame) -> None:
        """Take in ``id, digest`` rows. Adding the same batch again changes
        nothing; an empty batch is fine."""
        firsts = batch.groupBy("digest").agg(F.max("id").alias("keep_id"))
        self._append(firsts.join(self.rows().hint("merge"), "digest", "left_anti"))

    def judge(self, documents: DataFrame) -> DataFrame:
        """Add ``keep_id, group_size, kept`` to ``id, digest`` rows that the
        index knows. The group size counts the given rows. Rows that repeat
        the id of the row that stays are kept with it."""
        sizes = documents.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"))
        stored = work_path(self.spark, "digest-groups", fresh=True)
        sizes.join(self.rows(), "digest").write.parquet(stored)
        groups = self.spark.read.parquet(stored)
        # A text with very many copies makes one hot key on the left. Plain
        # files have both sides shuffled, so that adaptive execution can split it.
        return documents.join(groups, "digest").withColumn("kept", F.col("id").eqNullSafe(F.col("keep_id")))


def id_ranges(rows: DataFrame, column: str, parts: int) -> list[Column]:
    """Conditions that split rows into ``parts`` ranges of about equal count,
    in ascending order; rows without an id come first."""
    cuts = rows.select(F.percentile_approx(column, [k / parts for k in range(1, parts)] or [0.5])).first()[0] or []
    cuts = sorted(set(cuts)) if parts > 1 else []
    key = F.col(column)
    lows, highs = [None, *cuts], [*cuts, None]
    return [(F.lit(True) if low is None and high is None else
             key.isNull() | (key <= high) if low is None else
             key > low if high is None else (key > low) & (key <= high))
            for low, high in zip(lows, highs, strict=True)]
