"""Locates damage between two replicas of WARC archives by Merkle trees.

The records of an archive are hashed, then ordered ranges of offsets, ranges
of those ranges, and so on up to one root per archive. Two replicas compare
their roots first and read on only below nodes that differ, down to the
offsets of the damaged records. The trees are stored, so that a later audit
reads a few nodes of an intact archive and none of its records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.session import checkpoint_root

#: A node of each level covers so many bits of offset: single records, 64 KB,
#: 4 MB, 256 MB, 16 GB, and the whole archive. No node has more than 64 nodes
#: below it, but for the lowest ranges, which are bounded by their bytes.
SHIFTS = (0, 16, 22, 28, 34, 63)


def write_tree(records: DataFrame, path: str) -> None:
    """Hash ``archive, offset, record`` rows into ``archive, range, digest``
    nodes, a folder per level.

    A null record is hashed like none at its offset but counts as one. Rows of
    equal offset, repeated ones too, are hashed together in any order. Rows
    without an archive or offset belong to no tree. Other columns are ignored.
    """
    record = F.sha2(F.coalesce(F.col("record").cast("binary"), F.lit(b"")), 256)
    rows = records.filter("archive IS NOT NULL AND offset IS NOT NULL").select("archive", F.col("offset").alias("range"), record.alias("digest"))
    # Aggregates that need no list, however many rows claim one offset.
    level = rows.groupBy("archive", "range").agg(F.sha2(F.concat_ws(
        " ", F.col("range"), F.count(F.lit(1)), F.min("digest"), F.max("digest"), F.bit_xor(F.xxhash64("digest")),
        F.sum(F.xxhash64("digest").cast("decimal(38,0)"))).cast("binary"), 256).alias("digest"))
    for k, shift in enumerate(SHIFTS):
        if k:
            below = records.sparkSession.read.schema("archive string, range long, digest string").parquet(f"{path}/level={k - 1}")
            node = F.array_sort(F.collect_list(F.struct("range", "digest")))
            level = below.groupBy("archive", F.shiftright("range", shift - SHIFTS[k - 1]).alias("range")).agg(
                F.sha2(F.to_json(node).cast("binary"), 256).alias("digest"))
        level.write.parquet(f"{path}/level={k}")


def compare_trees(spark: SparkSession, left: str, right: str) -> DataFrame:
    """``archive, offset, fault`` for each place where two stored trees differ:
    ``changed``, or ``missing_left`` or ``missing_right`` where a replica has
    no record. Equal trees give no rows."""
    checkpoint_root(spark)
    differing = None
    for k in reversed(range(len(SHIFTS))):
        sides = []
        for name, path in (("left", left), ("right", right)):
            nodes = spark.read.schema("archive string, range long, digest string").parquet(f"{path}/level={k}")
            if differing is not None:
                above = differing.select("archive", F.col("range").alias("above"))
                nodes = nodes.withColumn("above", F.shiftright("range", SHIFTS[k + 1] - SHIFTS[k])).join(
                    above, ["archive", "above"], "left_semi")
            sides.append(nodes.select("archive", "range", F.col("digest").alias(name)))
        differing = sides[0].join(sides[1], ["archive", "range"], "full").filter(~F.col("left").eqNullSafe(F.col("right")))
        differing = differing.checkpoint()  # both replicas read it for the next level
    return differing.select(
        "archive", F.col("range").alias("offset"),
        F.when(F.col("left").isNull(), "missing_left").when(F.col("right").isNull(), "missing_right").otherwise("changed").alias("fault"))
