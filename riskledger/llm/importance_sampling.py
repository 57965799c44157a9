"""Documents drawn with a chance that follows a target distribution.

Texts are bags of hashed word n-grams. A feature's gain tells how much more
often the target texts have it than the corpus; a document's weight is the
mean gain of its features. The documents with the highest sums of weight and
seeded Gumbel noise are a sample without replacement, with chances in
proportion to exp(weight).

A feature's bucket is its CRC-32. Each text is scanned once; the checksum of
every n-gram follows from the running ones at its ends.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskledger.llm.crc_features import RunningChecksums
from riskledger.llm.stages import stored
from riskledger.llm.texts import LOWER, blocks, flat, words
from riskledger.llm.workers import ship_package

#: Bytes of words: digits, a-z and all of other scripts.
IN_WORD = np.zeros(256, bool)
IN_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True
#: Bytes of text that a worker scans at a time.
BLOCK = 500_000


def feature_buckets(column: pa.Array, width: int, buckets: int) -> tuple[list[np.ndarray], np.ndarray]:
    """``(found, first)``: for n-grams of 1 to ``width`` words, the bucket of
    the one that starts at each word, or ``buckets`` where the text ends
    before; and the number of each text's first word (one entry more than
    texts)."""
    data, offsets = flat(column)
    data = LOWER[data]
    inner = IN_WORD[data]
    starts, ends, first = words(data, offsets, inner)
    # Words stay, and one blank after each.
    kept = np.append(inner, False)
    kept[ends] = True
    place = np.cumsum(kept) - kept
    scan = RunningChecksums(np.where(inner, data, 0x20).astype(np.uint8)[kept[:-1]])
    starts, ends = place[starts], place[ends]
    before, after = scan.at(starts), scan.at(ends)
    last = np.repeat(first[1:], np.diff(first))  # the first word of the next text
    found = []
    for n in range(1, width + 1):
        bucket = np.full(len(starts), buckets)
        at = np.flatnonzero(np.arange(len(starts)) + n <= last)
        bucket[at] = scan.between(before[at], after[at + n - 1], ends[at + n - 1] - starts[at]) % np.uint32(buckets)
        found.append(bucket)
    return found, first


def bucket_counts(texts: DataFrame, width: int, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` each bucket has."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets + 1, np.int64)
        for batch in batches:
            for block in blocks(batch, "text", BLOCK):
                for bucket in feature_buckets(block.column("text"), width, buckets)[0]:
                    total += np.bincount(bucket, minlength=buckets + 1)
        bucket = np.flatnonzero(total[:buckets])
        yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(total[bucket])], ["bucket", "features"])

    # At most one row per bucket.
    found = texts.select("text").mapInArrow(count, "bucket long, features long").groupBy("bucket").agg(
        F.sum("features").alias("features")).toArrow()
    total = np.zeros(buckets, np.int64)
    total[found["bucket"].to_numpy()] = found["features"].to_numpy()
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed frequencies."""
    n, s, t = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((b + 1.0) * (s + n) / ((a + 1.0) * (t + n))))
                     for a, b in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def weigh(docs: DataFrame, target: DataFrame, width: int = 2, buckets: int = 10_000, id_column: str = "doc_id",
          text_column: str = "text") -> DataFrame:
    """``id, n_words, n_features, weight`` per row of ``docs``; the texts of
    ``target`` are in a column of the same name.

    Words are runs of digits, a-z and bytes of other scripts, with A-Z
    lower-cased. A text without words has no features and weight 0, and so has
    a null. Repeated rows count and are weighed each; other columns are
    ignored. An empty target or corpus gives every bucket the same gain.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))
    wanted = target.select(target[text_column].cast("string").alias("text"))
    gain = spark.sparkContext.broadcast(
        np.append(gains(bucket_counts(rows, width, buckets), bucket_counts(wanted, width, buckets)), 0))  # one number per bucket

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text", BLOCK):
                found, first = feature_buckets(block.column("text"), width, buckets)
                total = features = np.zeros(len(first) - 1, np.int64)
                for bucket in found:
                    for values in (gain.value[bucket], bucket < buckets):
                        sums = np.diff(np.append(0, np.cumsum(values))[first])
                        total, features = (total, features + sums) if values.dtype == bool else (total + sums, features)
                yield pa.RecordBatch.from_arrays([block.column("id"), *map(pa.array, (
                    np.diff(first), features, total // np.maximum(features, 1)))], ["id", "n_words", "n_features", "weight"])

    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(run, f"id {kind}, n_words long, n_features long, weight long")
            .withColumnRenamed("id", id_column))


def draw(weighed: DataFrame, percent: int, min_words: int = 0, seed: int = 7, id_column: str = "doc_id") -> DataFrame:
    """Add ``score``, the weight plus the noise of the document's id, and
    ``rank``, which counts the documents drawn from 1 and is null for others.

    Of the documents with at least ``min_words`` words, ``percent`` per cent
    (rounded down) are drawn: those of highest score, ties by smaller id.
    Without an id there is no score and no draw.
    """
    spread = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_column).cast("string")), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((spread + 0.5) / F.lit(2.0 ** 32))))
    scored = stored(weighed.withColumn("score", F.col("weight") + noise)
                    .withColumn("open", (F.col("n_words") >= min_words) & F.col("score").isNotNull()), "scored-documents")
    # Scores are whole numbers in a narrow range, so there are few of them
    # whatever the number of documents.
    levels = scored.filter("open").groupBy("score").count()
    better = Window.orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.select("score", F.coalesce(F.sum("count").over(better), F.lit(0)).alias("before"))
    wanted = percent * scored.filter("open").count() // 100
    among = Window.partitionBy("score", "open").orderBy(id_column, "n_features", "weight")
    rank = F.col("before") + F.row_number().over(among)
    return (scored.join(levels, "score", "left").withColumn("rank", F.when(F.col("open") & (rank <= wanted), rank))
            .select(*weighed.columns, "score", "rank"))
