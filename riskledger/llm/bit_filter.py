"""A bit map of fixed size that lets Python steps pass over rows for which a
later join can find no partner. What it lets through wrongly, the join drops."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskledger.llm.workers import ship_package

#: 2 MB, whatever the number of keys.
BITS = 1 << 24


def bits_of(rows: DataFrame, hash_column: Column, size: int = BITS) -> np.ndarray:
    """The map of all values of a 64-bit hash column, of ``size`` bits (a power
    of two). At most one row per 64 bits reaches the driver."""
    bit = F.pmod(hash_column, F.lit(size))  # of a power of two: the low bits, whatever the sign
    found = rows.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / 64).cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")).toArrow()
    words = np.zeros(size // 64, np.uint64)
    words[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return words


def passing(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Where a hash has its bit in the map."""
    bit = hashes.view(np.uint64) % np.uint64(64 * len(words))
    return (words[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def sift(rows: DataFrame, column: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those that can have a partner in the one-column
    frame ``keys``, and those that surely have none. Only the first part has
    to be shuffled for a join, which spares moving long texts for few keys."""
    ship_package(rows.sparkSession)
    words = rows.sparkSession.sparkContext.broadcast(bits_of(keys, F.xxhash64(keys[keys.columns[0]])))
    names = rows.columns

    def part(inside: bool) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = passing(words.value, batch.column(len(names)).to_numpy())
                yield pa.RecordBatch.from_arrays(batch.columns[:-1], names).filter(pa.array(found == inside))

        # Hashed by Spark, so that ids of any type are hashed alike.
        return rows.select("*", F.xxhash64(rows[column]).alias("sifted by")).mapInArrow(run, rows.schema)

    return part(True), part(False)


def without(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The rows whose ``column`` is not among ``keys``; nulls stay."""
    maybe, surely = sift(rows, column, keys)
    return maybe.join(keys.toDF("key to drop"), maybe[column] == F.col("`key to drop`"), "left_anti").union(surely)
