"""Tables that a stream adds to.

Every micro-batch writes its rows into a folder of its own and touches nothing
that an earlier one wrote. A write that fails loses nothing, and a batch that
is replayed after it replaces only its own rows. Readers merge the batches, so
a table and the stream's checkpoint belong together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskledger.session import ensure_utc
from riskledger.sinks.tables import path_exists, table_complete

BATCH = "micro_batch"


class BatchTable:
    """The rows under ``path``, with the number of their micro-batch. A table
    with a ``schema`` can be read before anything was added."""

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self.spark, self.path, self.schema = spark, path, schema

    def add(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/{BATCH}={batch_id}")

    def has(self, batch_id: int) -> bool:
        return table_complete(self.spark, f"{self.path}/{BATCH}={batch_id}")

    def rows(self, before: int | None = None) -> DataFrame:
        """All rows, or those of the micro-batches before one."""
        if self.schema and not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], f"{self.schema}, {BATCH} int")
        reader = self.spark.read.schema(f"{self.schema}, {BATCH} int") if self.schema else self.spark.read
        rows = reader.parquet(self.path)
        return rows if before is None else rows.filter(F.col(BATCH) < before)


def consume(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
            available_now: bool = True):
    """Hand the stream's micro-batches to ``process``, with the progress kept
    in ``checkpoint``; with ``available_now`` take what is there and stop."""
    ensure_utc(stream.sparkSession)
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if not available_now:
        return writer.start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
