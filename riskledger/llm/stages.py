"""Tables between two steps of an operator."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskledger.session import work_path


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` as a table in the cluster's shared folder: what several steps
    read is computed once, and a lost executor takes nothing along."""
    path = work_path(rows.sparkSession, name, fresh=True)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
