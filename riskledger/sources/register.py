"""Typing the register export rows (the historical silver table)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskledger.functions import parse_decimal_comma, parse_register_timestamp
from riskledger.operators.conform import apply_by_name, snake_case_columns, tag_source

# Columns of the historical silver table, in order.
HISTORICAL_COLUMNS = (
    "line_id", "source_file", "loaded_at", "plant", "item", "risk_before", "risk_after",
    "update_date", "plan_id", "saf_code", "risk_score", "segment", "area", "description",
    "data_source",
)


def historical_register(raw: DataFrame, source_label: str = "CSV") -> DataFrame:
    """Type the all-text register export rows.

    Column names are snake-cased; every ``*score*`` column is parsed from a
    decimal comma, every ``*date*`` column by the register date rule, and the
    lineage column ``data_source`` is set. Nothing is trimmed, dropped or
    merged: one output row per input row.
    """
    df = snake_case_columns(raw)
    df = apply_by_name(df, ["score"], parse_decimal_comma)
    df = apply_by_name(df, ["date"], parse_register_timestamp)
    df = tag_source(df, source_label)
    cols = [c for c in HISTORICAL_COLUMNS if c in df.columns]
    extra = [c for c in df.columns if c not in HISTORICAL_COLUMNS]
    return df.select(*cols, *extra)


def register_with_raw(raw: DataFrame) -> DataFrame:
    """Typed register rows that also keep the original date and score texts
    (``raw_update_date``, ``raw_risk_score``) for quality checks."""
    keep = {"raw_update_date": F.col("update_date"), "raw_risk_score": F.col("risk_score")}
    df = snake_case_columns(raw.withColumns(keep))
    df = apply_by_name(df, ["score"], parse_decimal_comma, exclude=list(keep))
    df = apply_by_name(df, ["date"], parse_register_timestamp, exclude=list(keep))
    df = tag_source(df, "CSV")
    cols = [c for c in HISTORICAL_COLUMNS if c in df.columns]
    return df.select(*cols, *keep)
