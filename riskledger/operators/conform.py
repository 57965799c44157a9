"""Schema conformance: renaming, mapping, name-driven typing and unions.

These are metadata-level transforms: each builds one ``select`` or
``withColumns`` from ``df.columns``/``df.schema`` so Catalyst sees a single
projection, never a chain of hundreds of ``withColumn`` calls.
"""

from __future__ import annotations

import functools
import re
import unicodedata
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType


def snake_name(name: str) -> str:
    """Snake-case one column name: lowercase, accents dropped, runs outside
    ``[a-z0-9]`` become ``_``, outer ``_`` stripped."""
    s = unicodedata.normalize("NFD", name.lower())
    s = "".join(ch for ch in s if not unicodedata.combining(ch))
    return re.sub(r"[^a-z0-9]+", "_", s).strip("_")


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`snake_name`; names that collide (or
    come out empty) get a numeric suffix so no column is lost."""
    seen: dict[str, int] = {}
    out = []
    for name in df.columns:
        base = snake_name(name) or "column"
        n = seen.get(base, 0)
        seen[base] = n + 1
        out.append(base if n == 0 else f"{base}_{n + 1}")
    return df.toDF(*out)


def map_schema(df: DataFrame, mapping: Mapping[str, Sequence[str]], types: Mapping[str, DataType] | None = None,
               key: Callable[[str], str] | None = None) -> DataFrame:
    """Project onto canonical columns.

    ``mapping`` gives for each target the accepted source spellings (the
    target name itself always matches). Names are compared after ``key``;
    when several source columns match one target the last one wins. Targets
    with no source become typed NULLs and unmapped columns are dropped.
    """
    key = key or (lambda s: s)
    types = types or {}
    found: dict[str, str] = {}
    for src in df.columns:
        k = key(src)
        for target, aliases in mapping.items():
            if k in {key(a) for a in (*aliases, target)}:
                found[target] = src
    return df.select(*[
        (F.col(f"`{found[t]}`") if t in found else F.lit(None)).cast(types.get(t, StringType())).alias(t)
        for t in mapping])


def select_or_null(df: DataFrame, spec: Mapping[str, str], types: Mapping[str, DataType] | None = None) -> DataFrame:
    """Select ``source -> target`` by exact name, typed NULL when absent."""
    types = types or {}
    return df.select(*[
        (F.col(f"`{src}`") if src in df.columns else F.lit(None)).cast(types.get(dst, StringType())).alias(dst)
        for src, dst in spec.items()])


def tag_source(df: DataFrame, label: str, column: str = "data_source") -> DataFrame:
    """Lineage column, replacing any existing value."""
    return df.withColumn(column, F.lit(label))


def stamp_processing_time(df: DataFrame, at=None, column: str = "processing_timestamp") -> DataFrame:
    """Processing time: ``at`` when given (repeatable runs), else now."""
    value = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn(column, value)


def apply_by_name(df: DataFrame, keywords: Iterable[str], fn: Callable[[Column], Column],
                  exclude: Iterable[str] = ()) -> DataFrame:
    """Apply ``fn`` to every column whose name contains one of ``keywords``
    (substring match), except the ``exclude`` names."""
    keywords = list(keywords)
    skip = set(exclude)
    targets = {c: fn(F.col(f"`{c}`")) for c in df.columns
               if c not in skip and any(k in c for k in keywords)}
    return df.withColumns(targets) if targets else df


def stringify_dates(df: DataFrame, keywords: Iterable[str] = ("date",)) -> DataFrame:
    """Cast date-like columns to text so inputs of different types union."""
    return apply_by_name(df, keywords, lambda c: c.cast("string"))


def require_not_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    cond = functools.reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return df.filter(cond)


def require_key(df: DataFrame, key: str) -> DataFrame:
    """Drop NULL and empty keys."""
    return df.filter(F.col(key).isNotNull() & (F.col(key) != ""))


def filter_period(df: DataFrame, period: tuple[int, int] | None = None,
                  year_col: str = "year_ref", month_col: str = "month_ref") -> DataFrame:
    """All rows for a full load, one (year, month) for an incremental one."""
    if period is None:
        return df
    y, m = period
    return df.filter((F.col(year_col) == y) & (F.col(month_col) == m))


def project_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*columns)


def union_evolving(left: DataFrame, right: DataFrame) -> DataFrame:
    """UNION ALL by name over different column sets; absent columns are NULL."""
    return left.unionByName(right, allowMissingColumns=True)


def union_mapped(dfs: Sequence[DataFrame], mapping: Mapping[str, Sequence[str]] | None = None,
                 types: Mapping[str, DataType] | None = None, key: Callable[[str], str] | None = None) -> DataFrame:
    """N-way UNION ALL after mapping every input onto one schema."""
    if not dfs:
        raise ValueError("no input loaded: nothing to union")
    parts = [map_schema(d, mapping, types, key) for d in dfs] if mapping else list(dfs)
    return functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
