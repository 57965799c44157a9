"""Comparing two states of one table.

Equal groups, such as the months of a snapshot, are told by one digest each;
only the rows of groups that differ are matched by their key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_digest(columns: Sequence[str]) -> Column:
    """A 64-bit hash of a row that tells NULL from every value and place."""
    cells = [F.col(c) for c in columns]
    return F.xxhash64(*cells, *[c.isNull() for c in cells])


def group_digests(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group the number of rows and a digest that does not depend on
    their order. With no columns in ``by``, one row for the whole table."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"),
                               F.sum(row_digest(df.columns).cast("decimal(20,0)")).alias("digest"))


def differing_groups(a: DataFrame, b: DataFrame, by: Sequence[str]) -> DataFrame:
    """The values of ``by`` whose rows are not the same in both tables."""
    left, right = group_digests(a, by), group_digests(b.select(*a.columns), by)
    # A group with the same digest in both tables comes twice as one row.
    both = left.union(right).groupBy(*by, "rows", "digest").agg(F.count(F.lit(1)).alias("tables"))
    return both.filter("tables = 1").select(*by).distinct()


def table_drift(stored: DataFrame, fresh: DataFrame, key: Sequence[str], by: Sequence[str]) -> DataFrame:
    """``key, drift, changed_columns`` of the rows that differ: ``missing`` if
    only ``fresh`` has the key, ``extra`` if only ``stored`` has it, and
    ``changed``, with the names of the columns, if both have it. ``by`` is a
    part of the key; its groups are compared first."""
    others = sorted(c for c in stored.columns if c not in key)
    groups = differing_groups(stored, fresh, by)
    sides = [df.join(groups, list(by), "left_semi").select(*key, F.struct(*others).alias(side))
             for df, side in ((stored, "stored"), (fresh, "fresh"))]
    met = sides[0].join(sides[1], list(key), "full")
    changed = F.filter(F.array(*[F.when(~F.col(f"stored.{c}").eqNullSafe(F.col(f"fresh.{c}")), F.lit(c)) for c in others]),
                       lambda c: c.isNotNull())
    drift = F.when(F.col("stored").isNull(), "missing").when(F.col("fresh").isNull(), "extra").when(F.size(changed) > 0, "changed")
    none = F.array().cast("array<string>")
    return met.select(*key, drift.alias("drift"), F.when(drift == "changed", changed).otherwise(none).alias("changed_columns")).filter(
        F.col("drift").isNotNull())
