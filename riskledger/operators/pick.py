"""Top-1 per group.

``row_number() == 1`` over a window lets Catalyst insert a partial
``WindowGroupLimit`` before the exchange, so each map task forwards at most
one row per group: a hot key (one record holding a large share of the rows)
is reduced map-side instead of landing whole in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_group(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column],
                    tie_break: bool = True) -> DataFrame:
    """Keep the first row of each ``keys`` group under ``order``.

    With ``tie_break`` every remaining orderable column is appended to the
    ordering (ascending, NULLs first), so the pick never depends on row order
    or partitioning.
    """
    order = list(order)
    if tie_break:
        used = {str(k) for k in keys}
        for field in df.schema.fields:
            name = field.name
            if name in used or field.dataType.typeName() in ("map", "array", "struct", "binary"):
                continue
            order.append(F.col(f"`{name}`").asc_nulls_first())
    w = Window.partitionBy(*keys).orderBy(*order)
    rn = "__first_per_group_rn"
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1).drop(rn)
