"""Monthly timelines of records: forward fill, previous-month state, the
lifecycle classification and the dense month grid.

Everything is computed from the observed record-months alone, with one
window partitioned by record and ordered by month. Gap months never change a
carried value, so the previous month's filled level is simply the filled
level of the previous observed row, and the single DELETED row after an
observation (or the gap months of the dense grid) are generated from the
``lead`` month with ``explode``, not by joining a full record x month grid.
The table-wide horizon is a one-row aggregate attached with a broadcast
cross join, so it stays lazy and its size is fixed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskledger.functions import status_code, status_weight

SEVERITY = "severity"
ORDINAL = "ordinal"

STATUS_COLUMNS = ("record_id", "plant", "month_ref", "risk_effective", "risk_class_filled", "status_id",
                  "status", "status_code", "weight")
DENSE_COLUMNS = ("record_id", "month_ref", "is_present", "risk_level_observed", "risk_class_filled",
                 "risk_effective", "risk_class_prev", "is_present_prev")


def add_months(c: Column, n: int) -> Column:
    return F.add_months(c, n)


def with_horizon(df: DataFrame, month: str = "month_ref", horizon: Column | None = None) -> DataFrame:
    """Attach the horizon: the latest month of the whole input unless given."""
    if horizon is not None:
        return df.withColumn("horizon", horizon)
    h = df.agg(F.max(month).alias("horizon"))
    return df.crossJoin(F.broadcast(h))


def observed_states(months: DataFrame, key: str = "record_id", month: str = "month_ref",
                    level: str = "risk_level", label: str = "risk", carry: tuple[str, ...] = ("plant",)) -> DataFrame:
    """Per observed record-month: the filled level and label, the previous
    month's filled level, the neighbouring observed months, and carried
    columns (latest non-NULL at or before the month)."""
    w = Window.partitionBy(key).orderBy(month)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    return months.select(
        key, month, level, "horizon",
        F.last(level, ignorenulls=True).over(upto).alias("cur"),
        F.last(level, ignorenulls=True).over(before).alias("prev"),
        F.last(label, ignorenulls=True).over(upto).alias("risk_effective"),
        *[F.last(c, ignorenulls=True).over(upto).alias(c) for c in carry],
        F.lag(month).over(w).alias("prev_month"),
        F.lead(month).over(w).alias("next_month"),
    )


def transition_status(cur: Column, prev: Column, direction: str = SEVERITY) -> Column:
    """Status of an observed month; NULL when no rule applies.

    ``severity`` reads a larger level number as less severe (mitigation);
    ``ordinal`` keeps the legacy reading where a larger number is NEW."""
    if direction not in (SEVERITY, ORDINAL):
        raise ValueError(f"direction must be {SEVERITY!r} or {ORDINAL!r}")
    up, down = ("MITIGATED", "NEW") if direction == SEVERITY else ("NEW", "MITIGATED")
    return (F.when(prev.isNull(), F.lit("NEW"))
            .when(cur > prev, F.lit(up))
            .when(cur < prev, F.lit(down))
            .when(cur == prev, F.lit("UNCHANGED")))


def classify_lifecycle(months: DataFrame, direction: str = SEVERITY, horizon: Column | None = None) -> DataFrame:
    """Lifecycle rows from observed record-months.

    Input: ``record_id, month_ref (date), risk, risk_level, plant`` with one
    row per record and month. Output: one row per observed month with a
    status, plus a DELETED row for the month after an observation when that
    month is unobserved and not past the horizon."""
    states = observed_states(with_horizon(months, horizon=horizon))
    observed_status = transition_status(F.col("cur"), F.col("prev"), direction)
    nxt = add_months(F.col("month_ref"), 1)
    deleted = (F.col("month_ref") < F.col("horizon")) & (F.col("next_month").isNull() | (F.col("next_month") > nxt))

    def event(month_col, status, status_id):
        return F.struct(month_col.alias("month_ref"), status.alias("status"), F.lit(status_id).alias("status_id"))

    events = F.array(event(F.col("month_ref"), observed_status, "ACTIVE"),
                     F.when(deleted, event(nxt, F.lit("DELETED"), "INACTIVE")))
    exploded = states.select(
        "record_id", "plant", "risk_effective", F.col("cur").alias("risk_class_filled"),
        F.explode(F.filter(events, lambda e: e.isNotNull() & e["status"].isNotNull())).alias("e"))
    return exploded.select(
        "record_id", "plant", F.col("e.month_ref").alias("month_ref"), "risk_effective",
        F.col("risk_class_filled").cast("int").alias("risk_class_filled"),
        F.col("e.status_id").alias("status_id"), F.col("e.status").alias("status"),
        status_code(F.col("e.status")).alias("status_code"),
        status_weight(F.col("e.status")).alias("weight"))


def dense_timeline(months: DataFrame, horizon: Column | None = None) -> DataFrame:
    """Every record-month from the record's first observed month to the
    horizon, gaps included, with presence, observed and carried levels and
    the previous month's values. Each observed row expands into itself and
    the gap months up to the next observation."""
    states = observed_states(with_horizon(months, horizon=horizon))
    last = F.coalesce(add_months(F.col("next_month"), -1), F.col("horizon"))
    grid = states.select(
        "*", F.explode(F.sequence(F.col("month_ref"), last, F.expr("interval 1 month"))).alias("g"))
    here = F.col("g") == F.col("month_ref")
    follows = F.col("prev_month") == add_months(F.col("month_ref"), -1)
    return grid.select(
        "record_id", F.col("g").alias("month_ref"),
        F.when(here, F.lit(True)).alias("is_present"),
        F.when(here, F.col("risk_level")).cast("int").alias("risk_level_observed"),
        F.col("cur").cast("int").alias("risk_class_filled"),
        "risk_effective",
        F.when(here, F.col("prev")).otherwise(F.col("cur")).cast("int").alias("risk_class_prev"),
        F.when(here, F.when(follows, F.lit(True)))
        .otherwise(F.when(F.col("g") == add_months(F.col("month_ref"), 1), F.lit(True))).alias("is_present_prev"))


# Building blocks of the dense formulation, kept as public operators: the
# month grid joined to observations gives the same timeline as
# :func:`dense_timeline` and serves as its cross-check.

def latest_month(df: DataFrame, month: str = "month_ref") -> DataFrame:
    """One-row frame with the table-wide latest month (``horizon``)."""
    return df.agg(F.max(F.trunc(month, "month")).alias("horizon"))


def first_month(df: DataFrame, key: str = "record_id", month: str = "month_ref") -> DataFrame:
    """First observed month per key."""
    return df.groupBy(key).agg(F.min(month).alias("first_month"))


def month_grid(df: DataFrame, key: str = "record_id", month: str = "month_ref",
               horizon: Column | None = None) -> DataFrame:
    """A row per key and month from the key's first month to the horizon
    (default: the latest month of ``df``), both inclusive."""
    firsts = first_month(df, key, month)
    if horizon is None:
        firsts = firsts.crossJoin(F.broadcast(latest_month(df, month)))
    else:
        firsts = firsts.withColumn("horizon", horizon)
    return firsts.select(key, F.explode(F.sequence("first_month", "horizon", F.expr("interval 1 month")))
                         .alias(month))


def join_timeline(grid: DataFrame, observed: DataFrame, key: str = "record_id",
                  month: str = "month_ref") -> DataFrame:
    """Grid left-joined to observations; ``is_present`` is TRUE on observed
    months and NULL in gaps."""
    obs = observed.withColumn("is_present", F.lit(True))
    return grid.join(obs, [key, month], "left")


def forward_fill(df: DataFrame, key: str, order: str, cols: dict[str, str]) -> DataFrame:
    """Carry the last non-NULL value of each column forward within a key,
    each column on its own: ``cols`` maps source to output name."""
    w = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({dst: F.last(src, ignorenulls=True).over(w) for src, dst in cols.items()})


def previous_state(df: DataFrame, key: str, order: str, cols: dict[str, str]) -> DataFrame:
    """The previous row's values within a key (NULL on the first row)."""
    w = Window.partitionBy(key).orderBy(order)
    return df.withColumns({dst: F.lag(src).over(w) for src, dst in cols.items()})


def dense_timeline_by_grid(months: DataFrame) -> DataFrame:
    """:func:`dense_timeline` computed the direct way: full grid, join,
    forward fill, previous month."""
    grid = month_grid(months)
    joined = join_timeline(grid, months.select("record_id", "month_ref", "risk", "risk_level"))
    filled = forward_fill(joined, "record_id", "month_ref",
                          {"risk_level": "risk_class_filled", "risk": "risk_effective"})
    prev = previous_state(filled, "record_id", "month_ref",
                          {"risk_class_filled": "risk_class_prev", "is_present": "is_present_prev"})
    return prev.select("record_id", "month_ref", "is_present", F.col("risk_level").alias("risk_level_observed"),
                       "risk_class_filled", "risk_effective", "risk_class_prev", "is_present_prev")
