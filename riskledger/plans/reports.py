"""Reports over the monthly snapshot and the lifecycle status table.

Every report is an aggregation with partial (map-side) combine, a window
partitioned by record or plant, or a join of already aggregated sides; no
report collects rows to the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskledger.functions import is_critical, month_start
from riskledger.plans.actions import is_open


def _month() -> Column:
    """First day of the snapshot row's (year_ref, month_ref)."""
    return month_start("year_ref", "month_ref")


def _count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("long")


def _month_index(c: Column) -> Column:
    return F.year(c) * 12 + F.month(c)


def executive_kpis(snapshot: DataFrame) -> DataFrame:
    """Per month: records, critical records, critical share and the share of
    records with a matched action plan. The snapshot holds one row per
    record and month, so row counts are distinct record counts."""
    agg = snapshot.groupBy(_month().alias("month_ref")).agg(
        F.count(F.lit(1)).alias("records"),
        _count_if(is_critical("risk_level")).alias("critical"),
        _count_if(F.col("join_plan_id").isNotNull()).alias("planned"))
    return agg.select(
        "month_ref", "records", "critical",
        (F.col("critical") / F.col("records")).alias("critical_share"),
        (F.col("planned") / F.col("records")).alias("planned_share"))


def monthly_trend(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows per month, plant code and risk level."""
    return (snapshot.groupBy(_month().alias("month_ref"), "plant_code", "risk_level")
            .agg(F.count(F.lit(1)).alias("records")))


def _dense_series(counts: DataFrame, key: str, horizon: Column | None = None) -> DataFrame:
    """Every month of each ``key`` from its first month to the horizon
    (default: the latest month of ``counts``); ``counts`` holds ``key,
    month_ref`` plus value columns, and missing months get NULL values."""
    h = counts.agg(F.max("month_ref").alias("horizon")) if horizon is None else None
    firsts = counts.groupBy(key).agg(F.min("month_ref").alias("first"))
    firsts = firsts.crossJoin(F.broadcast(h)) if h is not None else firsts.withColumn("horizon", horizon)
    grid = firsts.select(key, F.explode(F.sequence("first", "horizon", F.expr("interval 1 month"))).alias("month_ref"))
    c = counts.withColumnsRenamed({key: "_k", "month_ref": "_m"})
    cond = grid[key].eqNullSafe(c["_k"]) & (grid["month_ref"] == c["_m"])
    return grid.join(c, cond, "left").drop("_k", "_m")


def period_over_period(snapshot: DataFrame) -> DataFrame:
    """Records per plant code and month against the previous calendar
    month, months without rows counted as zero."""
    counts = snapshot.groupBy("plant_code", _month().alias("month_ref")).agg(F.count(F.lit(1)).alias("records"))
    series = _dense_series(counts, "plant_code").withColumn("records", F.coalesce("records", F.lit(0)).cast("long"))
    w = Window.partitionBy("plant_code").orderBy("month_ref")
    prev = F.coalesce(F.lag("records").over(w), F.lit(0)).cast("long")
    out = series.select("plant_code", "month_ref", "records", prev.alias("prev_records"))
    return out.select(
        "plant_code", "month_ref", "records", "prev_records",
        (F.col("records") - F.col("prev_records")).alias("delta"),
        F.when(F.col("prev_records") != 0,
               (F.col("records") - F.col("prev_records")) / F.col("prev_records")).alias("pct_change"))


def critical_concentrations(snapshot: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` areas per plant code by distinct critical records; ties by
    area (byte order), NULL area last."""
    crit = snapshot.filter(is_critical("risk_level"))
    per_area = crit.groupBy("plant_code", "area").agg(F.count_distinct("record_id").alias("critical"))
    w = Window.partitionBy("plant_code").orderBy(F.col("critical").desc(), F.col("area").asc_nulls_last())
    ranked = per_area.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select("plant_code", F.col("rank").cast("int"), "area", "critical")


def risk_group_mix(snapshot: DataFrame) -> DataFrame:
    """Level mix per safety category and month, one column per level."""
    lv = F.col("risk_level")
    return snapshot.groupBy("saf_category", _month().alias("month_ref")).agg(
        *[_count_if(lv == n).alias(f"level_{n}") for n in (1, 2, 3, 4)],
        _count_if(lv.isNull()).alias("unrated"))


def latest_rows(snapshot: DataFrame) -> DataFrame:
    """Each record's row with the latest (year_ref, month_ref); the snapshot
    has one row per record and month, so the pick is unique."""
    w = Window.partitionBy("record_id").orderBy(F.col("year_ref").desc(), F.col("month_ref").desc())
    return snapshot.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def record_drilldown(snapshot: DataFrame, plant_code: str | None = None, segment: str | None = None,
                     area: str | None = None, months: tuple | None = None) -> DataFrame:
    """Latest detail row of each record inside a slice. ``months`` is an
    inclusive (first, last) pair of dates or ``(year, month)`` tuples."""
    df = snapshot
    for col, val in (("plant_code", plant_code), ("segment", segment), ("area", area)):
        if val is not None:
            df = df.filter(F.col(col) == val)
    if months is not None:
        lo, hi = (_as_month(m) for m in months)
        df = df.filter((_month() >= F.lit(lo)) & (_month() <= F.lit(hi)))
    return latest_rows(df).select(
        "record_id", _month().alias("month_ref"), "plant_code", "segment", "area", "risk", "risk_level",
        "update_date", "join_plan_id", "action_status")


def _as_month(m) -> _dt.date:
    if isinstance(m, _dt.date):
        return m.replace(day=1)
    if isinstance(m, str):
        return _dt.date.fromisoformat(m[:10]).replace(day=1)
    y, mo = m
    return _dt.date(int(y), int(mo), 1)


def risk_distribution(snapshot: DataFrame) -> DataFrame:
    """Distinct records and rows by plant code, segment and area with
    rollup subtotals: level 0 full detail, 1 without area, 2 plant code
    only, 3 grand total."""
    agg = snapshot.rollup("plant_code", "segment", "area").agg(
        F.count_distinct("record_id").alias("records"), F.count(F.lit(1)).alias("rows"),
        F.grouping_id().alias("gid"))
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).when(F.col("gid") == 3, 2).otherwise(3)
    return agg.select("plant_code", "segment", "area", level.cast("int").alias("level"), "records", "rows")


def unplanned_critical_risks(snapshot: DataFrame) -> DataFrame:
    """Records whose latest month is critical and has no matched plan, with
    the months from their first month to that latest month."""
    w = Window.partitionBy("record_id")
    with_first = snapshot.withColumn("_first", F.min(_month()).over(w))
    latest = latest_rows(with_first)
    hit = latest.filter(is_critical("risk_level") & F.col("join_plan_id").isNull())
    return hit.select(
        "record_id", "plant_code", "area", _month().alias("month_ref"), "risk_level",
        (_month_index(_month()) - _month_index(F.col("_first")) + 1).cast("int").alias("months_open"))


def time_to_mitigation(snapshot: DataFrame) -> DataFrame:
    """Months from a record's first critical month to its first later
    non-critical rating; censored when that never happened."""
    m = _month()
    w = Window.partitionBy("record_id")
    marked = snapshot.select(
        "record_id", "plant_code", m.alias("m"), "risk_level",
        F.min(F.when(is_critical("risk_level"), m)).over(w).alias("critical_since"))
    agg = (marked.filter(F.col("critical_since").isNotNull())
           .groupBy("record_id").agg(
               F.min("plant_code").alias("plant_code"), F.first("critical_since").alias("critical_since"),
               F.min(F.when(F.col("risk_level").isin(3, 4) & (F.col("m") > F.col("critical_since")), F.col("m")))
               .alias("mitigated_at")))
    months = (_month_index(F.col("mitigated_at")) - _month_index(F.col("critical_since"))).cast("int")
    return agg.select("record_id", "plant_code", "critical_since", "mitigated_at",
                      F.when(F.col("mitigated_at").isNotNull(), months).alias("months"),
                      F.col("mitigated_at").isNull().alias("censored"))


def mitigation_curve(times: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Share of critical records not yet mitigated after each number of months
    (the Kaplan-Meier estimate), from the rows of :func:`time_to_mitigation`.

    Records that are still critical count as at risk up to their last rated
    month. They are counted per plant code and number of months first, so the
    windows see one row per month of the calendar at most."""
    last = snapshot.filter(F.col("risk_level").isNotNull()).groupBy("record_id").agg(F.max(_month()).alias("last"))
    followed = F.coalesce("months", (_month_index(F.col("last")) - _month_index(F.col("critical_since"))).cast("int"))
    counts = times.join(last, "record_id").groupBy("plant_code", followed.alias("months")).agg(
        F.count(F.lit(1)).alias("followed"), _count_if(~F.col("censored")).alias("mitigated"))
    longest_first = Window.partitionBy("plant_code").orderBy(F.col("months").desc())
    steps = counts.withColumn("at_risk", F.sum("followed").over(longest_first)).filter("mitigated > 0")
    left = F.product(1 - F.col("mitigated") / F.col("at_risk")).over(Window.partitionBy("plant_code").orderBy("months"))
    return steps.select("plant_code", "months", "at_risk", "mitigated", left.alias("still_critical"))


def region_risk_rollup(snapshot: DataFrame, units: DataFrame) -> DataFrame:
    """Current (latest-month) records and critical records per region and
    unit, with region subtotals (level 1) and a grand total (level 2).
    Records match units on the trimmed, case-folded plant name; unmatched
    records fall under a NULL region."""
    latest = latest_rows(snapshot).select(
        "record_id", "risk_level", F.lower(F.trim("plant")).alias("plant_key"))
    u = units.select(F.lower(F.trim("unit_name")).alias("plant_key"), "unit_name", "region")
    joined = latest.join(u, "plant_key", "left")
    agg = joined.rollup("region", "unit_name").agg(
        F.count(F.lit(1)).alias("records"), _count_if(is_critical("risk_level")).alias("critical"),
        F.grouping_id().alias("gid"))
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2)
    return agg.select("region", "unit_name", level.cast("int").alias("level"), "records", "critical")


def audit_sample(drilldown: DataFrame, n: int = 25, seed: int = 7) -> DataFrame:
    """``min(n, records)`` distinct records per plant code, drawn uniformly
    without replacement. Records are ranked by a seeded hash of their id;
    ``row_number() <= n`` lets Spark keep only the ``n`` best per plant in
    each map task before the shuffle, so a dominant plant is not moved whole
    into one reducer."""
    w = Window.partitionBy("plant_code").orderBy(F.xxhash64(F.lit(seed), "record_id"), "record_id")
    picked = drilldown.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
    return picked.select("plant_code", "record_id", "month_ref", "risk_level", "area")


# Lifecycle-status reports.

_STATUS_COUNTS = {"new_count": "NEW", "unchanged_count": "UNCHANGED", "mitigated_count": "MITIGATED",
                  "deleted_count": "DELETED"}


def _status_aggs() -> list[Column]:
    return [*[_count_if(F.col("status") == s).alias(name) for name, s in _STATUS_COUNTS.items()],
            F.count(F.lit(1)).alias("total"), F.sum("weight").cast("long").alias("weight_sum")]


def lifecycle_summary(status: DataFrame) -> DataFrame:
    """Per month: count of each status, all rows and the summed weight."""
    return status.groupBy("month_ref").agg(*_status_aggs())


def lifecycle_by_plant(status: DataFrame) -> DataFrame:
    """Status counts per (carried) plant and month."""
    return status.groupBy("plant", "month_ref").agg(*_status_aggs())


def lifecycle_spikes(by_plant: DataFrame, min_history: int = 6, window_months: int = 12,
                     threshold: float = 3.0) -> DataFrame:
    """Plant-months whose new-risk count is ``threshold`` sample standard
    deviations above the mean of the previous ``window_months`` months
    (zero-filled), once a plant has ``min_history`` earlier months."""
    counts = by_plant.select("plant", "month_ref", "new_count")
    series = _dense_series(counts, "plant").withColumn("new_count", F.coalesce("new_count", F.lit(0)).cast("long"))
    w = Window.partitionBy("plant").orderBy("month_ref")
    prev = w.rowsBetween(-window_months, -1)
    stats = series.select(
        "plant", "month_ref", "new_count",
        (F.row_number().over(w) - 1).alias("history"),
        F.avg("new_count").over(prev).alias("mean_prev"),
        F.stddev_samp("new_count").over(prev).alias("std_prev"))
    z = F.when(F.col("std_prev") != 0, (F.col("new_count") - F.col("mean_prev")) / F.col("std_prev"))
    out = stats.filter(F.col("history") >= min_history).withColumn("z", z)
    return out.filter(F.col("z") >= threshold).select("plant", "month_ref", "new_count", "mean_prev", "std_prev", "z")


def level_transition_matrix(dense: DataFrame) -> DataFrame:
    """Month-to-month level transitions of observed months with a previous
    level, with each transition's share of its (month, from level) row."""
    t = dense.filter(F.col("is_present") & F.col("risk_class_prev").isNotNull())
    agg = t.groupBy("month_ref", F.col("risk_class_prev").alias("from_level"),
                    F.col("risk_class_filled").alias("to_level")).agg(F.count(F.lit(1)).alias("transitions"))
    w = Window.partitionBy("month_ref", "from_level")
    return agg.withColumn("share", F.col("transitions") / F.sum("transitions").over(w))


def snapshot_diff(dense: DataFrame, month_a=None, month_b=None) -> DataFrame:
    """Record-by-record comparison of two months of the dense timeline.
    Defaults: the horizon (B) and the month before it (A)."""
    if month_a is None or month_b is None:
        h = dense.agg(F.max("month_ref").alias("b"))
        months = h.select(F.add_months("b", -1).alias("a"), "b")
    else:
        months = dense.sparkSession.createDataFrame(
            [(_as_month(month_a), _as_month(month_b))], "a date, b date")
    d = dense.crossJoin(F.broadcast(months)).filter((F.col("month_ref") == F.col("a")) | (F.col("month_ref") == F.col("b")))
    is_a = F.col("month_ref") == F.col("a")
    is_b = F.col("month_ref") == F.col("b")
    agg = d.groupBy("record_id").agg(
        F.max(F.when(is_a, F.coalesce(F.col("is_present"), F.lit(False)))).alias("_pa"),
        F.max(F.when(is_b, F.coalesce(F.col("is_present"), F.lit(False)))).alias("_pb"),
        F.max(F.when(is_a, F.col("risk_class_filled"))).alias("level_a"),
        F.max(F.when(is_b, F.col("risk_class_filled"))).alias("level_b"))
    pa = F.coalesce(F.col("_pa"), F.lit(False))
    pb = F.coalesce(F.col("_pb"), F.lit(False))
    la, lb = F.col("level_a"), F.col("level_b")
    change = (F.when(pb & ~pa, "appeared").when(pa & ~pb, "disappeared")
              .when(lb < la, "worsened").when(lb > la, "improved")
              .when(la.isNull() & lb.isNull(), "same")
              .when(la.isNull() | lb.isNull(), "changed")
              .otherwise("same"))
    return agg.select("record_id", pa.alias("present_a"), pb.alias("present_b"), "level_a", "level_b",
                      change.alias("change"))


def record_lifespans(snapshot: DataFrame, status: DataFrame) -> DataFrame:
    """Per record: first and last month, observed months, span, deletions,
    returns after a gap and the level of the last month."""
    m = _month()
    w = Window.partitionBy("record_id").orderBy("m")
    obs = snapshot.select("record_id", m.alias("m"), "risk_level").withColumn("_prev", F.lag("m").over(w))
    ret = F.col("_prev").isNotNull() & (F.col("_prev") != F.add_months("m", -1))
    per = obs.groupBy("record_id").agg(
        F.min("m").alias("first_month"), F.max("m").alias("last_month"),
        F.count(F.lit(1)).alias("observed_months"), _count_if(ret).alias("returns"),
        F.max_by("risk_level", "m").alias("last_level"))
    dels = (status.filter(F.col("status") == "DELETED").groupBy("record_id")
            .agg(F.count(F.lit(1)).alias("deletions")))
    out = per.join(dels, "record_id", "left")
    return out.select(
        "record_id", "first_month", "last_month", "observed_months",
        (_month_index(F.col("last_month")) - _month_index(F.col("first_month")) + 1).cast("int").alias("span_months"),
        F.coalesce("deletions", F.lit(0)).cast("long").alias("deletions"), "returns",
        F.col("last_level").cast("int").alias("last_level"))


def record_timelines(status: DataFrame) -> DataFrame:
    """One nested row per record with its status history sorted by month.
    A record's history is bounded by the calendar months of the table, not
    by the data volume."""
    agg = status.groupBy("record_id").agg(
        F.array_sort(F.collect_list(F.struct("month_ref", "risk_class_filled", "status"))).alias("history"))
    return agg.select("record_id", "history", F.size("history").cast("int").alias("events"),
                      F.element_at("history", -1)["status"].alias("last_status"))


def critical_disappearances(status: DataFrame) -> DataFrame:
    """DELETED rows of critical records, flagged when the record was active
    again in a later month."""
    w = Window.partitionBy("record_id")
    last_active = F.max(F.when(F.col("status_id") == "ACTIVE", F.col("month_ref"))).over(w)
    marked = status.withColumn("_last_active", last_active)
    hit = marked.filter((F.col("status") == "DELETED") & F.col("risk_class_filled").isin(1, 2))
    return hit.select("record_id", "plant", "month_ref", F.col("risk_class_filled").alias("last_level"),
                      F.coalesce(F.col("_last_active") > F.col("month_ref"), F.lit(False)).alias("returned"))


def new_critical_risks(status: DataFrame, snapshot: DataFrame) -> DataFrame:
    """NEW status rows at a critical level with the snapshot row's plant
    code, area and plan status."""
    s = status.filter((F.col("status") == "NEW") & F.col("risk_class_filled").isin(1, 2)).select(
        "record_id", "month_ref", F.col("risk_class_filled").alias("level"))
    snap = snapshot.select("record_id", _month().alias("month_ref"), "plant_code", "area", "join_plan_id",
                           "action_status")
    j = s.join(snap, ["record_id", "month_ref"], "inner")
    return j.select("record_id", "month_ref", "plant_code", "area", "level",
                    F.col("join_plan_id").isNotNull().alias("has_plan"), "action_status")


def plant_monthly_scorecard(snapshot: DataFrame, status: DataFrame, plans: DataFrame) -> DataFrame:
    """One row per plant code and snapshot month: records, critical records,
    lifecycle movements, and open and overdue actions as of that month.

    Open and overdue actions are cumulative: an action counts from the month
    of its update (overdue: from the month after its due month) onwards, so
    they are computed as per-month increments and a running sum per plant
    code instead of a range join of actions against months."""
    from riskledger.functions import plant_code as code_of

    base = snapshot.groupBy("plant_code", _month().alias("month_ref")).agg(
        F.count(F.lit(1)).alias("records"), _count_if(is_critical("risk_level")).alias("critical"))
    st = status.withColumn("plant_code", F.substring_index("record_id", "_", 1)).groupBy("plant_code", "month_ref").agg(
        _count_if(F.col("status") == "NEW").alias("new_count"),
        _count_if(F.col("status") == "MITIGATED").alias("mitigated_count"),
        _count_if(F.col("status") == "DELETED").alias("deleted_count"))
    open_ = plans.filter(F.col("updated_at").isNotNull() & is_open(F.col("status")))
    open_ = open_.select(code_of("plant").alias("plant_code"), F.trunc("updated_at", "month").alias("u"),
                         F.add_months(F.trunc("due_date", "month"), 1).alias("d"))
    inc_open = open_.groupBy("plant_code", F.col("u").alias("month_ref")).agg(F.count(F.lit(1)).alias("d_open"))
    inc_over = (open_.filter(F.col("d").isNotNull())
                .groupBy("plant_code", F.greatest("u", "d").alias("month_ref")).agg(F.count(F.lit(1)).alias("d_over")))
    keys = base.select("plant_code", "month_ref", F.lit(True).alias("_keep"))
    events = (keys.unionByName(inc_open, allowMissingColumns=True).unionByName(inc_over, allowMissingColumns=True)
              .groupBy("plant_code", "month_ref").agg(
                  F.max("_keep").alias("_keep"), F.sum("d_open").alias("d_open"), F.sum("d_over").alias("d_over")))
    w = Window.partitionBy("plant_code").orderBy("month_ref").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = events.select(
        "plant_code", "month_ref", "_keep",
        F.coalesce(F.sum("d_open").over(w), F.lit(0)).cast("long").alias("open_actions"),
        F.coalesce(F.sum("d_over").over(w), F.lit(0)).cast("long").alias("overdue_actions"))
    running = running.filter(F.col("_keep")).drop("_keep")
    out = base.join(st, ["plant_code", "month_ref"], "left").join(running, ["plant_code", "month_ref"], "left")
    return out.select(
        "plant_code", "month_ref", "records", "critical",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
          for c in ("new_count", "mitigated_count", "deleted_count", "open_actions", "overdue_actions")])
