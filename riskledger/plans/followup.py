"""Follow-up of action plans: the dashboard table, the owners' workload and
what finished plans have changed."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskledger.functions import month_start
from riskledger.operators.pick import first_per_group
from riskledger.plans.actions import ACTION_KEY, COMPLETED_PREFIX, is_open, keyed_actions, newest_first, not_cancelled


def dashboard_dataset(snapshot: DataFrame, status: DataFrame, actions: DataFrame) -> DataFrame:
    """Every lifecycle event with the place, category and plan of its record,
    from the stored snapshot, status and action tables.

    A month without a snapshot row, such as that of a deletion, takes the
    latest row before it, NULLs included. Both tables go through one window
    per record, so no month grid is made; actions are counted per plan before
    the join, so several of them multiply nothing."""
    place = ("plant_code", "segment", "area", "saf_category", "join_plan_id")
    known = snapshot.select("record_id", month_start("year_ref", "month_ref").alias("month_ref"), F.struct(*place).alias("place"))
    events = status.select("record_id", "month_ref", F.struct("status", "weight", "risk_class_filled").alias("event"))
    upto = Window.partitionBy("record_id").orderBy("month_ref", F.col("event").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    rows = (known.unionByName(events, allowMissingColumns=True)
            .withColumn("place", F.last("place", ignorenulls=True).over(upto)).filter(F.col("event").isNotNull()))
    plans = actions.groupBy("plan_id").agg(
        F.count(F.lit(1)).alias("plan_actions"), F.count_if(F.col("status").startswith(COMPLETED_PREFIX)).alias("completed_actions"))
    rows = rows.select("record_id", "month_ref", *[f"place.{c}" for c in place[:-1]], F.col("event.risk_class_filled").alias("risk_level"),
                       "event.status", "event.weight", F.col("place.join_plan_id").alias("plan_id"))
    return rows.join(plans, "plan_id", "left").select(
        "record_id", "month_ref", *place[:-1], "risk_level", "status", "weight", "plan_id",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("plan_actions", "completed_actions")])


def plan_owner_workload(lineage: DataFrame, first: _dt.date = _dt.date(2019, 1, 1), last: _dt.date = _dt.date(2026, 6, 1)) -> DataFrame:
    """Open and overdue actions per owner at the end of each month from
    ``first`` to ``last``.

    A version of an action holds from its month until the next one's. The
    months in which it is open are an interval, and so are those in which it
    is overdue; their ends are summed as plus and minus events per owner, so
    months are only made where an owner has an open action. Deliveries of the
    same version count once."""
    rows = keyed_actions(lineage).filter(F.col("updated_at").isNotNull()).withColumn("month", F.trunc("updated_at", "month"))
    versions = first_per_group(rows, [*ACTION_KEY, "month"], [
        *newest_first(), F.col("due_date").asc_nulls_first(), F.col("completion_date").asc_nulls_first()])
    following = F.lead("month").over(Window.partitionBy(*ACTION_KEY).orderBy("month"))
    after = F.add_months(F.lit(last), 1)
    spans = versions.withColumn("end", F.least(following, F.trunc("completion_date", "month"), after)).filter(is_open(F.col("status")))
    spans = spans.select("owner", "end", F.greatest("month", F.lit(first)).alias("start"), F.trunc("due_date", "month").alias("due"))
    late = F.when(F.col("due").isNotNull(), F.greatest("start", "due"))

    def event(month, opened: int, overdue: int):
        return F.struct(month.alias("month_ref"), F.lit(opened).alias("opened"), F.lit(overdue).alias("overdue"))

    events = spans.filter("start < end").select("owner", F.explode(F.array(
        event(F.col("start"), 1, 0), event(F.col("end"), -1, 0),
        F.when(late < F.col("end"), event(late, 0, 1)), F.when(late < F.col("end"), event(F.col("end"), 0, -1)))).alias("e"))
    steps = events.filter("e IS NOT NULL").groupBy("owner", "e.month_ref").agg(F.sum("e.opened").alias("opened"), F.sum("e.overdue").alias("overdue"))
    order = Window.partitionBy("owner").orderBy("month_ref")
    state = steps.select("owner", "month_ref", F.lead("month_ref").over(order).alias("next"),
                         F.sum("opened").over(order).alias("open_actions"), F.sum("overdue").over(order).alias("overdue_actions"))
    months = F.explode(F.sequence("month_ref", F.add_months("next", -1), F.expr("interval 1 month")))
    return state.filter("open_actions > 0").select("owner", months.alias("month_ref"), "open_actions", "overdue_actions")


def plan_effectiveness(actions: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per finished plan, how many of its records were rated less severe after
    it than before.

    A plan is finished in the month in which the last of its actions was
    completed; cancelled actions do not count, and actions without a plan are
    left out. Compared are the last rated month up to then and the last one
    after it."""
    own = actions.filter(not_cancelled(F.col("status")) & (F.col("plan_id") != "unknown"))
    finished = own.groupBy("plan_id").agg(
        F.trunc(F.max("completion_date"), "month").alias("finished_month"),
        F.count_if(F.col("completion_date").isNull()).alias("unfinished")).filter("unfinished = 0").drop("unfinished")
    month = month_start("year_ref", "month_ref")
    records = snapshot.select(F.col("join_plan_id").alias("plan_id"), "record_id").distinct().join(finished, "plan_id")
    rated = snapshot.filter(F.col("risk_level").isNotNull()).select("record_id", month.alias("month"), "risk_level")
    # The level is the last digit, so the greatest number is that of the last month.
    stamp = (F.year("month") * 12 + F.month("month")) * 10 + F.col("risk_level")
    levels = records.join(rated, "record_id", "left").groupBy("plan_id", "finished_month", "record_id").agg(
        (F.max(F.when(F.col("month") <= F.col("finished_month"), stamp)) % 10).alias("before"),
        (F.max(F.when(F.col("month") > F.col("finished_month"), stamp)) % 10).alias("after"))
    change = F.col("after") - F.col("before")
    return levels.groupBy("plan_id", "finished_month").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(change > 0).alias("improved"), F.count_if(change == 0).alias("unchanged"),
        F.count_if(change < 0).alias("worsened"), F.count_if(change.isNull()).alias("not_comparable"))
