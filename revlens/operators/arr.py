"""Recurring-revenue building blocks shared by the finance, churn and renewal operators.

Two in-force rules are used, and they differ on purpose:

* at a period end (month end, year end) a subscription is in force when start_date <= d and end_date is NULL
  or after d: a subscription ending on Dec 31 is out of that year's ending ARR;
* at a churn date it is in force when start_date <= d <= end_date (NULL end = open): a subscription ending on
  the churn day still counts as lost.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.dates import lit_date
from revlens.functions.money import ARR_TYPE, arr


def in_force_at_period_end(d: date | Column) -> Column:
    """start_date <= d and (end_date NULL or end_date > d)."""
    d = lit_date(d) if isinstance(d, date) else d
    return (F.col("start_date") <= d) & (F.col("end_date").isNull() | (F.col("end_date") > d))


def in_force_at_churn(d: Column) -> Column:
    """start_date <= d <= end_date, NULL end_date meaning open-ended."""
    return (F.col("start_date") <= d) & (F.col("end_date").isNull() | (F.col("end_date") >= d))


def arr_sums_at(subs: DataFrame, points: dict[str, date], by: list[str] | None = None,
                with_counts: bool = False) -> DataFrame:
    """ARR in force at each period end of `points` (name -> date), one pass over subscriptions.

    The result has one column per point (and `n_<name>` counts when asked), grouped by `by` if given.
    Every row is read once and each point is a conditional sum, so the plan is a scan plus a partial
    aggregate: no join against a date spine and no shuffle beyond the grouping.
    """
    value = arr(F.col("monthly_value"))
    aggs = []
    for name, d in points.items():
        cond = in_force_at_period_end(d)
        aggs.append(F.sum(F.when(cond, value)).alias(name))
        if with_counts:
            aggs.append(F.count_if(cond).alias(f"n_{name}"))
    return subs.groupBy(*(by or [])).agg(*aggs)


def arr_in_force_at_events(events: DataFrame, subs: DataFrame, date_col: str,
                           key: str = "customer_id", out: str = "arr_in_force") -> DataFrame:
    """Add to every event the ARR of its customer's subscriptions in force at the event date (churn rule).

    Instead of joining each event to each subscription of its customer (a product that explodes when one
    customer holds many of either), subscriptions become +ARR on their start day and -ARR on the day after
    their end. Deltas and event dates are aggregated per (customer, day), so a customer never holds more
    rows than there are distinct days in the calendar, and a running sum per customer gives the ARR in force
    on every event day. The events then pick up their value with an equi-join on (customer, day).
    Events with a NULL customer or date get 0.
    """
    value = arr(F.col("monthly_value")).cast(ARR_TYPE)
    live = subs.where(
        F.col(key).isNotNull() & F.col("start_date").isNotNull() & F.col("monthly_value").isNotNull()
        & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date"))))
    deltas = live.select(key, F.col("start_date").alias("_day"), value.alias("_delta")).unionByName(
        live.where(F.col("end_date").isNotNull())
        .select(key, F.date_add("end_date", 1).alias("_day"), (-value).alias("_delta")))
    points = (events.where(F.col(key).isNotNull() & F.col(date_col).isNotNull())
              .select(key, F.col(date_col).alias("_day")))
    timeline = (
        deltas.join(points.select(key), key, "left_semi").withColumn("_point", F.lit(False))
        .unionByName(points.withColumn("_delta", F.lit(0).cast(ARR_TYPE)).withColumn("_point", F.lit(True)))
        .groupBy(key, "_day").agg(F.sum("_delta").alias("_delta"), F.max("_point").alias("_point"))
    )
    running = F.sum("_delta").over(
        Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    at_points = (timeline.withColumn("_arr", running).where("_point")
                 .select(F.col(key).alias("_key"), F.col("_day"), F.col("_arr")))
    joined = events.join(
        at_points, (events[key] == at_points["_key"]) & (events[date_col] == at_points["_day"]), "left")
    return joined.drop("_key", "_day").withColumn(out, F.coalesce(F.col("_arr"), F.lit(0)).cast(ARR_TYPE)).drop("_arr")
