"""The headline measures split by account segment and region, as the report's slicers show them."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens import config
from revlens.functions.dates import in_half_open, in_year, lit_date
from revlens.functions.money import ARR_TYPE, arr, percent, ratio, zero_if_null
from revlens.operators.arr import arr_in_force_at_events, in_force_at_period_end
from revlens.operators.sales import distinct_rows, sales_opportunities

DIMENSIONS = ("segment", "region")
SLICE = ("dimension", "dimension_value")


def _sliced(facts: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Each row once per dimension, with the value that it has there (columns: dimension to column)."""
    pairs = F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(c).alias("dimension_value")) for d, c in columns.items()]))
    return facts.select(pairs, *[c for c in facts.columns if c not in columns.values()])


def _sums(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in df.columns if c not in keys])


def _subscription_facts(subs: DataFrame, year: int, as_of: date, window: tuple[date, date]) -> DataFrame:
    """Per customer and start date, which tells new from expansion ARR: what its subscriptions add to each ARR measure."""
    value = arr(F.col("monthly_value"))
    renewing = (F.col("start_date") <= lit_date(as_of)) & in_half_open(F.col("end_date"), *window)
    periods = subs.groupBy("customer_id", "start_date").agg(
        F.sum(F.when(in_force_at_period_end(date(year - 1, 12, 31)), value)).alias("start_arr"),
        F.sum(F.when(in_force_at_period_end(date(year, 12, 31)), value)).alias("end_arr"),
        F.sum(F.when(in_year(F.col("start_date"), year), value)).alias("started_arr"),
        F.sum(F.when(in_year(F.col("end_date"), year), value)).alias("ended_arr"),
        F.sum(F.when(renewing, value)).alias("renewal_arr"), F.count_if(renewing).alias("renewals"))
    first = F.when(F.col("customer_id").isNotNull(), F.min("start_date").over(Window.partitionBy("customer_id")))
    return (periods.withColumn("expansion_arr", F.when(~F.coalesce(F.col("start_date") == first, F.lit(False)), F.col("started_arr")))
            .drop("start_date"))


def _customer_facts(subs: DataFrame, churn: DataFrame, customers: DataFrame, nps: DataFrame, tickets: DataFrame, year: int) -> DataFrame:
    """One row per customer id that any table names, with its account and its part of each measure. Every table is reduced
    to sums per customer first; they meet in one aggregate."""
    in_slice = (F.col("region") == config.CHURN_REGION) & in_half_open(F.col("churn_date"), *config.CHURN_PERIOD)
    events = churn.where(in_year(F.col("churn_date"), year) | in_slice).select("customer_id", "churn_date", "region")
    churned = arr_in_force_at_events(events, subs, "churn_date").groupBy("customer_id").agg(
        F.sum(F.when(in_year(F.col("churn_date"), year), F.col("arr_in_force"))).alias("churned_arr"),
        F.sum(F.when(in_slice, F.col("arr_in_force"))).alias("lost_arr"), F.count_if(in_slice).alias("losses"))
    answered = F.when(in_year(F.col("date"), year), F.col("score"))
    dated = F.col("date").isNotNull() & F.col("score").isNotNull()
    scores = nps.groupBy("customer_id").agg(F.sum(answered).alias("score_sum"), F.count(answered).alias("scores"),
                                            F.max(F.when(dated, F.struct("date", "score"))).alias("latest"))
    recent = tickets.where(F.col("created_at") >= lit_date(config.TICKETS_SINCE)).groupBy("customer_id").agg(F.count("*").alias("tickets"))
    known = customers.select("customer_id", "account_id", F.lit(1).alias("listed"))
    facts = _subscription_facts(subs, year, config.AS_OF, config.RENEWAL_WINDOW)
    for other in (churned, scores, recent, known):
        facts = facts.unionByName(other, allowMissingColumns=True)
    single = ("latest", "account_id")
    each = facts.groupBy("customer_id").agg(*[F.max(c).alias(c) for c in single], *[
        F.sum(c).alias(c) for c in facts.columns if c not in ("customer_id", *single)])
    is_customer = F.col("customer_id").isNotNull()
    at_risk = (F.col("latest.score") < config.NPS_BELOW) | (F.col("tickets") >= config.MIN_TICKETS)
    return each.select(
        "account_id", "start_arr", "end_arr", "started_arr", "ended_arr", "expansion_arr", "churned_arr", "lost_arr", "renewal_arr", "score_sum", "scores",
        (is_customer & (F.col("losses") > 0)).cast("int").alias("lost_customers"), (is_customer & (F.col("renewals") > 0)).cast("int").alias("renewing_customers"),
        ((F.col("listed") > 0) & (F.col("renewal_arr") > 0) & at_risk).cast("int").alias("flagged"))


def _deal_facts(deals: DataFrame, activities: DataFrame, year: int) -> DataFrame:
    """Sums per slice, and the two middle day counts of its wins, read off counts per number of days."""
    closed, is_open = in_year(F.col("actual_close"), year), F.col("status") == "open"
    won = closed & (F.col("status") == "won")
    fresh = is_open & (F.col("created_at") >= F.date_sub(lit_date(config.AS_OF), config.FRESH_DAYS))
    amount = F.col("amount_usd")
    touches = (distinct_rows(activities, "opportunity_id").where(F.col("opportunity_id").isNotNull())
               .groupBy("opportunity_id").agg(F.count("*").alias("_touches")))
    days = F.when(won, F.datediff("actual_close", "created_at"))
    rows = deals.join(touches, "opportunity_id", "left").select(
        "segment", "account_region", days.alias("days"), won.cast("int").alias("won"), (closed & (F.col("status") == "lost")).cast("int").alias("lost"),
        F.when(won, amount).alias("bookings"), F.when(is_open, amount).alias("open_amount"), F.when(fresh, amount).alias("fresh_amount"),
        F.when(won, F.col("_touches")).alias("touches"), days.isNotNull().cast("int").alias("timed"))
    counted = _sums(_sliced(rows, {"segment": "segment", "region": "account_region"}), (*SLICE, "days"))
    whole = Window.partitionBy(*SLICE)  # a row for each number of days
    total, upto = F.sum("timed").over(whole), F.sum("timed").over(whole.orderBy("days").rowsBetween(Window.unboundedPreceding, 0))

    def at_rank(rank: Column) -> Column:
        return F.min(F.when(F.col("_upto") >= rank, F.col("days")))

    ranked = counted.withColumns({"_total": total, "_upto": upto})
    return ranked.groupBy(*SLICE).agg(
        *[F.sum(c).alias(c) for c in ("won", "lost", "bookings", "open_amount", "fresh_amount", "touches")],
        at_rank(F.floor((F.col("_total") + 1) / 2)).alias("low_days"), at_rank(F.floor(F.col("_total") / 2) + 1).alias("high_days"))


def headline_measures_by_dimension(subs: DataFrame, churn_events: DataFrame, opps: DataFrame, accounts: DataFrame, leads: DataFrame,
                                   activities: DataFrame, customers: DataFrame, nps: DataFrame, tickets: DataFrame,
                                   year: int = config.YEAR) -> DataFrame:
    """Every headline measure but the spend for each account segment and each region, NULL included.

    Facts belong to their account, directly or through their customer or deal; those without a known account belong to NULL.
    Facts are summed per customer or account before they meet its segment and region, then once for both dimensions.
    Sums are those of the whole company, split; targets stay whole.
    """
    places = accounts.select(F.col("account_id").alias("_account"), *DIMENSIONS)
    by_name = {d: d for d in DIMENSIONS}

    def placed(facts: DataFrame) -> DataFrame:
        rows = facts.join(places, F.col("account_id") == F.col("_account"), "left").drop("account_id", "_account")
        return _sums(_sliced(rows, by_name), SLICE)

    qualified = opps.where(F.col("account_id").isNotNull() & F.col("created_at").isNotNull()).select("account_id").distinct()
    sqls = (leads.where(F.col("account_id").isNotNull() & in_year(F.col("created_at"), year)).groupBy("account_id")
            .agg(F.count("*").alias("sqls")).join(qualified, "account_id", "left_semi"))
    values = _sliced(places.drop("_account"), by_name)
    nulls = accounts.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, DIMENSIONS))).alias("dimension"), F.lit(None).cast("string").alias("dimension_value"))
    parts = [values.union(nulls).distinct(), placed(_customer_facts(subs, churn_events, customers, nps, tickets, year)), placed(sqls),
             _deal_facts(sales_opportunities(opps, accounts), activities, year)]
    facts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    row = _sums(facts, SLICE)  # at most one row of each part per slice

    yy = f"FY{year % 100:02d}"
    start, end = zero_if_null(F.col("start_arr")), zero_if_null(F.col("end_arr"))
    kept = start + zero_if_null(F.col("expansion_arr")) - zero_if_null(F.col("churned_arr"))
    measures = {
        "ARR Growth %": ratio(end - start, start), f"NDR {yy}": percent(kept.cast(ARR_TYPE), start).cast("double") / 100, f"Ending ARR {yy}": end,
        f"Started ARR {yy}": zero_if_null(F.col("started_arr")), f"Ended ARR {yy}": zero_if_null(F.col("ended_arr")),
        "ARR Lost S Q3": zero_if_null(F.col("lost_arr")), "Churned Customers S Q3": F.coalesce("lost_customers", F.lit(0)),
        f"Bookings {yy}": F.col("bookings"), f"Win Rate {yy}": ratio(F.col("won"), F.col("won") + F.col("lost")),
        "Median Velocity Days": (F.col("low_days") + F.col("high_days")) / 2, "Touches per Won Deal": ratio(F.coalesce("touches", F.lit(0)), F.col("won")),
        "Open Pipe $": F.col("open_amount"), "Open Pipe Fresh $": F.col("fresh_amount"),
        "Qualified Coverage": ratio(F.col("fresh_amount"), F.lit(float(config.BOOKINGS_TARGET))),
        "Renewal ARR Q1-25": zero_if_null(F.col("renewal_arr")), "Renewing Customers Q1-25": F.coalesce("renewing_customers", F.lit(0)),
        "Flagged Renewals": F.coalesce("flagged", F.lit(0)), f"NPS {yy}": ratio(F.col("score_sum"), F.col("scores")), f"SQLs {yy}": F.coalesce("sqls", F.lit(0)),
    }
    return row.select(*SLICE, F.inline(F.array(*[
        F.struct(F.lit(name).alias("measure"), value.cast("double").alias("value")) for name, value in measures.items()])))
