"""Date expressions: text dates, week indexes, period starts and period spines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import config


def lit_date(d: date | str) -> Column:
    return F.lit(d if isinstance(d, date) else date.fromisoformat(d)).cast("date")


def parse_date_text(text: Column) -> Column:
    """A date written M/D/YYYY (leading zeros optional) or YYYY-MM-DD; NULL when it fits neither form,
    names no real day, or carries surrounding blanks."""
    return (F.when(text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(text, "M/d/yyyy"))
            .when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd")))


def week_index(d: Column, anchor: date = config.ANCHOR) -> Column:
    """Days since `anchor` divided by 7, truncated toward zero: days -6 to 6 are week 0."""
    return F.call_function("div", F.datediff(d, lit_date(anchor)), F.lit(7)).cast("int")


def week_start(week: Column, anchor: date = config.ANCHOR) -> Column:
    return F.date_add(lit_date(anchor), (week * F.lit(7)).cast("int"))


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def quarter_start(d: Column) -> Column:
    return F.trunc(d, "quarter")


def in_half_open(d: Column, start: date, end: date) -> Column:
    """start <= d < end, written as a range so that parquet row groups can be skipped."""
    return (d >= lit_date(start)) & (d < lit_date(end))


def in_year(d: Column, year: int) -> Column:
    return in_half_open(d, date(year, 1, 1), date(year + 1, 1, 1))


def in_years(d: Column, years) -> Column:
    """d falls in one of `years`; a single range over the span narrows the scan, the list keeps gaps out."""
    years = sorted(set(years))
    return in_half_open(d, date(years[0], 1, 1), date(years[-1] + 1, 1, 1)) & F.year(d).isin(years)


def month_ends(year: int) -> list[date]:
    out = []
    for m in range(1, 13):
        nxt = date(year + (m == 12), m % 12 + 1, 1)
        out.append(date.fromordinal(nxt.toordinal() - 1))
    return out


def year_spine(spark: SparkSession, years, name: str = "fiscal_year") -> DataFrame:
    """One row per year; a fixed handful of rows, safe to broadcast. Built from literals on the JVM side."""
    values = [F.lit(int(y)).cast("int") for y in sorted(set(years))]
    return spark.range(1).select(F.explode(F.array(*values)).alias(name))


def quarter_spine(spark: SparkSession, years) -> DataFrame:
    """First day of every quarter of `years`."""
    values = [lit_date(date(y, m, 1)) for y in sorted(set(years)) for m in (1, 4, 7, 10)]
    return spark.range(1).select(F.explode(F.array(*values)).alias("quarter_start"))
