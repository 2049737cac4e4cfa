"""Forecast of daily store sales from level, weekday and season.

A store's day is forecast as the recent daily sales of all stores, times what
its weekday sells against an average day, times how much the same four weeks
differed from the eight before them a year earlier, times the store's share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.plans.model import RetailModel
from tillstar.plans.reports import daily_store_sales
from tillstar.session import cut_lineage

DAYS = 28
RECENT_DAYS = 56
YEAR_DAYS = 364  # whole weeks, so weekdays meet


def forecast_daily_sales(daily: DataFrame) -> DataFrame:
    """``span, sale_date, Store_ID, net_sales, forecast`` for ``daily(sale_date, Store_ID, net_sales)``.

    The span ``backtest`` covers the last 28 days and is forecast from earlier ones only;
    ``next`` covers the 28 days after. Stores without a sale before a span are left out
    of it. A day without a row has sales of 0. With less than a year and eight weeks of
    history there is no season, with less than a week no weekday."""
    spans = daily.agg(F.max("sale_date").alias("last")).where("last is not null").select(F.explode(F.array(
        F.struct(F.lit("backtest").alias("span"), F.date_sub("last", DAYS - 1).alias("start")),
        F.struct(F.lit("next").alias("span"), F.date_add("last", 1).alias("start")))).alias("s")).select("s.*")
    ago = F.datediff("start", "sale_date")
    history = daily.crossJoin(F.broadcast(spans)).select(
        "span", "start", "Store_ID", F.col("net_sales").cast("double").alias("net"), ago.alias("ago")).where("ago > 0")

    def sold(first: int, last: int):
        return F.sum(F.when(F.col("ago").between(first, last), F.col("net")).otherwise(0.0))

    longest = F.max("ago")
    before = sold(YEAR_DAYS + 1, YEAR_DAYS + RECENT_DAYS) / RECENT_DAYS
    season = F.when((longest >= YEAR_DAYS + RECENT_DAYS) & (before > 0),
                    sold(YEAR_DAYS - DAYS + 1, YEAR_DAYS) / DAYS / F.nullif(before, F.lit(0.0))).otherwise(1.0)
    level = history.groupBy("span").agg(
        (sold(1, RECENT_DAYS) / F.least(longest, F.lit(RECENT_DAYS)) * season).alias("level"),
        sold(1, YEAR_DAYS).alias("year"), (F.floor(longest / 7) * 7).alias("whole_weeks"))
    by_weekday = (history.join(level, "span").where("ago <= whole_weeks")
                  .groupBy("span", F.pmod(-F.col("ago"), F.lit(7)).alias("weekday")).agg(F.sum("net").alias("on_day")))
    all_days = by_weekday.groupBy("span").agg(F.sum("on_day").alias("all_days"))
    weekdays = by_weekday.join(all_days, "span")
    stores = history.groupBy("span", "start", "Store_ID").agg(sold(1, YEAR_DAYS).alias("own"))

    days = stores.join(level, "span").withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(DAYS - 1)))).select(
        "*", F.date_add("start", F.col("day")).alias("sale_date"), (F.col("day") % 7).alias("weekday"))
    # A weekday that never sells has no row; without a whole week every day is average.
    share = F.coalesce(F.col("own") / F.nullif("year", F.lit(0.0)), F.lit(0.0))
    factor = F.when(F.col("whole_weeks") == 0, 1.0).otherwise(
        F.coalesce(7 * F.col("on_day") / F.nullif("all_days", F.lit(0.0)), F.lit(0.0)))
    actual = F.when(F.col("span") == "backtest", F.coalesce("net_sales", F.lit(0))).cast("decimal(22,2)")
    return days.join(weekdays, ["span", "weekday"], "left").join(daily, ["sale_date", "Store_ID"], "left").select(
        "span", "sale_date", "Store_ID", actual.alias("net_sales"),
        F.greatest(F.col("level") * factor * share, F.lit(0.0)).alias("forecast"))


def store_sales_forecast(m: RetailModel) -> DataFrame:
    """Each store's daily net sales for the next four weeks, with a backtest on the last four."""
    return forecast_daily_sales(cut_lineage(daily_store_sales(m).select("sale_date", "Store_ID", "net_sales")))
