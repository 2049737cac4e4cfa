"""Forecasts of made-up daily sales with a known pattern."""

from __future__ import annotations

import datetime as dt

import pytest

from tillstar.plans.forecast import forecast_daily_sales

LAST = dt.date(2024, 12, 31)


def sales(day: dt.date, store: int) -> int:
    return store * (30 if day.weekday() == 5 else 0 if day.weekday() == 6 else 10)


def daily(spark, days: int, change=lambda day, store, net: net):
    """Store 2 sells twice as much as store 1; nobody sells on Sundays."""
    every = [(LAST - dt.timedelta(days=i), store) for i in range(days) for store in (1, 2)]
    data = [(day, store, change(day, store, sales(day, store))) for day, store in every]
    return spark.createDataFrame([r for r in data if r[2]], "sale_date date, Store_ID long, net_sales long").selectExpr(
        "sale_date", "Store_ID", "cast(net_sales as decimal(22,2)) as net_sales")


def test_weekday_pattern_is_repeated(spark):
    found = forecast_daily_sales(daily(spark, 28 + 140)).collect()
    assert len(found) == 2 * 2 * 28
    for r in found:
        assert r.forecast == pytest.approx(sales(r.sale_date, r.Store_ID))
        assert r.net_sales == (sales(r.sale_date, r.Store_ID) if r.span == "backtest" else None)
    assert {r.sale_date for r in found if r.span == "next"} == {LAST + dt.timedelta(days=i) for i in range(1, 29)}


def test_season_of_the_year_before(spark):
    """December sold double a year ago, so the backtest expects it again."""
    start = LAST - dt.timedelta(days=27 + 364)
    found = forecast_daily_sales(daily(
        spark, 28 + 364 + 56, lambda day, store, net: 2 * net if start <= day < start + dt.timedelta(days=28) else net))
    ratio = {round(r.forecast / sales(r.sale_date, r.Store_ID), 1) for r in found.where("span = 'backtest' and forecast > 0").collect()}
    assert len(ratio) <= 2 and min(ratio) >= 1.9  # weekday shares shift a little


def test_backtest_ignores_its_own_days(spark):
    def shown(df):
        return {(r.sale_date, r.Store_ID): round(r.forecast, 6) for r in df.where("span = 'backtest'").collect()}

    begin = LAST - dt.timedelta(days=27)
    other = daily(spark, 100, lambda day, store, net: 7 if day >= begin else net)
    assert shown(forecast_daily_sales(daily(spark, 100))) == shown(forecast_daily_sales(other))


def test_short_history_new_store_and_no_sales(spark):
    rows = [(LAST, 1, 5), (LAST - dt.timedelta(days=28), 2, 8)]
    df = spark.createDataFrame(rows, "sale_date date, Store_ID long, net_sales int")
    found = forecast_daily_sales(df).collect()
    assert {(r.span, r.Store_ID) for r in found} == {("backtest", 2), ("next", 1), ("next", 2)}
    assert {r.forecast for r in found if r.span == "backtest"} == {8.0}
    assert forecast_daily_sales(df.limit(0)).collect() == []
