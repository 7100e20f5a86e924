"""Hand-computed edge cases of grades, percentiles, growth, streaks, daily prices and the filing
lag, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from screenwright.config import DEFAULT_SETTINGS
from screenwright.operators.windows import growth_streak, history_percentile, latest_growth
from screenwright.plans import metrics, scoring, silver

D = dt.date
T = dt.datetime


def test_grade_boundaries(spark):
    df = spark.createDataFrame([(80.1,), (80.0,), (70.0,), (50.0,), (49.9,)], "s double")
    got = [r.g for r in df.select(scoring.grade(F.col("s")).alias("g")).collect()]
    assert got == ["A", "B", "B", "C", "D"]


def test_history_percentile_ranks_null_first(spark):
    df = spark.createDataFrame([("t", 1, None), ("t", 2, 1.0), ("t", 3, 2.0), ("u", 1, 5.0)],
                               "k string, d int, per double")
    got = {(r.k, r.d): r.p for r in history_percentile(df, "k", "per", "p").collect()}
    assert got == {("t", 1): 0.0, ("t", 2): 0.5, ("t", 3): 1.0, ("u", 1): 0.0}


def test_growth_from_a_negative_base(spark):
    df = spark.createDataFrame([("t", 1, -2.0), ("t", 2, 1.0), ("z", 1, 0.0), ("z", 2, 3.0)],
                               "k string, p int, eps double")
    got = {r.k: r.g for r in latest_growth(df, "k", "p", "eps", "g").collect()}
    assert got == {"t": 150.0, "z": None}


@pytest.mark.parametrize("values,want", [
    ([1.0, 2.0, 3.0, 4.0], 3), ([1.0, 3.0, 2.0, 4.0], 1), ([1.0, 2.0, 2.0], 0), ([1.0], 0)])
def test_streak_shapes(spark, values, want):
    df = spark.createDataFrame([("t", i, v) for i, v in enumerate(values)], "k string, y int, v double")
    assert growth_streak(df, "k", "y", "v", "s").first().s == want


def _bar(ticker, snap, hour, day, close):
    return (ticker, snap, T(snap.year, snap.month, snap.day, hour), day, 1.0, 1.0, 1.0, close,
            close, 100)


def test_daily_price_takes_newest_close_and_flags_backfill(spark):
    day = D(2026, 7, 1)
    # made-up bars: three fetches of one day, the newest without a close
    rows = [_bar("AAA", D(2026, 7, 2), 9, day, 10.0), _bar("AAA", D(2026, 7, 3), 9, day, 11.0),
            _bar("AAA", D(2026, 7, 9), 9, day, None),
            _bar("BBB", D(2026, 7, 8), 9, day, 5.0), _bar("CCC", D(2026, 7, 9), 9, day, 6.0)]
    stg = spark.createDataFrame(
        rows, "ticker string, snapshot_date date, ingested_at timestamp, price_date date, "
              "open double, high double, low double, close double, adj_close double, volume bigint")
    out = {r.ticker: (r.close, r.is_backfilled, r.currency)
           for r in silver.fct_price_daily(stg, silver.empty_company_history(spark)).collect()}
    assert out == {"AAA": (11.0, False, None), "BBB": (5.0, False, None),
                   "CCC": (6.0, True, None)}


def test_filing_becomes_visible_ninety_days_after_period_end(spark):
    # one made-up filing: period ending 2022-09-30, so knowable from 2022-12-29
    cells = spark.createDataFrame(
        [("AAA", D(2026, 7, 15), T(2026, 7, 15, 9), "income_stmt", "Net Income", D(2022, 9, 30), 10.0),
         ("AAA", D(2026, 7, 15), T(2026, 7, 15, 9), "income_stmt", "Diluted Average Shares",
          D(2022, 9, 30), 5.0)],
        "ticker string, snapshot_date date, ingested_at timestamp, statement string, "
        "line_item string, period_end date, value double")
    dim = spark.createDataFrame(
        [("AAA", None, None, None, None, "USD", "USD", False, T(2026, 7, 15), None, True)],
        silver.empty_company_history(spark).schema)
    filings = silver.annual_filings(cells)
    assert [r.filing_date for r in filings.collect()] == [D(2022, 12, 29)]
    fin = silver.fct_financials_snapshot(cells, dim, DEFAULT_SETTINGS, filings)
    prices = spark.createDataFrame(
        [("AAA", D(2022, 12, 28), 4.0, "USD"), ("AAA", D(2022, 12, 29), 4.0, "USD"),
         ("AAA", D(2022, 12, 30), 4.0, "USD")],
        "ticker string, price_date date, close double, currency string")
    daily = {r.price_date: r.per for r in metrics.fct_valuation_daily(prices, fin, dim).collect()}
    # the Friday grid row of 2022-12-23 predates the filing; the one of 2022-12-30 carries it
    assert daily == {D(2022, 12, 28): None, D(2022, 12, 29): None, D(2022, 12, 30): 2.0}
