"""Hand-worked returns, steady grades and payload fields."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from screenwright import jobs
from screenwright.plans.drift import payload_field_drift
from screenwright.plans.insights import steady_grade_profile
from screenwright.plans.marts import trailing_period
from screenwright.plans.returns import score_backtest
from screenwright.schemas import METRICS

D = dt.date
START = D(2026, 9, 4)


def test_returns_by_grade(spark):
    day = lambda n: START + dt.timedelta(days=n)
    board = spark.createDataFrame(
        [(t, START, m, g) for t, grades in {"AAA": "AB", "BBB": "AA", "CCC": "BB", "DDD": "BD", "EEE": "CC"}.items()
         for m, g in zip(("v1", "v2"), grades)] + [("AAA", day(7), "v1", "A")],
        "ticker string, snapshot_date date, model_version string, grade string")
    prices = spark.createDataFrame(
        [("AAA", day(0), 10.0), ("AAA", day(28), 12.0),
         ("BBB", day(-6), 10.0), ("BBB", day(22), 9.0), ("BBB", day(1), 99.0),  # oldest days that still count
         ("CCC", day(-7), 10.0), ("CCC", day(28), 20.0),  # a day too old
         ("DDD", day(-1), 4.0), ("DDD", day(0), 0.0), ("DDD", day(27), 6.0), ("DDD", day(28), None)],
        "ticker string, price_date date, adj_close double")
    rows = {(r.model_version, r.snapshot_date, r.grade): r for r in score_backtest(board, prices).collect()}
    shown = {k: (r.stocks, r.priced_stocks, r.avg_return and round(r.avg_return, 9)) for k, r in rows.items()}
    assert shown == {("v1", START, "A"): (2, 2, 0.05), ("v1", START, "B"): (2, 1, 0.5), ("v1", START, "C"): (1, 0, None),
                     ("v2", START, "A"): (1, 1, -0.1), ("v2", START, "B"): (2, 1, 0.2), ("v2", START, "C"): (1, 0, None),
                     ("v2", START, "D"): (1, 1, 0.5), ("v1", day(7), "A"): (1, 0, None)}
    assert {round(r.universe_return, 9) for k, r in rows.items() if k[1] == START} == {0.2}
    assert rows["v1", day(7), "A"].universe_return is None


def test_backtest_covers_every_graded_stock(spark, data_root):
    folder = f"{data_root}/odd"
    rows = jobs.score_backtest(spark, folder).collect()
    metrics = jobs.point_in_time_metrics(spark, folder).groupBy("snapshot_date").count().collect()
    per_date = {(m, r["snapshot_date"]): r["count"] for r in metrics for m in {r.model_version for r in rows}}
    found = {}
    for r in rows:
        found[r.model_version, r.snapshot_date] = found.get((r.model_version, r.snapshot_date), 0) + r.stocks
    assert found == per_date and any(r.priced_stocks for r in rows)


def test_steady_stocks_have_long_runs(spark):
    grades = {"AAA": "ABBAC", "BBB": "AAACA", "CCC": "DDDDD"}
    dates = [START + dt.timedelta(days=7 * n) for n in range(5)]
    board = spark.createDataFrame([(t, d, "v1", g) for t, gs in grades.items() for d, g in zip(dates, gs)]
                                  + [("CCC", d, "v2", "C") for d in dates],
                                  "ticker string, snapshot_date date, model_version string, grade string")
    metrics = spark.createDataFrame([(t, d, float(10 * n + k)) for n, t in enumerate(grades) for k, d in enumerate(dates)],
                                    "ticker string, snapshot_date date, per double")
    metrics = metrics.withColumns({m: F.lit(None).cast("double") for m in METRICS if m != "per"})
    rows = {(r.model_version, r.metric): tuple(r)[2:] for r in steady_grade_profile(board, metrics).collect()}
    assert len(rows) == 2 * len(METRICS)
    assert rows["v1", "per"] == (1, 1.0, 14.0)  # 0 1 2 3 against 4, 10-14 and 20-24
    assert rows["v2", "per"] == (0, None, 22.0) and rows["v1", "peg"] == (1, None, None)


def test_a_renamed_field_vanishes_and_another_appears(spark):
    schema = "snapshot_date date, ticker string, payload string"
    week = lambda n: START + dt.timedelta(days=7 * n)
    quote = [(week(0), "A", '{"sector": null, "pe": 1}'), (week(0), "A", '{"pe": 1}'), (week(0), "B", "[1]"),
             (week(1), "A", '{"trailingPE": 1, "sector": "x"}'), (week(2), "A", None), (week(3), "C", '{"pe": 2}')]
    prices = [(week(0), "A", '{"columns": ["Open", "Close"]}'), (week(1), "A", '{"columns": ["Close", "Open"]}')]
    cash = [(week(0), "A", '{"cashflow": {"index": ["Free Cash Flow"]}, "odd": 3, "new": {"index": []}}')]
    found = payload_field_drift({n: spark.createDataFrame(r, schema) for n, r in
                                 {"quote": quote, "price_history": prices, "financials": cash}.items()}).collect()
    rows = {(r.endpoint, (r.snapshot_date - START).days // 7, r.field): (r.tickers, r.tickers_with_field, r.change) for r in found}
    assert {k: v for k, v in rows.items() if k[0] == "quote"} == {
        ("quote", 0, "pe"): (2, 1, "none"), ("quote", 1, "pe"): (1, 0, "vanished"), ("quote", 3, "pe"): (1, 1, "appeared"),
        ("quote", 0, "sector"): (2, 1, "none"), ("quote", 1, "sector"): (1, 1, "none"), ("quote", 3, "sector"): (1, 0, "vanished"),
        ("quote", 0, "trailingPE"): (2, 0, "none"), ("quote", 1, "trailingPE"): (1, 1, "appeared"), ("quote", 3, "trailingPE"): (1, 0, "vanished")}
    assert rows["price_history", 1, "0 Open"] == (1, 0, "vanished") and rows["price_history", 1, "0 Close"] == (1, 1, "appeared")
    assert [k for k in rows if k[0] == "financials"] == [("financials", 0, "cashflow Free Cash Flow")]


def test_three_years_are_read_by_partition(spark, data_root):
    recent = trailing_period(jobs.fct_valuation_daily(spark, f"{data_root}/sf0.001"), "price_date", 3)
    plan = recent._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [")[1].split("PushedFilters")[0]
    assert "price_date" in filters and "subquery" in filters.lower()
