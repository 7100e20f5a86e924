"""Restated figures, price backfill ranges and the envelope of a run, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from screenwright.plans.refetch import financial_restatements, price_backfill_plan


def _day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def test_restatements_follow_the_newest_fetch_of_each_date(spark):
    period = _day("2025-12-31")
    rows = [
        ("AA", "2026-07-15", 1, "Revenue", 100.0),
        ("AA", "2026-07-22", 1, "Revenue", 999.0),   # replaced on the same date by the next row
        ("AA", "2026-07-22", 2, "Revenue", 100.0),
        ("AA", "2026-07-29", 1, "Revenue", None),
        ("AA", "2026-08-05", 1, "Revenue", 80.0),
        ("AA", "2026-08-05", 1, "Revenue", 80.0),
        ("AA", "2026-08-12", 1, "Revenue", 100.0),
        ("AA", "2026-07-15", 1, "Debt", 0.0),
        ("AA", "2026-08-05", 1, "Debt", 5.0),
        ("BB", "2026-08-05", 1, "Debt", 7.0),
    ]
    staged = spark.createDataFrame(
        [(t, _day(d), dt.datetime(2026, 9, 1, hour), "balance", item, period, v) for t, d, hour, item, v in rows],
        "ticker string, snapshot_date date, ingested_at timestamp, statement string, line_item string,"
        " period_end date, value double")
    got = {(r.line_item, str(r.snapshot_date), str(r.prev_snapshot_date), r.old_value, r.new_value, r.change_pct)
           for r in financial_restatements(staged).collect()}
    assert got == {("Revenue", "2026-08-05", "2026-07-22", 100.0, 80.0, -20.0),
                   ("Revenue", "2026-08-12", "2026-08-05", 80.0, 100.0, 25.0),
                   ("Debt", "2026-08-05", "2026-07-15", 0.0, 5.0, None)}


def test_backfill_ranges_skip_weekends_and_days_without_a_market(spark):
    # trading days: Thu 1, Fri 2, Mon 5, Tue 6, Thu 8 January 2026; Wed 7 is a holiday
    prices = {"ALL": [1, 2, 5, 6, 8], "GAP": [1, 6], "LATE": [3, 6, 8], "TAIL": [2, 5], "SAT": [1, 3, 5, 6, 8],
              "NEW": [9]}
    daily = spark.createDataFrame([(t, dt.date(2026, 1, d)) for t, days in prices.items() for d in days],
                                  "ticker string, price_date date")
    bars = daily.unionByName(spark.createDataFrame(
        [("GAP", dt.date(2026, 1, 5)), ("GAP", dt.date(2026, 1, 5)), ("GAP", dt.date(2026, 1, 4)),
         ("LATE", dt.date(2026, 1, 2)), ("NONE", dt.date(2026, 1, 1)), ("GAP", None)], daily.schema))
    tickers = spark.createDataFrame([(t,) for t in [*prices, "NONE", "NONE"]], "ticker string")
    got = {(r.ticker, r.start_date.day, r.end_date.day, r.missing_days, r.days_without_close)
           for r in price_backfill_plan(tickers, daily, bars, dt.date(2026, 1, 8)).collect()}
    assert got == {("GAP", 2, 5, 2, 1), ("GAP", 8, 8, 1, 0), ("LATE", 5, 5, 1, 0), ("TAIL", 6, 8, 2, 0),
                   ("SAT", 2, 2, 1, 0), ("NEW", 1, 8, 5, 0), ("NONE", 1, 8, 5, 1)}
