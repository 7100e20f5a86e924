"""Hand-worked payload numbers and return correlations."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pytest

from screenwright.plans.inputs import unreadable_values
from screenwright.plans.peers import correlations, return_peers
from screenwright.schemas import ENVELOPE

DAY = dt.date(2026, 9, 4)


def _fetch(endpoint, ticker, payload, hour=1):
    text = payload if payload is None else json.dumps(payload)
    return DAY, dt.datetime(2026, 9, 4, hour), "made-up", endpoint, ticker, "{}", 200, text


def test_unreadable_numbers_are_counted_and_set_aside(spark, scratch_dir):
    """The payloads are made up for the test."""
    quotes = [_fetch("quote", "A", {"trailingPE": "n/a", "marketCap": 10.5, "currentPrice": 3}),
              _fetch("quote", "A", {"trailingPE": "n/a", "marketCap": 10.5, "currentPrice": 3}),  # a copy
              _fetch("quote", "A", {"trailingPE": "", "marketCap": 1e3}, hour=2),  # a retry
              _fetch("quote", "B", {"trailingPE": None, "marketCap": 7}), _fetch("quote", "C", None)]
    bars = [_fetch("price_history", "A", {"index": [], "data": [[1, 2, 3, "?", 5, 6.5], [1], None, [1, 2, 3, 4, 5, 6]]})]
    frame = {"index": ["x"], "columns": ["y"], "data": [[1, "-", None], None]}
    statements = [_fetch("financials", "A", {"income_stmt": frame, "cashflow": frame}), _fetch("financials", "B", {"income_stmt": None})]
    dividends = [_fetch("dividends", "A", {"index": ["z"], "data": ["0.1", 0.2, None]})]
    raw = {e: spark.createDataFrame(rows, ENVELOPE) for e, rows in {
        "quote": quotes, "price_history": bars, "financials": statements, "dividends": dividends}.items()}
    found = unreadable_values(raw, f"{scratch_dir}/found", f"{scratch_dir}/held").collect()
    assert {(r.table_name, r.column_name): tuple(r)[3:] for r in found} == {
        ("stg_quote", "trailing_pe"): (2, 2, 1, ""), ("stg_quote", "market_cap"): (3, 1, 1, "10.5"),
        ("stg_prices", "close"): (2, 1, 1, "?"), ("stg_prices", "volume"): (2, 1, 1, "6.5"),
        ("stg_financials", "value"): (4, 2, 1, "-")}
    held = sorted(map(tuple, spark.read.parquet(f"{scratch_dir}/held").collect()), key=str)
    assert held == sorted([quotes[0], quotes[2], bars[0], statements[0]], key=str)


def test_correlations_use_common_days_only():
    rng = np.random.default_rng(7)
    rows = rng.normal(0, 0.01, (12, 60))
    rows[rng.random(rows.shape) < 0.3] = np.nan
    rows[3] = np.where(np.isnan(rows[3]), np.nan, 0.02)  # constant
    rows[5, 30:], rows[6, :30] = np.nan, np.nan  # no common day
    found, days = correlations(rows, rows)
    for i in range(12):
        for j in range(12):
            both = ~np.isnan(rows[i]) & ~np.isnan(rows[j])
            assert days[i, j] == both.sum()
            if 3 in (i, j) or not both.any():
                assert np.isnan(found[i, j])
            else:
                assert found[i, j] == pytest.approx(np.corrcoef(rows[i, both], rows[j, both])[0, 1], abs=1e-9)


def test_peers_do_not_depend_on_the_size_of_blocks(spark):
    rng = np.random.default_rng(11)
    names = [f"T{n:02}" for n in range(20)]
    prices = np.cumprod(1 + rng.normal(0, 0.01, (20, 40)), axis=1)
    prices[1] = prices[0]  # a tie for every other stock
    rows = [(t, DAY + dt.timedelta(days=d), float(p)) for t, ps in zip(names, prices) for d, p in enumerate(ps)]
    daily = spark.createDataFrame(rows, "ticker string, price_date date, adj_close double")
    dim = spark.createDataFrame([(t, "x" if n < 15 else None if n == 19 else "y", True) for n, t in enumerate(names)],
                                "ticker string, sector string, is_current boolean")
    whole, cut = ({(r.ticker, r.position): (r.peer, r.common_days) for r in return_peers(daily, dim, 3, 30, size).collect()}
                  for size in (100, 4))
    assert whole == cut and len(whole) == 19 * 3
    assert whole["T00", 1] == ("T01", 39) and not any("T19" in key for key in whole)
    assert return_peers(daily, dim, 3, 40).count() == 0
