"""Queries without a reference statement, each against a brute-force pandas version computed
from the warehouse tables they read (sf0.01), plus the rank-error bound of the approximate
median against exact medians."""

from __future__ import annotations

import datetime as dt
import math
import os

import pandas as pd
import pytest

from pyspark.sql import functions as F

from screenwright import jobs
from screenwright.plans import silver


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def wh(spark, folder):
    return jobs.warehouse(spark, folder)


def _pd(df):
    return df.toPandas()


def _key(df, cols):
    return df.sort_values(cols).reset_index(drop=True)


def _close(a, b):
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)) or (
            isinstance(b, float) and math.isnan(b)):
        return (a is None or (isinstance(a, float) and math.isnan(a))) and (
            b is None or (isinstance(b, float) and math.isnan(b)))
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_point_in_time_metrics_use_only_knowable_filings_and_dividends(spark, folder, wh):
    got = _pd(jobs.point_in_time_metrics(spark, folder)).set_index(["ticker", "snapshot_date"])
    base = _pd(wh.fct_metrics).set_index(["ticker", "snapshot_date"])
    assert sorted(got.index) == sorted(base.index)
    # ratios that do not depend on history are those of the weekly metrics
    for c in ["close", "per", "pbr", "roe", "fcf_yield", "debt_ratio"]:
        bad = [i for i in base.index if not _close(got.at[i, c], base.at[i, c])]
        assert bad == [], c
    snap = _pd(wh.fct_financials_snapshot).set_index(["ticker", "snapshot_date"])
    # what fetches up to each date reported
    known = {d: (_pd(silver.annual_filings(wh.stg_financials.where(F.col("snapshot_date") <= F.lit(d)))),
                 _pd(silver.fct_dividend_history(wh.stg_dividends.where(F.col("snapshot_date") <= F.lit(d)))))
             for d in {d for _, d in got.index}}
    for filings, _ in known.values():
        filings["eps"] = [n / s if s not in (0, None) and not pd.isna(s) and not pd.isna(n) else None
                          for n, s in zip(filings.net_income, filings.shares_outstanding)]
    for (t, d), row in got.iterrows():
        filings, divs = known[d]
        # EPS growth from the filing the snapshot carries against the period before it
        pe = snap.at[(t, d), "income_period_end"]
        f = filings[filings.ticker == t].sort_values("period_end")
        g = None
        if pe is not None and not pd.isna(pe) and pe in list(f.period_end):
            pos = list(f.period_end).index(pe)
            if pos > 0:
                x, prev = f.eps.iloc[pos], f.eps.iloc[pos - 1]
                if x is not None and prev is not None and not pd.isna(x) and not pd.isna(prev) and prev != 0:
                    g = (x - prev) / abs(prev) * 100
        per = row.per
        want_peg = per / g if (g is not None and not pd.isna(per) and per > 0 and g > 0) else None
        assert _close(row.peg, want_peg), (t, d)
        # dividends: the newest year before the snapshot's own year, and the streak ending there
        dv = divs[(divs.ticker == t) & (divs.fiscal_year < d.year)].sort_values("fiscal_year")
        if len(dv) == 0:
            assert pd.isna(row.dividend_yield) and row.div_growth_years == 0
            continue
        close = base.at[(t, d), "close"]
        dps = dv.dividend_per_share.iloc[-1]
        want_y = dps / close * 100 if close not in (0, None) and not pd.isna(close) and not pd.isna(dps) else None
        assert _close(row.dividend_yield, want_y), (t, d)
        vals = list(dv.dividend_per_share)
        streak = 0
        for i in range(len(vals) - 1, 0, -1):
            a, b = vals[i - 1], vals[i]
            if pd.isna(a) or pd.isna(b) or b > a:
                streak += 1
            else:
                break
        assert row.div_growth_years == streak, (t, d)


def test_model_disagreement_driver_brute_force(spark, folder, wh):
    got = _pd(jobs.model_disagreement_driver(spark, folder))
    cmp = _pd(wh.mart_model_comparison)
    latest = cmp.snapshot_date.max()
    day = cmp[(cmp.snapshot_date == latest) & cmp.rank_delta.notna()].copy()
    day["absd"] = day.rank_delta.abs()
    worst = day.sort_values(["absd", "ticker"], ascending=[False, True]).head(20)
    assert list(got.sort_values(["rank_delta", "ticker"]).ticker) == list(
        worst.sort_values(["rank_delta", "ticker"]).ticker)
    scores = _pd(wh.fct_metric_scores)
    models = _pd(wh.rule("scoring_models"))
    maxima = models.groupby("model_version").max_points.sum()
    for _, r in got.iterrows():
        s = scores[(scores.ticker == r.ticker) & (scores.snapshot_date == r.snapshot_date)]
        gaps = {}
        for m, part in s.groupby("metric"):
            a = part[part.model_version == "v1"].points.sum()
            b = part[part.model_version == "v2"].points.sum()
            gap = a / maxima["v1"] * 100 - b / maxima["v2"] * 100
            if gap * r.rank_delta < 0:  # the model that ranks the stock higher gives more
                gaps[m] = (gap, a, b)
        if not gaps:
            assert pd.isna(r.driver_metric)
            continue
        best = max(gaps, key=lambda m: (abs(gaps[m][0]), m))
        assert r.driver_metric == best
        assert (r.v1_points, r.v2_points) == (gaps[best][1], gaps[best][2])


def test_four_week_movers_brute_force(spark, folder, wh):
    got = _pd(jobs.four_week_movers(spark, folder))
    lb = _pd(wh.mart_leaderboard)
    lb = lb[(lb.model_version == "v2") & (lb.snapshot_date <= jobs.S.today)]
    snap = _pd(wh.fct_financials_snapshot).set_index(["ticker", "snapshot_date"])
    latest = lb.snapshot_date.max()
    rows = []
    for _, r in lb[lb.snapshot_date == latest].iterrows():
        back = r.snapshot_date - dt.timedelta(days=28)
        hist = lb[(lb.ticker == r.ticker) & (lb.snapshot_date <= back)
                  & (lb.snapshot_date >= back - dt.timedelta(days=6))]
        if len(hist) == 0:
            continue
        p = hist.sort_values("snapshot_date").iloc[-1]
        change = round(r.normalized_score - p.normalized_score + 1e-12, 1)
        a = snap.at[(r.ticker, r.snapshot_date), "fundamentals_asof_date"]
        b = snap.at[(p.ticker, p.snapshot_date), "fundamentals_asof_date"]
        same = (pd.isna(a) and pd.isna(b)) or a == b
        rows.append((r.ticker, p.snapshot_date, change, "price" if same else "fundamentals"))
    want = sorted(rows, key=lambda x: (-abs(x[2]), x[0]))[:20]
    have = sorted(((r.ticker, r.prev_snapshot_date, r.score_change, r.driver)
                   for _, r in got.iterrows()), key=lambda x: (-abs(x[2]), x[0]))
    assert have == want


def test_sector_median_approx_rank_error(spark, folder, wh):
    got = _pd(jobs.sector_per_median_approx(spark, folder))
    val = _pd(wh.fct_valuation_daily)
    dim = _pd(wh.dim_company)
    cur = dim[dim.is_current][["ticker", "sector"]]
    v = val[val.per.notna()].merge(cur, on="ticker")
    v["sector"] = v.sector.astype(object).where(v.sector.notna(), None)
    groups = {k: sorted(g.per) for k, g in v.groupby(v.sector.fillna("\0"))}
    assert len(got) == len(groups)
    for _, r in got.iterrows():
        vals = groups[r.sector if r.sector is not None else "\0"]
        n = len(vals)
        assert r.n == n
        k = math.ceil(n / 2)
        positions = [i + 1 for i, x in enumerate(vals) if x == r.median_per]
        assert positions, "median must be an observed value"
        assert min(abs(p - k) for p in positions) <= 0.01 * n
