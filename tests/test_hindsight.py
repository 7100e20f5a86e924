"""Published metrics and scores against warehouses rebuilt from the fetches of their time."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from frames import diff_rows, rows_of_spark
from screenwright import jobs
from screenwright.plans.hindsight import newest_prices_as_known
from screenwright.plans.returns import metric_return_correlation
from screenwright.plans.staging import newest_bars, stg_prices
from screenwright.plans.warehouse import Warehouse
from screenwright.schemas import ENDPOINTS, METRICS

DAY = dt.date(2026, 9, 4)


def _warehouse_of(spark, wh, date, store):
    """The whole warehouse, built from the fetches up to ``date`` only."""
    then = {f"raw_{e}": wh.raw(e).where(F.col("snapshot_date") <= F.lit(date)) for e in ENDPOINTS}
    return Warehouse(spark, wh.inputs | then, store=store)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_published_metrics_and_revisions_equal_rebuilt_warehouses(spark, data_root, scratch_dir, folder_name):
    folder = f"{data_root}/{folder_name}"
    wh = jobs.warehouse(spark, folder)
    published = jobs.metrics_as_published(spark, folder).cache()
    dates = sorted(r[0] for r in published.select("snapshot_date").distinct().collect())
    revisions = jobs.published_score_revisions(spark, folder).cache()
    assert revisions.where(F.col("snapshot_date") == F.lit(dates[-1])).count() == 0
    assert revisions.count() > 0
    for date in (dates[0], dates[len(dates) // 2]):
        on_day = F.col("snapshot_date") == F.lit(date)
        then = _warehouse_of(spark, wh, date, f"{scratch_dir}/{date}")
        assert diff_rows(rows_of_spark(published.where(on_day)), rows_of_spark(then.fct_metrics.where(on_day))) == ([], [], 0, 0)
        now, was = ({(r.ticker, r.model_version, r.metric): r.points for r in w.fct_metric_scores.where(on_day).collect()}
                    for w in (wh, then))
        changed = {}
        for key in sorted(now.keys() | was.keys()):
            if now.get(key, 0) != was.get(key, 0):
                changed.setdefault(key[:2], []).append(key[2])
        ranks = {(r.ticker, r.model_version): (r.normalized_score, r.grade, r.rank) for r in then.mart_leaderboard.where(on_day).collect()}
        found = revisions.where(on_day).collect()
        assert {(r.ticker, r.model_version): r.changed_metrics for r in found} == changed
        assert all(ranks[r.ticker, r.model_version] == (r.published_score, r.published_grade, r.published_rank) for r in found)


def test_newest_bars_give_the_prices_that_all_bars_give(spark):
    # made-up fetches: a last bar without a close, a day given twice, days after the fetch, no bar at all, a failed fetch
    def fetch(day, bars):
        index = ",".join(f'"2026-09-{d:02d}T04:00:00.000Z"' for d, _ in bars)
        data = ",".join(f"[1,2,3,{close}]" for _, close in bars)
        return "a", dt.date(2026, 9, day), dt.datetime(2026, 9, day), f'{{"columns":[],"index":[{index}],"data":[{data}]}}'
    fetches = [fetch(4, [(1, 5), (3, 7), (3, 6), (4, "null")]), fetch(8, [(2, 1), (9, 8), (10, 9)]), fetch(11, []),
               ("b", DAY, dt.datetime(2026, 9, 4), None)]
    raw = spark.createDataFrame(fetches, "ticker string, snapshot_date date, ingested_at timestamp, payload string")
    assert newest_bars(raw).count() == 4
    found = [sorted(newest_prices_as_known(bars).collect()) for bars in (newest_bars(raw), stg_prices(raw))]
    assert found[0] == found[1]
    assert [(r.known_from.day, r.close) for r in found[0]] == [(4, 7.0), (8, 7.0), (9, 8.0), (10, 9.0)]


def test_correlation_of_metrics_with_returns(spark):
    pers, returns = [5.0, 5.0, 7.0, 9.0, None, 3.0], [0.3, 0.1, 0.1, -0.2, 0.5, None]
    names = [f"T{n}" for n in range(6)]
    metrics = spark.createDataFrame([(t, DAY, p, 4) for t, p in zip(names, pers)] + [("T0", DAY + dt.timedelta(days=28), 1.0, 4)],
                                    "ticker string, snapshot_date date, per double, div_growth_years long")
    metrics = metrics.withColumns({m: F.lit(None).cast("double") for m in METRICS if m not in metrics.columns})
    prices = [(t, DAY, 10.0) for t in names] + [(t, DAY + dt.timedelta(days=28), float("inf") if r is None else 10 * (1 + r))
                                                for t, r in zip(names, returns)]
    found = {(r.snapshot_date, r.metric): (r.stocks, r.rank_correlation) for r in metric_return_correlation(
        metrics, spark.createDataFrame(prices, "ticker string, price_date date, adj_close double")).collect()}
    assert len(found) == 2 * len(METRICS)
    expected = pd.Series(pers[:4]).rank().corr(pd.Series(returns[:4]).rank())
    assert found[DAY, "per"] == (4, round(expected, 3))
    assert found[DAY, "div_growth_years"] == (5, None) and found[DAY, "roe"] == (0, None)
    assert found[DAY + dt.timedelta(days=28), "per"] == (0, None)
