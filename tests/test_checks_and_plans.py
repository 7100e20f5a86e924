"""Every data-quality check finds deliberately corrupted rows; plan shapes of the key operators;
properties of the as-of join, the company history and the scoring rules."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os
import random

from pyspark.sql import functions as F

from screenwright import jobs
from screenwright.config import DEFAULT_SETTINGS
from screenwright.operators.asof import asof_join
from screenwright.operators.joins import band_join
from screenwright.plans import quality, scoring, silver
from screenwright.plans.warehouse import DATED_TABLES
from screenwright.sources.tables import materialize_table

D = dt.date
T = dt.datetime


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_each_check_finds_corrupted_rows(spark):
    # all rows below are made up for the test, each breaking one rule
    fin = spark.createDataFrame(
        [("AAA", D(2026, 7, 17), False, D(2026, 9, 1)),     # filing not yet knowable
         ("AAA", D(2024, 1, 5), False, D(2023, 3, 31)),     # pre-launch row not flagged
         ("BBB", D(2024, 1, 5), True, D(2023, 3, 31)),
         ("BBB", D(2024, 1, 5), True, D(2023, 3, 31)),      # repeated grain key
         (None, D(2026, 7, 17), False, None)],              # NULL ticker
        "ticker string, snapshot_date date, is_reconstructed boolean, "
        "fundamentals_asof_date date")
    dim = spark.createDataFrame(
        [("AAA", "NYSE", T(2026, 7, 15), True), ("BBB", "LSE", T(2026, 7, 15), True)],
        "ticker string, market string, valid_from timestamp, is_current boolean")
    prices = spark.createDataFrame([("ZZZ", D(2026, 7, 1), 1.0), ("AAA", D(2026, 7, 1), None)],
                                   "ticker string, price_date date, close double")
    staged = spark.createDataFrame([("AAA", D(2027, 2, 12))], "ticker string, snapshot_date date")
    scores = spark.createDataFrame([("BBB", D(2024, 1, 5), "v1", "per", 3)],
                                   "ticker string, snapshot_date date, model_version string, "
                                   "metric string, points bigint")
    board = spark.createDataFrame([("AAA", D(2026, 7, 17), "v1", "E")],
                                  "ticker string, snapshot_date date, model_version string, "
                                  "grade string")
    t = {"fct_financials_snapshot": fin, "dim_company": dim, "fct_price_daily": prices,
         "mart_leaderboard": board}

    nn = quality.check_not_null(t, {"fct_financials_snapshot": ["ticker"],
                                    "fct_price_daily": ["close"]}).collect()
    assert sorted((r.table_name, r.column_name, r.violations) for r in nn) == [
        ("fct_financials_snapshot", "ticker", 1), ("fct_price_daily", "close", 1)]
    uq = quality.check_unique(t, [("fct_financials_snapshot", ["ticker", "snapshot_date"], None)])
    assert [(r.key_text, r.occurrences) for r in uq.collect()] == [("BBB|2024-01-05", 2)]
    av = quality.check_accepted_values(t, quality.ACCEPTED_SILVER[:1] + quality.ACCEPTED_GOLD)
    assert sorted((r.table_name, r.value) for r in av.collect()) == [
        ("dim_company", "LSE"), ("mart_leaderboard", "E")]
    rel = quality.check_relationship(t, ["fct_price_daily"], dim).collect()
    assert [(r.ticker, r.violations) for r in rel] == [("ZZZ", 1)]
    assert [r.ticker for r in quality.check_no_lookahead(fin).collect()] == ["AAA"]
    lab = quality.check_reconstruction_labelled(fin, DEFAULT_SETTINGS).collect()
    assert [(r.ticker, r.snapshot_date) for r in lab] == [("AAA", D(2024, 1, 5))]
    live = quality.check_scores_live_only(scores, fin).collect()
    assert [(r.ticker, r.metric) for r in live] == [("BBB", "per")]
    fut = quality.check_not_future({"stg_quote": staged}, D(2027, 1, 8), ["stg_quote"]).collect()
    assert [(r.ticker, r.violations) for r in fut] == [("AAA", 1)]


def test_asof_join_plan_has_no_join_and_band_join_broadcasts(spark):
    left = spark.createDataFrame([("a", D(2024, 1, 2))], "k string, t date")
    right = spark.createDataFrame([("a", D(2024, 1, 1), 1.0)], "k string, rt date, v double")
    plan = _plan(asof_join(left, right, ["k"], "t", "rt", ["v"]))
    assert "Join" not in plan and "Window" in plan
    values = spark.createDataFrame([("per", 3.0)], "metric string, value double")
    bands = spark.createDataFrame([("per", 0.0, 5.0, 2), ("pbr", 0.0, 1.0, 1)],
                                  "metric string, lo double, hi double, p long").hint("broadcast")
    assert "BroadcastHashJoin" in _plan(band_join(values, bands, "metric", "value", "lo", "hi"))


def test_gold_plans_use_no_python_udf(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for name in ("fct_metrics", "fct_valuation_daily", "mart_leaderboard", "mart_price_history",
                 "mart_sector_valuation", "report_stock"):
        wh = jobs.fresh_warehouse(spark, folder)
        wh.store = None  # plan from the raw tables up, nothing written
        plan = _plan(getattr(wh, name))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_asof_join_equals_naive_join_on_random_rows(spark):
    rng = random.Random(23)
    left = [(rng.choice("abc"), D(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 60)), i)
            for i in range(300)]
    right = [(k, D(2024, 1, 1) + dt.timedelta(days=d), float(d))
             for k in "abd" for d in rng.sample(range(0, 60), 15)]
    l_df = spark.createDataFrame(left, "k string, t date, id int")
    r_df = spark.createDataFrame(right, "k string, rt date, v double")
    got = {r.id: r.v for r in asof_join(l_df, r_df, ["k"], "t", "rt", ["v"]).collect()}
    want = {}
    for k, t, i in left:
        cands = [(rt, v) for kk, rt, v in right if kk == k and rt <= t]
        want[i] = max(cands)[1] if cands else None
    assert got == want


def test_unchanged_history_input_changes_nothing(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    wh = jobs.fresh_warehouse(spark, folder)
    wh.store = None
    mapping = wh.rule("exchange_mapping")
    dim = silver.dim_company(wh.stg_quote, mapping)
    last = wh.stg_quote.agg(F.max("snapshot_date")).first()[0]
    again = silver.advance_company_history(dim, wh.stg_quote, mapping, last)
    key = ["ticker", "valid_from"]
    assert again.exceptAll(dim).count() == 0 and dim.exceptAll(again).count() == 0
    assert again.select(*key).distinct().count() == dim.count()


def test_a_new_model_needs_only_rule_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    wh = jobs.fresh_warehouse(spark, folder)
    wh.store = None
    rules = wh.rule("scoring_rules").unionByName(spark.createDataFrame(
        [("v9", "roe", -1e18, 1e18, 7)],
        "model_version string, metric string, min_value double, max_value double, points bigint"))
    models = wh.rule("scoring_models").unionByName(spark.createDataFrame(
        [("v9", "roe", 7, False)],
        "model_version string, metric string, max_points bigint, is_qualitative boolean"))
    scores = scoring.fct_metric_scores(wh.fct_metrics, rules, models, wh.rule("qualitative_moat"))
    board = scoring.mart_leaderboard(wh.fct_metrics, scores, models, wh.dim_company)
    v9 = board.where(F.col("model_version") == "v9")
    with_roe = wh.fct_metrics.where(F.col("roe").isNotNull()).count()
    assert v9.count() == wh.fct_metrics.count()
    assert v9.where(F.col("normalized_score") == 100.0).count() == with_roe


def test_clean_prices_are_shuffled_once_for_their_dates(spark, scratch_dir):
    bars = "ticker string, snapshot_date date, ingested_at timestamp, price_date date, open double, high double, low double, " \
           "close double, adj_close double, volume bigint"
    seen = dt.datetime(2026, 7, 15)
    spark.createDataFrame([(t, seen.date(), seen, D(2026, 7, d), 1.0, 1.0, 1.0, float(d), 1.0, 1) for t in "ab" for d in (1, 2, 2)],
                          bars).write.parquet(f"{scratch_dir}/bars")
    prices = silver.fct_price_daily(spark.read.parquet(f"{scratch_dir}/bars"), silver.empty_company_history(spark).hint("broadcast"))
    assert _plan(prices.repartition("price_date")).count("Exchange hashpartitioning") == 1
    materialize_table(prices, f"{scratch_dir}/daily", *DATED_TABLES["fct_price_daily"])
    written = spark.read.parquet(f"{scratch_dir}/daily")
    assert sorted((r.ticker, r.price_date.day, r.close) for r in written.collect()) == [
        (t, d, float(d)) for t in "ab" for d in (1, 2)]
    assert len(written.inputFiles()) == 2


def test_statement_cells_are_neither_sorted_nor_shuffled(spark, scratch_dir):
    # made-up cells: the newest fetch of "a" has one period only, the one of "b" has none
    seen = dt.datetime(2026, 7, 17)
    rows = [(t, D(2026, 7, day), seen, "income_stmt", item, end, float(day)) for t, day, end in (
        ("a", 15, D(2024, 12, 31)), ("a", 15, D(2025, 12, 31)), ("a", 17, D(2025, 12, 31)), ("b", 15, D(2025, 12, 31)), ("b", 17, None))
        for item in ("Net Income", "Other")]
    spark.createDataFrame(rows, "ticker string, snapshot_date date, ingested_at timestamp, statement string, line_item string, "
                                "period_end date, value double").write.parquet(f"{scratch_dir}/cells")
    filings = silver.annual_filings(spark.read.parquet(f"{scratch_dir}/cells"))
    assert [(r.ticker, r.period_end, r.net_income) for r in filings.collect()] == [("a", D(2025, 12, 31), 17.0)]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with too many stocks to broadcast
    try:
        plan = _plan(silver.annual_filings(spark.read.parquet(f"{scratch_dir}/cells")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    steps = [line.lstrip(" :+-*()0123456789") for line in plan.splitlines()]
    for scan in (i for i, step in enumerate(steps) if step.startswith("FileScan")):
        above = next(s for s in reversed(steps[:scan]) if not s.startswith(("Filter", "Project", "ColumnarToRow")))
        assert above.startswith("HashAggregate"), above
