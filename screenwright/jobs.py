"""Runnable jobs: one function per warehouse table, analysis query, check and build step.

Each takes a Spark session and the folder holding the raw fetch tables and rule tables
(``raw_quote.parquet`` ... ``screener_listings.parquet``) and returns a DataFrame. Tables that
several later tables read are written once per job under the session's shared storage folder
(``spark.checkpoint.dir``), so each job's plan starts from written tables rather than repeating
the JSON shredding.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwright.config import DEFAULT_SETTINGS
from screenwright.plans import analysis as A
from screenwright.plans import insights as I
from screenwright.plans import quality as Q
from screenwright.plans import drift, hindsight, inputs, peers, refetch, refresh, returns, scoring, silver, staging
from screenwright.plans.pipeline import (
    SOURCE, Storage, backfill_bronze, company_history as _company_history, gold_build as _gold_build,
    land_raw_snapshot as _land, load_bronze_partition as _load, quality_gate as _quality_gate,
    silver_build as _silver_build, weekly_ingest as _weekly_ingest,
    weekly_warehouse_build as _weekly_build,
)
from screenwright.plans.universe import select_universe as _select_universe
from screenwright.plans.warehouse import RULE_NAMES, Warehouse
from screenwright.schemas import ENDPOINTS
from screenwright.session import new_run_folder
from screenwright.sources.landing import build_envelope as _build_envelope, pack_price_payloads
from screenwright.sources.rules import rule_table_counts

S = DEFAULT_SETTINGS
FIRST_RUN = dt.date(2026, 7, 15)
NEWEST_RUN = dt.date(2026, 12, 25)


# Warehouses built in this process, by session and input folder; see :func:`warehouse`.
_BUILT: dict[tuple, Warehouse] = {}


def _input_state(spark: SparkSession, root: str) -> tuple:
    """Number, size, newest modification time and names of the input tables' files. Spark lists the
    files without opening them, so it works for any storage and costs the same for any rows."""
    tables = [f"{root.rstrip('/')}/{name}.parquet" for name in [*(f"raw_{e}" for e in ENDPOINTS), *RULE_NAMES]]
    files = spark.read.format("binaryFile").load(tables)
    return tuple(files.agg(F.count("*"), F.sum("length"), F.max("modificationTime"),
                           F.sum(F.xxhash64("path", "length").cast("decimal(38,0)"))).first())


def warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The warehouse over ``root`` for this session.

    Its shared tables (staging, Silver, metrics, scores, marts) are written once, on first use,
    to a folder under the session's shared storage, and every later job of the session over the
    same unchanged inputs reads them back instead of shredding the raw JSON again, the way
    analysts query a warehouse built by the weekly job. A change to the input files starts a
    new build.
    """
    key = (spark.sparkContext.applicationId, id(spark), root, _input_state(spark, root))
    wh = _BUILT.get(key)
    if wh is None:
        for old in [k for k in _BUILT if k[:3] == key[:3]]:
            del _BUILT[old]
        wh = Warehouse.from_folder(spark, root, S, store=new_run_folder(spark, "tables"))
        _BUILT[key] = wh
    return wh


def forget_built_warehouses() -> None:
    """Drop this process's record of built warehouses, so the next job builds from the raw
    tables again (its written tables stay where they are)."""
    _BUILT.clear()


def fresh_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """A warehouse over ``root`` that shares no written table with earlier jobs."""
    return Warehouse.from_folder(spark, root, S, store=new_run_folder(spark, "tables"))


def _storage(spark: SparkSession) -> Storage:
    return Storage(new_run_folder(spark, "warehouse"))


def _raw(wh: Warehouse) -> dict[str, DataFrame]:
    return {e: wh.raw(e) for e in ENDPOINTS}


def _rules(wh: Warehouse) -> dict[str, DataFrame]:
    return {n: wh.rule(n) for n in RULE_NAMES}


def _last_run_date(wh: Warehouse) -> dt.date:
    """The newest snapshot date of the quote fetches that is not after ``today``."""
    row = (wh.raw("quote").where(F.col("snapshot_date") <= F.lit(S.today))
           .agg(F.max("snapshot_date")).first())
    return row[0]


# Staging and Silver

def stg_quote(spark, root): return warehouse(spark, root).stg_quote
def stg_prices(spark, root): return warehouse(spark, root).stg_prices
def stg_financials(spark, root): return warehouse(spark, root).stg_financials
def stg_dividends(spark, root): return warehouse(spark, root).stg_dividends
def dim_company(spark, root): return warehouse(spark, root).dim_company
def fct_price_daily(spark, root): return warehouse(spark, root).fct_price_daily
def annual_filings(spark, root): return warehouse(spark, root).annual_filings
def fct_financials_snapshot(spark, root): return warehouse(spark, root).fct_financials_snapshot
def fct_dividend_history(spark, root): return warehouse(spark, root).fct_dividend_history
def weekly_grid(spark, root): return warehouse(spark, root).weekly_grid


# Gold

def fct_metrics(spark, root): return warehouse(spark, root).fct_metrics
def fct_valuation_daily(spark, root): return warehouse(spark, root).fct_valuation_daily
def int_metrics_unpivot(spark, root): return warehouse(spark, root).int_metrics_unpivot
def fct_metric_scores(spark, root): return warehouse(spark, root).fct_metric_scores
def mart_leaderboard(spark, root): return warehouse(spark, root).mart_leaderboard
def mart_model_comparison(spark, root): return warehouse(spark, root).mart_model_comparison
def mart_score_history(spark, root): return warehouse(spark, root).mart_score_history
def mart_data_quality(spark, root): return warehouse(spark, root).mart_data_quality
def mart_sector_valuation(spark, root): return warehouse(spark, root).mart_sector_valuation
def mart_price_history(spark, root): return warehouse(spark, root).mart_price_history
def report_stock(spark, root): return warehouse(spark, root).report_stock
def report_sector(spark, root): return warehouse(spark, root).report_sector


def score_pbr_by_roe(spark, root):
    return scoring.score_pbr_by_roe(warehouse(spark, root).fct_metrics, S)


def score_moat(spark, root):
    wh = warehouse(spark, root)
    return scoring.score_moat(wh.fct_metrics, wh.rule("scoring_models"),
                              wh.rule("qualitative_moat"))


# Analysis

def companies_per_market(spark, root): return A.companies_per_market(warehouse(spark, root).dim_company)
def companies_per_sector(spark, root): return A.companies_per_sector(warehouse(spark, root).dim_company)
def industries_per_sector(spark, root): return A.industries_per_sector(warehouse(spark, root).dim_company)
def price_date_range(spark, root): return A.price_date_range(warehouse(spark, root).fct_price_daily)
def years_of_history(spark, root): return A.years_of_history(warehouse(spark, root).fct_price_daily)
def snapshot_coverage(spark, root): return A.snapshot_coverage(warehouse(spark, root).fct_metrics)
def universe_size(spark, root): return A.universe_size(warehouse(spark, root).fct_metrics)
def average_metrics(spark, root): return A.average_metrics(warehouse(spark, root).fct_metrics)
def grade_counts(spark, root): return A.grade_counts(warehouse(spark, root).mart_leaderboard)
def key_measures(spark, root): return A.key_measures(warehouse(spark, root).fct_metrics)
def per_segments(spark, root): return A.per_segments(warehouse(spark, root).fct_metrics)
def dividend_segments(spark, root): return A.dividend_segments(warehouse(spark, root).fct_metrics)
def grade_share(spark, root): return A.grade_share(warehouse(spark, root).mart_leaderboard)
def top_sector_share(spark, root): return A.top_sector_share(warehouse(spark, root).mart_leaderboard)
def top_by_score(spark, root): return A.top_by_score(warehouse(spark, root).mart_leaderboard)
def per_by_year(spark, root): return A.per_by_year(warehouse(spark, root).fct_valuation_daily)
def per_by_month(spark, root): return A.per_by_month(warehouse(spark, root).fct_valuation_daily)
def per_moving_average(spark, root): return A.per_moving_average(warehouse(spark, root).fct_valuation_daily)
def per_year_to_date(spark, root): return A.per_year_to_date(warehouse(spark, root).fct_valuation_daily)
def per_vs_own_average(spark, root): return A.per_vs_own_average(warehouse(spark, root).fct_valuation_daily)
def running_high(spark, root): return A.running_high(warehouse(spark, root).fct_price_daily)
def net_income_yoy(spark, root): return A.net_income_yoy(warehouse(spark, root).annual_filings)
def own_history_segments(spark, root): return A.own_history_segments(warehouse(spark, root).mart_price_history)


def _with_dim(fn):
    def job(spark, root):
        wh = warehouse(spark, root)
        return fn(wh.fct_metrics, wh.dim_company)
    job.__doc__ = fn.__doc__
    return job


sector_median_per = _with_dim(A.sector_median_per)
sector_average_roe = _with_dim(A.sector_average_roe)
market_dividend_yield = _with_dim(A.market_dividend_yield)
top_by_roe = _with_dim(A.top_by_roe)
cheapest_by_per = _with_dim(A.cheapest_by_per)
top_by_roe_ranked = _with_dim(A.top_by_roe_ranked)
per_vs_sector_average = _with_dim(A.per_vs_sector_average)
sector_share = _with_dim(A.sector_share)


def sector_per_by_year(spark, root):
    wh = warehouse(spark, root)
    return A.sector_per_by_year(wh.fct_valuation_daily, wh.dim_company)


# Further analyses

def point_in_time_metrics(spark, root):
    wh = warehouse(spark, root)
    return I.point_in_time_metrics(wh.fct_financials_snapshot, wh.fct_price_daily,
                                   wh.stg_dividends, wh.stg_quote, wh.stg_financials, S)


def model_disagreement_driver(spark, root):
    wh = warehouse(spark, root)
    return I.model_disagreement_driver(wh.mart_model_comparison, wh.fct_metric_scores,
                                       wh.rule("scoring_models"), settings=S)


def grade_runs(spark, root): return I.grade_runs(warehouse(spark, root).mart_leaderboard)


def steady_grade_profile(spark, root):
    wh = warehouse(spark, root)
    return I.steady_grade_profile(wh.mart_leaderboard, wh.fct_metrics)


def score_backtest(spark, root):
    """Returns after each live snapshot by grade, the grades made without hindsight."""
    wh = warehouse(spark, root)
    path = new_run_folder(spark, "point-in-time-metrics")
    point_in_time_metrics(spark, root).write.parquet(path)
    metrics = spark.read.parquet(path)
    models = wh.rule("scoring_models")
    scores = scoring.fct_metric_scores(metrics, wh.rule("scoring_rules"), models, wh.rule("qualitative_moat"), S)
    return returns.score_backtest(scoring.mart_leaderboard(metrics, scores, models, wh.dim_company, S), wh.fct_price_daily)


def metrics_as_published(spark, root):
    """The metrics of every live snapshot from the fetches made by then, written to a new folder."""
    wh = warehouse(spark, root)
    path = new_run_folder(spark, "published-metrics")
    bars = staging.newest_bars(wh.raw("price_history"))
    hindsight.metrics_as_published(bars, wh.stg_financials, wh.stg_dividends, wh.stg_quote, S).write.parquet(path)
    return spark.read.parquet(path)


def metric_return_correlation(spark, root):
    return returns.metric_return_correlation(metrics_as_published(spark, root), warehouse(spark, root).fct_price_daily)


def published_score_revisions(spark, root):
    """Scores of past snapshots that later fetches changed."""
    wh = warehouse(spark, root)
    metrics = metrics_as_published(spark, root)
    models = wh.rule("scoring_models")
    scores = scoring.fct_metric_scores(metrics, wh.rule("scoring_rules"), models, wh.rule("qualitative_moat"), S)
    board = scoring.mart_leaderboard(metrics, scores, models, wh.dim_company, S)
    return hindsight.published_score_revisions(scores, board, wh.fct_metric_scores, wh.mart_leaderboard)


def payload_field_drift(spark, root): return drift.payload_field_drift(_raw(warehouse(spark, root)))


def metric_input_age(spark, root):
    wh = warehouse(spark, root)
    return inputs.metric_input_age(wh.fct_metrics, wh.fct_price_daily, wh.fct_financials_snapshot, wh.stg_quote)


def unreadable_values(spark, root):
    """Payload numbers that staging can't read; their fetches go to a quarantine table."""
    return inputs.unreadable_values(_raw(warehouse(spark, root)), new_run_folder(spark, "numbers-read"),
                                    new_run_folder(spark, "quarantine"))


def return_peers(spark, root, k: int = 5, least_days: int = 252):
    wh = warehouse(spark, root)
    return peers.return_peers(wh.fct_price_daily, wh.dim_company, k, least_days)


def four_week_movers(spark, root):
    wh = warehouse(spark, root)
    return I.four_week_movers(wh.mart_leaderboard, wh.fct_metrics, wh.fct_financials_snapshot)


def trailing_per_percentile_3yr(spark, root):
    return I.trailing_per_percentile_3yr(warehouse(spark, root).fct_valuation_daily)


def quality_in_drawdown(spark, root): return I.quality_in_drawdown(warehouse(spark, root).report_stock)


def payload_coverage(spark, root):
    wh = warehouse(spark, root)
    return I.payload_coverage([wh.raw(e) for e in ENDPOINTS])


def sector_per_median_approx(spark, root):
    wh = warehouse(spark, root)
    return I.sector_per_median_approx(wh.fct_valuation_daily, wh.dim_company,
                                      S.median_sketch_accuracy)


# Checks

def _tables(wh: Warehouse, names) -> dict[str, DataFrame]:
    return {n: getattr(wh, n) for n in names}


def check_not_null(spark, root):
    wh = warehouse(spark, root)
    return Q.check_not_null(_tables(wh, Q.NOT_NULL))


def check_unique(spark, root):
    wh = warehouse(spark, root)
    grains = Q.UNIQUE_SILVER + Q.UNIQUE_GOLD
    return Q.check_unique(_tables(wh, {g[0] for g in grains}), grains)


def check_accepted_values(spark, root):
    wh = warehouse(spark, root)
    lists = Q.ACCEPTED_SILVER + Q.ACCEPTED_GOLD
    return Q.check_accepted_values(_tables(wh, {x[0] for x in lists}), lists)


def check_relationship(spark, root):
    wh = warehouse(spark, root)
    children = Q.RELATIONSHIP_SILVER + Q.RELATIONSHIP_GOLD
    return Q.check_relationship(_tables(wh, children), children, wh.dim_company)


def check_no_lookahead(spark, root):
    return Q.check_no_lookahead(warehouse(spark, root).fct_financials_snapshot)


def check_reconstruction_labelled(spark, root):
    return Q.check_reconstruction_labelled(warehouse(spark, root).fct_financials_snapshot, S)


def check_scores_live_only(spark, root):
    wh = warehouse(spark, root)
    return Q.check_scores_live_only(wh.fct_metric_scores, wh.fct_financials_snapshot)


def check_not_future(spark, root):
    wh = warehouse(spark, root)
    return Q.check_not_future(_tables(wh, Q.STAGED), S.today)


# Ingest, build and gate

def land_raw_snapshot(spark, root, endpoint: str = "quote", date: dt.date = FIRST_RUN):
    wh = warehouse(spark, root)
    return _land(wh.raw(endpoint), _storage(spark), endpoint, date)


def load_bronze_partition(spark, root, endpoint: str = "quote", date: dt.date = FIRST_RUN):
    wh = warehouse(spark, root)
    storage = _storage(spark)
    _land(wh.raw(endpoint), storage, endpoint, date)
    return _load(spark, storage, endpoint, date)


def weekly_ingest(spark, root, date: dt.date | None = None):
    wh = warehouse(spark, root)
    return _weekly_ingest(spark, _raw(wh), _storage(spark), date or _last_run_date(wh))


def silver_build(spark, root):
    wh = warehouse(spark, root)
    storage = _storage(spark)
    backfill_bronze(_raw(wh), storage)
    rows, _ = _silver_build(spark, storage, _rules(wh), S)
    return rows


def incremental_silver_refresh(spark, root, date: dt.date = NEWEST_RUN, path: str | None = None):
    """Advance the Silver tables stored under ``path`` (default: a new folder) by the run of ``date``. Only
    that run's fetches are staged, unless nothing is stored yet and the state before it must be built."""
    wh = warehouse(spark, root)

    def fetches(when):
        return Warehouse(spark, wh.inputs | {f"raw_{e}": wh.raw(e).where(when) for e in ENDPOINTS}, S,
                         store=new_run_folder(spark, "tables"))

    run = fetches(F.col("snapshot_date") == F.lit(date))
    return refresh.incremental_silver_refresh(
        spark, path or new_run_folder(spark, "silver"), _tables(run, Q.STAGED), wh.rule("exchange_mapping"), date,
        lambda: _tables(fetches(F.col("snapshot_date") < F.lit(date)), refresh.KEYS), S)


def gold_build(spark, root):
    wh = warehouse(spark, root)
    storage = _storage(spark)
    backfill_bronze(_raw(wh), storage)
    _, passed = _silver_build(spark, storage, _rules(wh), S)
    return _gold_build(spark, storage, _rules(wh), passed, S)


def weekly_warehouse_build(spark, root, date: dt.date | None = None):
    wh = warehouse(spark, root)
    date = date or _last_run_date(wh)
    storage = _storage(spark)
    backfill_bronze(_raw(wh), storage, except_date=date)
    _replay_history(wh, storage, date)
    return _weekly_build(spark, _raw(wh), _rules(wh), storage, date, S)


def quality_gate(spark, root):
    wh = warehouse(spark, root)
    storage = _storage(spark)
    backfill_bronze(_raw(wh), storage)
    return _quality_gate(spark, storage, _rules(wh), S)


def _replay_history(wh: Warehouse, storage: Storage, date: dt.date) -> None:
    """Store the company history as the runs before ``date`` left it."""
    prior = wh.stg_quote.where(F.col("snapshot_date") < F.lit(date))
    prev = prior.agg(F.max("snapshot_date")).first()[0]
    if prev is not None:
        silver.dim_company(prior, wh.rule("exchange_mapping"), S).write.parquet(
            f"{storage.company_history}/run_date={prev}")


def company_history(spark, root, date: dt.date | None = None):
    """Advance the stored company history by the run of ``date`` (default: the newest snapshot
    date). The stored state before it is the replay of every earlier snapshot date."""
    wh = warehouse(spark, root)
    quotes = wh.stg_quote
    if date is None:
        date = quotes.agg(F.max("snapshot_date")).first()[0]
    storage = _storage(spark)
    _replay_history(wh, storage, date)
    return _company_history(spark, quotes, wh.rule("exchange_mapping"), storage, date, S)


def pack_split_payload(spark, root):
    return pack_price_payloads(warehouse(spark, root).stg_prices.distinct())


def select_universe(spark, root, limit: int = 1000):
    return _select_universe(warehouse(spark, root).listings(), limit)


def build_envelope(spark, root, date: dt.date = FIRST_RUN, limit: int = 1000):
    """The raw records of one run over the chosen universe, missing fetches included."""
    wh = warehouse(spark, root)
    requested = _select_universe(wh.listings(), limit).withColumnRenamed("symbol", "ticker")
    return _build_envelope(requested, _raw(wh), SOURCE, date)


def financial_restatements(spark, root):
    return refetch.financial_restatements(warehouse(spark, root).stg_financials)


def price_backfill_plan(spark, root, today: dt.date = S.today):
    wh = warehouse(spark, root)
    bars = wh.stg_prices  # written first, so that the clean prices read it too
    return refetch.price_backfill_plan(wh.raw("price_history"), wh.fct_price_daily, bars, today)


def load_rule_tables(spark, root):
    return rule_table_counts(spark, root)
