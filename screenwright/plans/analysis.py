"""Analysis queries over the warehouse tables: dimensions, time span, key measures, magnitude,
ranking, change over time, cumulative measures, performance, part-to-whole and segmentation.

Parameters: ``date`` is a snapshot date (``None`` means the greatest snapshot date of the
metrics), ``model`` a model version, ``ticker`` a stock and ``k`` a row count of a top-k report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenwright.functions.columns import bucketize
from screenwright.operators.aggregates import lower_medians
from screenwright.operators.joins import join_current_dim, null_safe_join
from screenwright.operators.topk import numbered_top_k, top_k, top_k_with_ties
from screenwright.operators.windows import direction, latest_row, running_stats, share_of_total
from screenwright.plans.marts import latest_snapshot


def on_date(df: DataFrame, date: dt.date | str | None, col: str = "snapshot_date") -> DataFrame:
    """Rows of one snapshot date; the table's greatest date when ``date`` is None."""
    if date is None:
        return latest_snapshot(df, col)
    return df.where(F.col(col) == F.lit(date).cast("date"))


def _current(dim: DataFrame) -> DataFrame:
    return dim.where(F.col("is_current"))


def _r(c, digits):
    return F.round(c, digits) + F.lit(0.0)


# Dimensions

def companies_per_market(dim: DataFrame) -> DataFrame:
    return _current(dim).groupBy("market").agg(F.count(F.lit(1)).alias("companies"))


def companies_per_sector(dim: DataFrame) -> DataFrame:
    return _current(dim).groupBy("sector").agg(F.count(F.lit(1)).alias("companies"))


def industries_per_sector(dim: DataFrame) -> DataFrame:
    return _current(dim).groupBy("sector").agg(F.count_distinct("industry").alias("industries"))


# Time span

def price_date_range(prices: DataFrame) -> DataFrame:
    return prices.agg(F.min("price_date").alias("first_date"), F.max("price_date").alias("last_date"))


def years_of_history(prices: DataFrame) -> DataFrame:
    """Calendar-year boundaries spanned: year of the last price date minus year of the first."""
    return prices.agg((F.year(F.max("price_date")) - F.year(F.min("price_date")))
                      .cast("bigint").alias("years"))


def snapshot_coverage(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("tickers"))


# Key measures

def universe_size(metrics: DataFrame, date=None) -> DataFrame:
    return on_date(metrics, date).agg(F.count(F.lit(1)).alias("row_count"),
                                      F.count_distinct("ticker").alias("tickers"))


def average_metrics(metrics: DataFrame, date=None) -> DataFrame:
    return on_date(metrics, date).agg(*[_r(F.avg(c), 2).alias(f"avg_{c}")
                                        for c in ("per", "pbr", "roe", "dividend_yield")])


def grade_counts(leaderboard: DataFrame, date=None, model: str = "v2") -> DataFrame:
    lb = on_date(leaderboard.where(F.col("model_version") == model), date)
    return lb.groupBy("grade").agg(F.count(F.lit(1)).alias("stocks"))


def key_measures(metrics: DataFrame, date=None) -> DataFrame:
    """Four headline figures as (metric, value) rows from one aggregation and one median."""
    day = on_date(metrics, date).withColumn("__all", F.lit(0))
    agg = day.groupBy("__all").agg(
        F.count(F.lit(1)).cast("double").alias("total_stocks"),
        _r(F.avg("roe"), 2).alias("avg_roe"),
        _r(F.try_divide(F.count_if(F.col("dividend_yield").isNotNull()).cast("double"),
                        F.count(F.lit(1))) * 100, 1).alias("pct_dividend_payers"))
    med = lower_medians(day, ["__all"], {"median_per": "per"})
    wide = agg.join(med, "__all", "left")
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
        for m in ("total_stocks", "median_per", "avg_roe", "pct_dividend_payers")]))
        .alias("kv")).select("kv.metric", "kv.value")


# Magnitude

def sector_median_per(metrics: DataFrame, dim: DataFrame, date=None) -> DataFrame:
    base = join_current_dim(on_date(metrics, date).where(F.col("per").isNotNull()), dim,
                            "ticker", "inner", ["sector"])
    counts = base.groupBy("sector").agg(F.count(F.lit(1)).alias("stocks"))
    med = lower_medians(base, ["sector"], {"median_per": "per"})
    return null_safe_join(counts, med, ["sector"], "left").select("sector", "stocks", "median_per")


def sector_average_roe(metrics: DataFrame, dim: DataFrame, date=None) -> DataFrame:
    base = join_current_dim(on_date(metrics, date), dim, "ticker", "inner", ["sector"])
    return base.groupBy("sector").agg(_r(F.avg("roe"), 1).alias("avg_roe"))


def market_dividend_yield(metrics: DataFrame, dim: DataFrame, date=None) -> DataFrame:
    base = join_current_dim(on_date(metrics, date), dim, "ticker", "inner", ["market"])
    return base.groupBy("market").agg(F.count(F.lit(1)).alias("stocks"),
                                      _r(F.avg("dividend_yield"), 2).alias("avg_dividend_yield"))


# Ranking

def top_by_roe(metrics: DataFrame, dim: DataFrame, date=None, k: int = 10) -> DataFrame:
    base = join_current_dim(on_date(metrics, date).where(F.col("roe").isNotNull()), dim,
                            "ticker", "inner", ["name", "sector"])
    best = top_k(base, [F.col("roe").desc(), F.col("ticker").asc()], k)
    return best.select("ticker", "name", "sector", _r(F.col("roe"), 1).alias("roe"))


def cheapest_by_per(metrics: DataFrame, dim: DataFrame, date=None, k: int = 10) -> DataFrame:
    base = join_current_dim(on_date(metrics, date).where(F.col("per") > 0), dim, "ticker",
                            "inner", ["name", "sector"])
    best = top_k(base, [F.col("per").asc(), F.col("ticker").asc()], k)
    return best.select("ticker", "name", "sector", _r(F.col("per"), 1).alias("per"))


def top_by_score(leaderboard: DataFrame, date=None, model: str = "v2", k: int = 10) -> DataFrame:
    lb = on_date(leaderboard.where(F.col("model_version") == model), date)
    best = top_k(lb, [F.col("rank").asc(), F.col("ticker").asc()], k)
    return best.select("ticker", "name", "sector", "normalized_score", "grade", "rank")


def top_by_roe_ranked(metrics: DataFrame, dim: DataFrame, date=None, k: int = 10) -> DataFrame:
    base = join_current_dim(on_date(metrics, date).where(F.col("roe").isNotNull()), dim,
                            "ticker", "inner", ["name", "sector"])
    best = numbered_top_k(base, [F.col("roe").desc(), F.col("ticker").asc()], k)
    return best.select("position", "ticker", "name", "sector", _r(F.col("roe"), 1).alias("roe"))


# Change over time (one stock)

def _stock_per(valuation: DataFrame, ticker: str) -> DataFrame:
    return valuation.where((F.col("ticker") == ticker) & F.col("per").isNotNull())


def per_by_year(valuation: DataFrame, ticker: str = "QXZ") -> DataFrame:
    v = _stock_per(valuation, ticker)
    return v.groupBy(F.year("price_date").cast("bigint").alias("year")).agg(
        _r(F.avg("per"), 2).alias("avg_per"), F.count(F.lit(1)).alias("days"),
        F.bool_or("is_reconstructed").alias("any_reconstructed"))


def per_by_month(valuation: DataFrame, ticker: str = "QXZ") -> DataFrame:
    v = _stock_per(valuation, ticker)
    return v.groupBy(F.trunc("price_date", "month").alias("month")).agg(
        _r(F.avg("per"), 2).alias("avg_per"))


def sector_per_by_year(valuation: DataFrame, dim: DataFrame) -> DataFrame:
    """Lower median of non-NULL daily PER per sector and calendar year, across all stocks."""
    v = join_current_dim(valuation.where(F.col("per").isNotNull()), dim, "ticker", "inner",
                         ["sector"]).withColumn("year", F.year("price_date").cast("bigint"))
    counts = v.groupBy("sector", "year").agg(F.count(F.lit(1)).alias("days"))
    med = lower_medians(v, ["sector", "year"], {"median_per": "per"})
    return null_safe_join(counts, med, ["sector", "year"], "left").select(
        "sector", "year", "median_per", "days")


# Cumulative

def per_moving_average(valuation: DataFrame, ticker: str = "QXZ", n: int = 90) -> DataFrame:
    """Mean PER over the current and up to ``n - 1`` previous days that have a PER."""
    v = _stock_per(valuation, ticker)
    w = Window.partitionBy("ticker").orderBy("price_date").rowsBetween(-(n - 1), 0)
    return v.select("price_date", "per", _r(F.avg("per").over(w), 2).alias("per_ma90"))


def per_year_to_date(valuation: DataFrame, ticker: str = "QXZ") -> DataFrame:
    v = _stock_per(valuation, ticker).withColumn("__y", F.year("price_date"))
    out = running_stats(v, ["ticker", "__y"], "price_date", {"__ytd": F.avg("per")})
    return out.select("price_date", "per", _r(F.col("__ytd"), 2).alias("per_ytd"))


def running_high(prices: DataFrame, ticker: str = "QXZ") -> DataFrame:
    p = prices.where(F.col("ticker") == ticker)
    out = running_stats(p, ["ticker"], "price_date", {"running_high": F.max("close")})
    return out.select("price_date", "close", "running_high")


# Performance

def net_income_yoy(filings: DataFrame, ticker: str = "QXZ") -> DataFrame:
    f = (filings.where((F.col("ticker") == ticker) & F.col("net_income").isNotNull())
         .select("ticker", "period_end", "net_income").distinct())
    w = Window.partitionBy("ticker").orderBy("period_end", "net_income")
    f = f.withColumn("prev_net_income", F.lag("net_income").over(w))
    return f.select("period_end", "net_income", "prev_net_income",
                    (F.col("net_income") - F.col("prev_net_income")).alias("change"),
                    direction(F.col("net_income"), F.col("prev_net_income"), "increase",
                              "decrease", "no change").alias("direction"))


def per_vs_own_average(valuation: DataFrame, k: int = 50) -> DataFrame:
    """Each stock's latest daily PER against its own mean PER; the first ``k`` tickers."""
    v = valuation.where(F.col("per").isNotNull())
    s = v.groupBy("ticker").agg(_r(F.avg("per"), 2).alias("avg_per"),
                                F.max_by("per", "price_date").alias("latest_per"))
    s = s.withColumn("position", direction(F.col("latest_per"), F.col("avg_per"),
                                           "above own avg", "below own avg", "at avg"))
    return top_k(s, [F.col("ticker").asc()], k).select("ticker", "latest_per", "avg_per",
                                                       "position")


def per_vs_sector_average(metrics: DataFrame, dim: DataFrame, date=None) -> DataFrame:
    base = join_current_dim(on_date(metrics, date).where(F.col("per") > 0), dim, "ticker",
                            "inner", ["sector"])
    means = base.groupBy("sector").agg(_r(F.avg("per"), 2).alias("sector_avg_per"))
    out = null_safe_join(base, means, ["sector"], "left")
    return out.select("ticker", "sector", "per", "sector_avg_per",
                      F.when(F.col("per") > F.col("sector_avg_per"), F.lit("above sector"))
                      .otherwise(F.lit("below sector")).alias("position"))


# Part to whole

def _shares(df: DataFrame, key: str) -> DataFrame:
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("stocks"))
    return share_of_total(counts, "stocks", "pct", 1)


def sector_share(metrics: DataFrame, dim: DataFrame, date=None) -> DataFrame:
    return _shares(join_current_dim(on_date(metrics, date), dim, "ticker", "inner", ["sector"]),
                   "sector")


def grade_share(leaderboard: DataFrame, date=None, model: str = "v2") -> DataFrame:
    return _shares(on_date(leaderboard.where(F.col("model_version") == model), date), "grade")


def top_sector_share(leaderboard: DataFrame, date=None, model: str = "v2", k: int = 50
                     ) -> DataFrame:
    lb = on_date(leaderboard.where(F.col("model_version") == model), date)
    return _shares(top_k_with_ties(lb, "rank", k), "sector")


# Segmentation

def per_segment(per):
    return bucketize(per, [(per.isNull() | (per <= 0), "No / negative earnings"),
                           (per < 8, "Deep value (<8)"), (per < 15, "Value (8-15)"),
                           (per < 25, "Fair (15-25)")], "Expensive (>25)")


def per_segments(metrics: DataFrame, date=None) -> DataFrame:
    m = on_date(metrics, date).withColumn("segment", per_segment(F.col("per")))
    return m.groupBy("segment").agg(F.count(F.lit(1)).alias("stocks"),
                                    _r(F.avg("roe"), 1).alias("avg_roe"))


def own_history_segments(price_history: DataFrame) -> DataFrame:
    latest = latest_row(price_history, ["ticker"], ["price_date"],
                        ["price_date", "per_percentile_vs_history"])
    p = F.col("per_percentile_vs_history")
    seg = bucketize(p, [(p < 0.20, "Cheap vs self (<20%)"), (p > 0.80, "Rich vs self (>80%)")],
                    "Mid range")
    return latest.withColumn("segment", seg).groupBy("segment").agg(
        F.count(F.lit(1)).alias("stocks"))


def dividend_segments(metrics: DataFrame, date=None) -> DataFrame:
    y = F.col("dividend_yield")
    seg = bucketize(y, [(y.isNull(), "Non-payer"), (y < 2, "Payer <2%"), (y < 4, "Payer 2-4%")],
                    "Payer >4%")
    m = on_date(metrics, date).withColumn("segment", seg)
    return m.groupBy("segment").agg(F.count(F.lit(1)).alias("stocks"),
                                    _r(F.avg("debt_ratio"), 0).alias("avg_debt_ratio"))
