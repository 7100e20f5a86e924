"""Reports for dashboards: one row per stock and one row per sector at the latest snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenwright.config import DEFAULT_SETTINGS, Settings
from screenwright.functions.columns import bucketize
from screenwright.operators.aggregates import lower_medians
from screenwright.operators.joins import join_current_dim, null_safe_join
from screenwright.operators.windows import latest_row, share_of_total
from screenwright.plans.marts import latest_snapshot


def value_segment(per):
    return bucketize(per, [(per.isNull() | (per <= 0), "No / negative earnings"),
                           (per < 8, "Deep value"), (per < 15, "Value"), (per < 25, "Fair")],
                     "Expensive")


def report_stock(metrics: DataFrame, dim: DataFrame, price_history: DataFrame,
                 leaderboard: DataFrame, model: str = "v2") -> DataFrame:
    """Per stock at the latest snapshot: metrics, its newest daily price signals, its score under
    ``model``, a PER value segment and a three-valued quality flag (ROE > 15 and debt ratio
    < 60)."""
    base = join_current_dim(latest_snapshot(metrics, "snapshot_date"), dim, "ticker", "inner",
                            ["name", "sector", "market"])
    signals = latest_row(price_history, ["ticker"], ["price_date"],
                         ["price_date", "drawdown_from_1yr_high", "per_percentile_vs_history",
                          "volatility_1yr"]).drop("price_date")
    score = leaderboard.where(F.col("model_version") == model).select(
        "ticker", "snapshot_date", "normalized_score", "grade", "rank")
    r = base.join(signals, "ticker", "left").join(score, ["ticker", "snapshot_date"], "left")
    return r.select(
        "ticker", "name", "sector", "market", "close", "per", "pbr", "roe", "dividend_yield",
        "peg", "debt_ratio", "div_growth_years", "drawdown_from_1yr_high",
        "per_percentile_vs_history", "volatility_1yr", "normalized_score", "grade", "rank",
        value_segment(F.col("per")).alias("value_segment"),
        ((F.col("roe") > 15) & (F.col("debt_ratio") < 60)).alias("is_quality"))


def report_sector(metrics: DataFrame, dim: DataFrame, sector_valuation: DataFrame,
                  settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per sector at the latest snapshot (NULL sector included): size, share of the universe,
    lower medians of PER, PBR and ROE, share of dividend payers, the three-year PER median and
    whether the sector is cheaper now than over its own three years."""
    base = join_current_dim(latest_snapshot(metrics, "snapshot_date"), dim, "ticker", "inner",
                            ["sector"])
    sizes = base.groupBy("sector").agg(
        F.count(F.lit(1)).alias("stock_count"),
        F.count_if(F.col("dividend_yield").isNotNull()).alias("__payers"))
    sizes = share_of_total(sizes, "stock_count", "pct_of_universe", 1)
    med = lower_medians(base, ["sector"], {"median_per": "per", "median_pbr": "pbr",
                                           "median_roe": "roe"})
    hist = sector_valuation.groupBy("sector").agg(
        F.max("sector_per_median_3yr").alias("median_per_3yr"),
        F.bool_or("includes_reconstructed").alias("includes_reconstructed"))
    out = null_safe_join(null_safe_join(sizes, med, ["sector"], "left"), hist, ["sector"], "left")
    return out.select(
        "sector", "stock_count", "pct_of_universe", "median_per", "median_pbr", "median_roe",
        F.round(F.try_divide(F.col("__payers").cast("double"), F.col("stock_count")) * 100, 1)
        .alias("pct_dividend_payers"),
        "median_per_3yr", "includes_reconstructed",
        (F.col("median_per") < F.col("median_per_3yr")).alias("cheap_vs_own_history"))
