"""Gold marts: model comparison, score history, data quality, sector valuation and daily price
signals."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenwright.config import DEFAULT_SETTINGS, Settings
from screenwright.functions.columns import safe_divide
from screenwright.operators.aggregates import group_median
from screenwright.operators.joins import join_current_dim, null_safe_join
from screenwright.operators.windows import direction, history_percentile, rank_correlation, rolling_high_and_deviation
from screenwright.schemas import METRICS


def latest_snapshot(df: DataFrame, date_col: str) -> DataFrame:
    """Rows at the table-wide greatest ``date_col``.

    The date is a scalar subquery, so it reaches the scan as a filter: a table partitioned by the
    column is read for that date alone.
    """
    return df.where(F.col(date_col) == df.select(F.max(date_col)).scalar())


def trailing_period(df: DataFrame, date_col: str, years: int) -> DataFrame:
    """Rows on or after the table-wide greatest ``date_col`` minus ``years`` years."""
    return df.where(F.col(date_col) >= df.select(F.add_months(F.max(date_col), -12 * years)).scalar())


def mart_model_comparison(leaderboard: DataFrame, settings: Settings = DEFAULT_SETTINGS
                          ) -> DataFrame:
    """Two models side by side per (ticker, snapshot): scores, ranks, grades, rank difference, and
    the Pearson correlation of the two rank columns over each snapshot (NULL when either is
    constant), rounded to 3 dp."""
    a, b = settings.compare_a, settings.compare_b
    m = F.col("model_version")
    wide = leaderboard.groupBy("ticker", "snapshot_date").agg(
        F.max("name").alias("name"), F.max("sector").alias("sector"),
        F.max(F.when(m == a, F.col("normalized_score"))).alias("v1_score"),
        F.max(F.when(m == b, F.col("normalized_score"))).alias("v2_score"),
        F.max(F.when(m == a, F.col("rank"))).alias("v1_rank"),
        F.max(F.when(m == b, F.col("rank"))).alias("v2_rank"),
        F.max(F.when(m == a, F.col("grade"))).alias("v1_grade"),
        F.max(F.when(m == b, F.col("grade"))).alias("v2_grade"))
    return (rank_correlation(wide, ["snapshot_date"], "v1_rank", "v2_rank",
                             "rank_corr_spearman", 3)
            .select("ticker", "snapshot_date", "name", "sector", "v1_score", "v2_score",
                    "v1_rank", "v2_rank", "v1_grade", "v2_grade",
                    (F.col("v1_rank") - F.col("v2_rank")).alias("rank_delta"),
                    "rank_corr_spearman"))


def mart_score_history(leaderboard: DataFrame) -> DataFrame:
    """Each leaderboard row against the same stock and model at its previous snapshot."""
    w = Window.partitionBy("ticker", "model_version").orderBy("snapshot_date")
    h = leaderboard.withColumn("prev_score", F.lag("normalized_score").over(w))
    return h.select(
        "ticker", "snapshot_date", "model_version", "name", "normalized_score", "grade",
        "prev_score",
        (F.round(F.col("normalized_score") - F.col("prev_score"), 1) + F.lit(0.0))
        .alias("score_delta"),
        F.when(F.col("prev_score").isNull(), F.lit("new"))
        .otherwise(direction(F.col("normalized_score"), F.col("prev_score"), "rising", "falling",
                             "consistent")).alias("trend"))


def mart_data_quality(metrics: DataFrame, metric_cols: list[str] | None = None) -> DataFrame:
    """Per snapshot and metric: rows, rows lacking the metric and the NULL rate (3 dp). All
    metrics are counted in one aggregation over one scan."""
    cols = metric_cols or METRICS
    counts = metrics.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("ticker_count"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = counts.unpivot(["snapshot_date", "ticker_count"], cols, "metric", "null_count")
    return long.select("snapshot_date", "metric", "ticker_count", "null_count",
                       F.round(F.try_divide(F.col("null_count").cast("double"),
                                            F.col("ticker_count")), 3).alias("null_rate"))


def mart_sector_valuation(metrics: DataFrame, valuation: DataFrame, dim: DataFrame,
                          settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Latest PER, PBR and ROE of each stock against its sector's lower medians at the latest
    snapshot and over the last three years of daily valuations (negatives included), which are
    scanned once. A NULL sector forms a group of its own but gets NULL medians."""
    latest = join_current_dim(latest_snapshot(metrics, "snapshot_date"), dim, "ticker", "inner",
                              ["sector", "name"])
    now = group_median(latest.where(F.col("sector").isNotNull()), ["sector"],
                       {"sector_per_median": "per", "sector_pbr_median": "pbr",
                        "sector_roe_median": "roe"})
    recent = join_current_dim(trailing_period(valuation, "price_date", 3), dim, "ticker",
                              "inner", ["sector"]).where(F.col("sector").isNotNull())
    hist = group_median(recent, ["sector"], {"sector_per_median_3yr": "per", "sector_pbr_median_3yr": "pbr"},
                        any_of={"includes_reconstructed": "is_reconstructed"})
    out = latest.join(now, "sector", "left").join(hist, "sector", "left")

    def vs(a, b):
        return F.round(safe_divide(F.col(a), F.col(b)), 2)
    return out.select(
        "ticker", "snapshot_date", "sector", "name", "per", "pbr", "roe", "sector_per_median",
        "sector_pbr_median", "sector_roe_median", "sector_per_median_3yr",
        "sector_pbr_median_3yr", "includes_reconstructed",
        vs("per", "sector_per_median").alias("per_vs_sector"),
        vs("per", "sector_per_median_3yr").alias("per_vs_sector_3yr"),
        vs("pbr", "sector_pbr_median_3yr").alias("pbr_vs_sector_3yr"))


def mart_price_history(valuation: DataFrame, window_rows: int = 252) -> DataFrame:
    """Daily price signals per ticker in date order, from raw closes: the high of the last
    ``window_rows`` rows, drawdown from it, annualised volatility of daily returns over the same
    rows, and the PER percentile against the ticker's whole history (NULL PER ranked first)."""
    w = Window.partitionBy("ticker").orderBy("price_date")
    r = valuation.withColumn("__ret", safe_divide(F.col("close"), F.lag("close").over(w)) - 1)
    r = rolling_high_and_deviation(r, ["ticker"], "price_date", window_rows, ("close", "high_1yr"), ("__ret", "__sd"))
    r = history_percentile(r, "ticker", "per", "per_percentile_vs_history")
    return r.select(
        "ticker", "price_date", "close", "per", "pbr", "is_reconstructed", "high_1yr",
        F.round(safe_divide(F.col("close"), F.col("high_1yr")) - 1, 4)
        .alias("drawdown_from_1yr_high"),
        "per_percentile_vs_history",
        F.round(F.col("__sd") * math.sqrt(252), 4).alias("volatility_1yr"))
