"""What stocks returned after they were graded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenwright.functions.columns import safe_divide
from screenwright.operators.asof import asof_join
from screenwright.operators.windows import pearson
from screenwright.schemas import METRICS


def following_returns(snapshots: DataFrame, price_daily: DataFrame, weeks: int = 4, slack_days: int = 6) -> DataFrame:
    """``snapshots`` (distinct ``ticker`` and ``snapshot_date``) with each stock's ``return`` over the
    ``weeks`` weeks after the date.

    A date's price is the adjusted close of the newest day with a positive one, at most
    ``slack_days`` days back; without a price at either end the return is NULL. Both ends of all
    dates are looked up in one as-of join.
    """
    priced = price_daily.where(F.col("adj_close") > 0).select("ticker", "price_date", "adj_close")
    ends = snapshots.select("ticker", "snapshot_date", F.explode(F.array(
        F.lit(0), F.lit(7 * weeks))).alias("days")).withColumn("at", F.date_add("snapshot_date", F.col("days")))
    found = asof_join(ends, priced, ["ticker"], "at", "price_date", ["adj_close"], match_time_as="price_date", few_times=True)
    price = F.when(F.col("price_date") >= F.date_sub("at", slack_days), F.col("adj_close"))
    return found.groupBy("ticker", "snapshot_date").agg(
        (safe_divide(F.max(F.when(F.col("days") > 0, price)), F.max(F.when(F.col("days") == 0, price))) - 1).alias("return"))


def score_backtest(leaderboard: DataFrame, price_daily: DataFrame) -> DataFrame:
    """Mean return over the four weeks after each snapshot, by model and grade.

    The leaderboard should be scored from metrics that use no later knowledge. ``universe_return``
    is the mean over all stocks graded on the date, to compare grades with. Every stock weighs the
    same; a grade none of whose stocks has a return yet stays, with NULL.
    """
    returns = following_returns(leaderboard.select("ticker", "snapshot_date").distinct(), price_daily)
    universe = returns.groupBy("snapshot_date").agg(F.avg("return").alias("universe_return"))
    grades = leaderboard.join(returns, ["ticker", "snapshot_date"]).groupBy("model_version", "snapshot_date", "grade").agg(
        F.count("*").alias("stocks"), F.count("return").alias("priced_stocks"), F.avg("return").alias("avg_return"))
    return grades.join(universe, "snapshot_date").select(
        "model_version", "snapshot_date", "grade", "stocks", "priced_stocks", "avg_return", "universe_return")


def _mean_rank(column: str, groups: list[str]) -> Column:
    """Ascending rank within the groups; equal values share the mean of their ranks."""
    ties = F.count(F.lit(1)).over(Window.partitionBy(*groups, column))
    return F.rank().over(Window.partitionBy(*groups).orderBy(column)) + (ties - 1) / 2


def metric_return_correlation(metrics: DataFrame, price_daily: DataFrame) -> DataFrame:
    """Rank correlation of each metric with the return over the four weeks after each snapshot.

    The metrics should use no later knowledge. Stocks without the metric or the return are left out;
    the correlation is NULL for fewer than two stocks or when either side is constant.
    """
    keys = ["ticker", "snapshot_date"]
    returns = following_returns(metrics.select(*keys), price_daily.where(F.col("adj_close") < float("inf")))
    values = metrics.select(*keys, *[F.col(m).cast("double").alias(m) for m in METRICS]).unpivot(keys, METRICS, "metric", "value")
    rows = values.join(returns, keys).withColumn("both", F.col("value").isNotNull() & F.col("return").isNotNull())
    groups = ["snapshot_date", "metric", "both"]
    ranked = rows.select(*groups, *[F.when(F.col("both"), _mean_rank(c, groups)).alias(c) for c in ("value", "return")])
    return ranked.groupBy("snapshot_date", "metric").agg(
        F.count_if("both").alias("stocks"),
        (F.round(pearson(F.col("value"), F.col("return")), 3) + F.lit(0.0)).alias("rank_correlation"))
