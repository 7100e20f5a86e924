"""Scoring: band points from rule tables, the two-variable PBR rule, analyst moat points, and
the leaderboard of every stock under every model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenwright.config import DEFAULT_SETTINGS, Settings
from screenwright.functions.columns import bucketize
from screenwright.operators.joins import (
    band_join, dense_spine, join_current_dim, keyed_product,
)
from screenwright.operators.windows import rank_desc_by_histogram
from screenwright.plans.metrics import int_metrics_unpivot

SCORE_COLUMNS = ["ticker", "snapshot_date", "model_version", "metric", "points"]


def pbr_by_roe_points(pbr, roe):
    """Points of the PBR-by-ROE rule: a cheap book multiple scores more, and a high ROE lifts an
    expensive one."""
    base = (F.when(pbr < 0.3, F.lit(5)).when(pbr < 0.6, F.lit(4)).when(pbr < 1.0, F.lit(3))
            .otherwise(F.lit(0)))
    return (F.when(pbr <= 0, F.lit(0))
            .when(roe > 20, F.when(pbr < 3, F.lit(5)).otherwise(F.least(base + 3, F.lit(5))))
            .when(roe > 15, F.when(pbr < 2, F.lit(5)).otherwise(F.least(base + 2, F.lit(5))))
            .otherwise(base)).cast("bigint")


def score_pbr_by_roe(metrics: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The PBR score of the PBR-by-ROE model, one row per metrics row with a PBR."""
    return metrics.where(F.col("pbr").isNotNull()).select(
        "ticker", "snapshot_date", F.lit(settings.pbr_by_roe_model).alias("model_version"),
        F.lit("pbr").alias("metric"), pbr_by_roe_points(F.col("pbr"), F.col("roe")).alias("points"))


def score_moat(metrics: DataFrame, models: DataFrame, moat: DataFrame) -> DataFrame:
    """Analyst moat points for every metrics row and every model listing a qualitative ``moat``:
    the rating (0 when absent or NULL) capped at the model's maximum."""
    moat_models = models.where((F.col("metric") == "moat") & F.col("is_qualitative")).select(
        "model_version", "metric", "max_points")
    pairs = keyed_product(metrics.select("ticker", "snapshot_date"), moat_models)
    rated = pairs.join(moat.select("ticker", "moat_points"), "ticker", "left")
    return rated.select(
        "ticker", "snapshot_date", "model_version", "metric",
        F.least(F.coalesce("moat_points", F.lit(0)), F.col("max_points")).cast("bigint")
        .alias("points"))


def fct_metric_scores(metrics: DataFrame, rules: DataFrame, models: DataFrame, moat: DataFrame,
                      settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Points per stock, snapshot, model and metric: every rule band containing the metric value
    (half-open ``[min, max)``; the PBR-by-ROE model's own PBR bands excluded), plus the PBR-by-ROE
    rule and the moat points. The rule table is small, so the band join is a hash join on the
    metric name with the range as a residual filter."""
    bands = rules.where(~((F.col("model_version") == settings.pbr_by_roe_model)
                          & (F.col("metric") == "pbr")))
    bands = bands.select("model_version", "metric", "min_value", "max_value", "points")
    long = int_metrics_unpivot(metrics)
    banded = band_join(long, bands, "metric", "value", "min_value", "max_value")
    return (banded.select(*SCORE_COLUMNS)
            .unionByName(score_pbr_by_roe(metrics, settings).select(*SCORE_COLUMNS))
            .unionByName(score_moat(metrics, models, moat).select(*SCORE_COLUMNS)))


def grade(score):
    """A above 80, B from 70, C from 50, otherwise D."""
    return bucketize(score, [(score > 80, "A"), (score >= 70, "B"), (score >= 50, "C")], "D")


def mart_leaderboard(metrics: DataFrame, scores: DataFrame, models: DataFrame, dim: DataFrame,
                     settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Every (ticker, snapshot) of the metrics under every model: total points (0 when none),
    the 0-100 score against the model's maximum, grade and rank within snapshot and model.

    The normalised score has one decimal, so it takes few distinct values; the rank is computed
    from a histogram of them instead of sorting each snapshot's whole universe in one task.
    """
    maxima = models.groupBy("model_version").agg(F.sum("max_points").alias("model_max"))
    totals = scores.groupBy("ticker", "snapshot_date", "model_version").agg(
        F.sum("points").alias("total_score"))
    lb = dense_spine(metrics.select("ticker", "snapshot_date").distinct(), maxima, totals,
                     ["ticker", "snapshot_date", "model_version"], {"total_score": F.lit(0)})
    lb = lb.withColumn("total_score", F.col("total_score").cast("bigint"))
    lb = lb.withColumn("normalized_score",
                       F.round(F.try_divide(F.col("total_score").cast("double"), F.col("model_max")) * 100, 1)
                       + F.lit(0.0))
    lb = lb.withColumn("grade", grade(F.col("normalized_score")))
    lb = rank_desc_by_histogram(lb, ["snapshot_date", "model_version"], "normalized_score",
                                "rank")
    lb = join_current_dim(lb, dim, "ticker", "left", ["name", "sector", "market"])
    return lb.select("ticker", "snapshot_date", "model_version", "name", "sector", "market",
                     "total_score", "normalized_score", "grade", "rank")
