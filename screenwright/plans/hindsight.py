"""Metrics and scores as they were published, before later fetches rewrote prices, filings and dividends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenwright.config import DEFAULT_SETTINGS, Settings
from screenwright.functions.columns import safe_divide
from screenwright.operators.asof import asof_join
from screenwright.operators.windows import latest_growth
from screenwright.plans.insights import as_fetched, as_known
from screenwright.plans.metrics import dividend_profile, same_day_quote, valuation_metrics
from screenwright.plans.silver import annual_filings, fct_dividend_history
from screenwright.schemas import FILING_COLUMNS

_KEYS = ["ticker", "snapshot_date"]


def newest_prices_as_known(bars: DataFrame) -> DataFrame:
    """Each stock's newest close as it stood from each ``known_from`` date on.

    A bar counts from its fetch on, or from its own date if that is later. All ``bars`` that start to count
    on a date collapse to the best one before the shuffle; a running maximum then carries it on. That sorts
    them, so at size pass each fetch's newest bars only (:func:`~screenwright.plans.staging.newest_bars`).
    """
    best = F.max(F.struct("price_date", "snapshot_date", "ingested_at", "open", "high", "low", "close"))
    steps = bars.where(F.col("close").isNotNull() & F.col("price_date").isNotNull()).groupBy(
        "ticker", F.greatest("price_date", "snapshot_date").alias("known_from")).agg(best.alias("best"))
    so_far = Window.partitionBy("ticker").orderBy("known_from").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return steps.select("ticker", "known_from", F.max("best").over(so_far)["close"].alias("close"))


def _growth_as_known(filings: DataFrame, snapshots: DataFrame, stg_quote: DataFrame, settings: Settings) -> DataFrame:
    """EPS growth between the two newest filings of each fetch that were ever the newest known one on a
    date of the fundamentals grid: a live snapshot by then, or a Friday of the reconstructed years."""
    live = snapshots.groupBy("ticker").agg(F.collect_set("snapshot_date").alias("live"))
    quoted = stg_quote.groupBy("ticker").agg(F.min("snapshot_date").alias("quoted_from"))
    replaced = F.lead("filing_date", 1, "9999-12-31").over(Window.partitionBy(*_KEYS).orderBy("period_end"))
    spans = filings.select(*_KEYS, "period_end", "filing_date", replaced.cast("date").alias("replaced"), safe_divide(
        F.col("net_income"), F.col("shares_outstanding")).alias("eps")).join(live, "ticker").join(quoted, "ticker", "left")
    start = F.greatest("filing_date", F.lit(settings.grid_start))
    friday = F.date_add(start, F.pmod(4 - F.weekday(start), F.lit(7)))
    on_friday = (F.col("quoted_from") <= F.col("snapshot_date")) & (friday < F.col("replaced")) & (friday <= F.lit(settings.grid_end))
    on_live = F.exists("live", lambda day: (day >= F.col("filing_date")) & (day < F.col("replaced")) & (day <= F.col("snapshot_date")))
    known = spans.where(on_live | F.coalesce(on_friday, F.lit(False))).select(F.struct(*_KEYS).alias("fetch"), "period_end", "eps")
    return latest_growth(known, "fetch", "period_end", "eps", "eps_growth").select("fetch.*", "eps_growth")


def metrics_as_published(bars: DataFrame, stg_financials: DataFrame, stg_dividends: DataFrame, stg_quote: DataFrame,
                         settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The weekly metrics of every live snapshot date as they came out on that date, from the fetches made by then.

    Equal to rebuilding the warehouse for each date from the fetches up to it, but all dates are
    computed at once: each fetch of filings or dividends counts as an entity of its own, and a
    snapshot takes the newest one by its date. ``bars`` are the newest bars of each price fetch.
    """
    fetched = stg_financials.where(F.col("snapshot_date") >= F.lit(settings.launch_date))
    snapshots = fetched.select(*_KEYS).distinct()
    filings = annual_filings(as_fetched(fetched), settings).select(
        "ticker.ticker", F.col("ticker.known_from").alias("snapshot_date"), "period_end", "filing_date", *FILING_COLUMNS)
    newest = filings.where(F.col("filing_date") <= F.col("snapshot_date")).groupBy(*_KEYS).agg(
        F.max_by(F.struct(*FILING_COLUMNS), "period_end").alias("f")).select(*_KEYS, "f.*")
    priced = asof_join(snapshots, newest_prices_as_known(bars), ["ticker"], "snapshot_date", "known_from", ["close"])
    paid = fct_dividend_history(as_fetched(stg_dividends))
    profile = dividend_profile(paid, settings).withColumnRenamed("ticker", "__paid")
    return valuation_metrics(
        as_known(priced, paid, "__paid").join(profile, "__paid", "left").join(newest, _KEYS, "left")
        .join(_growth_as_known(filings, snapshots, stg_quote, settings), _KEYS, "left")
        .join(same_day_quote(stg_quote).drop("ingested_at"), _KEYS, "left"))


def published_score_revisions(published_scores: DataFrame, published_board: DataFrame, scores: DataFrame,
                              board: DataFrame) -> DataFrame:
    """Stocks, snapshots and models with a metric whose points differ between the published scores and
    today's, with score, grade and rank in both. A metric without a row has no points."""
    keys = [*_KEYS, "model_version"]
    points = published_scores.select(*keys, "metric", F.col("points").alias("then"), F.lit(0).alias("now")).unionByName(
        scores.select(*keys, "metric", F.lit(0).alias("then"), F.col("points").alias("now")))
    changed = points.groupBy(*keys, "metric").agg(F.sum("then").alias("then"), F.sum("now").alias("now")).where(
        F.col("then") != F.col("now")).groupBy(*keys).agg(F.sort_array(F.collect_set("metric")).alias("changed_metrics"))
    shown = lambda b, label: b.select(*keys, F.col("normalized_score").alias(f"{label}_score"),
                                      F.col("grade").alias(f"{label}_grade"), F.col("rank").alias(f"{label}_rank"))
    return changed.join(shown(published_board, "published"), keys, "left").join(shown(board, "current"), keys, "left").select(
        *keys, "changed_metrics", "published_score", "current_score", "published_grade", "current_grade",
        "published_rank", "current_rank")
