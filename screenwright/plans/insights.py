"""Further analyses of the screen: point-in-time metrics, disagreement between models, runs of
good grades, four-week movers, trailing percentiles, quality stocks in drawdown, payload coverage
and approximate medians for very large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenwright.config import DEFAULT_SETTINGS, Settings
from screenwright.functions.columns import safe_divide
from screenwright.operators.aggregates import approx_median, group_median
from screenwright.operators.asof import asof_join
from screenwright.operators.joins import join_current_dim
from screenwright.operators.topk import top_k
from screenwright.plans.analysis import on_date
from screenwright.plans.metrics import same_day_quote, valuation_metrics
from screenwright.plans.silver import annual_filings, fct_dividend_history
from screenwright.schemas import METRICS


def filing_eps_growth(filings: DataFrame) -> DataFrame:
    """Per ticker and fiscal period, EPS growth over the previous period's filing."""
    eps = filings.select("ticker", "period_end",
                         safe_divide(F.col("net_income"), F.col("shares_outstanding")).alias("eps"))
    w = Window.partitionBy("ticker").orderBy("period_end")
    prev = F.lag("eps").over(w)
    return eps.select("ticker", "period_end",
                      (F.try_divide(F.col("eps") - prev, F.abs(prev)) * 100).alias("eps_growth"))


def as_fetched(staged: DataFrame) -> DataFrame:
    """Staged rows with every fetch date of a stock as an entity of its own.

    ``ticker`` becomes the pair of ticker and fetch date (``known_from``), so any per-ticker table
    built from the result shows what each fetch reported, before later ones restated it.
    """
    return staged.withColumn("ticker", F.struct("ticker", F.col("snapshot_date").alias("known_from")))


def as_known(snapshots: DataFrame, versions: DataFrame, out: str) -> DataFrame:
    """``snapshots`` with the newest version of their ticker fetched by then, as ``out``."""
    fetched = versions.select("ticker.ticker", "ticker.known_from").distinct().withColumn(
        "__version", F.struct("ticker", "known_from"))
    return asof_join(snapshots, fetched, ["ticker"], "snapshot_date", "known_from", ["__version"],
                     how="left").withColumnRenamed("__version", out)


def dividend_year_profile(div_history: DataFrame) -> DataFrame:
    """Per ticker and dividend year, that year's total and the streak of strict yearly rises
    ending at it (a NULL comparison counts as a rise; the first year starts at 0)."""
    w = Window.partitionBy("ticker").orderBy("fiscal_year")
    prev = F.lag("dividend_per_share").over(w)
    cur = F.col("dividend_per_share")
    first = F.lag("fiscal_year").over(w).isNull()
    marked = div_history.select(
        "ticker", "fiscal_year", "dividend_per_share",
        (first | (prev.isNotNull() & cur.isNotNull() & (cur <= prev))).cast("int").alias("__brk"))
    marked = marked.withColumn("__run", F.sum("__brk").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    wr = Window.partitionBy("ticker", "__run").orderBy("fiscal_year")
    return marked.select("ticker", "fiscal_year", "dividend_per_share",
                         (F.row_number().over(wr) - 1).cast("bigint").alias("div_growth_years"))


def point_in_time_metrics(fin_snapshot: DataFrame, price_daily: DataFrame,
                          stg_dividends: DataFrame, stg_quote: DataFrame,
                          stg_financials: DataFrame, settings: Settings = DEFAULT_SETTINGS
                          ) -> DataFrame:
    """The weekly metrics with EPS growth and dividends as knowable on each snapshot date.

    Both come from the newest fetch on or before the snapshot, so later restatements don't count.

    EPS growth compares the filing the snapshot carries with the filing of the period before it,
    instead of one newest growth per ticker. Dividend yield and years use the newest year
    completed before the snapshot's own year, instead of the year before launch. Everything else
    is as in the weekly metrics table.
    """
    live = fin_snapshot.where(~F.col("is_reconstructed")).select(
        "ticker", "snapshot_date", "net_income", "shares_outstanding", "stockholders_equity",
        "total_liabilities", "free_cash_flow", "income_period_end")
    priced = asof_join(live, price_daily.select("ticker", "price_date", "close"), ["ticker"],
                       "snapshot_date", "price_date", ["close"], how="left", few_times=True)
    filings = annual_filings(as_fetched(stg_financials), settings)
    growth = filing_eps_growth(filings).withColumnsRenamed(
        {"ticker": "__filings", "period_end": "income_period_end"})
    priced = as_known(priced, filings, "__filings").join(growth, ["__filings", "income_period_end"], "left")
    priced = priced.withColumn("__last_year", (F.year("snapshot_date") - 1).cast("bigint"))
    paid = fct_dividend_history(as_fetched(stg_dividends))
    divs = asof_join(as_known(priced, paid, "__paid"),
                     dividend_year_profile(paid).withColumnRenamed("ticker", "__paid"), ["__paid"], "__last_year",
                     "fiscal_year", ["dividend_per_share", "div_growth_years"], how="left")
    m = divs.join(same_day_quote(stg_quote).drop("ingested_at"), ["ticker", "snapshot_date"],
                  "left")
    return valuation_metrics(m.withColumnRenamed("dividend_per_share", "annual_dividend"))


def model_disagreement_driver(comparison: DataFrame, scores: DataFrame, models: DataFrame,
                              date=None, k: int = 20, settings: Settings = DEFAULT_SETTINGS
                              ) -> DataFrame:
    """For the ``k`` stocks whose ranks differ most between the two compared models on a
    snapshot, the metric that explains most of it.

    A metric's contribution is its points as a percentage of the model's maximum, so models with
    different maxima compare on the 0-100 scale of the normalised score. Only metrics that favour
    the model ranking the stock higher explain the gap; without any the metric is NULL.
    """
    a, b = settings.compare_a, settings.compare_b
    day = on_date(comparison, date).where(F.col("rank_delta").isNotNull())
    worst = top_k(day, [F.abs("rank_delta").desc(), F.col("ticker").asc()], k)
    maxima = models.groupBy("model_version").agg(F.sum("max_points").alias("__max"))
    pts = (scores.where(F.col("model_version").isin(a, b))
           .join(worst.select("ticker", "snapshot_date"), ["ticker", "snapshot_date"], "left_semi")
           .join(maxima, "model_version")
           .withColumn("__share", F.try_divide(F.col("points").cast("double"), F.col("__max"))
                       * 100))
    per_metric = pts.groupBy("ticker", "snapshot_date", "metric").agg(
        F.coalesce(F.sum(F.when(F.col("model_version") == a, F.col("points"))), F.lit(0))
        .alias("v1_points"),
        F.coalesce(F.sum(F.when(F.col("model_version") == b, F.col("points"))), F.lit(0))
        .alias("v2_points"),
        (F.coalesce(F.sum(F.when(F.col("model_version") == a, F.col("__share"))), F.lit(0.0))
         - F.coalesce(F.sum(F.when(F.col("model_version") == b, F.col("__share"))), F.lit(0.0)))
        .alias("contribution_gap"))
    # rank_delta is the first model's rank less the second's, so it is positive where the second
    # model likes the stock better and contribution_gap must be negative
    explaining = per_metric.join(worst.select("ticker", "snapshot_date", "rank_delta"),
                                 ["ticker", "snapshot_date"]).where(
        F.col("contribution_gap") * F.col("rank_delta") < 0)
    driver = explaining.groupBy("ticker", "snapshot_date").agg(F.max_by(
        F.struct("metric", "v1_points", "v2_points", "contribution_gap"),
        F.struct(F.abs("contribution_gap"), F.col("metric"))).alias("__d"))
    return worst.join(driver, ["ticker", "snapshot_date"], "left").select(
        "ticker", "snapshot_date", "name", "sector", "v1_rank", "v2_rank", "rank_delta",
        F.col("__d.metric").alias("driver_metric"),
        F.col("__d.v1_points").cast("bigint").alias("v1_points"),
        F.col("__d.v2_points").cast("bigint").alias("v2_points"),
        F.round("__d.contribution_gap", 1).alias("contribution_gap"))


def _in_runs(leaderboard: DataFrame, good: tuple[str, ...]) -> DataFrame:
    """Rows with a good grade; ``__island`` is the same within a run of consecutive snapshots."""
    w = Window.partitionBy("ticker", "model_version").orderBy("snapshot_date")
    is_good = F.col("grade").isin(list(good))
    marked = leaderboard.select("ticker", "model_version", "snapshot_date", "grade",
                                is_good.alias("__good"),
                                F.row_number().over(w).alias("__rn"))
    goods = marked.where("__good")
    wg = Window.partitionBy("ticker", "model_version").orderBy("snapshot_date")
    return goods.withColumn("__island", F.col("__rn") - F.row_number().over(wg))


def grade_runs(leaderboard: DataFrame, good: tuple[str, ...] = ("A", "B")) -> DataFrame:
    """Maximal runs of consecutive snapshots (in each stock's own snapshot list) graded A or B
    under a model: start, end, length and the best grade within the run."""
    return _in_runs(leaderboard, good).groupBy("ticker", "model_version", "__island").agg(
        F.min("snapshot_date").alias("run_start"), F.max("snapshot_date").alias("run_end"),
        F.count(F.lit(1)).alias("snapshots"),
        F.when(F.bool_or(F.col("grade") == "A"), F.lit("A")).otherwise(F.lit("B"))
        .alias("best_grade")).drop("__island")


def steady_grade_profile(leaderboard: DataFrame, metrics: DataFrame, least_snapshots: int = 4,
                         good: tuple[str, ...] = ("A", "B")) -> DataFrame:
    """What stocks in a run of at least ``least_snapshots`` good grades have in common: the median of
    each metric over their rows in such runs and over all other rows of the model.

    A stock counts once per snapshot. Every model and metric has a row; medians are lower medians
    of the non-NULL values, NULL when there are none.
    """
    run = Window.partitionBy("ticker", "model_version", "__island")
    steady = _in_runs(leaderboard, good).withColumn("__length", F.count(F.lit(1)).over(run)).where(
        F.col("__length") >= least_snapshots).select("ticker", "model_version", "snapshot_date", F.lit(True).alias("steady"))
    rows = (leaderboard.select("ticker", "model_version", "snapshot_date")
            .join(steady, ["ticker", "model_version", "snapshot_date"], "left")
            .withColumn("steady", F.coalesce("steady", F.lit(False)))
            .join(metrics.select("ticker", "snapshot_date", *METRICS), ["ticker", "snapshot_date"], "left"))
    medians = group_median(rows, ["model_version", "steady"], {m: m for m in METRICS}).unpivot(
        ["model_version", "steady"], METRICS, "metric", "median")
    stocks = rows.groupBy("model_version").agg(F.count_distinct(F.when(F.col("steady"), F.col("ticker"))).alias("steady_stocks"))
    wide = medians.groupBy("model_version", "metric").agg(
        F.max(F.when(F.col("steady"), F.col("median"))).alias("steady_median"),
        F.max(F.when(~F.col("steady"), F.col("median"))).alias("other_median"))
    return wide.join(stocks, "model_version").select(
        "model_version", "metric", "steady_stocks", "steady_median", "other_median")


def four_week_movers(leaderboard: DataFrame, metrics: DataFrame, fin_snapshot: DataFrame,
                     model: str = "v2", date=None, weeks: int = 4, k: int = 20, slack_days: int = 6,
                     settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The ``k`` stocks whose score under ``model`` moved most between a snapshot and the same
    stock's snapshot ``weeks`` weeks earlier, or up to ``slack_days`` days before that, labelled
    ``fundamentals`` when the filing behind the metrics changed in between, else ``price``."""
    lb = leaderboard.where((F.col("model_version") == model)
                           & (F.col("snapshot_date") <= F.lit(settings.today))).select(
        "ticker", "snapshot_date", "name", "normalized_score")
    facts = (metrics.select("ticker", "snapshot_date", "close")
             .join(fin_snapshot.select("ticker", "snapshot_date", "fundamentals_asof_date"),
                   ["ticker", "snapshot_date"], "left"))
    cur = on_date(lb, date).join(facts, ["ticker", "snapshot_date"], "left").withColumn(
        "__back", F.date_sub("snapshot_date", 7 * weeks))
    past = lb.join(facts, ["ticker", "snapshot_date"], "left").select(
        "ticker", F.col("snapshot_date").alias("prev_snapshot_date"),
        F.col("normalized_score").alias("prev_score"), F.col("close").alias("prev_close"),
        F.col("fundamentals_asof_date").alias("prev_asof"))
    paired = asof_join(cur, past, ["ticker"], "__back", "prev_snapshot_date",
                       ["prev_score", "prev_close", "prev_asof"], how="inner",
                       match_time_as="prev_snapshot_date").where(
        F.col("prev_snapshot_date") >= F.date_sub("__back", slack_days))
    moved = paired.select(
        "ticker", "name", "snapshot_date", "prev_snapshot_date", "normalized_score", "prev_score",
        (F.round(F.col("normalized_score") - F.col("prev_score"), 1) + F.lit(0.0))
        .alias("score_change"),
        F.round(safe_divide(F.col("close"), F.col("prev_close")) * 100 - 100, 2)
        .alias("price_change_pct"),
        F.when(~F.col("fundamentals_asof_date").eqNullSafe(F.col("prev_asof")),
               F.lit("fundamentals")).otherwise(F.lit("price")).alias("driver"))
    return top_k(moved, [F.abs("score_change").desc(), F.col("ticker").asc()], k)


def trailing_per_percentile_3yr(valuation: DataFrame, years: int = 3) -> DataFrame:
    """Each day's PER percentile against the same stock's days in the trailing ``years`` years
    only (both ends inclusive): ``(rank - 1) / (n - 1)`` with NULL PER ranked first and ties
    sharing the lowest rank, 0 for a single day.

    Spark has no rank within a moving range, so the range's PERs are gathered (a stock has some
    250 days a year) and those below the day's own are counted.
    """
    trailing = (f"OVER (PARTITION BY ticker ORDER BY price_date "
                f"RANGE BETWEEN INTERVAL '{12 * years}' MONTH PRECEDING AND CURRENT ROW)")
    v = valuation.select("ticker", "price_date", "per", F.expr(f"collect_list(per) {trailing}").alias("pers"),
                         F.expr(f"count(*) {trailing}").alias("days"))
    lower = F.size(F.filter("pers", lambda x: x < F.col("per"))) + F.col("days") - F.size("pers")
    percentile = F.when(F.col("per").isNull() | (F.col("days") == 1), 0.0).otherwise(
        lower / F.nullif(F.col("days") - 1, F.lit(0)))
    return v.select("ticker", "price_date", "per", F.round(percentile, 3).alias("per_percentile_3yr"))


def quality_in_drawdown(report: DataFrame, k: int = 20) -> DataFrame:
    """Stocks graded A or B in the stock report, deepest drawdown from the one-year high first."""
    r = report.where(F.col("grade").isin("A", "B") & F.col("drawdown_from_1yr_high").isNotNull())
    best = top_k(r, [F.col("drawdown_from_1yr_high").asc(), F.col("ticker").asc()], k)
    return best.select("ticker", "name", "grade", "normalized_score", "drawdown_from_1yr_high")


def payload_coverage(raw_tables: list[DataFrame]) -> DataFrame:
    """Per endpoint and snapshot date: tickers fetched, tickers with a payload, and coverage (%)."""
    rows = None
    for df in raw_tables:
        part = df.select("endpoint", "snapshot_date", "ticker",
                         F.col("payload").isNotNull().alias("__ok"))
        rows = part if rows is None else rows.unionByName(part)
    per_ticker = rows.groupBy("endpoint", "snapshot_date", "ticker").agg(
        F.bool_or("__ok").alias("__ok"))
    out = per_ticker.groupBy("endpoint", "snapshot_date").agg(
        F.count(F.lit(1)).alias("tickers_requested"),
        F.count_if("__ok").alias("tickers_with_payload"))
    return out.withColumn("coverage", F.round(F.try_divide(
        F.col("tickers_with_payload").cast("double"), F.col("tickers_requested")) * 100, 1))


def sector_per_median_approx(valuation: DataFrame, dim: DataFrame, accuracy: int = 10000
                             ) -> DataFrame:
    """Approximate median daily PER per sector over the whole history, in one partially
    aggregated pass with bounded memory per group; the count is exact."""
    v = join_current_dim(valuation.where(F.col("per").isNotNull()), dim, "ticker", "inner",
                         ["sector"])
    return approx_median(v, ["sector"], "per", "median_per", accuracy).select(
        "sector", "n", "median_per")
