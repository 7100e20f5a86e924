"""Gold metrics: eight null-safe valuation metrics per live snapshot, daily valuation ratios over
both eras, and the metrics in long form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenwright.config import DEFAULT_SETTINGS, Settings
from screenwright.functions.columns import currency_guard, safe_divide
from screenwright.operators.asof import asof_join
from screenwright.operators.joins import join_current_dim
from screenwright.operators.reshape import unpivot_metrics
from screenwright.operators.windows import growth_streak, latest_growth, latest_row
from screenwright.schemas import METRICS

METRIC_COLUMNS = ["ticker", "snapshot_date", "close", *METRICS]


def eps_growth(fin_snapshot: DataFrame) -> DataFrame:
    """Per ticker, growth of EPS (net income / diluted shares) from the previous to the newest
    fiscal period among the filings that reached the fundamentals grid."""
    filings = (fin_snapshot.where(F.col("income_period_end").isNotNull())
               .groupBy("ticker", "income_period_end")
               .agg(F.max(safe_divide(F.col("net_income"), F.col("shares_outstanding")))
                    .alias("eps")))
    return latest_growth(filings, "ticker", "income_period_end", "eps", "eps_growth")


def dividend_profile(div_history: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per ticker, the newest completed dividend year's total (years before the launch year) and
    the streak of strict yearly rises ending there."""
    done = div_history.where(F.col("fiscal_year") < F.lit(settings.launch_year))
    newest = done.groupBy("ticker").agg(
        F.max_by("dividend_per_share", "fiscal_year").alias("annual_dividend"))
    streak = growth_streak(done, "ticker", "fiscal_year", "dividend_per_share",
                           "div_growth_years")
    return newest.join(streak, "ticker", "full_outer")


def same_day_quote(stg_quote: DataFrame) -> DataFrame:
    """The newest quote fetch per (ticker, snapshot date): currencies and quoted trailing PE."""
    return latest_row(stg_quote, ["ticker", "snapshot_date"], ["ingested_at"],
                      ["ingested_at", "currency", "financial_currency", "trailing_pe"])


def valuation_metrics(m: DataFrame) -> DataFrame:
    """The eight metrics of rows that hold a price, a filing, the quote's currencies and trailing PE, EPS
    growth, and the newest year's dividend with its streak; see :func:`fct_metrics`."""
    cap = F.col("close") * F.col("shares_outstanding")
    m = m.withColumns({
        "per": safe_divide(cap, F.col("net_income")),
        "pbr": safe_divide(cap, F.col("stockholders_equity")),
        "roe": safe_divide(F.col("net_income"), F.col("stockholders_equity")) * 100,
        "fcf_yield": safe_divide(F.col("free_cash_flow"), cap) * 100,
        "debt_ratio": safe_divide(F.col("total_liabilities"), F.col("stockholders_equity")) * 100,
        "dividend_yield": safe_divide(F.col("annual_dividend"), F.col("close")) * 100,
    })
    m = currency_guard(m, "currency", "financial_currency",
                       {"per": F.col("trailing_pe"), "pbr": None, "fcf_yield": None})
    m = m.withColumns({
        "peg": F.when((F.col("per") > 0) & (F.col("eps_growth") > 0),
                      F.col("per") / F.col("eps_growth")),
        "div_growth_years": F.coalesce(F.col("div_growth_years"), F.lit(0)).cast("bigint"),
    })
    return m.select(*METRIC_COLUMNS)


def fct_metrics(fin_snapshot: DataFrame, price_daily: DataFrame, div_history: DataFrame,
                stg_quote: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Eight metrics per ticker and live snapshot date.

    ``close`` is the daily close at the newest price date on or before the snapshot (as-of join).
    Every division is NULL on a NULL or zero divisor. When the same-day quote's trading and
    reporting currencies are both known and differ, PER falls back to the quoted trailing PE and
    PBR and FCF yield become NULL. PEG divides PER by the ticker's EPS growth when both are
    positive; dividend years count only completed years before launch, 0 when there are none.
    """
    live = fin_snapshot.where(~F.col("is_reconstructed")).select(
        "ticker", "snapshot_date", "net_income", "shares_outstanding", "stockholders_equity",
        "total_liabilities", "free_cash_flow")
    priced = asof_join(live, price_daily.select("ticker", "price_date", "close"), ["ticker"],
                       "snapshot_date", "price_date", ["close"], how="left", few_times=True)
    q = same_day_quote(stg_quote).drop("ingested_at")
    m = (priced.join(q, ["ticker", "snapshot_date"], "left")
         .join(dividend_profile(div_history, settings), "ticker", "left")
         .join(eps_growth(fin_snapshot), "ticker", "left"))
    return valuation_metrics(m)


def fct_valuation_daily(price_daily: DataFrame, fin_snapshot: DataFrame, dim: DataFrame
                        ) -> DataFrame:
    """Daily PER, PBR and FCF yield from the fundamentals row with the newest grid date on or
    before each price date (inner as-of join: prices before a ticker's first grid date drop).
    A currency mismatch on the current company version makes all three NULL."""
    grid = fin_snapshot.select("ticker", "snapshot_date", "is_reconstructed", "net_income",
                               "shares_outstanding", "stockholders_equity", "free_cash_flow")
    v = asof_join(price_daily.select("ticker", "price_date", "close", "currency"), grid,
                  ["ticker"], "price_date", "snapshot_date",
                  ["is_reconstructed", "net_income", "shares_outstanding", "stockholders_equity",
                   "free_cash_flow"], how="inner", match_time_as="fundamentals_snapshot_date")
    ccy = (dim.where(F.col("is_current"))
           .select("ticker", F.col("currency").alias("__dim_ccy"),
                   F.col("financial_currency").alias("__dim_fin_ccy")))
    v = v.join(ccy, "ticker", "left")
    cap = F.col("close") * F.col("shares_outstanding")
    v = v.withColumns({
        "per": safe_divide(cap, F.col("net_income")),
        "pbr": safe_divide(cap, F.col("stockholders_equity")),
        "fcf_yield": safe_divide(F.col("free_cash_flow"), cap) * 100,
    })
    v = currency_guard(v, "__dim_ccy", "__dim_fin_ccy", {"per": None, "pbr": None,
                                                          "fcf_yield": None})
    return v.select("ticker", "price_date", "close", "currency", "fundamentals_snapshot_date",
                    "is_reconstructed", "per", "pbr", "fcf_yield")


def int_metrics_unpivot(metrics: DataFrame) -> DataFrame:
    """One row per (ticker, snapshot, metric) whose value is not NULL; values as doubles."""
    return unpivot_metrics(metrics, ["ticker", "snapshot_date"], METRICS, "metric", "value")
