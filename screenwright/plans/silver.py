"""Silver: the company dimension, clean daily prices, point-in-time fundamentals and yearly
dividends."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenwright.config import DEFAULT_SETTINGS, Settings
from screenwright.operators.asof import asof_join
from screenwright.operators.joins import (
    join_current_dim, latest_batch, weekly_grid as _weekly_grid,
)
from screenwright.operators.reshape import date_to_utc_midnight, null_safe_differs, scd2_merge
from screenwright.operators.windows import latest_row
from screenwright.schemas import FILING_COLUMNS, FILING_ITEMS

# Attributes versioned by the company dimension; a NULL-safe change to any opens a new version.
COMPANY_ATTRIBUTES = ["name", "market", "sector", "industry", "currency", "financial_currency"]
DIM_COLUMNS = ["ticker", *COMPANY_ATTRIBUTES, "is_delisted", "valid_from", "valid_to",
               "is_current"]


def _with_market(df: DataFrame, exchange_mapping: DataFrame, settings: Settings) -> DataFrame:
    return df.join(exchange_mapping.select("exchange_code", "market"), "exchange_code", "left")


def company_attributes(quotes: DataFrame, exchange_mapping: DataFrame,
                       settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Dimension attributes of staged quote rows: ``name`` is the long name, else the short name;
    ``market`` comes from an exact exchange code lookup."""
    q = quotes.select("ticker", "snapshot_date", "ingested_at",
                      F.coalesce("long_name", "short_name").alias("name"), "exchange_code",
                      "sector", "industry", "currency", "financial_currency")
    return _with_market(q, exchange_mapping, settings).drop("exchange_code")


def dim_company(stg_quote: DataFrame, exchange_mapping: DataFrame,
                settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The company history as if it had been advanced once per snapshot date, in order.

    A run on date D takes each ticker's newest quote with ``snapshot_date <= D``. Such a current
    row only changes on a date where the ticker has a fetch, and a ticker once seen never leaves
    the current rows, so the replay equals: newest fetch per (ticker, date), then a new version
    wherever the attributes differ (NULL-safe) from the ticker's previous date. A per-ticker
    window over its snapshot dates does that without iterating runs.
    """
    per_day = latest_row(stg_quote, ["ticker", "snapshot_date"], ["ingested_at"],
                         ["ingested_at", "long_name", "short_name", "exchange_code", "sector",
                          "industry", "currency", "financial_currency"])
    attrs = company_attributes(per_day, exchange_mapping, settings)
    w = Window.partitionBy("ticker").orderBy("snapshot_date")
    prev = attrs.select("ticker", "snapshot_date", *COMPANY_ATTRIBUTES,
                        F.lag(F.struct(*COMPANY_ATTRIBUTES)).over(w).alias("__prev"))
    changed = F.col("__prev").isNull()
    for c in COMPANY_ATTRIBUTES:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"__prev.{c}"))
    versions = prev.where(changed).withColumn("valid_from",
                                              date_to_utc_midnight(F.col("snapshot_date")))
    w2 = Window.partitionBy("ticker").orderBy("valid_from")
    return versions.select(
        "ticker", *COMPANY_ATTRIBUTES, F.lit(False).alias("is_delisted"), "valid_from",
        F.lead("valid_from").over(w2).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def company_current_rows(stg_quote: DataFrame, exchange_mapping: DataFrame, run_date: dt.date,
                         settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per ticker, the attributes of its newest quote with ``snapshot_date <= run_date``."""
    q = stg_quote.where(F.col("snapshot_date") <= F.lit(run_date).cast("date"))
    newest = latest_row(q, ["ticker"], ["snapshot_date", "ingested_at"],
                        ["snapshot_date", "ingested_at", "long_name", "short_name",
                         "exchange_code", "sector", "industry", "currency", "financial_currency"])
    return company_attributes(newest, exchange_mapping, settings).select(
        "ticker", *COMPANY_ATTRIBUTES, F.lit(False).alias("is_delisted"))


def advance_company_history(history: DataFrame, stg_quote: DataFrame, exchange_mapping: DataFrame,
                            run_date: dt.date, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Merge one run's current rows into the stored history (type-2 slowly changing dimension)."""
    current = company_current_rows(stg_quote, exchange_mapping, run_date, settings)
    as_of = date_to_utc_midnight(F.lit(run_date).cast("date"))
    merged = scd2_merge(history.select(*DIM_COLUMNS), current, "ticker", COMPANY_ATTRIBUTES,
                        ["is_delisted"], as_of)
    return merged.select(*DIM_COLUMNS)


def empty_company_history(spark) -> DataFrame:
    return spark.createDataFrame(
        [], "ticker string, name string, market string, sector string, industry string, "
            "currency string, financial_currency string, is_delisted boolean, "
            "valid_from timestamp, valid_to timestamp, is_current boolean")


def fct_price_daily(stg_prices: DataFrame, dim: DataFrame, settings: Settings = DEFAULT_SETTINGS
                    ) -> DataFrame:
    """One clean price per (ticker, day): rows without a close are dropped first, then the newest
    fetch (snapshot date, then ingest time) wins. ``is_backfilled`` marks a winning fetch made
    more than ``backfill_days`` after the price date; the trading currency comes from the current
    company version.

    Nearly every bar is the only one of its stock and day, so comparing bars before the shuffle would
    sort them all and drop few. They are brought together by day first, which also is how the table is
    stored: one shuffle serves both.
    """
    p = stg_prices.where(F.col("close").isNotNull()).repartition("price_date")
    best = latest_row(p, ["price_date", "ticker"], ["snapshot_date", "ingested_at"],
                      ["snapshot_date", "ingested_at", "open", "high", "low", "close",
                       "adj_close", "volume"])
    flagged = best.withColumn(
        "is_backfilled",
        F.datediff("snapshot_date", "price_date") > F.lit(settings.backfill_days))
    out = join_current_dim(flagged, dim, "ticker", "left", ["currency"])
    return out.select("ticker", "price_date", "open", "high", "low", "close", "adj_close",
                      "volume", "currency", "is_backfilled")


def weekly_grid(dim: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Every ticker of the dimension (any version) times every Friday of the reconstruction
    window, launch minus ``history_years`` up to the day before launch."""
    tickers = dim.select("ticker").distinct()
    return _weekly_grid(tickers, settings.grid_start, settings.grid_end, weekday=4)


def annual_filings(stg_financials: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per ticker, the eight line items of each fiscal period of its newest financials fetch,
    with ``filing_date = period_end + filing_lag_days``. Older periods take the newest fetch's
    (restated) values; repeated cells take the maximum.

    Each fetch's cells become one row per period before the newest fetch is chosen, so that no cell
    is shuffled."""
    order = ["snapshot_date", "ingested_at"]
    periods = stg_financials.groupBy("ticker", *order, "period_end").agg(*[
        F.max(F.when((F.col("statement") == stmt) & (F.col("line_item") == item), F.col("value")))
        .alias(name) for name, stmt, item in FILING_ITEMS])
    wide = latest_batch(periods, "ticker", order).where(F.col("period_end").isNotNull())
    return wide.select("ticker", "period_end",
                       F.date_add("period_end", settings.filing_lag_days).alias("filing_date"),
                       *FILING_COLUMNS)


def fct_financials_snapshot(stg_financials: DataFrame, dim: DataFrame,
                            settings: Settings = DEFAULT_SETTINGS,
                            filings: DataFrame | None = None) -> DataFrame:
    """Point-in-time fundamentals on a grid of live fetch dates plus reconstructed pre-launch
    Fridays; each grid row carries the newest filing knowable that day (filing date on or before
    it), found by a backward as-of join."""
    launch = F.lit(settings.launch_date).cast("date")
    live = (stg_financials.where(F.col("snapshot_date") >= launch)
            .select("ticker", "snapshot_date").distinct())
    grid = live.unionByName(weekly_grid(dim, settings))
    filings = filings if filings is not None else annual_filings(stg_financials, settings)
    joined = asof_join(grid, filings, ["ticker"], "snapshot_date", "filing_date",
                       FILING_COLUMNS + ["period_end"], how="left",
                       match_time_as="fundamentals_asof_date")
    return joined.select(
        "ticker", "snapshot_date", (F.col("snapshot_date") < launch).alias("is_reconstructed"),
        *FILING_COLUMNS,
        F.col("period_end").alias("income_period_end"),
        F.col("period_end").alias("balance_period_end"),
        "fundamentals_asof_date",
        F.lit("annual").alias("fundamentals_granularity"))


def _ordered_sum(values: Column) -> Column:
    """Sum of an array of (date, amount) structs in date order, NULL amounts skipped; NULL when
    there is no amount. A fixed order keeps float rounding identical on every run."""
    amounts = F.filter(F.transform(F.array_sort(values), lambda s: s["amount"]),
                       lambda x: x.isNotNull())
    return F.when(F.size(amounts) > 0,
                  F.aggregate(amounts, F.lit(0.0), lambda acc, x: acc + x))


def fct_dividend_history(stg_dividends: DataFrame) -> DataFrame:
    """Per ticker and calendar year of ex-date, from the ticker's newest dividends fetch (a
    failed fetch has no rows, so the previous one counts): total per share and payment count."""
    newest = latest_batch(stg_dividends, "ticker", ["snapshot_date", "ingested_at"])
    return (newest.groupBy("ticker", F.year("ex_date").cast("bigint").alias("fiscal_year"))
            .agg(_ordered_sum(F.collect_list(F.struct(F.col("ex_date"),
                                                     F.col("dividend").alias("amount"))))
                 .alias("dividend_per_share"),
                 F.count(F.lit(1)).alias("num_payments")))
