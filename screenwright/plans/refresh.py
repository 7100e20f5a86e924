"""Advance stored Silver tables by one weekly run, from that run's fetches alone."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwright.config import DEFAULT_SETTINGS, Settings
from screenwright.operators.joins import current_versions, join_current_dim
from screenwright.operators.reshape import date_to_utc_midnight, scd2_merge
from screenwright.plans import silver
from screenwright.sources.tables import read_if_written

# The refreshed tables, in the order in which they are written, with their keys.
KEYS = {
    "dim_company": ["ticker", "valid_from"],
    "fct_price_daily": ["ticker", "price_date"],
    "annual_filings": ["ticker", "period_end"],
    "fct_financials_snapshot": ["ticker", "snapshot_date"],
    "fct_dividend_history": ["ticker", "fiscal_year"],
}


def _without(rows: DataFrame, replaced: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose keys, NULL ones included, don't occur in ``replaced``."""
    other = replaced.select(*[F.col(k).alias(f"__{k}") for k in keys]).distinct()
    same = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys]
    return rows.join(other, same, "left_anti")


def _company(stored: DataFrame, quotes: DataFrame, exchange_mapping: DataFrame, date: dt.date, settings: Settings) -> DataFrame:
    """Companies without a quote in the run keep their open version."""
    fetched = silver.company_current_rows(quotes, exchange_mapping, date, settings)
    current = fetched.unionByName(_without(current_versions(stored), fetched, ["ticker"]).select(fetched.columns))
    return scd2_merge(stored, current, "ticker", silver.COMPANY_ATTRIBUTES, ["is_delisted"],
                      date_to_utc_midnight(F.lit(date))).select(*silver.DIM_COLUMNS)


def _prices(stored: DataFrame, prices: DataFrame, dim: DataFrame, settings: Settings) -> DataFrame:
    """The run's bars replace stored ones, being newer; all take the current trading currency."""
    fetched = silver.fct_price_daily(prices, dim, settings)
    kept = join_current_dim(_without(stored, fetched, KEYS["fct_price_daily"]).drop("currency"), dim, "ticker", "left", ["currency"])
    return kept.unionByName(fetched)


def advance_silver(stored: Mapping[str, DataFrame], staged: Mapping[str, DataFrame], exchange_mapping: DataFrame, date: dt.date,
                   write: Callable[[str, DataFrame], DataFrame], settings: Settings = DEFAULT_SETTINGS
                   ) -> dict[str, DataFrame]:
    """The five Silver tables after the run of ``date``, from their stored state before it and the run's
    staged fetches. ``write`` stores a table and returns it as read back.

    A stock with a new fetch of filings or dividends takes all of them from it. The fundamentals grid
    is joined again from the advanced filings, since a restatement reaches back to earlier dates.
    """
    new = {"dim_company": write("dim_company", _company(
        stored["dim_company"], staged["stg_quote"], exchange_mapping, date, settings))}
    dim = new["dim_company"]
    new["fct_price_daily"] = write("fct_price_daily", _prices(stored["fct_price_daily"], staged["stg_prices"], dim, settings))
    statements = staged["stg_financials"]
    new["annual_filings"] = write("annual_filings", _without(stored["annual_filings"], statements, ["ticker"]).unionByName(
        silver.annual_filings(statements, settings)))
    fetches = stored["fct_financials_snapshot"].where(~F.col("is_reconstructed")).select("ticker", "snapshot_date").unionByName(
        statements.select("ticker", "snapshot_date"))
    new["fct_financials_snapshot"] = write("fct_financials_snapshot", silver.fct_financials_snapshot(
        fetches, dim, settings, new["annual_filings"]))
    new["fct_dividend_history"] = write("fct_dividend_history", _without(
        stored["fct_dividend_history"], staged["stg_dividends"], ["ticker"]).unionByName(
        silver.fct_dividend_history(staged["stg_dividends"])))
    return new


def _differs(column: str, kind: str) -> Column:
    before, after = F.col(f"before.{column}"), F.col(f"after.{column}")
    same = before.eqNullSafe(after)
    if kind == "double":
        close = F.abs(before - after) <= 1e-9 * F.greatest(F.abs(before), F.abs(after))
        finite = F.greatest(F.abs(before), F.abs(after)) < float("inf")
        same = same | F.coalesce(finite & close, F.lit(False))
    return ~same


def table_changes(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: how many rows of a table were inserted, updated and deleted between two states."""
    keys = KEYS[name]
    rest = [(c, kind) for c, kind in after.dtypes if c not in keys]
    values = F.struct(*[c for c, _ in rest])
    both = before.select(*keys, values.alias("before"), F.lit(None).cast(after.select(values).schema[0].dataType).alias("after")).unionByName(
        after.select(*keys, F.lit(None).cast(before.select(values).schema[0].dataType).alias("before"), values.alias("after")))
    pairs = both.groupBy(*keys).agg(F.max("before").alias("before"), F.max("after").alias("after"))
    had, has = F.col("before").isNotNull(), F.col("after").isNotNull()
    changed = F.lit(False)
    for column, kind in rest:
        changed = changed | _differs(column, kind)
    return pairs.agg(F.count_if(had).alias("rows_before"), F.count_if(has & ~had).alias("inserted"), F.count_if(had & has & changed).alias(
        "updated"), F.count_if(had & ~has).alias("deleted"), F.count_if(has).alias("rows_after")).select(F.lit(name).alias("table_name"), "*")


def _stored_before(spark: SparkSession, path: str, date: dt.date) -> dict[str, DataFrame] | None:
    """The newest complete state before ``date``; a state is complete once its last table is written."""
    runs = read_if_written(spark, f"{path}/{list(KEYS)[-1]}")
    newest = runs and runs.where(F.col("run_date") < F.lit(date)).agg(F.max("run_date")).first()[0]
    return newest and {name: spark.read.parquet(f"{path}/{name}/run_date={newest}") for name in KEYS}


def incremental_silver_refresh(spark: SparkSession, path: str, staged: Mapping[str, DataFrame], exchange_mapping: DataFrame, date: dt.date,
                               build: Callable[[], Mapping[str, DataFrame]], settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Bring the Silver tables stored under ``path`` to the run of ``date`` and report what changed.

    Each run writes its state to folders of its own (``TABLE/run_date=DATE``) and reads the newest state
    before its date, so a stopped or repeated run starts from the same tables and gives the same
    result. Runs must come in order of date. Without a stored state, ``build`` gives the tables as of
    the day before.
    """
    def writer(day: dt.date) -> Callable[[str, DataFrame], DataFrame]:
        def write(name: str, df: DataFrame) -> DataFrame:
            target = f"{path}/{name}/run_date={day}"
            df.write.mode("overwrite").parquet(target)
            return spark.read.parquet(target)
        return write

    stored = _stored_before(spark, path, date)
    if stored is None:
        write = writer(date - dt.timedelta(days=1))
        tables = build()
        stored = {name: write(name, tables[name]) for name in KEYS}
    of_run = {name: df.where(F.col("snapshot_date") == F.lit(date)) for name, df in staged.items()}
    new = advance_silver(stored, of_run, exchange_mapping, date, writer(date), settings)
    out = None
    for name in KEYS:
        part = table_changes(name, stored[name], new[name])
        out = part if out is None else out.unionByName(part)
    return out
