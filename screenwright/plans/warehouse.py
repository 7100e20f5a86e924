"""The warehouse as a graph of lazily built DataFrames.

:class:`Warehouse` names every table of the build and constructs each from its inputs on first
use, so a query that needs the leaderboard composes one logical plan from the raw fetches up,
and Catalyst optimises (and de-duplicates shared subplans of) the whole of it. Inputs come either
from a folder of raw tables or from already materialised layers, which then stand in for the
plans that would have produced them.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from screenwright.config import DEFAULT_SETTINGS, Settings
from screenwright.plans import marts, metrics, reports, scoring, silver, staging
from screenwright.schemas import ENDPOINTS
from screenwright.sources.raw import read_listings, read_raw, read_rules
from screenwright.sources.tables import materialize_table

# Tables read by several later tables; written once per build when the warehouse has a store.
SHARED_TABLES = frozenset({
    "stg_quote", "stg_prices", "stg_financials", "dim_company", "fct_price_daily", "fct_financials_snapshot",
    "fct_dividend_history", "fct_metrics", "fct_valuation_daily", "fct_metric_scores",
    "mart_leaderboard", "mart_price_history", "mart_sector_valuation",
})

# Of these, the tables that are partitioned by a date: (partition columns, clustering columns, whether a
# date may be split among tasks). Clean prices are made date by date and are written as they lie.
DATED_TABLES = {"fct_price_daily": (["price_date"], ["ticker"], False),
                **{name: (["price_date"], ["ticker"]) for name in ("fct_valuation_daily", "mart_price_history")}}

# Many rows per fetch, written in the order of the fetches: sorting every statement cell or price bar takes
# more memory than a task has.
UNSORTED_TABLES = frozenset({"stg_prices", "stg_financials"})

RULE_NAMES = ("exchange_mapping", "scoring_rules", "scoring_models", "qualitative_moat")


def _sorted_for_lookups(df: DataFrame) -> DataFrame:
    """Rows sorted within each task by ticker and date before they are written.

    The sort is local (no shuffle). Most tables arrive partitioned by ticker from their last
    window or join, so each file's row groups then cover narrow ticker ranges and a query for one
    stock skips the others' row groups through the Parquet min/max statistics.
    """
    if "ticker" not in df.columns:
        return df
    dates = [c for c in ("snapshot_date", "price_date", "valid_from") if c in df.columns]
    return df.sortWithinPartitions("ticker", *dates[:1])


class Warehouse:
    """Every table of the weekly build, built on demand from ``inputs``.

    ``inputs`` maps table names to DataFrames. The four raw tables (``raw_quote`` ...) and the
    rule tables are required for a full build; any other name given (``fct_metrics``, say) is used
    as is instead of being rebuilt.
    """

    def __init__(self, spark: SparkSession, inputs: Mapping[str, DataFrame],
                 settings: Settings = DEFAULT_SETTINGS, store: str | None = None):
        self.spark = spark
        self.inputs = dict(inputs)
        self.settings = settings
        self.store = store
        self.root = None

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS,
                    store: str | None = None) -> "Warehouse":
        """A warehouse over the raw fetch tables and rule tables stored in ``root``.

        With a ``store`` folder, the tables that several later tables read are written there as
        Parquet once and read back, which cuts the lineage (a lost executor recomputes from the
        written table, not from the raw JSON) and lets downstream scans prune columns and push
        filters down.
        """
        inputs = {f"raw_{e}": read_raw(spark, root, e) for e in ENDPOINTS}
        inputs.update({n: read_rules(spark, root, n) for n in RULE_NAMES})
        wh = cls(spark, inputs, settings, store)
        wh.root = root
        return wh

    def _given(self, name: str):
        return self.inputs.get(name)

    def listings(self) -> DataFrame:
        return read_listings(self.spark, self.root)

    def raw(self, endpoint: str) -> DataFrame:
        return self.inputs[f"raw_{endpoint}"]

    def rule(self, name: str) -> DataFrame:
        return self.inputs[name]

    def _layer(self, name, build):
        given = self._given(name)
        if given is not None:
            return given
        df = build()
        if self.store and name in SHARED_TABLES:
            path = f"{self.store.rstrip('/')}/{name}"
            if name in DATED_TABLES:
                materialize_table(df, path, *DATED_TABLES[name])
            else:
                out = df if name in UNSORTED_TABLES else _sorted_for_lookups(df)
                out.write.mode("overwrite").parquet(path)
            df = self.spark.read.parquet(path).select(df.columns)  # partition columns are read last
        return df

    # Staging
    @cached_property
    def stg_quote(self) -> DataFrame:
        return self._layer("stg_quote", lambda: staging.stg_quote(self.raw("quote")))

    @cached_property
    def stg_prices(self) -> DataFrame:
        return self._layer("stg_prices", lambda: staging.stg_prices(self.raw("price_history")))

    def _bars(self) -> DataFrame:
        """The staged bars as written, or straight from the fetches when no query has asked for them:
        clean prices read them once, so writing them first would only cost time and space."""
        if "stg_prices" in self.__dict__ or "stg_prices" in self.inputs:
            return self.stg_prices
        return staging.stg_prices(self.raw("price_history"))

    @cached_property
    def stg_financials(self) -> DataFrame:
        def build():
            fetches = self.raw("financials")
            # Later fetches mostly repeat a stock's statements: side by side, their cells take little space.
            return staging.stg_financials(_sorted_for_lookups(fetches) if self.store else fetches)
        return self._layer("stg_financials", build)

    @cached_property
    def stg_dividends(self) -> DataFrame:
        return self._layer("stg_dividends", lambda: staging.stg_dividends(self.raw("dividends")))

    # Silver
    @cached_property
    def dim_company(self) -> DataFrame:
        return self._layer("dim_company", lambda: silver.dim_company(
            self.stg_quote, self.rule("exchange_mapping"), self.settings))

    @cached_property
    def fct_price_daily(self) -> DataFrame:
        return self._layer("fct_price_daily", lambda: silver.fct_price_daily(
            self._bars(), self.dim_company, self.settings))

    @cached_property
    def annual_filings(self) -> DataFrame:
        return self._layer("annual_filings", lambda: silver.annual_filings(
            self.stg_financials, self.settings))

    @cached_property
    def weekly_grid(self) -> DataFrame:
        return silver.weekly_grid(self.dim_company, self.settings)

    @cached_property
    def fct_financials_snapshot(self) -> DataFrame:
        return self._layer("fct_financials_snapshot", lambda: silver.fct_financials_snapshot(
            self.stg_financials, self.dim_company, self.settings, self.annual_filings))

    @cached_property
    def fct_dividend_history(self) -> DataFrame:
        return self._layer("fct_dividend_history",
                           lambda: silver.fct_dividend_history(self.stg_dividends))

    # Gold
    @cached_property
    def fct_metrics(self) -> DataFrame:
        return self._layer("fct_metrics", lambda: metrics.fct_metrics(
            self.fct_financials_snapshot, self.fct_price_daily, self.fct_dividend_history,
            self.stg_quote, self.settings))

    @cached_property
    def fct_valuation_daily(self) -> DataFrame:
        return self._layer("fct_valuation_daily", lambda: metrics.fct_valuation_daily(
            self.fct_price_daily, self.fct_financials_snapshot, self.dim_company))

    @cached_property
    def int_metrics_unpivot(self) -> DataFrame:
        return self._layer("int_metrics_unpivot",
                           lambda: metrics.int_metrics_unpivot(self.fct_metrics))

    @cached_property
    def fct_metric_scores(self) -> DataFrame:
        return self._layer("fct_metric_scores", lambda: scoring.fct_metric_scores(
            self.fct_metrics, self.rule("scoring_rules"), self.rule("scoring_models"),
            self.rule("qualitative_moat"), self.settings))

    @cached_property
    def mart_leaderboard(self) -> DataFrame:
        return self._layer("mart_leaderboard", lambda: scoring.mart_leaderboard(
            self.fct_metrics, self.fct_metric_scores, self.rule("scoring_models"),
            self.dim_company, self.settings))

    @cached_property
    def mart_model_comparison(self) -> DataFrame:
        return self._layer("mart_model_comparison", lambda: marts.mart_model_comparison(
            self.mart_leaderboard, self.settings))

    @cached_property
    def mart_score_history(self) -> DataFrame:
        return self._layer("mart_score_history",
                           lambda: marts.mart_score_history(self.mart_leaderboard))

    @cached_property
    def mart_data_quality(self) -> DataFrame:
        return self._layer("mart_data_quality",
                           lambda: marts.mart_data_quality(self.fct_metrics))

    @cached_property
    def mart_sector_valuation(self) -> DataFrame:
        return self._layer("mart_sector_valuation", lambda: marts.mart_sector_valuation(
            self.fct_metrics, self.fct_valuation_daily, self.dim_company, self.settings))

    @cached_property
    def mart_price_history(self) -> DataFrame:
        return self._layer("mart_price_history",
                           lambda: marts.mart_price_history(self.fct_valuation_daily))

    @cached_property
    def report_stock(self) -> DataFrame:
        return self._layer("report_stock", lambda: reports.report_stock(
            self.fct_metrics, self.dim_company, self.mart_price_history, self.mart_leaderboard))

    @cached_property
    def report_sector(self) -> DataFrame:
        return self._layer("report_sector", lambda: reports.report_sector(
            self.fct_metrics, self.dim_company, self.mart_sector_valuation, self.settings))


SILVER_TABLES = ["stg_quote", "stg_prices", "stg_financials", "stg_dividends", "dim_company",
                 "fct_price_daily", "annual_filings", "fct_financials_snapshot",
                 "fct_dividend_history"]
GOLD_TABLES = ["fct_metrics", "fct_valuation_daily", "int_metrics_unpivot", "fct_metric_scores",
               "mart_leaderboard", "mart_model_comparison", "mart_score_history",
               "mart_sector_valuation", "mart_price_history", "mart_data_quality"]
REPORT_VIEWS = ["report_stock", "report_sector"]
