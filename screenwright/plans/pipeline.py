"""The gated weekly build: land and load a date into Bronze, advance the company history,
rebuild Silver, check it, and rebuild Gold only when every Silver check passed.

Every step replaces its outputs (a landing folder, a Bronze date partition, a whole table), so a
stopped run is resumed by running it again from the start.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwright.config import DEFAULT_SETTINGS, Settings
from screenwright.plans import quality, silver, staging
from screenwright.plans.warehouse import DATED_TABLES, GOLD_TABLES, REPORT_VIEWS, SILVER_TABLES, Warehouse
from screenwright.schemas import ENDPOINTS
from screenwright.sources.bronze import (
    bronze_table_path, load_all_dates, overwrite_partition, read_bronze,
)
from screenwright.sources.landing import read_landing, write_landing
from screenwright.sources.tables import materialize_table, read_if_written, table_path

SOURCE = "yf"

# How each written table is laid out: the last arguments of ``materialize_table``.
LAYOUT = {
    "stg_quote": (["snapshot_date"], ["ticker"]),
    "stg_prices": (["snapshot_date"], ["ticker", "price_date"]),
    "stg_financials": (["snapshot_date"], ["ticker"]),
    "stg_dividends": (["snapshot_date"], ["ticker"]),
    "dim_company": ([], ["ticker", "valid_from"]),
    "annual_filings": ([], ["ticker", "period_end"]),
    "fct_financials_snapshot": (["snapshot_date"], ["ticker"]),
    "fct_dividend_history": ([], ["ticker", "fiscal_year"]),
    "fct_metrics": (["snapshot_date"], ["ticker"]),
    "int_metrics_unpivot": (["snapshot_date"], ["ticker", "metric"]),
    "fct_metric_scores": (["snapshot_date"], ["ticker", "model_version"]),
    "mart_leaderboard": (["snapshot_date"], ["model_version", "rank"]),
    "mart_model_comparison": (["snapshot_date"], ["ticker"]),
    "mart_score_history": (["snapshot_date"], ["ticker", "model_version"]),
    "mart_sector_valuation": ([], ["sector", "ticker"]),
    "mart_data_quality": ([], ["snapshot_date", "metric"]),
    **DATED_TABLES,
}


@dataclass(frozen=True)
class Storage:
    """Where one warehouse keeps its landing zone, Bronze, Silver, Gold and audit tables."""
    root: str

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    def table(self, layer: str, name: str) -> str:
        return table_path(self.root, layer, name)

    @property
    def company_history(self) -> str:
        return f"{self.root}/company_history"


# Landing and Bronze

def land_raw_snapshot(raw: DataFrame, storage: Storage, endpoint: str, date: dt.date
                      ) -> DataFrame:
    """Write one endpoint's fetches of one date to its landing folder and read the folder back."""
    day = raw.where(F.col("snapshot_date") == F.lit(date).cast("date"))
    write_landing(day, storage.landing, SOURCE, endpoint, date)
    return read_landing(raw.sparkSession, storage.landing, SOURCE, endpoint, date)


def load_bronze_partition(spark: SparkSession, storage: Storage, endpoint: str, date: dt.date
                          ) -> DataFrame:
    """Load one landed date into its Bronze partition (replacing it) and return that date's rows.
    A malformed landed line fails the load before the partition is touched."""
    table = bronze_table_path(storage.bronze, endpoint)
    overwrite_partition(read_landing(spark, storage.landing, SOURCE, endpoint, date), table, date)
    return read_bronze(spark, table, date)


def weekly_ingest(spark: SparkSession, raw: dict[str, DataFrame], storage: Storage,
                  date: dt.date) -> DataFrame:
    """Land and load all four endpoints for one date, each on its own: a failing endpoint is
    reported with NULL counts and does not stop the others."""
    rows, _ = _ingest(raw, storage, date)
    return spark.createDataFrame(
        rows, "endpoint string, snapshot_date date, row_count bigint, failed_fetches bigint")


class IngestError(RuntimeError):
    """An endpoint's fetches could not be loaded, so nothing was built from them."""


def _ingest(raw: dict[str, DataFrame], storage: Storage, date: dt.date) -> tuple[list, dict]:
    """The rows of :func:`weekly_ingest`, and the error of each endpoint that failed."""
    rows, errors = [], {}
    for e in ENDPOINTS:
        try:
            land_raw_snapshot(raw[e], storage, e, date)
            loaded = load_bronze_partition(raw[e].sparkSession, storage, e, date)
            c = loaded.agg(F.count(F.lit(1)).alias("n"),
                           F.count_if(F.col("payload").isNull()).alias("failed")).first()
            rows.append((e, date, int(c["n"]), int(c["failed"])))
        except Exception as error:  # one endpoint's failure is reported and doesn't stop the others
            rows.append((e, date, None, None))
            errors[e] = error
    return rows, errors


def backfill_bronze(raw: dict[str, DataFrame], storage: Storage,
                    except_date: dt.date | None = None) -> None:
    """Load every snapshot date of the raw tables into Bronze in one job per endpoint (for a
    first build); ``except_date`` is left to the weekly run."""
    for e in ENDPOINTS:
        df = raw[e]
        if except_date is not None:
            df = df.where(F.col("snapshot_date") != F.lit(except_date).cast("date"))
        load_all_dates(df, bronze_table_path(storage.bronze, e))


def bronze_tables(spark: SparkSession, storage: Storage) -> dict[str, DataFrame]:
    return {f"raw_{e}": read_bronze(spark, bronze_table_path(storage.bronze, e))
            for e in ENDPOINTS}


# Company history

def previous_company_history(spark: SparkSession, storage: Storage, run_date: dt.date
                             ) -> DataFrame | None:
    """The newest stored company history written by a run before ``run_date``, or None.

    Each run writes its whole history to its own folder ``run_date=D``; reading the parent folder
    discovers the runs as a partition column, and only committed runs are seen.
    """
    versions = read_if_written(spark, storage.company_history)
    if versions is None:
        return None
    prev = (versions.where(F.col("run_date") < F.lit(run_date).cast("date"))
            .agg(F.max("run_date")).first()[0])
    if prev is None:
        return None
    return versions.where(F.col("run_date") == F.lit(prev)).drop("run_date")


def company_history(spark: SparkSession, stg_quote: DataFrame, exchange_mapping: DataFrame,
                    storage: Storage, run_date: dt.date, settings: Settings = DEFAULT_SETTINGS
                    ) -> DataFrame:
    """Advance the stored company history by one run and return the whole new history.

    The previous state is the newest written version older than ``run_date`` (empty at first);
    the result goes to a new folder named for the run date, never over the folder it reads, so a
    stopped run leaves the previous version intact and is simply re-run.
    """
    target = f"{storage.company_history}/run_date={run_date}"
    state = previous_company_history(spark, storage, run_date)
    if state is None:
        state = silver.empty_company_history(spark)
    nxt = silver.advance_company_history(state, stg_quote, exchange_mapping, run_date, settings)
    nxt.repartition("ticker").sortWithinPartitions("ticker", "valid_from").write.mode(
        "overwrite").parquet(target)
    return spark.read.parquet(target).select(*silver.DIM_COLUMNS)


# Silver and Gold

def _write(df: DataFrame, storage: Storage, layer: str, name: str) -> DataFrame:
    path = storage.table(layer, name)
    materialize_table(df, path, *LAYOUT.get(name, ()))
    return df.sparkSession.read.parquet(path)


def silver_build(spark: SparkSession, storage: Storage, rules: dict[str, DataFrame],
                 settings: Settings = DEFAULT_SETTINGS, not_gating: tuple[str, ...] = ()
                 ) -> tuple[DataFrame, bool]:
    """Rebuild every Silver table from Bronze, then run the Silver checks.

    Returns (one row per table with its row count and the gate result, gate result); the filings
    belong to the financials snapshot and have no row of their own. Checks named in
    ``not_gating`` are recorded but don't fail the build. Each table
    is written, then read back for the tables after it, so every input is parsed once.
    """
    wh = Warehouse(spark, {**bronze_tables(spark, storage), **rules}, settings)
    written = {}
    for name in SILVER_TABLES:
        df = _write(getattr(wh, name), storage, "silver", name)
        wh.__dict__[name] = df  # later tables read the written copy
        written[name] = df
    checks = quality.silver_checks(written, settings)
    audit = quality.violation_counts(spark, checks, "silver")
    audit = _write(audit, storage, "audit", "silver_checks")
    passed = audit.where(~F.col("passed") & ~F.col("check_name").isin(*not_gating)).isEmpty()
    counts = [(n, written[n].count()) for n in SILVER_TABLES if n != "annual_filings"]
    return spark.createDataFrame([(n, c, passed) for n, c in counts],
                                 "table_name string, row_count bigint, passed boolean"), passed


def silver_tables(spark: SparkSession, storage: Storage) -> dict[str, DataFrame]:
    return {n: spark.read.parquet(storage.table("silver", n)) for n in SILVER_TABLES}


def gold_build(spark: SparkSession, storage: Storage, rules: dict[str, DataFrame],
               silver_passed: bool, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Rebuild the Gold tables from Silver and the rule tables, register the two report views,
    then run the Gold checks. When Silver failed nothing is written and the previous Gold tables
    stay as they were; the result then has no rows."""
    if not silver_passed:
        return spark.createDataFrame([], "table_name string, row_count bigint, passed boolean")
    wh = Warehouse(spark, {**silver_tables(spark, storage), **rules}, settings)
    written = {}
    for name in GOLD_TABLES:
        df = _write(getattr(wh, name), storage, "gold", name)
        wh.__dict__[name] = df  # later tables read the written copy
        written[name] = df
    for view in REPORT_VIEWS:
        getattr(wh, view).createOrReplaceTempView(view)
    t = {**written, "dim_company": wh.dim_company,
         "fct_financials_snapshot": wh.fct_financials_snapshot}
    audit = quality.violation_counts(spark, quality.gold_checks(t), "gold")
    audit = _write(audit, storage, "audit", "gold_checks")
    passed = audit.where(~F.col("passed")).isEmpty()
    return spark.createDataFrame([(n, written[n].count(), passed) for n in GOLD_TABLES],
                                 "table_name string, row_count bigint, passed boolean")


def weekly_warehouse_build(spark: SparkSession, raw: dict[str, DataFrame],
                           rules: dict[str, DataFrame], storage: Storage, date: dt.date,
                           settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The weekly job: ingest ``date``, advance the company history, rebuild Silver, gate,
    rebuild Gold, gate. Returns the Gold build's rows, or the Silver rows (``passed`` false)
    when the Silver gate stopped the run.

    An endpoint that fails to load ends the run with :class:`IngestError` before anything is
    built. Rows dated after today don't stop Gold here; they make ``passed`` false on its rows.
    """
    _, errors = _ingest(raw, storage, date)
    if errors:
        raise IngestError("; ".join(f"{e}: {error}" for e, error in errors.items())) from next(iter(errors.values()))
    bronze_quote = read_bronze(spark, bronze_table_path(storage.bronze, "quote"))
    company_history(spark, staging.stg_quote(bronze_quote), rules["exchange_mapping"], storage,
                    date, settings)
    silver_rows, passed = silver_build(spark, storage, rules, settings, not_gating=("check_not_future",))
    if not passed:
        return silver_rows
    in_time = spark.read.parquet(storage.table("audit", "silver_checks")).where(~F.col("passed")).isEmpty()
    return gold_build(spark, storage, rules, passed, settings).withColumn(
        "passed", F.col("passed") & F.lit(in_time))


def quality_gate(spark: SparkSession, storage: Storage, rules: dict[str, DataFrame],
                 settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Violation counts of every check, Silver and Gold, as one audit table. Gold is rebuilt (and
    its checks run) only when every Silver check passed; otherwise the Gold rows report the
    previously written Gold tables, unchanged."""
    _, passed = silver_build(spark, storage, rules, settings)
    gold_build(spark, storage, rules, passed, settings)
    silver_audit = spark.read.parquet(storage.table("audit", "silver_checks"))
    if passed:
        gold_audit = spark.read.parquet(storage.table("audit", "gold_checks"))
    else:
        gold_audit = _stored_gold_audit(spark, storage)
    audit = silver_audit.unionByName(gold_audit)
    return _write(audit, storage, "audit", "quality_gate")


def _stored_gold_audit(spark: SparkSession, storage: Storage) -> DataFrame:
    """Gold check counts over the Gold tables as they are stored (previous build). When no Gold table
    has been written yet, nothing was counted: ``violations`` is NULL and no Gold check has passed."""
    if any(read_if_written(spark, storage.table("gold", n)) is None for n in
           ("fct_metrics", "mart_leaderboard", "fct_metric_scores")):
        rows = [(c, "gold", None, False) for c in
                ("check_unique", "check_accepted_values", "check_relationship",
                 "check_scores_live_only")]
        return spark.createDataFrame(
            rows, "check_name string, layer string, violations bigint, passed boolean")
    t = {n: spark.read.parquet(storage.table("gold", n)) for n in
         ("fct_metrics", "mart_leaderboard", "fct_metric_scores")}
    t.update({n: spark.read.parquet(storage.table("silver", n))
              for n in ("dim_company", "fct_financials_snapshot")})
    return quality.violation_counts(spark, quality.gold_checks(t), "gold")
