"""Data-quality checks. Each returns its offending rows; an empty result means the check passes.

Row checks over one table are fused into one aggregation per table, so a check costs one scan of
the table however many columns it covers.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwright.config import DEFAULT_SETTINGS, Settings
from screenwright.schemas import ACCEPTED_GRADES, ACCEPTED_MARKETS, ACCEPTED_STATEMENTS

# Required (non-NULL) columns of the Silver tables.
NOT_NULL = {
    "stg_quote": ["ticker", "snapshot_date"],
    "stg_prices": ["ticker", "snapshot_date", "price_date"],
    "stg_financials": ["ticker", "snapshot_date", "statement", "line_item", "period_end"],
    "stg_dividends": ["ticker", "snapshot_date", "ex_date"],
    "dim_company": ["ticker", "valid_from"],
    "fct_price_daily": ["ticker", "price_date", "close"],
    "fct_financials_snapshot": ["ticker", "snapshot_date"],
}
# Grain of each table: (table, key columns, row filter), by layer.
UNIQUE_SILVER = [
    ("fct_price_daily", ["ticker", "price_date"], None),
    ("fct_financials_snapshot", ["ticker", "snapshot_date"], None),
    ("fct_dividend_history", ["ticker", "fiscal_year"], None),
    ("dim_company", ["ticker"], "is_current"),
    ("dim_company", ["ticker", "valid_from"], None),
]
UNIQUE_GOLD = [
    ("fct_metrics", ["ticker", "snapshot_date"], None),
    ("mart_leaderboard", ["ticker", "snapshot_date", "model_version"], None),
]
ACCEPTED_SILVER = [("dim_company", "market", ACCEPTED_MARKETS),
                   ("stg_financials", "statement", ACCEPTED_STATEMENTS)]
ACCEPTED_GOLD = [("mart_leaderboard", "grade", ACCEPTED_GRADES)]
RELATIONSHIP_SILVER = ["fct_price_daily", "fct_financials_snapshot"]
RELATIONSHIP_GOLD = ["fct_metrics", "mart_leaderboard"]
STAGED = ["stg_quote", "stg_prices", "stg_financials", "stg_dividends"]


def _union(spark: SparkSession, parts: list[DataFrame], schema: str) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_null(tables: Mapping[str, DataFrame], required: Mapping[str, Sequence[str]]
                   = NOT_NULL) -> DataFrame:
    """(table, column, rows NULL there) for every required column with at least one NULL."""
    parts = []
    for name, cols in required.items():
        counts = tables[name].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        long = counts.unpivot([], list(cols), "column_name", "violations")
        parts.append(long.select(F.lit(name).alias("table_name"), "column_name", "violations"))
    spark = next(iter(tables.values())).sparkSession
    out = _union(spark, parts, "table_name string, column_name string, violations bigint")
    return out.where(F.col("violations") > 0)


def key_text(cols: Sequence[str], df: DataFrame) -> Column:
    """Key values as text joined with '|': dates ISO, timestamps ISO in UTC, NULL as empty."""
    types = dict(df.dtypes)
    parts = []
    for c in cols:
        if types[c] == "timestamp":
            t = F.date_format(F.col(c), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
        else:
            t = F.col(c).cast("string")
        parts.append(F.coalesce(t, F.lit("")))
    return F.concat_ws("|", *parts)


def check_unique(tables: Mapping[str, DataFrame], grains) -> DataFrame:
    """(table, key text, occurrences) for every grain key occurring more than once."""
    parts = []
    for name, keys, where in grains:
        df = tables[name]
        if where:
            df = df.where(F.col(where))
        dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).where(
            F.col("occurrences") > 1)
        parts.append(dup.select(F.lit(name).alias("table_name"),
                                key_text(keys, dup).alias("key_text"), "occurrences"))
    spark = next(iter(tables.values())).sparkSession
    return _union(spark, parts, "table_name string, key_text string, occurrences bigint")


def check_accepted_values(tables: Mapping[str, DataFrame], lists) -> DataFrame:
    """(table, column, value, rows) for non-NULL values outside the allowed list (exact match)."""
    parts = []
    for name, col, allowed in lists:
        bad = tables[name].where(F.col(col).isNotNull() & ~F.col(col).isin(list(allowed)))
        parts.append(bad.groupBy(F.col(col).cast("string").alias("value"))
                     .agg(F.count(F.lit(1)).alias("violations"))
                     .select(F.lit(name).alias("table_name"), F.lit(col).alias("column_name"),
                             "value", "violations"))
    spark = next(iter(tables.values())).sparkSession
    return _union(spark, parts,
                  "table_name string, column_name string, value string, violations bigint")


def check_relationship(tables: Mapping[str, DataFrame], children: Sequence[str],
                       parent: DataFrame, key: str = "ticker") -> DataFrame:
    """(child table, key, child rows) for non-NULL keys absent from every parent version."""
    keys = parent.select(key).distinct()
    parts = []
    for name in children:
        orphans = tables[name].where(F.col(key).isNotNull()).join(keys, key, "left_anti")
        parts.append(orphans.groupBy(key).agg(F.count(F.lit(1)).alias("violations"))
                     .select(F.lit(name).alias("table_name"), F.col(key).alias("ticker"),
                             "violations"))
    return _union(parent.sparkSession, parts,
                  "table_name string, ticker string, violations bigint")


def check_no_lookahead(fin_snapshot: DataFrame) -> DataFrame:
    """Fundamentals rows using a filing not yet knowable on their date."""
    return fin_snapshot.where(F.col("fundamentals_asof_date") > F.col("snapshot_date")).select(
        "ticker", "snapshot_date", "fundamentals_asof_date")


def check_reconstruction_labelled(fin_snapshot: DataFrame, settings: Settings = DEFAULT_SETTINGS
                                  ) -> DataFrame:
    """Pre-launch fundamentals rows not flagged as reconstructed (false or NULL)."""
    pre = F.col("snapshot_date") < F.lit(settings.launch_date).cast("date")
    return fin_snapshot.where(pre & ~F.coalesce(F.col("is_reconstructed"), F.lit(False))).select(
        "ticker", "snapshot_date", "is_reconstructed")


def check_scores_live_only(scores: DataFrame, fin_snapshot: DataFrame) -> DataFrame:
    """Scores whose (ticker, snapshot) is a reconstructed fundamentals row."""
    recon = fin_snapshot.where(F.col("is_reconstructed")).select("ticker", "snapshot_date")
    return scores.join(recon, ["ticker", "snapshot_date"], "left_semi").select(
        "ticker", "snapshot_date", "model_version", "metric")


def check_not_future(tables: Mapping[str, DataFrame], today: dt.date,
                     names: Sequence[str] = STAGED) -> DataFrame:
    """(table, ticker, snapshot date, rows) for fetch rows dated after ``today``."""
    parts = []
    for name in names:
        late = tables[name].where(F.col("snapshot_date") > F.lit(today).cast("date"))
        parts.append(late.groupBy("ticker", "snapshot_date").agg(
            F.count(F.lit(1)).alias("violations")).select(
            F.lit(name).alias("table_name"), "ticker", "snapshot_date", "violations"))
    spark = next(iter(tables.values())).sparkSession
    return _union(spark, parts,
                  "table_name string, ticker string, snapshot_date date, violations bigint")


def _total(df: DataFrame, col: str | None) -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast("bigint") if col else F.count(F.lit(1))


def silver_checks(t: Mapping[str, DataFrame], settings: Settings = DEFAULT_SETTINGS
                  ) -> list[tuple[str, DataFrame, str | None]]:
    """(check name, offending rows, column summed for the total, or None to count rows)."""
    return [
        ("check_not_null", check_not_null(t), "violations"),
        ("check_unique", check_unique(t, UNIQUE_SILVER), "occurrences"),
        ("check_accepted_values", check_accepted_values(t, ACCEPTED_SILVER), "violations"),
        ("check_relationship", check_relationship(t, RELATIONSHIP_SILVER, t["dim_company"]),
         "violations"),
        ("check_no_lookahead", check_no_lookahead(t["fct_financials_snapshot"]), None),
        ("check_reconstruction_labelled",
         check_reconstruction_labelled(t["fct_financials_snapshot"], settings), None),
        ("check_not_future", check_not_future(t, settings.today), "violations"),
    ]


def gold_checks(t: Mapping[str, DataFrame]) -> list[tuple[str, DataFrame, str | None]]:
    return [
        ("check_unique", check_unique(t, UNIQUE_GOLD), "occurrences"),
        ("check_accepted_values", check_accepted_values(t, ACCEPTED_GOLD), "violations"),
        ("check_relationship", check_relationship(t, RELATIONSHIP_GOLD, t["dim_company"]),
         "violations"),
        ("check_scores_live_only",
         check_scores_live_only(t["fct_metric_scores"], t["fct_financials_snapshot"]), None),
    ]


def violation_counts(spark: SparkSession, checks, layer: str) -> DataFrame:
    """One row per check: its layer, total violations and whether it passed."""
    parts = [df.agg(_total(df, col).alias("violations"))
             .select(F.lit(name).alias("check_name"), F.lit(layer).alias("layer"), "violations")
             for name, df, col in checks]
    out = _union(spark, parts, "check_name string, layer string, violations bigint")
    return out.withColumn("passed", F.col("violations") == 0)
