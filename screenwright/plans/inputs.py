"""How sound the inputs behind the metrics are: their age, and payload numbers that can't be read."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenwright.functions.columns import parse_double, parse_long
from screenwright.operators.asof import asof_join
from screenwright.plans.metrics import same_day_quote
from screenwright.schemas import (
    DIVIDENDS_PAYLOAD, FINANCIALS_PAYLOAD, PRICE_PAYLOAD, PRICE_POSITIONS, QUOTE_FIELDS, QUOTE_PAYLOAD,
    STATEMENTS,
)


def _trading_days_until(price_daily: DataFrame, dates: DataFrame) -> DataFrame:
    """For each date of either table, the weekdays with any price up to and including it.

    Dates are made distinct first, so the running count sorts one row for each calendar date,
    however many stocks there are.
    """
    traded = price_daily.select(F.col("price_date").alias("date"), (F.weekday("price_date") < 5).cast("int").alias("traded"))
    days = traded.distinct().unionByName(dates.select(F.col("snapshot_date").alias("date"), F.lit(0).alias("traded")).distinct())
    until = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.groupBy("date").agg(F.max("traded").alias("traded")).select("date", F.sum("traded").over(until).alias("days"))


def metric_input_age(metrics: DataFrame, price_daily: DataFrame, fin_snapshot: DataFrame, stg_quote: DataFrame,
                     overdue_days: int = 455) -> DataFrame:
    """For each row of the metrics: the dates of the price and filing it rests on, how old they are, and
    whether the currency guard could act.

    ``trading_days_behind`` counts the weekdays after the price up to the snapshot on which any stock
    traded. A filing is overdue when its period ended over ``overdue_days`` days before the
    snapshot: by default a year and the 90 days until a filing counts as known.
    """
    priced = asof_join(metrics.select("ticker", "snapshot_date"), price_daily.select("ticker", "price_date"), ["ticker"],
                       "snapshot_date", "price_date", [], match_time_as="price_date")
    days = _trading_days_until(price_daily, metrics)
    filings = fin_snapshot.where(~F.col("is_reconstructed")).select(
        "ticker", "snapshot_date", F.col("income_period_end").alias("period_end"))
    known = F.col("currency").isNotNull() & F.col("financial_currency").isNotNull()
    quotes = same_day_quote(stg_quote).select("ticker", "snapshot_date", known.alias("known"))
    return (priced
            .join(days.select(F.col("date").alias("snapshot_date"), F.col("days").alias("now")), "snapshot_date", "left")
            .join(days.select(F.col("date").alias("price_date"), F.col("days").alias("then")), "price_date", "left")
            .join(filings, ["ticker", "snapshot_date"], "left").join(quotes, ["ticker", "snapshot_date"], "left")
            .select("ticker", "snapshot_date", "price_date", (F.col("now") - F.col("then")).alias("trading_days_behind"),
                    "period_end", (F.datediff("snapshot_date", "period_end") > overdue_days).alias("filing_overdue"),
                    F.coalesce("known", F.lit(False)).alias("currency_checked")))


_READ = {"double": parse_double, "long": parse_long}


def _cells(rows: Column) -> Column:
    """All cells of a matrix as one array; missing rows have none."""
    return F.coalesce(F.flatten(F.filter(rows, lambda row: row.isNotNull())), F.array().cast("array<string>"))


def _bar_values(position: int):
    return lambda payload: F.transform(payload["data"], lambda bar: F.get(bar, F.lit(position)))


# For each endpoint: its staging table, payload schema and number columns, each with the kind of number
# and the texts the column is read from.
NUMBERS = {
    "quote": ("stg_quote", QUOTE_PAYLOAD, [
        (name, kind, lambda payload, key=key: F.array(payload[key])) for name, key, kind in QUOTE_FIELDS if kind in _READ]),
    "price_history": ("stg_prices", PRICE_PAYLOAD, [
        (name, kind, _bar_values(position)) for name, position, kind in PRICE_POSITIONS]),
    "financials": ("stg_financials", FINANCIALS_PAYLOAD, [
        ("value", "double", lambda payload: F.concat(*[_cells(payload[s]["data"]) for s in STATEMENTS]))]),
    "dividends": ("stg_dividends", DIVIDENDS_PAYLOAD, [("dividend", "double", lambda payload: payload["data"])]),
}
_FETCH = ["ticker", "snapshot_date", "ingested_at"]


def _unread(kind: str):
    return lambda text: text.isNotNull() & _READ[kind](text).isNull()


def numbers_read(fetches: DataFrame, endpoint: str) -> DataFrame:
    """For each fetch and number column: how many values the payload has, how many of them staging can't
    read, and one of those as text. Copies of a fetch give one row."""
    table, schema, columns = NUMBERS[endpoint]
    texts = fetches.where(F.col("payload").isNotNull()).select(*_FETCH, F.from_json("payload", schema).alias("p")).select(
        *_FETCH, *[places(F.col("p")).alias(name) for name, _, places in columns])
    found = texts.select(*_FETCH, F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.filter(name, lambda x: x.isNotNull()).alias("present"),
                 F.filter(name, _unread(kind)).alias("lost"))
        for name, kind, _ in columns])).alias("c"))
    return found.where(F.size("c.present") > 0).groupBy(*_FETCH, "c.column_name").agg(
        F.max(F.size("c.present")).cast("bigint").alias("present_values"), F.max(F.size("c.lost")).cast("bigint").alias("lost_values"),
        F.min(F.array_min("c.lost")).alias("example")).withColumn("table_name", F.lit(table))


def unreadable_values(raw: Mapping[str, DataFrame], findings_path: str, quarantine_path: str) -> DataFrame:
    """Payload numbers that staging turns into NULL, for each staging column and snapshot date; the
    fetches that hold them are written to ``quarantine_path`` unchanged.

    A JSON null, a missing key or position and a failed fetch are no such values. Payloads are parsed
    once: what was found in each fetch is written to ``findings_path``, a few numbers a fetch, which
    both the result and the choice of fetches read.
    """
    found = None
    for endpoint, fetches in raw.items():
        part = numbers_read(fetches, endpoint)
        found = part if found is None else found.unionByName(part)
    found.write.mode("overwrite").parquet(findings_path)
    found = found.sparkSession.read.parquet(findings_path)
    held = None
    for endpoint, fetches in raw.items():
        bad = found.where((F.col("table_name") == NUMBERS[endpoint][0]) & (F.col("lost_values") > 0))
        part = fetches.join(bad.select(*_FETCH), _FETCH, "left_semi").dropDuplicates(_FETCH).select(fetches.columns)
        held = part if held is None else held.unionByName(part)
    held.write.mode("overwrite").parquet(quarantine_path)
    return found.groupBy("table_name", "column_name", "snapshot_date").agg(
        F.sum("present_values").alias("present_values"), F.sum("lost_values").alias("lost_values"),
        F.count_distinct(F.when(F.col("lost_values") > 0, F.col("ticker"))).alias("tickers"),
        F.min("example").alias("example")).where(F.col("lost_values") > 0).select(
        "table_name", "column_name", "snapshot_date", "present_values", "lost_values", "tickers", "example")
