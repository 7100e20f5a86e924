"""Fields that come and go in the raw payloads, so a renamed one is noticed before metrics turn NULL."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_NAMES = "array<string>"


def _top_level(payload: Column) -> Column:
    """Keys of a JSON object, whatever they are; none for other JSON."""
    return F.json_object_keys(payload)


def _columns(payload: Column) -> Column:
    """Column names with their positions, since bars are read by position."""
    names = F.from_json(payload, f"columns {_NAMES}")["columns"]
    return F.transform(names, lambda name, at: F.concat(at.cast("string"), F.lit(" "), name))


def _line_items(payload: Column) -> Column:
    """Each frame's name with each of its line items. Frames are read as a map, so new ones count, and
    each on its own, so one that is no frame doesn't hide the others."""
    frames = F.map_entries(F.from_json(payload, "map<string, string>"))
    return F.flatten(F.transform(frames, lambda frame: F.coalesce(F.transform(
        F.from_json(frame["value"], f"index {_NAMES}")["index"],
        lambda item: F.concat(frame["key"], F.lit(" "), item)), F.array().cast(_NAMES))))


FIELDS = {"quote": _top_level, "price_history": _columns, "financials": _line_items, "dividends": _top_level}


def payload_field_drift(raw: Mapping[str, DataFrame]) -> DataFrame:
    """For each endpoint, snapshot date and field: how many tickers have it, and whether it appeared
    or vanished since the endpoint's date before.

    ``raw`` maps endpoints to their fetches. No schema is assumed: quotes and dividends have their
    top-level keys, price histories their column names with positions, financials the line items
    of each frame. A field found on any date gets a row for every date with a payload. Each
    payload is parsed once; repeated fetches of a ticker collapse before they are shuffled.
    """
    rows = None
    for endpoint, fetches in raw.items():
        part = fetches.where(F.col("payload").isNotNull()).select(
            F.lit(endpoint).alias("endpoint"), "snapshot_date", "ticker",
            F.explode_outer(FIELDS[endpoint](F.col("payload"))).alias("field"))
        rows = part if rows is None else rows.unionByName(part)
    seen = rows.distinct()
    dates = seen.groupBy("endpoint", "snapshot_date").agg(F.count_distinct("ticker").alias("tickers"))
    having = seen.groupBy("endpoint", "snapshot_date", "field").agg(F.count("*").alias("tickers_with_field"))
    fields = having.select("endpoint", "field").distinct().where(F.col("field").isNotNull())
    grid = dates.join(fields, "endpoint").join(having, ["endpoint", "snapshot_date", "field"], "left").withColumn(
        "tickers_with_field", F.coalesce("tickers_with_field", F.lit(0)))
    now = F.col("tickers_with_field")
    before = F.lag(now).over(Window.partitionBy("endpoint", "field").orderBy("snapshot_date"))
    return grid.select("endpoint", "snapshot_date", "field", "tickers", "tickers_with_field",
                       F.when((before == 0) & (now > 0), "appeared").when((before > 0) & (now == 0), "vanished")
                       .otherwise("none").alias("change"))
