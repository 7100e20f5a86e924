"""Staging: shred each raw JSON payload into typed rows.

Each payload is parsed once with a declared schema whose leaves are strings; values are cast
afterwards, so one bad number becomes NULL without affecting its neighbours. Arrays are unnested
with :func:`_unnest`: a NULL or empty payload yields no price, financial or dividend rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenwright.functions.columns import naive_date, parse_double, parse_long, utc_date
from screenwright.schemas import (
    DIVIDENDS_PAYLOAD, FINANCIALS_PAYLOAD, PRICE_PAYLOAD, PRICE_POSITIONS, QUOTE_FIELDS,
    QUOTE_PAYLOAD, STATEMENTS,
)

_FETCH = ["ticker", "snapshot_date", "ingested_at"]


def _unnest(df: DataFrame, array, keep: list, pos: str, value: str) -> DataFrame:
    """One row per element of ``array`` with its position, no row for a NULL or empty array.

    An inner ``posexplode`` would make the optimizer copy a non-empty-array filter below the
    projection, where it re-evaluates the JSON parse for every row; the outer form followed by a
    filter on the position parses each payload exactly once.
    """
    out = df.select(*keep, F.posexplode_outer(array).alias(pos, value))
    return out.where(F.col(pos).isNotNull())
_CAST = {"text": lambda c: c, "double": parse_double, "long": parse_long}


def stg_quote(raw_quote: DataFrame) -> DataFrame:
    """One typed row per quote fetch, repeated fetches kept; a failed fetch (NULL payload) gives
    a row whose attributes are all NULL. Text is kept exactly as stored."""
    q = raw_quote.select(*_FETCH, F.from_json("payload", QUOTE_PAYLOAD).alias("q"))
    return q.select(*_FETCH, *[_CAST[kind](F.col(f"q.{key}")).alias(name)
                               for name, key, kind in QUOTE_FIELDS])


def _price_arrays(raw_price_history: DataFrame) -> DataFrame:
    """The bars of each price fetch (``data``) and their timestamps (``__idx``) as arrays."""
    p = (raw_price_history.where(F.col("payload").isNotNull())
         .select(*_FETCH, F.from_json("payload", PRICE_PAYLOAD).alias("p")))
    return p.select(*_FETCH, F.col("p.index").alias("__idx"), F.col("p.data"))


def stg_prices(raw_price_history: DataFrame) -> DataFrame:
    """One row per daily bar of each price fetch, dated by the UTC date of ``index[i]``.

    Values are read by position (open, high, low, close, adj close, volume), ignoring the
    ``columns`` names; a position missing from a short bar is NULL.
    """
    bars = _unnest(_price_arrays(raw_price_history), F.col("data"), [*_FETCH, "__idx"], "__i", "__bar")
    return bars.select(
        *_FETCH,
        utc_date(F.get(F.col("__idx"), F.col("__i"))).alias("price_date"),
        *[_CAST[kind](F.get(F.col("__bar"), F.lit(pos))).alias(name)
          for name, pos, kind in PRICE_POSITIONS])


def newest_bars(raw_price_history: DataFrame) -> DataFrame:
    """Of each price fetch, the newest bar with a close up to the snapshot date and all such bars dated later.

    Only these can be a stock's newest price on any day from the fetch on. They are picked inside the
    payload, so years of older bars are neither unnested nor sorted.
    """
    bars = F.transform("data", lambda bar, i: F.struct(
        utc_date(F.get(F.col("__idx"), i)).alias("price_date"),
        *[_CAST[kind](F.get(bar, F.lit(pos))).alias(name) for name, pos, kind in PRICE_POSITIONS[:4]]))
    priced = _price_arrays(raw_price_history).select(*_FETCH, F.filter(
        bars, lambda b: b["price_date"].isNotNull() & b["close"].isNotNull()).alias("__bars"))
    by_then = lambda b: F.coalesce(b["price_date"] <= F.col("snapshot_date"), F.lit(False))
    kept = F.concat(F.array(F.array_max(F.filter("__bars", by_then))), F.filter("__bars", lambda b: ~by_then(b)))
    return _unnest(priced, kept, _FETCH, "__i", "__bar").select(*_FETCH, "__bar.*").where(F.col("close").isNotNull())


def stg_financials(raw_financials: DataFrame) -> DataFrame:
    """One row per cell of the three statement matrices of each financials fetch.

    ``line_item`` is ``index[i]``, ``period_end`` the date of ``columns[j]``; NULL cells are kept
    as rows with a NULL value. The three statements are unnested from one parse of one scan.
    """
    f = (raw_financials.where(F.col("payload").isNotNull())
         .select(*_FETCH, F.from_json("payload", FINANCIALS_PAYLOAD).alias("f")))
    frames = f.select(*_FETCH, F.explode(F.array(*[
        F.struct(F.lit(s).alias("statement"), F.col(f"f.{s}").alias("frame"))
        for s in STATEMENTS])).alias("s"))
    frames = frames.select(*_FETCH, F.col("s.statement").alias("statement"),
                           F.col("s.frame.columns").alias("__cols"),
                           F.col("s.frame.index").alias("__items"),
                           F.col("s.frame.data").alias("__data"))
    rows = _unnest(frames, F.col("__data"), [*_FETCH, "statement", "__cols", "__items"],
                   "__i", "__row")
    rows = rows.select(*_FETCH, "statement", "__cols", "__row",
                       F.get(F.col("__items"), F.col("__i")).alias("line_item"))
    cells = _unnest(rows, F.col("__row"), [*_FETCH, "statement", "line_item", "__cols"],
                    "__j", "__cell")
    return cells.select(*_FETCH, "statement", "line_item",
                        naive_date(F.get(F.col("__cols"), F.col("__j"))).alias("period_end"),
                        parse_double(F.col("__cell")).alias("value"))


def stg_dividends(raw_dividends: DataFrame) -> DataFrame:
    """One row per ex-dividend event of each dividends fetch, from the parallel index and data
    arrays; a non-payer's empty arrays give no rows."""
    d = (raw_dividends.where(F.col("payload").isNotNull())
         .select(*_FETCH, F.from_json("payload", DIVIDENDS_PAYLOAD).alias("d")))
    ev = _unnest(d.select(*_FETCH, F.col("d.index").alias("__idx"), F.col("d.data")),
                 F.col("data"), [*_FETCH, "__idx"], "__i", "__amount")
    return ev.select(*_FETCH, utc_date(F.get(F.col("__idx"), F.col("__i"))).alias("ex_date"),
                     parse_double(F.col("__amount")).alias("dividend"))
