"""Choosing the fetch universe from screener listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenwright.operators.topk import top_k

# Exchange codes of the US listings fetched: NASDAQ Global Select and NYSE.
US_EXCHANGES = ["NMS", "NYQ"]


def select_universe(listings: DataFrame, limit: int = 1000) -> DataFrame:
    """The largest ``limit`` listings by market cap on the US exchanges (cap > 0), and only then
    without empty symbols and preferred shares (symbols containing '-P'), so the result can be
    shorter than ``limit``. Ties on cap go to the smaller symbol, NULL symbols last."""
    eligible = listings.where(F.col("exchange").isin(US_EXCHANGES) & (F.col("market_cap") > 0))
    largest = top_k(eligible, [F.col("market_cap").desc(), F.col("symbol").asc_nulls_last()],
                    limit)
    kept = largest.where(F.col("symbol").isNotNull() & (F.col("symbol") != "")
                         & ~F.col("symbol").contains("-P"))
    return kept.select("symbol", "market_cap", "exchange")
