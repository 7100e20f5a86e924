"""Stocks whose daily returns move together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenwright.operators.joins import current_versions

_PAIRS = "ticker string, peer string, sector string, correlation double, common_days long"


def daily_returns(price_daily: DataFrame) -> DataFrame:
    """Each stock's return since its price before, however long ago; none next to a missing, infinite or
    non-positive price."""
    before = F.lag("adj_close").over(Window.partitionBy("ticker").orderBy("price_date"))
    sound = lambda c: (F.col(c) > 0) & (F.col(c) < float("inf"))
    return price_daily.select("ticker", "price_date", "adj_close", before.alias("before")).where(
        sound("adj_close") & sound("before")).select("ticker", "price_date", (F.col("adj_close") / F.col("before") - 1).alias("return"))


def correlations(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Correlation and number of common days of each row of ``left`` with each of ``right``; NaN marks days
    without a return, and pairs in which a side is constant over the common days."""
    has_l, has_r = ~np.isnan(left), ~np.isnan(right)
    l, r = np.where(has_l, left, 0.0), np.where(has_r, right, 0.0)
    in_l, in_r = has_l.astype(float), has_r.astype(float)
    days = in_l @ in_r.T
    sum_l, sum_r = l @ in_r.T, in_l @ r.T
    squares_l, squares_r = (l * l) @ in_r.T, in_l @ (r * r).T
    spread_l, spread_r = days * squares_l - sum_l ** 2, days * squares_r - sum_r ** 2
    with np.errstate(divide="ignore", invalid="ignore"):
        found = (days * (l @ r.T) - sum_l * sum_r) / np.sqrt(spread_l * spread_r)
    # where hardly any spread is left, rounding decides; these few pairs are computed from their deviations
    flat = (spread_l <= 1e-9 * days * squares_l) | (spread_r <= 1e-9 * days * squares_r)
    for i, j in zip(*np.nonzero(flat)):
        both = has_l[i] & has_r[j]
        a, b = left[i, both], right[j, both]
        if len(a) == 0 or np.ptp(a) == 0 or np.ptp(b) == 0:
            found[i, j] = np.nan
        else:
            a, b = a - a.mean(), b - b.mean()
            found[i, j] = (a @ b) / np.sqrt((a @ a) * (b @ b))
    return np.clip(found, -1.0, 1.0), days.astype(int)


def _closest(tickers, peers, found, days, k: int, least_days: int) -> Iterator[tuple]:
    """The ``k`` best peers of each ticker; differences beyond 12 digits are rounding and count as ties."""
    for i, ticker in enumerate(tickers):
        fit = np.nonzero((days[i] >= least_days) & ~np.isnan(found[i]) & (peers != ticker))[0]
        for j in fit[np.lexsort((peers[fit], -np.round(found[i, fit], 12)))[:k]]:
            yield ticker, peers[j], float(found[i, j]), int(days[i, j])


def return_peers(price_daily: DataFrame, dim: DataFrame, k: int = 5, least_days: int = 252, block: int = 256) -> DataFrame:
    """For each stock, the ``k`` stocks of its sector whose daily returns correlate most with its own, over at
    least ``least_days`` common days.

    Every two stocks of a sector must be compared. A sector is cut into blocks of about ``block`` stocks
    and a task compares two blocks by matrix products, keeping ``k`` peers a stock. So neither a task's
    memory nor its output grows with the sector, and the pairs themselves are never written.
    """
    series = daily_returns(price_daily).groupBy("ticker").agg(F.collect_list(F.struct("price_date", "return")).alias("r")).select(
        "ticker", F.transform("r", lambda x: F.unix_date(x["price_date"])).alias("days"), F.col("r.return").alias("returns"))
    sectors = current_versions(dim).where(F.col("sector").isNotNull()).select("ticker", "sector")
    blocks = sectors.groupBy("sector").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    placed = series.join(sectors.join(blocks, "sector"), "ticker").withColumn("block", F.pmod(F.xxhash64("ticker"), "blocks").cast("int"))
    sent = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")})

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        dates = np.unique(np.concatenate(rows["days"].to_list()))
        matrix = np.full((len(rows), len(dates)), np.nan)
        for i, (days, returns) in enumerate(zip(rows["days"], rows["returns"])):
            matrix[i, np.searchsorted(dates, days)] = returns
        tickers = rows["ticker"].to_numpy(dtype=object)
        low, high = (rows["block"] == rows["low"]).to_numpy(), (rows["block"] == rows["high"]).to_numpy()
        found, days = correlations(matrix[low], matrix[high])
        pairs = list(_closest(tickers[low], tickers[high], found, days, k, least_days))
        if rows["low"].iat[0] != rows["high"].iat[0]:
            pairs += _closest(tickers[high], tickers[low], found.T, days.T, k, least_days)
        out = pd.DataFrame(pairs, columns=["ticker", "peer", "correlation", "common_days"])
        out.insert(2, "sector", rows["sector"].iat[0])
        return out

    pairs = sent.select("ticker", "sector", "days", "returns", "block", "low", "high").groupBy("sector", "low", "high").applyInPandas(compare, _PAIRS)
    best = Window.partitionBy("ticker").orderBy(F.round("correlation", 12).desc(), "peer")
    return pairs.withColumn("position", F.row_number().over(best).cast("bigint")).where(F.col("position") <= k).select(
        "ticker", "position", "peer", "sector", "correlation", "common_days")
