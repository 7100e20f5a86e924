"""Ordered limits: a plain top-k (planned as a bounded per-partition heap) and a top-k that keeps
ties at the cut."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; each task keeps only its own best ``k``."""
    return df.orderBy(*order).limit(k)


def top_k_with_ties(df: DataFrame, rank_col: str, k: int) -> DataFrame:
    """Rows whose precomputed rank is at most ``k``; may return more than ``k`` rows."""
    return df.where(F.col(rank_col) <= k)


def numbered_top_k(df: DataFrame, order: Sequence[Column], k: int, out: str = "position"
                   ) -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k. The limit runs first, so the global row
    number is computed over ``k`` rows only."""
    limited = top_k(df, order, k)
    return limited.withColumn(out, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
