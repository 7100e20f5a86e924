"""Expressions shared by the staging, metric and analysis plans. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse_double(c: Column) -> Column:
    """A number from its text; invalid text is NULL, 'Infinity' and 'NaN' are read as such."""
    return c.try_cast("double")


def parse_long(c: Column) -> Column:
    """An integer from its text, accepting whole-valued decimals such as ``1000.0`` or
    ``8.6275386E7``; a fraction, invalid text or a value beyond 64 bits is NULL."""
    d = c.try_cast("decimal(38,6)")
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def utc_date(c: Column) -> Column:
    """Calendar date in UTC of an ISO timestamp text with a zone (``...T04:00:00.000Z``).

    Computed from the epoch seconds, so the result does not depend on the session time zone.
    """
    ts = c.try_cast("timestamp")
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def naive_date(c: Column) -> Column:
    """Date of an ISO timestamp text without a zone (``2025-12-31T00:00:00.000``)."""
    return F.to_date(c.try_cast("timestamp_ntz"))


def iso_utc_midnight(d: Column) -> Column:
    """A date as the ISO text of its midnight in UTC, ``YYYY-MM-DDT00:00:00.000Z``."""
    return F.concat(F.date_format(d, "yyyy-MM-dd"), F.lit("T00:00:00.000Z"))


def safe_divide(num: Column, den: Column) -> Column:
    """``num / den``, NULL when the divisor is NULL or zero (never an error or infinity)."""
    return F.try_divide(num, den)


def currency_guard(df: DataFrame, ccy_a: str, ccy_b: str,
                   fallbacks: Mapping[str, Column | None]) -> DataFrame:
    """Where both currencies are known and differ, replace each listed column by its fallback
    (NULL when the fallback is None). A ratio of a price in one currency over an amount in another
    is meaningless."""
    mismatch = F.col(ccy_a).isNotNull() & F.col(ccy_b).isNotNull() & (F.col(ccy_a) != F.col(ccy_b))
    return df.withColumns({
        name: F.when(mismatch, fb if fb is not None else F.lit(None)).otherwise(F.col(name))
        for name, fb in fallbacks.items()
    })


def bucketize(value: Column, cases: Iterable[tuple[Column, str]], default: str | None) -> Column:
    """Label a measure by the first matching predicate; ``default`` when none matches."""
    out = None
    for pred, label in cases:
        out = F.when(pred, F.lit(label)) if out is None else out.when(pred, F.lit(label))
    if out is None:
        return F.lit(default)
    return out.otherwise(F.lit(default))
