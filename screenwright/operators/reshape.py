"""Reshaping and history: tagged unions, unpivot without NULLs and the slowly changing
dimension merge."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot_metrics(df: DataFrame, ids: Sequence[str], cols: Sequence[str], name_col: str,
                     value_col: str, value_type: str = "double") -> DataFrame:
    """Wide to long: one row per id and column whose value is not NULL."""
    casted = df.select(*ids, *[F.col(c).cast(value_type).alias(c) for c in cols])
    return (casted.unpivot(list(ids), list(cols), name_col, value_col)
            .where(F.col(value_col).isNotNull()))


def null_safe_differs(cols: Sequence[str], left: str, right: str) -> Column:
    """True when any of ``cols`` differs between two aliases, NULL equal to NULL."""
    out = F.lit(False)
    for c in cols:
        out = out | ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return out


def scd2_merge(history: DataFrame, current: DataFrame, key: str, check_cols: Sequence[str],
               carry_cols: Sequence[str], as_of: Column) -> DataFrame:
    """Advance a type-2 history by one run at timestamp ``as_of``.

    ``history`` holds ``key``, the checked and carried columns, ``valid_from``, ``valid_to`` and
    ``is_current``; ``current`` one row per key. A new key opens a version; an open version whose
    checked columns differ (NULL-safe) is closed at ``as_of`` and a new one opened; an open key
    absent from ``current`` is closed; an unchanged key is left alone. Closed versions pass
    through. Re-running the same run on its own output changes nothing.
    """
    attrs = list(check_cols) + [c for c in carry_cols if c not in check_cols]
    cols = [key] + attrs
    closed = history.where(~F.col("is_current"))
    open_ = history.where(F.col("is_current")).alias("o")
    cur = current.select(*cols).alias("c")
    j = open_.join(cur, F.col(f"o.{key}") == F.col(f"c.{key}"), "full_outer")
    has_open = F.col(f"o.{key}").isNotNull()
    has_cur = F.col(f"c.{key}").isNotNull()
    changed = null_safe_differs(check_cols, "o", "c")
    kept_or_closed = j.where(has_open).select(
        *[F.col(f"o.{c}").alias(c) for c in cols],
        F.col("o.valid_from").alias("valid_from"),
        F.when(~has_cur | changed, as_of).otherwise(F.col("o.valid_to")).alias("valid_to"))
    opened = j.where(has_cur & (~has_open | changed)).select(
        *[F.col(f"c.{c}").alias(c) for c in cols],
        as_of.alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"))
    out_cols = cols + ["valid_from", "valid_to"]
    merged = (closed.select(*out_cols).unionByName(kept_or_closed.select(*out_cols))
              .unionByName(opened.select(*out_cols)))
    return merged.withColumn("is_current", F.col("valid_to").isNull())


def date_to_utc_midnight(d: Column) -> Column:
    """The timestamp of a date's midnight in UTC, independent of the session time zone."""
    return F.timestamp_seconds(F.unix_date(d).cast("bigint") * F.lit(86400))
