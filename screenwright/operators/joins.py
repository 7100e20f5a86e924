"""Joins: dimension lookups, band joins, newest-batch semi joins and date grids."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
                   ) -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL, keeping one copy of each key column."""
    keys = list(keys)
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[F.col(c) for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    if how in ("inner", "left", "left_outer"):
        return out.drop(*[f"__r_{k}" for k in keys])
    raise ValueError("null_safe_join supports inner and left joins")


def current_versions(dim: DataFrame) -> DataFrame:
    """The open version of each key of a slowly changing dimension."""
    return dim.where(F.col("is_current"))


def join_current_dim(fact: DataFrame, dim: DataFrame, key: str | Sequence[str], how: str,
                     cols: Sequence[str]) -> DataFrame:
    """Equi-join facts to the current dimension version; the filter runs before the join."""
    keys = [key] if isinstance(key, str) else list(key)
    d = current_versions(dim).select(*keys, *cols)
    return fact.join(d, keys, how)


def band_join(values: DataFrame, bands: DataFrame, on: str, value: str, lo: str, hi: str
              ) -> DataFrame:
    """Join each value to every band of the same ``on`` key with ``lo <= value < hi``.

    ``bands`` is a rule table, small enough for Spark to broadcast: the equality part is then a
    hash join with the range as a residual predicate, without a shuffle.
    """
    cond = ((values[on] == bands[on]) & (bands[lo] <= values[value]) & (values[value] < bands[hi]))
    return values.join(bands, cond, "inner").drop(bands[on])


def latest_batch(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep all rows of each key's newest batch, the batch being the greatest ``order`` tuple.

    The maximum of a tuple takes a sort. So the last order column is reduced first, by hashing, and only
    what is left of the batches is sorted. The newest batch's rows are then kept by a semi join.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = list(order)
    newest = (df.groupBy(*keys, *order[:-1]).agg(F.max(order[-1]).alias(order[-1]))
              .groupBy(*keys).agg(F.max(F.struct(*order)).alias("__newest"))
              .select(*keys, *[F.col(f"__newest.{o}").alias(o) for o in order]))
    return df.join(newest, keys + order, "left_semi")


def weekly_grid(entities: DataFrame, start: dt.date, end: dt.date, weekday: int = 4,
                date_col: str = "snapshot_date") -> DataFrame:
    """Every entity row times every ``weekday`` (Monday 0 .. Sunday 6) in ``[start, end]``.

    The dates are generated per row (a narrow explode of a folded literal sequence), so the grid
    needs no join and no shuffle.
    """
    first = start + dt.timedelta(days=(weekday - start.weekday()) % 7)
    last = end - dt.timedelta(days=(end.weekday() - weekday) % 7)
    if first > last:
        return entities.withColumn(date_col, F.lit(None).cast("date")).where(F.lit(False))
    days = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 7 DAYS"))
    return entities.withColumn(date_col, F.explode(days))


def keyed_product(df: DataFrame, small: DataFrame, tag: str = "__k") -> DataFrame:
    """Pair every row of ``df`` with every row of a small rule table (a model list, say).

    The rule table is gathered into one array by a scalar subquery, which each row explodes: no
    join, no shuffle of ``df`` and no step on the driver.
    """
    rows = small.agg(F.collect_list(F.struct(*small.columns)).alias("rows")).scalar()
    return df.select(*df.columns, F.explode(rows).alias(tag)).select(
        *df.columns, *[F.col(f"{tag}.{c}").alias(c) for c in small.columns])


def dense_spine(entities: DataFrame, variants: DataFrame, facts: DataFrame, keys: Sequence[str],
                fill: dict[str, Column]) -> DataFrame:
    """Every entity row paired with every variant (a small rule table), left-joined to the facts
    on ``keys``; each ``fill`` column replaces the fact column's NULL, so an entity without facts
    still appears (with a total of 0, say)."""
    spine = keyed_product(entities, variants)
    out = spine.join(facts, list(keys), "left")
    return out.withColumns({name: F.coalesce(F.col(name), value) for name, value in fill.items()})
