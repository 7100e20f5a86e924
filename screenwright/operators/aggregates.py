"""Aggregations: grouped summaries, conditional rates, pivots and exact lower medians."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenwright.operators.joins import null_safe_join


# Values are first counted in ranges that grow with them, 64 for each factor of e, then in equal parts
# of the range that holds the median.
_RANGES_PER_E = 64
_LAST_RANGE = 50_000  # beyond that of the largest double, for infinity
_PARTS = 1 << 16


def _range(v: Column) -> Column:
    """The number of a value's range; it never falls while the value rises. NaN comes last."""
    scaled = F.least(F.log1p(F.abs(v)) * _RANGES_PER_E, F.lit(float(_LAST_RANGE)))
    return F.when(F.isnan(v), F.lit(_LAST_RANGE + 1)).otherwise(F.floor(F.signum(v) * scaled).cast("int"))


def _holding(counts: DataFrame, keys: Sequence[str], order: str, position: Column) -> DataFrame:
    """The row of each group that holds the element at ``position``, counting ``__n`` elements a row
    in the given order; ``__pos`` becomes the element's position within the row."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = counts.withColumns({"__pos": position, "__upto": F.sum("__n").over(w)})
    before = F.col("__upto") - F.col("__n")
    return placed.where((F.col("__upto") >= F.col("__pos")) & (before < F.col("__pos"))).withColumn(
        "__pos", F.col("__pos") - before).drop("__upto", "__n")


def _median_of_counts(values: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """:func:`lower_median` of distinct values that come with their counts (``__n``)."""
    keys, v = list(keys), F.col(value)
    values = values.withColumn("__range", _range(v))
    ranges = values.groupBy(*keys, "__range").agg(F.sum("__n").alias("__n"), F.min(value).alias("__lo"),
                                                  F.max(value).alias("__hi"))
    half = F.ceil(F.sum("__n").over(Window.partitionBy(*keys)) / 2)
    inside = null_safe_join(values, _holding(ranges, keys, "__range", half), [*keys, "__range"]).withColumn(
        "__part", F.when(F.col("__hi") > F.col("__lo"), F.floor(
            (v - F.col("__lo")) / F.nullif(F.col("__hi") - F.col("__lo"), F.lit(0.0)) * (_PARTS - 1))).otherwise(F.lit(0)))
    parts = inside.groupBy(*keys, "__part").agg(F.sum("__n").alias("__n"), F.first("__pos").alias("__pos"))
    last = null_safe_join(inside.select(*keys, "__part", value, "__n"),
                          _holding(parts, keys, "__part", F.col("__pos")), [*keys, "__part"])
    return _holding(last, keys, value, F.col("__pos")).select(*keys, v.alias(out))


def lower_median(df: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Exact lower median per group: the non-NULL value at position ceil(n/2) in ascending order.

    Sorting a whole group in one task fails when one group holds a large share of all rows. Here
    values are counted instead. Equal ones collapse in each task; then the range that holds the
    median is found from a bounded number of ranges, then the part of that range, and only the few
    distinct values of that part are put in order. All steps read one shuffle of the distinct values,
    so the table is scanned once.

    Groups without a non-NULL value are absent; NULL group keys form a group of their own.
    """
    counted = df.select(*keys, F.col(value).cast("double").alias("__v")).groupBy(*keys, "__v").agg(
        F.count("__v").alias("__n"))
    return _median_of_counts(counted.where(F.col("__n") > 0), keys, "__v", out)


def lower_medians(df: DataFrame, keys: Sequence[str], columns: Mapping[str, str], any_of: Mapping[str, str] | None = None
                  ) -> DataFrame:
    """Lower medians of several columns per group, one row per group present in ``df``.

    The columns are stacked into (group, column, value) rows first, so all medians share the
    passes of :func:`lower_median`. ``any_of`` adds columns that say whether a boolean column is
    true in any row of the group, from the same scan.
    """
    keys, any_of = list(keys), dict(any_of or {})
    stacked = df.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(out).alias("__m"), F.col(col).cast(kind).cast("double").alias("__x"))
        for given, kind in ((columns, "double"), (any_of, "int")) for out, col in given.items()])).alias("__p")).select(
        *keys, "__p.__m", "__p.__x")
    counted = stacked.groupBy(*keys, "__m", "__x").agg(F.count("__x").alias("__n"))
    # every step reads the counts, so Spark sees one and the same shuffle in all of them
    present = F.col("__n") > 0
    groups = counted.groupBy(*keys).agg(F.sum("__n").alias("__values"), *[
        F.coalesce(F.max(F.when(present & (F.col("__m") == out), F.col("__x"))) > 0, F.lit(False)).alias(out)
        for out in any_of]).where(F.col("__values") >= 0)
    med = _median_of_counts(counted.where(present), [*keys, "__m"], "__x", "__med")
    wide = med.groupBy(*keys).agg(*[F.max(F.when(F.col("__m") == out, F.col("__med"))).alias(out)
                                    for out in columns])
    return null_safe_join(groups, wide, keys, "left").select(*keys, *columns, *any_of)


def approx_median(df: DataFrame, keys: Sequence[str], value: str, out: str,
                  accuracy: int = 10000) -> DataFrame:
    """An observed value within ``1/accuracy * n`` ranks of the lower median, plus the exact count
    of non-NULL values, in one partially aggregated pass."""
    return (df.where(F.col(value).isNotNull()).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx(F.col(value).cast("double"), 0.5, accuracy).alias(out)))


def group_median(df: DataFrame, keys: Sequence[str], columns: Mapping[str, str], exact: bool = True,
                 accuracy: int = 10000, any_of: Mapping[str, str] | None = None) -> DataFrame:
    """Medians of several columns per group, NULLs ignored, always an observed value.

    ``exact`` gives the lower median (position ceil(n/2) ascending) through
    :func:`lower_medians`; otherwise one sketch pass gives a value within ``1/accuracy * n``
    ranks of it. One row per group present in ``df``; ``any_of`` is as there.
    """
    if exact:
        return lower_medians(df, keys, columns, any_of)
    return df.groupBy(*keys).agg(
        *[F.percentile_approx(F.col(col).cast("double"), 0.5, accuracy).alias(out) for out, col in columns.items()],
        *[F.bool_or(col).alias(out) for out, col in (any_of or {}).items()])
