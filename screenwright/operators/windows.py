"""Window-style operators: newest row per key, ranks, percentiles, rolling and running statistics,
period-over-period change and growth streaks."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenwright.operators.joins import null_safe_join


def latest_row(df: DataFrame, keys: Sequence[str], order: Sequence[str],
               cols: Sequence[str] | None = None) -> DataFrame:
    """The row with the greatest ``order`` tuple per key.

    Written as a maximum over a struct whose leading fields are the order columns, so it is a
    partial aggregation: repeated fetches of a hot key collapse before the shuffle, and ties are
    resolved deterministically by the remaining fields.
    """
    keys, order = list(keys), list(order)
    cols = [c for c in (cols if cols is not None else df.columns) if c not in keys]
    rest = [c for c in cols if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("__best")
    return df.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"__best.{c}").alias(c) for c in cols])


def rank_desc_by_histogram(df: DataFrame, keys: Sequence[str], measure: str, out: str = "rank") -> DataFrame:
    """Descending rank per group, ties sharing a rank and leaving a gap after it, for a measure with
    few distinct values.

    Rank is 1 + the number of rows of the group with a greater value. Counting rows per
    (group, value) is a partial aggregation, and the cumulative counts are computed over that
    small histogram, so no task ever holds a whole group. The rank table is joined
    back.
    """
    keys = list(keys)
    hist = df.groupBy(*keys, measure).agg(F.count(F.lit(1)).alias("__c"))
    w = (Window.partitionBy(*keys).orderBy(F.col(measure).desc())
         .rowsBetween(Window.unboundedPreceding, -1))
    ranks = hist.select(*keys, measure,
                        (F.coalesce(F.sum("__c").over(w), F.lit(0)) + 1).cast("bigint").alias(out))
    return null_safe_join(df, ranks, keys + [measure], "left")


def history_percentile(df: DataFrame, key: str | Sequence[str], order_col: str, out: str,
                       digits: int = 3) -> DataFrame:
    """Percent rank of each row's value within its key's whole history, NULLs ranked first;
    ``(rank - 1) / (n - 1)``, 0 for a single row."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).asc_nulls_first())
    return df.withColumn(out, F.round(F.percent_rank().over(w), digits))


def direction(cur: Column, prev: Column, up: str, down: str, same: str) -> Column:
    """A label for the sign of ``cur - prev``; ``same`` when equal or unknown."""
    return F.when(cur > prev, F.lit(up)).when(cur < prev, F.lit(down)).otherwise(F.lit(same))


def running_stats(df: DataFrame, keys: Sequence[str], order: str, aggs: Mapping[str, Column]
                  ) -> DataFrame:
    """Aggregates over all rows of the key up to and including the current one."""
    w = (Window.partitionBy(*keys).orderBy(order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumns({name: agg.over(w) for name, agg in aggs.items()})


def _prime_factors(n: int) -> list[int]:
    for d in range(2, math.isqrt(n) + 1):
        if n % d == 0:
            return [d, *_prime_factors(n // d)]
    return [n] if n > 1 else []


def rolling_high_and_deviation(df: DataFrame, keys: Sequence[str], order: str, rows: int, high: tuple[str, str],
                               deviation: tuple[str, str]) -> DataFrame:
    """Maximum of one column and sample standard deviation of another over the last ``rows`` rows of the
    key, NULLs left out; ``high`` and ``deviation`` are pairs of column and output name.

    Spark goes through a whole sliding frame again for every row. Here the figures of a long frame are
    merged from those of shorter frames that ended some rows earlier, one prime factor of ``rows`` at a
    time: 12 merges a row instead of 252 steps for a year. All use the same sorted rows.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    x = F.col(deviation[0])
    out = df.withColumn("__p0", F.struct(
        F.col(high[0]).alias("high"), x.isNotNull().cast("double").alias("n"), x.alias("mean"), F.lit(0.0).alias("squares")))
    span = 1
    for factor in _prime_factors(rows):
        parts = [f"__p{i}" for i in range(factor)]

        def total(of: Callable[[str], Column]) -> Column:
            return sum((F.when(F.col(f"{p}.n") > 0, of(p)).otherwise(0.0) for p in parts[1:]),
                       F.when(F.col(f"{parts[0]}.n") > 0, of(parts[0])).otherwise(0.0))
        out = out.withColumns({p: F.lag("__p0", i * span).over(w) for i, p in enumerate(parts) if i})
        out = out.withColumn("__n", total(lambda p: F.col(f"{p}.n")))
        out = out.withColumn("__mean", F.try_divide(total(lambda p: F.col(f"{p}.n") * F.col(f"{p}.mean")), F.col("__n")))
        away = total(lambda p: F.col(f"{p}.squares") + F.col(f"{p}.n") * (F.col(f"{p}.mean") - F.col("__mean")) * (
            F.col(f"{p}.mean") - F.col("__mean")))
        out = out.withColumn("__p0", F.struct(F.greatest(*[f"{p}.high" for p in parts]).alias("high"), F.col("__n").alias("n"),
                                              F.col("__mean").alias("mean"), away.alias("squares"))).drop("__n", "__mean", *parts[1:])
        span *= factor
    return out.withColumns({
        high[1]: F.col("__p0.high"),
        deviation[1]: F.when(F.col("__p0.n") > 1, F.sqrt(F.col("__p0.squares") / (F.col("__p0.n") - 1)))}).drop("__p0")


def share_of_total(df: DataFrame, count_col: str, out: str, digits: int = 1) -> DataFrame:
    """Each aggregated row's count as a percentage of all rows' counts (one small frame)."""
    total = F.sum(count_col).over(Window.partitionBy())
    return df.withColumn(out, F.round(F.try_divide(F.col(count_col).cast("double"), total) * 100,
                                      digits))


def pearson(a: Column, b: Column) -> Column:
    """Pearson correlation as an aggregate; NULL (not an error) when either side is constant."""
    return F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))


def rank_correlation(df: DataFrame, keys: Sequence[str], a: str, b: str, out: str,
                     digits: int = 3) -> DataFrame:
    """Attach to every row the Pearson correlation of columns ``a`` and ``b`` over its group
    (ranks as they are, ties not averaged), rounded; NULL when either column is constant.

    The correlation is a grouped aggregate, one small row per group, joined back.
    """
    keys = list(keys)
    corr = df.groupBy(*keys).agg(
        F.round(pearson(F.col(a).cast("double"), F.col(b).cast("double")), digits).alias(out))
    return df.join(corr, keys, "left")


def growth_streak(df: DataFrame, key: str, order: str, col: str, out: str) -> DataFrame:
    """Consecutive strict rises between adjacent rows, ending at the newest row, per key.

    Gaps in ``order`` do not break a streak; an equal or lower value does; a comparison with a
    NULL counts as a rise. The oldest row closes every streak, so one row gives 0.
    """
    w = Window.partitionBy(key).orderBy(order)
    rn_desc = Window.partitionBy(key).orderBy(F.col(order).desc())
    marked = df.select(
        key, order,
        F.lag(col).over(w).alias("__prev"),
        F.col(col).alias("__cur"),
        F.lag(order).over(w).alias("__prev_key"),
        F.row_number().over(rn_desc).alias("__rn"))
    is_break = F.col("__prev_key").isNull() | (
        F.col("__prev").isNotNull() & F.col("__cur").isNotNull() & (F.col("__cur") <= F.col("__prev")))
    return marked.groupBy(key).agg(
        (F.min(F.when(is_break, F.col("__rn"))) - 1).cast("bigint").alias(out))


def latest_growth(df: DataFrame, key: str, order: str, col: str, out: str) -> DataFrame:
    """Growth of the newest row's value over the previous row's, ``(x - prev) / |prev| * 100``."""
    w = Window.partitionBy(key).orderBy(order)
    g = df.select(key, order, F.col(col).alias("__x"), F.lag(col).over(w).alias("__prev"))
    newest = g.groupBy(key).agg(F.max_by(F.struct("__x", "__prev"), F.col(order)).alias("__n"))
    return newest.select(key, (F.try_divide(F.col("__n.__x") - F.col("__n.__prev"),
                                            F.abs(F.col("__n.__prev"))) * 100).alias(out))
