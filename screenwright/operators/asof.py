"""Backward, inclusive as-of join.

Each left row takes the right row of the same key with the greatest time at or before its own.
Spark has no public as-of join, and the textbook inequality join followed by a rank grows with
the product of both histories. Here both sides are unioned, sorted once by (key, time, side) with
right rows first on equal times, and the last right row seen is carried forward as one struct: one
shuffle on the key, one sort, no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SIDE, _TIME, _MATCH = "__asof_side", "__asof_time", "__asof_match"


def _newest_before_each(right: DataFrame, by: list[str], right_on: str, cols: Sequence[str], times: Column) -> DataFrame:
    """Per key, the newest right row at or before each of ``times`` (an array) and after the one before it."""
    kept = right.where(F.col(right_on) <= F.array_max(times)).withColumn(_TIME, times)
    kept = kept.withColumn(_TIME, F.array_min(F.filter(_TIME, lambda t: t >= F.col(right_on))))
    return kept.groupBy(*by, _TIME).agg(F.max(right_on).alias(right_on), *[
        F.max_by(c, right_on).alias(c) for c in cols if c != right_on]).drop(_TIME)


def asof_join(left: DataFrame, right: DataFrame, by: Sequence[str], left_on: str, right_on: str,
              right_cols: Sequence[str], how: str = "left", match_time_as: str | None = None,
              few_times: bool = False) -> DataFrame:
    """Attach ``right_cols`` of the newest right row with ``right_on <= left_on`` per ``by`` key.

    ``how="left"`` keeps every left row (NULLs when nothing matches); ``how="inner"`` keeps only
    matched rows. The right row travels as one struct, so a NULL field of the newest right row
    stays NULL instead of reviving an older value. Right rows with a NULL key or time never match.
    ``(by, right_on)`` should be unique on the right. ``match_time_as`` names an output column
    holding the matched right time.

    ``few_times`` suits a long right history looked up at few distinct times, such as daily prices on
    weekly dates: of the right rows between two of those times only each key's newest can match, so
    the others are dropped before the shuffle. It reads the left times in a pass of their own.
    """
    if how not in ("left", "inner"):
        raise ValueError("how must be 'left' or 'inner'")
    by = list(by)
    payload_fields = [F.col(c).alias(c) for c in right_cols]
    if match_time_as:
        payload_fields.append(F.col(right_on).alias(match_time_as))
    not_null = None
    for k in by + [right_on]:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    right = right.where(not_null)
    if few_times:
        right = _newest_before_each(right, by, right_on, right_cols, left.select(F.collect_set(left_on)).scalar())
    r = right.select(
        *[F.col(k) for k in by],
        F.col(right_on).alias(_TIME),
        F.lit(0).alias(_SIDE),
        F.struct(*payload_fields).alias(_MATCH),
    )
    left_cols = left.columns
    clash = [c for c in right_cols if c in left_cols and c not in by]
    if clash:
        raise ValueError(f"right columns already on the left: {clash}")
    l = left.select(*[F.col(c) for c in left_cols], F.col(left_on).alias(_TIME),
                    F.lit(1).alias(_SIDE))
    both = l.unionByName(r, allowMissingColumns=True)
    w = (Window.partitionBy(*by).orderBy(F.col(_TIME).asc_nulls_first(), F.col(_SIDE).asc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = both.withColumn(_MATCH, F.last(_MATCH, ignorenulls=True).over(w)).where(
        F.col(_SIDE) == 1)
    if how == "inner":
        carried = carried.where(F.col(_MATCH).isNotNull())
    out_fields = list(right_cols) + ([match_time_as] if match_time_as else [])
    return carried.select(*[F.col(c) for c in left_cols],
                          *[F.col(f"{_MATCH}.{c}").alias(c) for c in out_fields])
