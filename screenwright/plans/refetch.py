"""What later fetches changed, and which days of prices to fetch again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FIGURE = ["ticker", "statement", "line_item", "period_end"]


def financial_restatements(stg_financials: DataFrame) -> DataFrame:
    """Every reported figure that differs from the one fetched before it.

    Of several fetches on a date only the newest counts. A figure that appears for the first time,
    is missing for a while or comes back unchanged is no restatement. ``change_pct`` is NULL when
    the old value is 0.
    """
    fetch = ["ticker", "snapshot_date", "ingested_at"]
    newest = stg_financials.groupBy("ticker", "snapshot_date").agg(F.max("ingested_at").alias("ingested_at"))
    figures = (stg_financials.join(newest, fetch, "left_semi")
               .where(F.col("value").isNotNull() & F.col("period_end").isNotNull())
               .groupBy(*FIGURE, "snapshot_date").agg(F.max("value").alias("new_value")))
    before = Window.partitionBy(*FIGURE).orderBy("snapshot_date")
    return (figures.withColumns({"prev_snapshot_date": F.lag("snapshot_date").over(before),
                                 "old_value": F.lag("new_value").over(before)})
            .where(F.col("new_value") != F.col("old_value"))
            .select(*FIGURE, "snapshot_date", "prev_snapshot_date", "old_value", "new_value",
                    (F.try_divide(F.col("new_value") - F.col("old_value"), F.abs("old_value")) * 100)
                    .alias("change_pct")))


def price_backfill_plan(tickers: DataFrame, price_daily: DataFrame, stg_prices: DataFrame, today: dt.date
                        ) -> DataFrame:
    """Per stock, the runs of trading days without a price since its first one.

    A trading day is a weekday up to ``today`` on which any stock has a price. A stock in
    ``tickers`` without any price misses them all. ``days_without_close`` counts the missing days
    for which a bar was fetched, but without a usable close.

    Trading days are numbered, so a run is a jump between the numbers of a stock's successive
    priced days; stocks are never multiplied by days.
    """
    priced = price_daily.where(F.col("price_date") <= F.lit(today)).select("ticker", "price_date")
    calendar = priced.select("price_date").distinct().withColumn("open", F.weekday("price_date") < 5).withColumn(
        "day", F.count_if("open").over(Window.orderBy("price_date")))
    fetched = (priced.withColumn("priced", F.lit(1))
               .unionByName(stg_prices.select("ticker", "price_date", F.lit(0).alias("priced")))
               .groupBy("ticker", "price_date").agg(F.max("priced").alias("priced")))
    first = F.min(F.when(F.col("priced") == 1, F.col("price_date"))).over(Window.partitionBy("ticker"))
    # a first price on a weekend opens the history, too; later weekend prices don't matter
    days = fetched.join(calendar, "price_date").withColumn("first", first).where(
        F.col("open") | (F.col("price_date") == F.col("first"))).select("ticker", "day", "priced")
    never = tickers.select("ticker").distinct().join(priced, "ticker", "left_anti").select(
        "ticker", F.lit(0).cast("long").alias("day"), F.lit(1).alias("priced"))

    so_far = Window.partitionBy("ticker").orderBy("day", "priced").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    stretches = (days.unionByName(never).withColumn("stretch", F.sum("priced").over(so_far))
                 .groupBy("ticker", "stretch").agg(
                     F.max(F.when(F.col("priced") == 1, F.col("day"))).alias("day"),
                     F.count_if(F.col("priced") == 0).alias("days_without_close"))
                 .where(F.col("day").isNotNull()))
    following = F.lead("day").over(Window.partitionBy("ticker").orderBy("stretch"))
    runs = stretches.withColumn("next_day", F.coalesce(
        following, calendar.select(F.max("day") + 1).scalar())).where(F.col("next_day") > F.col("day") + 1)
    dates = calendar.where("open")
    return (runs.withColumns({"from_day": F.col("day") + 1, "to_day": F.col("next_day") - 1}).drop("day")
            .join(dates.select(F.col("day").alias("from_day"), F.col("price_date").alias("start_date")), "from_day")
            .join(dates.select(F.col("day").alias("to_day"), F.col("price_date").alias("end_date")), "to_day")
            .select("ticker", "start_date", "end_date",
                    (F.col("to_day") - F.col("from_day") + 1).alias("missing_days"), "days_without_close"))
