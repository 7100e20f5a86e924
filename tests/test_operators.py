"""Operators against brute-force versions on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from screenwright.functions.columns import parse_double, parse_long, utc_date
from screenwright.operators.aggregates import approx_median, lower_median, lower_medians
from screenwright.operators.asof import asof_join
from screenwright.operators.joins import keyed_product, latest_batch
from screenwright.operators.windows import growth_streak, latest_row, rank_desc_by_histogram, rolling_high_and_deviation
from screenwright.plans.insights import trailing_per_percentile_3yr
from screenwright.plans.marts import mart_price_history
from screenwright.plans.scoring import pbr_by_roe_points

D = dt.date


def test_asof_join_takes_newest_right_row_at_or_before(spark):
    left = spark.createDataFrame(
        [("a", D(2024, 1, 1)), ("a", D(2024, 1, 5)), ("a", D(2024, 1, 10)), ("b", D(2024, 1, 3)),
         ("c", D(2024, 1, 3)), (None, D(2024, 1, 3))],
        "k string, t date")
    right = spark.createDataFrame(
        [("a", D(2024, 1, 2), 1.0), ("a", D(2024, 1, 5), 2.0), ("a", D(2024, 1, 8), None),
         ("b", D(2024, 1, 4), 9.0), (None, D(2024, 1, 1), 7.0)],
        "k string, rt date, v double")
    out = asof_join(left, right, ["k"], "t", "rt", ["v"], how="left", match_time_as="m")
    got = {(r.k, r.t): (r.v, r.m) for r in out.collect()}
    assert got == {
        ("a", D(2024, 1, 1)): (None, None),
        ("a", D(2024, 1, 5)): (2.0, D(2024, 1, 5)),       # equal time counts
        ("a", D(2024, 1, 10)): (None, D(2024, 1, 8)),     # a NULL field of the newest row stays NULL
        ("b", D(2024, 1, 3)): (None, None),
        ("c", D(2024, 1, 3)): (None, None),
        (None, D(2024, 1, 3)): (None, None),              # NULL keys never match
    }
    inner = asof_join(left, right, ["k"], "t", "rt", ["v"], how="inner")
    assert sorted((r.k, r.t) for r in inner.collect()) == [("a", D(2024, 1, 5)), ("a", D(2024, 1, 10))]


def test_latest_row_and_newest_batch(spark):
    df = spark.createDataFrame(
        [("x", 1, 10, "old"), ("x", 2, 5, "new"), ("x", 2, 5, "new"), ("y", None, 1, "n"),
         ("y", 0, 1, "z")],
        "k string, a int, b int, v string")
    got = {r.k: (r.a, r.v) for r in latest_row(df, ["k"], ["a", "b"]).collect()}
    assert got == {"x": (2, "new"), "y": (0, "z")}
    batch = latest_batch(df, "k", ["a", "b"]).collect()
    assert sorted((r.k, r.v) for r in batch) == [("x", "new"), ("x", "new"), ("y", "z")]


def _brute_lower_median(values):
    vals = sorted(v for v in values if v is not None)
    return vals[math.ceil(len(vals) / 2) - 1] if vals else None


def test_lower_median_exact_with_a_hot_group(spark):
    rng = random.Random(7)
    rows = []
    # one group holds a third of all rows, with many repeated values
    for _ in range(3000):
        rows.append(("hot", float(rng.randint(0, 50))))
    for g in range(60):
        for _ in range(rng.randint(1, 90)):
            rows.append((f"g{g}", rng.choice([None, rng.uniform(-5, 5), float(rng.randint(0, 3))])))
    rows += [(None, 3.0), (None, 1.0), (None, None), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.m for r in lower_median(df, ["g"], "v", "m").collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    want = {g: _brute_lower_median(vs) for g, vs in groups.items()
            if any(v is not None for v in vs)}
    assert got == want


def test_lower_median_of_unevenly_spread_values(spark):
    rng = random.Random(11)
    inf = float("inf")
    groups = {
        "equal": [7.25] * 5000 + [1.0] * 10, "close": [1 + n * 2.0 ** -50 for n in range(3000)],
        "wide": [rng.choice([-1, 1]) * 10.0 ** rng.randint(-300, 300) for _ in range(2001)],
        "small": [n * 1e-200 for n in range(-40, 999)], "endless": [-inf, inf, inf, 3.0, inf], "below": [-inf, -inf, 5.0],
        "zeros": [0.0, -0.0, 0.0, 1.0], "negative": [-rng.random() for _ in range(500)]}
    df = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "g string, v double")
    got = {r.g: r.m for r in lower_median(df, ["g"], "v", "m").collect()}
    assert got == {g: _brute_lower_median(vs) for g, vs in groups.items()}


def test_medians_and_flags_scan_the_table_once(spark, scratch_dir):
    df = spark.createDataFrame([("s", 1.0, 2.0, False), ("s", 3.0, None, True), ("t", 2.0, 1.0, False)],
                               "g string, a double, b double, f boolean")
    df.write.parquet(f"{scratch_dir}/t")
    found = lower_medians(spark.read.parquet(f"{scratch_dir}/t"), ["g"], {"ma": "a", "mb": "b"}, any_of={"any": "f"})
    assert {tuple(r) for r in found.collect()} == {("s", 1.0, 2.0, True), ("t", 2.0, 1.0, False)}
    final = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("FileScan") == 1 and "ReusedExchange" in final


def test_lower_medians_of_several_columns(spark):
    df = spark.createDataFrame(
        [("s", 1.0, 5.0), ("s", 3.0, None), ("s", 2.0, 4.0), ("t", None, None), (None, 4.0, 1.0)],
        "g string, a double, b double")
    got = {r.g: (r.ma, r.mb) for r in lower_medians(df, ["g"], {"ma": "a", "mb": "b"}).collect()}
    assert got == {"s": (2.0, 4.0), "t": (None, None), None: (4.0, 1.0)}


def test_approx_median_rank_error_within_one_percent(spark):
    rng = random.Random(3)
    vals = [rng.gauss(0, 1) for _ in range(20000)]
    df = spark.createDataFrame([("a", v) for v in vals] + [("a", None)], "g string, v double")
    r = approx_median(df, ["g"], "v", "m", 10000).first()
    assert r.n == 20000
    s = sorted(vals)
    k = math.ceil(len(s) / 2)
    lo, hi = s.index(r.m) + 1, len(s) - s[::-1].index(r.m)
    assert min(abs(lo - k), abs(hi - k)) <= 0.01 * len(s)


def test_rank_by_histogram_equals_rank(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["d1", "d2"]), rng.choice(["v1", "v2"]),
             rng.choice([None, round(rng.uniform(0, 100), 1)])) for _ in range(500)]
    df = spark.createDataFrame(rows, "d string, m string, s double").withColumn("id", F.monotonically_increasing_id())
    got = rank_desc_by_histogram(df, ["d", "m"], "s", "r")
    want = df.withColumn("r2", F.rank().over(Window.partitionBy("d", "m").orderBy(F.col("s").desc())))
    joined = got.join(want.select("id", "r2"), "id")
    assert joined.where(~F.col("r").eqNullSafe(F.col("r2"))).count() == 0
    assert joined.count() == 500


@pytest.mark.parametrize("values,want", [
    ([1.0, 2.0, 3.0], 2), ([3.0, 2.0, 5.0], 1), ([1.0, None, 2.0], 2), ([4.0], 0),
    ([2.0, 2.0], 0), ([5.0, 1.0, 1.0], 0), ([None, None], 1),
])
def test_growth_streak(spark, values, want):
    df = spark.createDataFrame([("t", 2000 + 2 * i, v) for i, v in enumerate(values)],
                               "k string, y int, v double")
    assert growth_streak(df, "k", "y", "v", "s").first().s == want


@pytest.mark.parametrize("pbr,roe,points", [
    (2.9, 21.0, 5), (3.0, 21.0, 3), (2.0, 20.0, 2), (0.5, None, 4), (-1.0, 30.0, 0), (0.0, 50.0, 0),
    (0.2, 10.0, 5), (0.7, 16.0, 5), (2.5, 16.0, 2), (9.0, 25.0, 3),
])
def test_pbr_by_roe_fixed_points(spark, pbr, roe, points):
    df = spark.createDataFrame([(pbr, roe)], "pbr double, roe double")
    assert df.select(pbr_by_roe_points(F.col("pbr"), F.col("roe")).alias("p")).first().p == points


def test_number_and_date_parsing(spark):
    texts = ["1000.0", "1000.5", "n/a", "Infinity", "8.6275386E7", None, "-3", "1e400"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r.l, r.d) for r in df.select(parse_long(F.col("t")).alias("l"),
                                         parse_double(F.col("t")).alias("d")).collect()]
    assert got[0] == (1000, 1000.0)
    assert got[1] == (None, 1000.5)
    assert got[2] == (None, None)
    assert got[3][0] is None and got[3][1] == float("inf")
    assert got[4] == (86275386, 86275386.0)
    assert got[5] == (None, None)
    assert got[6] == (-3, -3.0)
    ts = spark.createDataFrame([("2026-07-07T04:00:00.000Z",), ("2021-01-04T05:00:00.000Z",),
                                ("2024-03-10T23:30:00.000-05:00",)], "t string")
    assert [r.d for r in ts.select(utc_date(F.col("t")).alias("d")).collect()] == [
        D(2026, 7, 7), D(2021, 1, 4), D(2024, 3, 11)]


def test_keyed_product_pairs_rows(spark):
    df = spark.createDataFrame([("a",), ("b",)], "k string")
    small = spark.createDataFrame([("v1", 3), ("v2", 4)], "m string, x int")
    assert sorted(tuple(r) for r in keyed_product(df, small).collect()) == [
        ("a", "v1", 3), ("a", "v2", 4), ("b", "v1", 3), ("b", "v2", 4)]
    assert keyed_product(df, small.where("x > 9")).count() == 0


def _brute_trailing(rows):
    out = {}
    for t, d, p in rows:
        start = d.replace(year=d.year - 3) if not (d.month == 2 and d.day == 29) else D(d.year - 3, 2, 28)
        win = [q for (t2, d2, q) in rows if t2 == t and start <= d2 <= d]
        n = len(win)
        below = 0 if p is None else sum(1 for q in win if q is None or q < p)
        out[(t, d)] = 0.0 if n == 1 else round(below / (n - 1) + 1e-12, 3)
    return out


def test_trailing_percentile_matches_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for t in ["A", "B"]:
        d = D(2019, 1, 1)
        while d < D(2024, 6, 1):
            rows.append((t, d, rng.choice([None, 1.0, 2.0, 2.0, rng.uniform(-10, 40)])))
            d += dt.timedelta(days=rng.choice([1, 3, 7, 20]))
    rows.append(("C", D(2020, 2, 29), 5.0))
    rows.append(("C", D(2023, 2, 28), 4.0))
    df = spark.createDataFrame(rows, "ticker string, price_date date, per double")
    got = {(r.ticker, r.price_date): r.per_percentile_3yr
           for r in trailing_per_percentile_3yr(df).collect()}
    want = _brute_trailing(rows)
    assert got.keys() == want.keys()
    bad = [(k, got[k], want[k]) for k in want if abs(got[k] - want[k]) > 1e-9]
    assert bad == []


def test_rank_correlation_per_group_and_constant_columns(spark):
    from screenwright.operators.windows import rank_correlation
    rows = [("a", 1, 1), ("a", 2, 2), ("a", 3, 3), ("b", 1, 3), ("b", 2, 2), ("b", 3, 1),
            ("c", 1, 5), ("c", 2, 5), ("d", 4, 1)]
    df = spark.createDataFrame(rows, "g string, x int, y int")
    got = {r.g: r.c for r in rank_correlation(df, ["g"], "x", "y", "c").collect()}
    assert got == {"a": 1.0, "b": -1.0, "c": None, "d": None}
    assert rank_correlation(df, ["g"], "x", "y", "c").count() == len(rows)


def test_group_median_exact_and_sketch(spark):
    from screenwright.operators.aggregates import group_median
    rng = random.Random(5)
    rows = [(g, rng.choice([None, rng.uniform(0, 10)])) for g in ["p", "q"] for _ in range(500)]
    df = spark.createDataFrame(rows, "g string, v double")
    exact = {r.g: r.m for r in group_median(df, ["g"], {"m": "v"}).collect()}
    approx = {r.g: r.m for r in group_median(df, ["g"], {"m": "v"}, exact=False).collect()}
    for g in ["p", "q"]:
        vals = sorted(v for gg, v in rows if gg == g and v is not None)
        k = math.ceil(len(vals) / 2)
        assert exact[g] == vals[k - 1]
        assert approx[g] in vals and abs(vals.index(approx[g]) + 1 - k) <= 0.01 * len(vals) + 1


def test_dense_spine_keeps_entities_without_facts(spark):
    from screenwright.operators.joins import dense_spine
    entities = spark.createDataFrame([("a",), ("b",)], "t string")
    variants = spark.createDataFrame([("v1",), ("v2",)], "m string")
    facts = spark.createDataFrame([("a", "v1", 7)], "t string, m string, total int")
    got = sorted(tuple(r) for r in dense_spine(entities, variants, facts, ["t", "m"],
                                               {"total": F.lit(0)}).collect())
    assert got == [("a", "v1", 7), ("a", "v2", 0), ("b", "v1", 0), ("b", "v2", 0)]


@pytest.mark.parametrize("rows", [1, 5, 12, 252])
def test_rolling_high_and_deviation_equal_plain_frames(spark, rows):
    rng = random.Random(31)
    odd = [None, None, 0.0, 1e9, 1e200, float("inf"), float("nan")]
    data = [(k, i, rng.choice([None, rng.uniform(1, 99)]), rng.choice(odd) if k == "odd" and rng.random() < 0.02 else rng.gauss(0, 0.02))
            for k, n in (("long", 700), ("short", 3), ("one", 1), ("odd", 900)) for i in range(n)]
    df = spark.createDataFrame(data, "k string, i int, close double, x double")
    frame = Window.partitionBy("k").orderBy("i").rowsBetween(1 - rows, Window.currentRow)
    both = rolling_high_and_deviation(df, ["k"], "i", rows, ("close", "high"), ("x", "sd")).withColumns(
        {"plain_high": F.max("close").over(frame), "plain_sd": F.stddev_samp("x").over(frame)}).collect()
    assert len(both) == len(data)
    for r in both:
        assert r.high == r.plain_high
        assert (r.sd is None) == (r.plain_sd is None), r
        assert r.sd is None or r.sd == pytest.approx(r.plain_sd, rel=1e-9, abs=1e-12, nan_ok=True), r


def test_rolling_signals_use_no_long_frame(spark):
    prices = spark.createDataFrame([("a", D(2024, 1, 2), 1.0, 2.0, 3.0, False)],
                                   "ticker string, price_date date, close double, per double, pbr double, is_reconstructed boolean")
    plan = mart_price_history(prices)._jdf.queryExecution().optimizedPlan().toString()
    assert "specifiedwindowframe(RowFrame, -251" not in plan and "lag(" in plan


def test_asof_join_at_few_times_drops_rows_before_the_shuffle(spark):
    days = [D(2024, 1, 1) + dt.timedelta(days=i) for i in range(300)]
    prices = spark.createDataFrame([(k, d, None if i % 7 == 0 else float(i)) for k in "abc" for i, d in enumerate(days)],
                                   "k string, rt date, v double").coalesce(1)
    left = spark.createDataFrame([(k, t) for k in "abd" for t in (D(2023, 5, 5), days[0], days[7], days[100], D(2025, 1, 1), None)],
                                 "k string, t date")
    plain = asof_join(left, prices, ["k"], "t", "rt", ["v"], match_time_as="at")
    few = asof_join(left, prices, ["k"], "t", "rt", ["v"], match_time_as="at", few_times=True)
    assert sorted(map(str, few.collect())) == sorted(map(str, plain.collect()))
    plan = few._jdf.queryExecution().executedPlan().toString()
    assert "partial_max(rt" in plan and "Join" not in plan
