"""Landing, Bronze, company history, packing, universe selection, rule tables and the gate."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from screenwright import jobs
from screenwright.config import DEFAULT_SETTINGS
from screenwright.plans import pipeline, silver, staging
from screenwright.plans.pipeline import Storage
from screenwright.plans.universe import select_universe
from screenwright.sources.raw import read_raw, read_rules
from screenwright.sources.rules import RuleTableError, rule_table_counts

D = dt.date
FIRST = D(2026, 7, 15)


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _as_json(rows):
    """Envelope rows with the JSON columns parsed, so key order and spacing do not matter."""
    out = []
    for r in rows:
        d = r.asDict()
        for c in ("payload", "request_params"):
            d[c] = json.loads(d[c]) if d[c] is not None else None
        out.append(json.dumps(d, sort_keys=True, default=str))
    return sorted(out)


def test_weekly_ingest_counts_rows_and_failed_fetches(spark, small, scratch_dir):
    raw = {e: read_raw(spark, small, e) for e in ("quote", "price_history", "financials", "dividends")}
    out = pipeline.weekly_ingest(spark, raw, Storage(scratch_dir), FIRST).collect()
    got = {r.endpoint: (r.row_count, r.failed_fetches) for r in out}
    for e, df in raw.items():
        day = df.where(F.col("snapshot_date") == F.lit(FIRST))
        assert got[e] == (day.count(), day.where(F.col("payload").isNull()).count())


def _quote(ticker, date, hour, name, exchange="NMS", sector="Tech", ccy="USD"):
    # a made-up quote fetch for the test
    payload = json.dumps({"longName": name, "exchange": exchange, "sector": sector,
                          "industry": "Software", "currency": ccy, "financialCurrency": ccy})
    return (date, dt.datetime(date.year, date.month, date.day, hour), "yf", "quote", ticker, "{}",
            None, payload)


def test_company_history_advances_one_run_at_a_time(spark, small, scratch_dir):
    from screenwright.schemas import ENVELOPE
    d1, d2, d3 = D(2026, 7, 15), D(2026, 7, 17), D(2026, 7, 24)
    rows = [_quote("AAA", d1, 10, "Alpha"), _quote("BBB", d1, 10, "Beta"),
            _quote("AAA", d2, 10, "Alpha"), _quote("BBB", d2, 9, "Beta"),
            _quote("BBB", d2, 11, "Beta Corp"),                      # same-day retry wins
            _quote("CCC", d3, 10, "Gamma", exchange="XXX"),          # exchange outside the mapping
            (d3, dt.datetime(2026, 7, 24, 10), "yf", "quote", "AAA", "{}", None, None)]  # failed fetch
    quotes = staging.stg_quote(spark.createDataFrame(rows, ENVELOPE))
    mapping = read_rules(spark, small, "exchange_mapping")
    storage = Storage(scratch_dir)
    for d in (d1, d2, d3):
        hist = pipeline.company_history(spark, quotes, mapping, storage, d)
    got = sorted(((r.ticker, r.name, r.market, r.valid_from.date(),
                   r.valid_to and r.valid_to.date(), r.is_current) for r in hist.collect()),
                 key=repr)
    assert got == sorted([
        ("AAA", None, None, d3, None, True),
        ("AAA", "Alpha", "NASDAQ", d1, d3, False),
        ("BBB", "Beta", "NASDAQ", d1, d2, False),
        ("BBB", "Beta Corp", "NASDAQ", d2, None, True),
        ("CCC", "Gamma", None, d3, None, True),
    ], key=repr)
    # the replay over every date in one pass gives the same history
    replay = silver.dim_company(quotes, mapping)
    assert sorted(map(tuple, replay.collect()), key=repr) == sorted(map(tuple, hist.collect()), key=repr)


def test_select_universe_cuts_before_dropping_symbols(spark):
    # made-up listings for the test
    rows = [("AAA", "A", "NMS", 500, "EQUITY", "us"), ("BB-PA", "B", "NYQ", 400, "EQUITY", "us"),
            (None, "C", "NMS", 300, "EQUITY", "us"), ("", "D", "NYQ", 300, "EQUITY", "us"),
            ("EEE", "E", "PNK", 900, "EQUITY", "us"), ("FFF", "F", "NMS", None, "EQUITY", "us"),
            ("GGG", "G", "NMS", 0, "EQUITY", "us"), ("HHH.WS", "H", "NYQ", 200, "EQUITY", "us"),
            ("AAA", "A", "NMS", 500, "EQUITY", "us"), ("III", "I", "NYQ", 100, "EQUITY", "us")]
    listings = spark.createDataFrame(
        rows, "symbol string, short_name string, exchange string, market_cap bigint, "
              "quote_type string, region string")
    got = [tuple(r) for r in select_universe(listings, 5).collect()]
    assert sorted(got) == sorted([("AAA", 500, "NMS"), ("AAA", 500, "NMS")])
    got7 = sorted(tuple(r) for r in select_universe(listings, 7).collect())
    assert got7 == sorted([("AAA", 500, "NMS"), ("AAA", 500, "NMS"), ("HHH.WS", 200, "NYQ"),
                           ("III", 100, "NYQ")])


def test_rule_tables_load_with_declared_types(spark, small, scratch_dir):
    counts = {r.table_name: r.row_count for r in rule_table_counts(spark, small).collect()}
    assert set(counts) == {"exchange_mapping", "scoring_rules", "scoring_models", "qualitative_moat"}
    for name in ("exchange_mapping", "scoring_rules", "scoring_models", "qualitative_moat"):
        os.symlink(os.path.join(small, f"{name}.parquet"), os.path.join(scratch_dir, f"{name}.parquet"))
    os.remove(os.path.join(scratch_dir, "scoring_rules.parquet"))
    spark.createDataFrame([("v1", "per", "low", 1.0, 3)],
                          "model_version string, metric string, min_value string, "
                          "max_value double, points bigint").write.parquet(
        os.path.join(scratch_dir, "scoring_rules.parquet"))
    with pytest.raises(RuleTableError):
        rule_table_counts(spark, scratch_dir)


def test_silver_failure_blocks_gold_and_keeps_previous_gold(spark, small, scratch_dir):
    raw = {e: read_raw(spark, small, e) for e in ("quote", "price_history", "financials", "dividends")}
    rules = {n: read_rules(spark, small, n) for n in jobs.RULE_NAMES}
    storage = Storage(scratch_dir)
    pipeline.backfill_bronze(raw, storage)
    rows, passed = pipeline.silver_build(spark, storage, rules)
    assert passed
    gold = {r.table_name: r.row_count for r in
            pipeline.gold_build(spark, storage, rules, passed).collect()}
    assert gold["fct_metrics"] > 0
    # a fetch dated after today (made up for the test) fails the Silver gate
    future = raw["quote"].limit(1).withColumn("snapshot_date", F.lit(D(2027, 2, 12)))
    pipeline.weekly_ingest(spark, {**raw, "quote": future}, storage, D(2027, 2, 12))
    rows2, passed2 = pipeline.silver_build(spark, storage, rules)
    assert not passed2 and all(not r.passed for r in rows2.collect())
    assert pipeline.gold_build(spark, storage, rules, passed2).collect() == []
    assert {n: spark.read.parquet(storage.table("gold", n)).count() for n in gold} == gold
    gate = {(r.check_name, r.layer): r.violations for r in
            pipeline.quality_gate(spark, storage, rules).collect()}
    assert gate[("check_not_future", "silver")] == 1
    assert len(gate) == 11


def test_failed_ingest_stops_the_weekly_build_before_anything_is_built(spark, small, scratch_dir):
    raw = {e: read_raw(spark, small, e) for e in ("quote", "price_history", "financials", "dividends")}
    rules = {n: read_rules(spark, small, n) for n in jobs.RULE_NAMES}
    broken = raw["price_history"].withColumn("payload", F.raise_error(F.lit("no connection")).cast("string"))
    with pytest.raises(pipeline.IngestError, match="price_history"):
        pipeline.weekly_warehouse_build(spark, {**raw, "price_history": broken}, rules,
                                        Storage(scratch_dir), FIRST)
    assert not os.path.exists(os.path.join(scratch_dir, "silver"))


def test_weekly_build_reaches_gold_and_stores_the_whole_company_history(spark, small, monkeypatch, scratch_dir):
    monkeypatch.setattr(jobs, "_storage", lambda spark: Storage(scratch_dir))
    tables = {r.table_name for r in jobs.weekly_warehouse_build(spark, small).collect()}
    assert "mart_leaderboard" in tables
    runs = spark.read.parquet(Storage(scratch_dir).company_history)
    last = runs.where(F.col("run_date") == runs.select(F.max("run_date")).scalar()).drop("run_date")
    kept = spark.read.parquet(Storage(scratch_dir).table("silver", "dim_company"))
    assert {tuple(r) for r in last.select(*kept.columns).collect()} == {tuple(r) for r in kept.collect()}
