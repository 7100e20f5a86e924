"""Helpers for tests: run reference SQL with DuckDB and compare results as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

RAW_AND_RULE_TABLES = ["raw_quote", "raw_price_history", "raw_financials", "raw_dividends",
                       "exchange_mapping", "scoring_rules", "scoring_models", "qualitative_moat",
                       "screener_listings"]


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of ``folder`` as a view of the same name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_AND_RULE_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        return round(v, digits)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def diff_rows(left: list[tuple], right: list[tuple], digits: int = 6, limit: int = 5):
    """Rows of each side missing from the other, compared with floats rounded to ``digits``
    significant decimals; an empty pair means equal multisets."""
    def prep(rows):
        out = []
        for r in rows:
            vals = []
            for v in r:
                v = _norm(v, digits)
                if isinstance(v, float) and not math.isinf(v) and v != 0:
                    mag = math.floor(math.log10(abs(v)))
                    v = round(v, max(0, digits - 1 - mag)) if mag >= 0 else round(v, digits - mag)
                vals.append(v)
            out.append(tuple(vals))
        return sorted(out, key=_key)
    a, b = prep(left), prep(right)
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())
    only_b = list((cb - ca).elements())
    return only_a[:limit], only_b[:limit], len(only_a), len(only_b)
