"""Declared schemas: the fetch envelope, the rule tables and the JSON payload shapes.

Schemas are always declared, never inferred. Payload leaves are read as strings and cast
afterwards, so one malformed value becomes NULL on its own instead of failing its whole record.
"""

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DoubleType, LongType, StringType, StructField, StructType,
    TimestampType,
)

# One row per fetch of one endpoint for one ticker on one snapshot date.
ENVELOPE = StructType([
    StructField("snapshot_date", DateType()),
    StructField("ingested_at", TimestampType()),
    StructField("source", StringType()),
    StructField("endpoint", StringType()),
    StructField("ticker", StringType()),
    StructField("request_params", StringType()),
    StructField("http_status", LongType()),
    StructField("payload", StringType()),
])
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]

ENDPOINTS = ("quote", "price_history", "financials", "dividends")
RAW_TABLE = {e: f"raw_{e}" for e in ENDPOINTS}

EXCHANGE_MAPPING = StructType([
    StructField("exchange_code", StringType()),
    StructField("market", StringType()),
])
SCORING_RULES = StructType([
    StructField("model_version", StringType()),
    StructField("metric", StringType()),
    StructField("min_value", DoubleType()),
    StructField("max_value", DoubleType()),
    StructField("points", LongType()),
])
SCORING_MODELS = StructType([
    StructField("model_version", StringType()),
    StructField("metric", StringType()),
    StructField("max_points", LongType()),
    StructField("is_qualitative", BooleanType()),
])
QUALITATIVE_MOAT = StructType([
    StructField("ticker", StringType()),
    StructField("moat_points", LongType()),
])
SCREENER_LISTINGS = StructType([
    StructField("symbol", StringType()),
    StructField("short_name", StringType()),
    StructField("exchange", StringType()),
    StructField("market_cap", LongType()),
    StructField("quote_type", StringType()),
    StructField("region", StringType()),
])

RULE_TABLES = {
    "exchange_mapping": EXCHANGE_MAPPING,
    "scoring_rules": SCORING_RULES,
    "scoring_models": SCORING_MODELS,
    "qualitative_moat": QUALITATIVE_MOAT,
}

# Quote payload keys read by staging, in output order: (output column, payload key, kind).
QUOTE_FIELDS = [
    ("long_name", "longName", "text"),
    ("short_name", "shortName", "text"),
    ("exchange_code", "exchange", "text"),
    ("quote_type", "quoteType", "text"),
    ("sector", "sector", "text"),
    ("industry", "industry", "text"),
    ("currency", "currency", "text"),
    ("financial_currency", "financialCurrency", "text"),
    ("shares_outstanding", "sharesOutstanding", "long"),
    ("market_cap", "marketCap", "long"),
    ("current_price", "currentPrice", "double"),
    ("previous_close", "previousClose", "double"),
    ("trailing_pe", "trailingPE", "double"),
]
QUOTE_PAYLOAD = StructType([StructField(key, StringType()) for _, key, _ in QUOTE_FIELDS])

_STR_ARRAY = ArrayType(StringType())
# A split-format frame: {"columns": [...], "index": [...], "data": [[row], ...]}.
SPLIT_FRAME = StructType([
    StructField("columns", _STR_ARRAY),
    StructField("index", _STR_ARRAY),
    StructField("data", ArrayType(_STR_ARRAY)),
])
PRICE_PAYLOAD = SPLIT_FRAME
STATEMENTS = ("income_stmt", "balance_sheet", "cashflow")
FINANCIALS_PAYLOAD = StructType([StructField(s, SPLIT_FRAME) for s in STATEMENTS])
# A split-format series: {"name": ..., "index": [...], "data": [...]}.
DIVIDENDS_PAYLOAD = StructType([
    StructField("name", StringType()),
    StructField("index", _STR_ARRAY),
    StructField("data", _STR_ARRAY),
])

# Positions of the price bar values inside each data row, independent of the column names.
PRICE_POSITIONS = [("open", 0, "double"), ("high", 1, "double"), ("low", 2, "double"),
                   ("close", 3, "double"), ("adj_close", 4, "double"), ("volume", 5, "long")]
# Column names of a packed price payload, in data order.
PRICE_COLUMNS = ["Open", "High", "Low", "Close", "Adj Close", "Volume", "Dividends", "Stock Splits"]

# The eight line items the metrics use: (output column, statement, exact line item text).
FILING_ITEMS = [
    ("net_income", "income_stmt", "Net Income"),
    ("total_revenue", "income_stmt", "Total Revenue"),
    ("shares_outstanding", "income_stmt", "Diluted Average Shares"),
    ("stockholders_equity", "balance_sheet", "Stockholders Equity"),
    ("total_debt", "balance_sheet", "Total Debt"),
    ("total_assets", "balance_sheet", "Total Assets"),
    ("total_liabilities", "balance_sheet", "Total Liabilities Net Minority Interest"),
    ("free_cash_flow", "cashflow", "Free Cash Flow"),
]
FILING_COLUMNS = [c for c, _, _ in FILING_ITEMS]

# The eight scored metrics of the weekly metrics table.
METRICS = ["per", "pbr", "roe", "fcf_yield", "debt_ratio", "dividend_yield", "peg",
           "div_growth_years"]

ACCEPTED_MARKETS = ["NASDAQ", "NYSE", "KOSPI", "KOSDAQ"]
ACCEPTED_STATEMENTS = list(STATEMENTS)
ACCEPTED_GRADES = ["A", "B", "C", "D"]
