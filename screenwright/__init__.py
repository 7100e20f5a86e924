"""screenwright: a weekly stock-screening warehouse built on Spark DataFrames.

Raw market-data fetches (quote, price history, financial statements and dividends, each a JSON
payload in a fixed envelope) are shredded into typed staging tables, refined into a versioned
company dimension and point-in-time fact tables, turned into null-safe valuation metrics, scored
against rule tables under several models at once, and served as marts, reports and analysis
queries behind data-quality gates.

Every transformation is a function from DataFrames to a DataFrame, so Catalyst sees whole plans;
I/O happens only in :mod:`screenwright.sources` and the build jobs in
:mod:`screenwright.plans.pipeline`.
"""

from screenwright.config import Settings, DEFAULT_SETTINGS

__all__ = ["Settings", "DEFAULT_SETTINGS"]
