"""Column-level helpers: null-safe arithmetic, tolerant number parsing, date conversion, labels."""

from screenwright.functions.columns import (
    bucketize, currency_guard, parse_double, parse_long, safe_divide, utc_date,
    naive_date, iso_utc_midnight,
)
