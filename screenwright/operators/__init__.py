"""Reusable DataFrame operators, free of finance terms where possible.

- :mod:`asof` — backward as-of join as one shuffle and one sort.
- :mod:`joins` — dimension lookups, band (range) joins, newest-batch semi joins, date grids.
- :mod:`aggregates` — grouped summaries, exact lower medians that stay distributed on hot groups.
- :mod:`windows` — newest row per key, ranks, percentiles, rolling and running statistics, streaks.
- :mod:`reshape` — unpivot without NULLs, slowly changing dimension merge.
- :mod:`topk` — ordered limits, with and without ties.
"""
