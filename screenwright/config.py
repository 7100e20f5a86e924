"""Frozen build parameters.

Nothing in the library reads the clock: the launch date, the reconstruction window, the filing lag
and "today" for the future-date check are all explicit parameters with these defaults.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    # First live weekly run; rows before it are reconstructed from filings.
    launch_date: dt.date = dt.date(2026, 7, 14)
    # Days between a fiscal period end and the date its filing counts as knowable.
    filing_lag_days: int = 90
    # Years of weekly history reconstructed before launch.
    history_years: int = 5
    # A price fetched more than this many days after its date is flagged as backfilled.
    backfill_days: int = 7
    # Reference date of the "no future snapshot dates" check.
    today: dt.date = dt.date(2027, 1, 8)
    # The model whose PBR bands are replaced by the two-variable PBR-by-ROE rule.
    pbr_by_roe_model: str = "v2"
    # The two models placed side by side in the model comparison.
    compare_a: str = "v1"
    compare_b: str = "v2"
    # Relative rank accuracy of approximate medians.
    median_sketch_accuracy: int = 10000

    @property
    def launch_year(self) -> int:
        return self.launch_date.year

    @property
    def grid_start(self) -> dt.date:
        """First day of the reconstruction window: launch minus ``history_years`` years."""
        d = self.launch_date
        try:
            return d.replace(year=d.year - self.history_years)
        except ValueError:  # 29 February
            return d.replace(year=d.year - self.history_years, day=28)

    @property
    def grid_end(self) -> dt.date:
        """Last day of the reconstruction window: the day before launch."""
        return self.launch_date - dt.timedelta(days=1)

    def grid_fridays(self) -> tuple[dt.date, dt.date]:
        """First and last Friday inside the reconstruction window."""
        start, end = self.grid_start, self.grid_end
        first = start + dt.timedelta(days=(4 - start.weekday()) % 7)
        last = end - dt.timedelta(days=(end.weekday() - 4) % 7)
        return first, last


DEFAULT_SETTINGS = Settings()
