"""Run parameters shared by every job.

All thresholds of the replenishment and forecasting rules live here so
that a run is described by one immutable value.  ``as_of`` replaces any
clock read: every window, class and holdout is derived from it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


def month_end(d: dt.date) -> dt.date:
    """Last day of the month of ``d``."""
    nxt = dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)
    return nxt - dt.timedelta(days=1)


def add_months(d: dt.date, n: int) -> dt.date:
    """Calendar month shift that clamps to the month's last day (Spark's add_months)."""
    idx = d.year * 12 + (d.month - 1) + n
    y, m = divmod(idx, 12)
    last = month_end(dt.date(y, m + 1, 1))
    return dt.date(y, m + 1, min(d.day, last.day))


@dataclass(frozen=True)
class PlanConfig:
    as_of: dt.date = dt.date(2026, 7, 31)
    history_start: dt.date = dt.date(2024, 1, 1)
    # day-exact demand window and calendar feature window, in months
    window_months: int = 24
    selling_warehouses: tuple[str, ...] = ("11", "14")
    selling_price_lists: tuple[int, ...] = (11, 12, 13, 14)
    # inventory policy
    safety_months: float = 0.5
    review_months: float = 2.0
    infinite_new_months: int = 12
    # risk score
    markup: float = 1.35
    risk_horizon: int = 3
    # brand priority cut-offs on the summed risk score
    priority_high: float = 10000.0
    priority_medium: float = 5000.0
    priority_low: float = 1000.0
    # ABC running-share cut-offs
    abc_high: float = 0.80
    abc_medium: float = 0.95
    # supply type
    regular_months: int = 6
    occasional_months: int = 3
    project_value: float = 1000.0
    # forecast eligibility
    min_sales_months: int = 6
    min_frequency_pct: float = 25.0
    min_monthly_demand: float = 0.5
    max_cover_months: float = 12.0
    recent_months: int = 6
    # forecasting
    holdout: int = 6
    # clustering
    n_clusters: int = 4
    kmeans_restarts: int = 10
    kmeans_seed: int = 42
    winsor_factor: float = 2.0
    correlation_threshold: float = 0.85

    def with_as_of(self, as_of: dt.date) -> "PlanConfig":
        return replace(self, as_of=as_of)

    @property
    def window_start(self) -> dt.date:
        """First day of the day-exact window (as_of minus 24 months)."""
        return add_months(self.as_of, -self.window_months)

    @property
    def last_month(self) -> dt.date:
        return month_end(self.as_of)

    @property
    def first_month(self) -> dt.date:
        return month_end(self.history_start)

    @property
    def history_months(self) -> list[dt.date]:
        """Month-end dates from history_start through the as_of month."""
        out, d = [], self.first_month
        while d <= self.last_month:
            out.append(d)
            d = month_end(add_months(dt.date(d.year, d.month, 1), 1))
        return out

    @property
    def calendar_window(self) -> list[dt.date]:
        """The last ``window_months`` calendar months, ending with the as_of month."""
        return self.history_months[-self.window_months:]

    @property
    def test_months(self) -> list[dt.date]:
        return self.history_months[-self.holdout:]

    @property
    def future_months(self) -> list[dt.date]:
        """The ``holdout`` months after the as_of month, which forecasts for purchasing cover."""
        start = add_months(self.last_month.replace(day=1), 1)
        return [month_end(add_months(start, n)) for n in range(self.holdout)]

    @property
    def train_months(self) -> list[dt.date]:
        return self.history_months[: -self.holdout]


DEFAULT = PlanConfig()
