"""Run parameters of the margin job, in one frozen object."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace
from typing import Optional, Sequence


@dataclass(frozen=True)
class MarginConfig:
    """Parameters shared by every stage.

    ``today`` and ``yesterday`` are independent business days: no calendar
    logic relates them. ``prior_spot`` picks the spot used for yesterday's
    value: ``'today'`` (the default) prices both days at today's close, so the
    margin is pure time decay; ``'yesterday'`` uses yesterday's close so price
    moves count. ``vol_method`` is ``'price_level'`` (population standard
    deviation of closing price levels, in currency units) or ``'log_return'``
    (annualised deviation of daily log returns).
    """

    today: dt.date = dt.date(2025, 12, 30)
    yesterday: dt.date = dt.date(2025, 12, 29)
    rate: float = 0.01
    vol_obs: int = 100
    trading_days: int = 252
    product_group: str = "SINGLE STOCK OPTIONS"
    record_marker: str = "|"
    status: str = "A"
    exchange: str = "XHEX"
    currency: Optional[str] = "EUR"  # None: instruments of every currency
    future_flag: str = "F"
    min_raw_strike: float = 1.0
    prior_spot: str = "today"
    vol_method: str = "price_level"
    universe: Optional[Sequence[str]] = None
    # Largest row count of a lookup-sized side (instruments, valuations,
    # market data) that is shipped to every executor instead of shuffled.
    # Valuation rows are about 60 bytes, so the default caps a broadcast near
    # 60 MB; larger lookups are joined by a shuffle on isin instead.
    broadcast_max_rows: int = 1_000_000

    def __post_init__(self):
        if self.prior_spot not in ("today", "yesterday"):
            raise ValueError("prior_spot must be 'today' or 'yesterday'")
        if self.vol_method not in ("price_level", "log_return"):
            raise ValueError("vol_method must be 'price_level' or 'log_return'")
        if self.vol_obs < 1:
            raise ValueError("vol_obs must be at least 1")

    def with_(self, **changes) -> "MarginConfig":
        return replace(self, **changes)


DEFAULT_CONFIG = MarginConfig()


def as_date(value) -> dt.date:
    """Accept a ``date`` or an ISO ``yyyy-MM-dd`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
