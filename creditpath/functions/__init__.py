"""Column-level helpers: clock parsing and guarded ratios."""

from creditpath.functions.clock import (
    clock_seconds,
    instant,
    instant_seconds,
    is_clock,
    is_date,
    to_date,
)
from creditpath.functions.ratios import (
    cost_per_order,
    return_on_ad_spend,
    safe_ratio,
    valid_amount,
)

__all__ = [
    "clock_seconds",
    "cost_per_order",
    "instant",
    "instant_seconds",
    "is_clock",
    "is_date",
    "return_on_ad_spend",
    "safe_ratio",
    "to_date",
    "valid_amount",
]
