"""Ratios with spreadsheet-style division by zero.

A positive number over 0 is +Infinity, a negative number over 0 is -Infinity and
0 over 0 is null. Spark's ANSI division would raise instead, and ``try_divide``
would lose the infinities, so the cases are spelled out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator, with +-Infinity over 0 and null for 0 / 0."""
    n, d = _col(numerator).cast("double"), _col(denominator).cast("double")
    return (
        F.when(d != 0, n / d)
        .when(n > 0, F.lit(float("inf")))
        .when(n < 0, F.lit(float("-inf")))
    )


def cost_per_order(cost: Column | str = "cost", ihc: Column | str = "ihc") -> Column:
    """CPO: spend per credited order."""
    return safe_ratio(cost, ihc)


def return_on_ad_spend(ihc_revenue: Column | str = "ihc_revenue", cost: Column | str = "cost") -> Column:
    """ROAS: credited revenue per unit of spend."""
    return safe_ratio(ihc_revenue, cost)


def valid_amount(amount: Column | str) -> Column:
    """The amount, with NaN turned into null so that sums skip it."""
    a = _col(amount)
    return F.when(~F.isnan(a), a)
