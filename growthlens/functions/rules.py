"""Business rules as column expressions: segments, ratios, money and the cost-per-click card."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cost per click of each paid channel, in currency units; any other channel text costs 0.
DEFAULT_CPC_RATES = {
    "paid_search": "1.20",
    "social_instagram": "0.75",
    "social_facebook": "0.60",
    "email": "0.05",
}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column, precision: int = 10) -> Column:
    """A currency amount taken to 2 decimals, half up, as ``decimal(precision, 2)``."""
    return _col(c).cast(f"decimal({precision},2)")


def safe_ratio(num: str | Column, den: str | Column, otherwise: float | None = 0.0) -> Column:
    """``num / den`` as a double when ``den > 0``, else ``otherwise`` (0 by default, or NULL)."""
    n, d = _col(num), _col(den)
    out = F.when(d > 0, n.cast("double") / d.cast("double"))
    return out.otherwise(F.lit(otherwise).cast("double")) if otherwise is not None else out


def customer_segment(
    recency_days: str | Column,
    total_orders: str | Column,
    vip_days: int = 90,
    vip_orders: int = 3,
    active_days: int = 180,
) -> Column:
    """'VIP' for recent frequent buyers, 'Active' for recent ones, else 'Churned' (also for NULL recency)."""
    r, n = _col(recency_days), _col(total_orders)
    return (
        F.when((r <= vip_days) & (n >= vip_orders), "VIP")
        .when(r <= active_days, "Active")
        .otherwise("Churned")
    )


def cpc_rate(channel: str | Column, rates: dict[str, str] | None = None) -> Column:
    """Cost per click of a channel from a rate card, exact in cents; unknown text costs 0.00."""
    rates = DEFAULT_CPC_RATES if rates is None else rates
    out = F.lit(0).cast("decimal(10,2)")
    ch = _col(channel)
    for name, rate in rates.items():
        out = F.when(ch == name, F.lit(rate).cast("decimal(10,2)")).otherwise(out)
    return out
