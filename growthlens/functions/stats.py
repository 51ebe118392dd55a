"""The pooled two-proportion z-test as column expressions.

Spark has no normal CDF, so the two-sided p-value uses the polynomial
approximation of Abramowitz and Stegun (1964), formula 26.2.17, whose absolute
error is below 7.5e-8.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coefficients of Abramowitz and Stegun 26.2.17 for the upper normal tail.
_P = 0.2316419
_B = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def normal_two_sided_p(z: Column) -> Column:
    """Twice the standard normal upper tail at ``abs(z)``; NULL when z is NULL."""
    x = F.abs(z)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(_P) * x)
    poly = F.lit(0.0)
    for b in reversed(_B):
        poly = (poly + F.lit(b)) * t
    density = F.exp(-(x * x) / F.lit(2.0)) / F.lit(math.sqrt(2.0 * math.pi))
    return F.when(z.isNotNull(), F.least(F.lit(1.0), F.lit(2.0) * density * poly))


def pooled_z_test(
    control_n: Column, control_x: Column, test_n: Column, test_x: Column, alpha: float = 0.05
) -> dict[str, Column]:
    """Rates, difference (test minus control), pooled z and two-sided p for two arms.

    A zero standard error (no variance, or an empty arm) gives NULL z and p and
    ``significant`` false.
    """
    cn, cx, tn, tx = (c.cast("double") for c in (control_n, control_x, test_n, test_x))
    control_rate = F.when(cn > 0, cx / cn)
    test_rate = F.when(tn > 0, tx / tn)
    diff = test_rate - control_rate
    pooled = F.when(cn + tn > 0, (cx + tx) / (cn + tn))
    se = F.when((cn > 0) & (tn > 0), F.sqrt(pooled * (F.lit(1.0) - pooled) * (F.lit(1.0) / cn + F.lit(1.0) / tn)))
    z = F.when(se > 0, diff / se)
    p = normal_two_sided_p(z)
    return {
        "control_rate": control_rate,
        "test_rate": test_rate,
        "difference": diff,
        "z_score": z,
        "p_value": p,
        "significant": F.coalesce(p < alpha, F.lit(False)),
    }
