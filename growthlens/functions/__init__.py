"""Column expressions shared by the operators (time arithmetic, keys, business rules, statistics)."""

from growthlens.functions.keys import hash_arm, md5_hex, surrogate_key
from growthlens.functions.rules import (
    DEFAULT_CPC_RATES,
    cpc_rate,
    customer_segment,
    money,
    safe_ratio,
)
from growthlens.functions.stats import normal_two_sided_p, pooled_z_test
from growthlens.functions.timeexpr import (
    day_gap,
    day_of,
    epoch_minute,
    epoch_second,
    minute_gap,
    month_of,
    parse_timestamp_text,
)

__all__ = [
    "DEFAULT_CPC_RATES",
    "cpc_rate",
    "customer_segment",
    "day_gap",
    "day_of",
    "epoch_minute",
    "epoch_second",
    "hash_arm",
    "md5_hex",
    "minute_gap",
    "money",
    "month_of",
    "normal_two_sided_p",
    "parse_timestamp_text",
    "pooled_z_test",
    "safe_ratio",
    "surrogate_key",
]
