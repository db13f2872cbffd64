"""Column expressions shared by the jobs."""

from fraudlens.functions.columns import (
    balance_drained_flag,
    first_char_pair,
    hour_of_day,
    log10_plus_one,
    log_amount,
    max_amount_flag,
    safe_divisor,
)

__all__ = [
    "balance_drained_flag", "first_char_pair", "hour_of_day", "log10_plus_one",
    "log_amount", "max_amount_flag", "safe_divisor",
]
