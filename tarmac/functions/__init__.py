"""Column expressions shared by the operators."""

from tarmac.functions.flights import (
    canonical_code,
    cause_minutes,
    clock_minute,
    clock_time,
    date_hour,
    date_month,
    decimal_number,
    delayed_flag,
    distance_group,
    distance_miles,
    filled,
    hhmm_hour,
    lag_days,
    max_cause_minutes,
    primary_cause,
    rate_percent,
    split_of,
    trim_space,
)

__all__ = [
    "canonical_code",
    "cause_minutes",
    "clock_minute",
    "clock_time",
    "date_hour",
    "date_month",
    "decimal_number",
    "delayed_flag",
    "distance_group",
    "distance_miles",
    "filled",
    "hhmm_hour",
    "lag_days",
    "max_cause_minutes",
    "primary_cause",
    "rate_percent",
    "split_of",
    "trim_space",
]
