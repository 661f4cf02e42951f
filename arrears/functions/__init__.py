"""Column expressions shared by the operators and plans (all JVM-side built-ins)."""

from arrears.functions.columns import (
    completeness_score,
    crore,
    hours_between,
    is_valid_recovery,
    known_zone,
    lenient_timestamp,
    month_start,
    pct,
    ratio,
    to_utc_strict,
    whole_days_between,
)

__all__ = [
    "completeness_score", "crore", "hours_between", "is_valid_recovery", "known_zone",
    "lenient_timestamp", "month_start", "pct", "ratio", "to_utc_strict", "whole_days_between",
]
