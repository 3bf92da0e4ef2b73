"""Scalar column expressions shared by the operators."""

from panelspark.functions.scalars import (
    month_label,
    month_start,
    month_year_label,
    parse_month_code,
    round_half_even,
    safe_ratio,
    split_period,
    strict_cast,
)

__all__ = [
    "month_label", "month_start", "month_year_label", "parse_month_code",
    "round_half_even", "safe_ratio", "split_period", "strict_cast",
]
