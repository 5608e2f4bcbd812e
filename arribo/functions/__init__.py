"""Column expressions shared by the jobs (all built-in, JVM-side)."""

from arribo.functions.measures import (
    leap_year,
    rounded_mean,
    wide_sum,
    int_sum_or_null,
    int_div,
)

__all__ = ["leap_year", "rounded_mean", "wide_sum", "int_sum_or_null", "int_div"]
