"""Column expressions: number parsing, rounding, statistics and keys."""
from gradelake.functions.numbers import (
    DECIMAL_PATTERN,
    parse_integer,
    parse_number,
    round_half_even,
    round_half_up,
    strip_outer_whitespace,
    whole_number,
)
from gradelake.functions.stats import approx_percentiles, exact_percentiles, pairs, pearson

__all__ = [
    "DECIMAL_PATTERN",
    "approx_percentiles",
    "exact_percentiles",
    "pairs",
    "parse_integer",
    "parse_number",
    "pearson",
    "round_half_even",
    "round_half_up",
    "strip_outer_whitespace",
    "whole_number",
]
