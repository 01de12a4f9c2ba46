"""Rounding, exact integer division and percentage formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(value: Column, digits: int) -> Column:
    """Round half to even at `digits` decimal places, using double-precision arithmetic.

    `bround` rounds the shortest decimal representation instead, so it differs for values like 1.015.
    """
    scale = 10.0**digits
    return F.rint(value * scale) / scale


def floor_div(value: Column, divisor: int) -> Column:
    """Divide and round towards negative infinity. Exact over the full bigint range."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def format_percent(numerator: Column, denominator: Column) -> Column:
    """Format a ratio as a percentage with up to two decimals: `33.33%`, `12.5%`, `100%`."""
    text = (
        round_half_even(numerator * 100.0 / denominator, 2)
        .cast("decimal(20,2)")
        .cast("string")
    )
    return F.concat(F.regexp_replace(text, r"\.00$|0$", ""), F.lit("%"))
