"""Exact decimal arithmetic for discount rates and 5% discount steps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rates are kept with 20 decimals: a ratio of two money values with few real
# decimals is then either exactly on a 5% step or far from it.
RATE = "decimal(30,20)"


def rate(numerator: Column | str, denominator: Column | str) -> Column:
    """Exact ``numerator / denominator`` as a decimal; NULL when the denominator is 0."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(num, den).cast(RATE)


def step_up_5(rate_col: Column) -> Column:
    """``5 * ceil(rate * 100 / 5)``: a rate rounded up to the next whole 5 percent, as double.

    Computed in decimal, so a rate of exactly 15% gives 15 and 15.01% gives 20.
    """
    return (F.ceil(rate_col.cast(RATE) * F.lit(20)) * F.lit(5)).cast("double")
