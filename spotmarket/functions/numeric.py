"""Exact arithmetic and the two rounding rules used by the facts.

Prices carry at most five decimals, so summing them as decimals is exact
and independent of partitioning and summation order.  Rounding then
happens once, on the exact value:

* :func:`round_half_away` - half away from zero (the SQL fact's rule);
* :func:`round_half_even` - half to even on a double (the pandas-style
  variant's rule).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# |price| < 10^7 AUD/MWh and |demand| < 10^9 MW, both with five decimals.
PRICE_DECIMAL = DecimalType(12, 5)
DEMAND_DECIMAL = DecimalType(14, 5)


def exact_price(col: Column | str) -> Column:
    """A price as an exact five-decimal value."""
    return F.col(col).cast(PRICE_DECIMAL) if isinstance(col, str) else col.cast(PRICE_DECIMAL)


def exact_demand(col: Column | str) -> Column:
    """A demand (or any measure) as an exact five-decimal value."""
    return F.col(col).cast(DEMAND_DECIMAL) if isinstance(col, str) else col.cast(DEMAND_DECIMAL)


def round_half_away(value: Column, places: int) -> Column:
    """Round an exact decimal half away from zero and return a double.

    Spark's ``round`` on a decimal is HALF_UP, i.e. away from zero.
    """
    return F.round(value, places).cast("double")


def round_half_even(value: Column, places: int) -> Column:
    """Round a double half to even at ``places`` decimals, as NumPy does.

    ``rint(x * 10^p) / 10^p``; adding 0.0 turns -0.0 into 0.0.
    """
    scale = float(10**places)
    return F.rint(value.cast("double") * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def exact_mean(total: Column, count: Column) -> Column:
    """``total / count`` for a decimal total, with a scale of at least 13."""
    return total / count.cast(DecimalType(20, 0))


def exact_ratio(num: Column, den: Column) -> Column:
    """``num / den`` for exact decimal sums, keeping 13 decimals; null when ``den`` is 0.

    Spark sizes a decimal quotient from the operands' declared
    precision and, past 38 digits, trims the scale down to 6.  Bounding
    the operands first (|num| < 10^20, |den| < 10^15) keeps the quotient
    at 13 decimals, enough for prices and for costs derived from them.
    """
    n, d = num.cast(DecimalType(30, 10)), den.cast(DecimalType(20, 5))
    return F.when(d != 0, n / d)


def exact_product(a: Column, b: Column) -> Column:
    """``a × b`` of a five-decimal measure and a 13-decimal ratio, without scale loss."""
    return a.cast(DecimalType(16, 5)) * b.cast(DecimalType(24, 13))


def interval_energy_divisor(interval_minutes: int) -> int:
    """How many intervals make an hour; costs are Σ price × demand / this."""
    if interval_minutes <= 0 or 60 % interval_minutes:
        raise ValueError("interval_minutes must divide 60")
    return 60 // interval_minutes


def per_hour(total: Column, interval_minutes: int) -> Column:
    """Scale an exact Σ MW (or Σ price × MW) to MWh (or AUD) for the interval length."""
    return total / F.lit(interval_energy_divisor(interval_minutes))


def lower_middle(col: str) -> Column:
    """Lower middle value of a group's sorted values (an exact input value)."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {col})")


def upper_middle(col: str) -> Column:
    """Upper middle value of a group's sorted values (an exact input value)."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {col} DESC)")


def exact_median(col: str) -> Column:
    """Exact median as a decimal: the mean of the two middle values.

    Both middles come from ``percentile_disc``, whose buffer is a
    value-to-count map, so repeated values collapse in the partial
    aggregate before the shuffle.
    """
    return (exact_price(lower_middle(col)) + exact_price(upper_middle(col))) / F.lit(2)


def exact_median_of(col: str, decimal: DecimalType) -> Column:
    """Exact median of a column as the given decimal type."""
    return (lower_middle(col).cast(decimal) + upper_middle(col).cast(decimal)) / F.lit(2)
