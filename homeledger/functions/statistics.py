"""Ratios and aggregates that return null instead of raising on division by zero.

Arguments are SQL expressions: a column name, or an aggregate such as ``count(*)``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when


def percent(numerator: str, denominator: str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, on a 0 to 100 scale."""
    return F.expr(f"try_divide(100D * ({numerator}), {denominator})")


def round_half_even(value: str, scale: int) -> Column:
    """Round ``value`` half to even at ``scale`` decimal places, returning a double."""
    return F.expr(f"CAST(bround({value}, {scale}) AS DOUBLE)")


def rounded_percent(numerator: str, denominator: str, scale: int = 2) -> Column:
    """Return the rounded :func:`percent` of two counts, using decimals to keep ties exact."""
    ratio = f"try_divide(CAST(100 * ({numerator}) AS DECIMAL(20)), CAST({denominator} AS DECIMAL(17)))"
    return round_half_even(ratio, scale)


def rounded_mean(value: str, scale: int) -> Column:
    """Compute the mean using decimal arithmetic, rounded half to even.

    The mean of four two-decimal rates is a rounding tie at three decimals half of the time. Summing
    doubles would make those ties depend on row order, so doubles are used only on decimal overflow.
    """
    decimal_value = f"try_cast({value} AS DECIMAL(24, 12))"
    return when(
        F.expr(f"count({decimal_value}) = count({value})"),
        round_half_even(f"avg({decimal_value})", scale),
    ).otherwise(round_half_even(f"avg({value})", scale))


def pearson_correlation(x: str, y: str) -> Column:
    """Compute the correlation over rows where both values are non-null; null if one is constant."""
    non_null_filter = f"FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL)"
    both_vary = " AND ".join(
        f"min({expr}) {non_null_filter} < max({expr}) {non_null_filter}"
        for expr in (x, y)
    )
    denominator = f"sqrt(regr_sxx({y}, {x})) * sqrt(regr_syy({y}, {x}))"
    correlation = (
        f"greatest(-1D, least(1D, try_divide(regr_sxy({y}, {x}), {denominator})))"
    )
    return F.expr(f"IF({both_vary}, {correlation}, NULL)")
