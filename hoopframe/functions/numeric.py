"""Rounding, binning and statistics that return null instead of an error or NaN when undefined.

Formulas applied to dozens of columns are written as SQL strings, which costs one JVM call per
column instead of one per operator.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Floating-point error in a mean depends on summation order but stays well below this precision.
STABLE_DECIMALS = 10

# The difference between 1 and the largest double below it.
MIN_PROBABILITY = 2.0**-53


def double_sql(value: float) -> str:
    """Format a number as an exact SQL double literal; a bare ``0.4`` would parse as a decimal."""
    return f"({float(value)!r}D)"


def double_array(values: Iterable[float]) -> Column:
    """Build a literal array of doubles."""
    return F.expr(f"array({', '.join(map(double_sql, values))})")


def as_double_array(columns: Iterable[str]) -> Column:
    """Combine numeric columns into one array of doubles."""
    return F.expr(f"array({', '.join(f'double({name})' for name in columns)})")


def dot_product(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two equal-length arrays."""
    products = F.zip_with(left, right, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def means(columns: Iterable[str]) -> list[Column]:
    """Return a mean aggregate for each column, preserving its name and ignoring nulls."""
    return [F.expr(f"avg({name}) AS {name}") for name in columns]


def sums(columns: Iterable[str]) -> list[Column]:
    """Return a sum aggregate for each column, preserving its name and ignoring nulls."""
    return [F.expr(f"sum({name}) AS {name}") for name in columns]


def round_half_even(column: str, decimals: int = 0, *, denoise: bool = False) -> Column:
    """Scale, round half to even and scale back: 0.5015 rounds to 0.501 at three decimals.

    This differs from ``bround``, which rounds the decimal representation. With ``denoise``,
    floating-point summation error is removed first, so a mean that falls on a tie rounds the same
    way regardless of partitioning.
    """
    value = (
        f"rint({column} * 1e{STABLE_DECIMALS}D) / 1e{STABLE_DECIMALS}D"
        if denoise
        else column
    )
    if decimals == 0:
        return F.expr(f"bigint(rint({value}))")
    return F.expr(f"rint({value} * 1e{decimals}D) / 1e{decimals}D + 0D")


def logistic(log_odds: str) -> Column:
    """Convert log odds to a probability, clamped so that it is never exactly 0 or 1."""
    probability = F.expr(f"1 / (1 + exp(-({log_odds})))")
    return F.least(
        F.greatest(probability, F.lit(MIN_PROBABILITY)), F.lit(1 - MIN_PROBABILITY)
    )


def bin_number(value: str, low: str, high: str, n_bins: str | int) -> Column:
    """Return the zero-based index of a value's equal-width bin.

    The last bin includes its upper bound. A zero-width range maps to bin 0.
    """
    bin_index = (
        f"floor((double({value}) - {low}) * {n_bins} / (double({high}) - {low}))"
    )
    return F.expr(
        f"IF({high} > {low}, int(greatest(least({bin_index}, {n_bins} - 1), 0)), 0)"
    )


def variance(column: str) -> Column:
    """Return a population variance aggregate that is exactly 0 for a constant column.

    Spark's ``var_pop`` can leave a small rounding error there when merging partial aggregates.
    """
    return F.expr(f"IF(min({column}) = max({column}), 0, var_pop({column}))")


def pearson(x: str, y: str) -> Column:
    """Return a Pearson correlation aggregate for non-null columns; null if either is constant."""
    return F.try_divide(F.covar_pop(x, y), F.sqrt(variance(x) * variance(y)))


def rmse(predicted: str, actual: str) -> Column:
    """Return a root mean squared error aggregate."""
    return F.expr(f"sqrt(avg(pow({predicted} - {actual}, 2)))")
