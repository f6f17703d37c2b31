"""Aggregate expressions that safely handle empty and constant groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    covar_pop,
    lit,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)


def or_zero(value: Column | str) -> Column:
    """Return ``value``, replacing nulls with 0."""
    return coalesce(value, lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null for an empty or all-null group."""
    return or_zero(F.sum(value))


def has_multiple_values(value: Column | str) -> Column:
    """Check for multiple distinct values in a group, without the rounding error of a variance."""
    return F.min(value) < F.max(value)


def safe_corr(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation of two non-null columns, or null if either is constant.

    Spark's ``corr`` raises a division-by-zero error on constant input in ANSI mode.
    """
    stddev_product = stddev_pop(x) * stddev_pop(y)
    return when(
        has_multiple_values(x) & has_multiple_values(y),
        try_divide(covar_pop(x, y), stddev_product),
    )


def slope(y: Column | str, x: Column | str) -> Column:
    """Return the OLS slope of ``y`` on ``x`` (both non-null), or null if ``x`` is constant."""
    return when(has_multiple_values(x), try_divide(covar_pop(x, y), var_pop(x)))
