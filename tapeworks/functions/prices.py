"""Price validation, and key and value helpers for the key-value store of latest prices."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    contains,
    left,
    length,
    lit,
    substring_index,
    when,
)

BASIS_POINTS = 10_000

_NUMBER_PATTERN = r"\A\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity)\s*\z"


def price_key(symbol: Column | str, side: Column | str) -> Column:
    """Build the store key for a symbol and side, such as ``ETHUSD_Buy``."""
    return concat(symbol, lit("_"), side)


def key_side(key: Column | str) -> Column:
    """Extract the side after the last underscore in ``key``; null if there is no underscore."""
    return when(contains(key, lit("_")), substring_index(key, "_", -1))


def key_symbol(key: Column | str) -> Column:
    """Extract the symbol before the last underscore in ``key``; null if there is no underscore."""
    return left(key, length(key) - length(key_side(key)) - 1)


def parse_price(text: Column) -> Column:
    """Parse a stored value as a double, returning null if it is empty or non-numeric."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def is_real_price(price: Column) -> Column:
    """Return whether ``price`` is finite and positive. NaN fails: Spark sorts it above infinity."""
    return (price > 0) & (price < float("inf"))


def is_outside_band(ratio: Column, tolerance: float) -> Column:
    """Return whether a price ratio deviates from 1 by more than ``tolerance``."""
    return (ratio > 1 + tolerance) | (ratio < 1 - tolerance)
