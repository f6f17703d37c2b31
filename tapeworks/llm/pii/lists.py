"""Array expression helpers that scale to texts with a large number of spans."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    element_at,
    flatten,
    lit,
    sequence,
    size,
    transform,
    zip_with,
)

_BLOCK = 256


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if lambdas use it per element."""
    return transform(array(value), lambda bound: func(bound))[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an array of non-negative integers.

    Appending to an array copies it, so a single scan would take quadratic time. Instead, scan
    fixed-size blocks, then scan their final values to get the carry for each block.
    """

    def last(values: Column) -> Column:
        return element_at(values, -1)

    def accumulate(acc: Column, x: Column) -> Column:
        return array_append(acc, combine(last(acc), x))

    def scan(values: Column) -> Column:
        return aggregate(values, array(lit(0)), accumulate)

    def scan_blocks(values: Column) -> Column:
        starts = sequence(lit(1), size(values) + 1, lit(_BLOCK))
        return transform(starts, lambda start: scan(F.slice(values, start, _BLOCK)))

    def apply_carry(block: Column, carry: Column) -> Column:
        return transform(F.slice(block, 2, _BLOCK), lambda x: combine(carry, x))

    def merge_blocks(block_scans: Column) -> Column:
        carries = F.slice(scan(transform(block_scans, last)), 1, size(block_scans))
        return flatten(zip_with(block_scans, carries, apply_carry))

    return bind_once(bind_once(numbers, scan_blocks), merge_blocks)
