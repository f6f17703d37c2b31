"""Join texts to a narrow lookup table while shuffling as little text as possible."""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    explode,
    getbit,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

# Broadcast threshold. This many rows of ids or keys produce a hash table of about 50 MB.
BROADCAST_ROWS = 500_000

# The Bloom filter is built from Spark's 4 KB bitmaps and is capped at 64 MB.
_BITMAP_BITS = 1 << 15
_MAX_BITMAPS = 1 << 14
_BITS_PER_KEY = 16
_NUM_HASHES = 3


def join_lookup(
    texts: DataFrame, lookup: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Run an inner, ``left_semi`` or ``left_anti`` join. ``lookup`` should be materialized.

    ``lookup`` is counted, and broadcast if it is small. Otherwise a size-capped Bloom filter is
    broadcast instead, and only the texts that may match are shuffled. Texts are never sorted.
    """
    size = lookup.count()
    if size <= BROADCAST_ROWS:
        return texts.join(broadcast(lookup), on, how)
    flagged = _with_bloom_filter_flag(texts, lookup, on, size)
    candidates = flagged.filter("_may_match").drop("_may_match")
    joined = candidates.join(lookup.hint("shuffle_hash"), on, how)
    if how == "left_anti":
        return joined.unionByName(flagged.filter("NOT _may_match").drop("_may_match"))
    return joined


def _with_bloom_filter_flag(
    texts: DataFrame, lookup: DataFrame, on: str, size: int
) -> DataFrame:
    """Add a ``_may_match`` flag for keys in ``lookup``. Only false positives are possible."""
    num_bitmaps = min(_MAX_BITMAPS, math.ceil(size * _BITS_PER_KEY / _BITMAP_BITS))
    # Cast to string, because equal values of different numeric types hash differently.
    join_key = col(on).cast("string")
    bitmap_index = pmod(xxhash64(join_key), lit(num_bitmaps))
    bit_positions = [
        pmod(xxhash64(join_key, lit(probe)), lit(_BITMAP_BITS))
        for probe in range(_NUM_HASHES)
    ]
    bloom_filter = (
        lookup.select(
            bitmap_index.alias("_number"), explode(array(*bit_positions)).alias("bit")
        )
        .groupBy("_number")
        .agg(bitmap_construct_agg("bit").alias("_bitmap"))
    )

    def is_set(bit: Column) -> Column:
        byte = conv(F.hex(substring("_bitmap", shiftright(bit, 3) + 1, 1)), 16, 10)
        return getbit(byte.cast("int"), bit % 8).eqNullSafe(1)

    return (
        texts.withColumn("_number", bitmap_index)
        .join(broadcast(bloom_filter), "_number", "left")
        .withColumn("_may_match", reduce(and_, map(is_set, bit_positions)))
        .drop("_number", "_bitmap")
    )
