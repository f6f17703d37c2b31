"""Split large ordered groups into slices of bounded size.

This is range partitioning within each group. Boundaries come from a sample, so they follow the data
distribution: a burst of rows at one timestamp is split as evenly as a sparse week. Sampling only
affects which task processes a row, never the result. Boundaries are materialized and joined to the
rows, so slice assignment is stable across task retries, which ``repartitionByRange`` does not
guarantee.

Each level splits a group into at most ``FAN_OUT`` slices, and the next level splits those that are
still too large. This keeps both task size and row size bounded as a group grows.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    get,
    isnull,
    least,
    lit,
    rand,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tapeworks.functions.aggregates import or_zero, sum_or_zero
from tapeworks.functions.messages import prevent_inlining
from tapeworks.session import get_shuffle_partitions
from tapeworks.sources.scratch import materialize

# Column holding a row's slice ID. Within a group, IDs increase with the sort order.
SLICE_COLUMN = "_slice"

# Column indicating whether a row's group is split into multiple slices.
IS_SPLIT_COLUMN = "_is_cut"

# Session config key: the approximate row count below which a group is not worth splitting.
MIN_SLICE_ROWS_KEY = "spark.tapeworks.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 50_000
MAX_SLICE_ROWS = 2_000_000
FAN_OUT = 1024

# Slices are hash-partitioned, so having several per shuffle partition balances the load.
_SLICES_PER_PARTITION = 8
_SAMPLED_ROWS_PER_SLICE = 24

# Spark adds the partition index to the seed, so independent seeds must be far apart.
_SUBSAMPLING_SEED = 1 << 32

# Per-slice tables use a broadcast join up to this many slices, and a shuffle join above it.
_BROADCAST_SLICES = 500_000


@dataclass(frozen=True)
class Slicing:
    """Slice boundaries for groups of ``keys`` sorted by ``order``; built by :func:`find_slices`.

    Each DataFrame in ``levels`` has one row per slice that it splits, holding the sorted ``_marks``
    for at most ``most_cuts`` boundaries. With an overlap, each boundary has three marks: the start
    of the preceding overlap, the boundary itself, and the end of the following overlap.
    """

    keys: Sequence[str]
    order: Sequence[str]
    overlap: int
    most_cuts: int
    num_slices: int
    levels: tuple[DataFrame, ...] = ()

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE_COLUMN`` and ``IS_SPLIT_COLUMN`` to ``df``."""
        return self._descend(df, with_copies=False).drop("_is_copy")

    def spread(self, df: DataFrame, is_copy: str) -> DataFrame:
        """Like :meth:`assign`, but also replicate rows in an overlap to the adjacent slice."""
        return self._descend(df, with_copies=True).withColumnRenamed(
            "_is_copy", is_copy
        )

    def attach(self, sliced_df: DataFrame, per_slice_df: DataFrame) -> DataFrame:
        """Left-join ``per_slice_df``, which only has rows for slices of split groups."""
        if self.num_slices <= _BROADCAST_SLICES:
            per_slice_df = broadcast(per_slice_df)
        return sliced_df.join(per_slice_df, [SLICE_COLUMN, *self.keys], "left")

    def _descend(self, df: DataFrame, with_copies: bool) -> DataFrame:
        slice_index = col("_number")
        zone = col("_zone")
        part = col("_part")
        primary_part = floor((zone + 1) / 3) if self.overlap else zone
        # Wrap in a generator so the optimizer cannot inline the search into downstream filters.
        target_part = prevent_inlining(primary_part)
        if with_copies and self.overlap:
            target_part = explode(sequence(floor(zone / 3), ceil(zone / 3)))
        initial_cols = {
            "_number": lit(0).cast("long"),
            IS_SPLIT_COLUMN: lit(False),
            "_is_copy": lit(False),
        }
        updates = {
            "_number": slice_index * (self.most_cuts + 1) + part,
            "_is_copy": col("_is_copy") | (part != primary_part),
        }
        assigned_df = df.withColumns(initial_cols)
        for level_df in self.levels:
            joined_df = self.attach(
                assigned_df.withColumn(SLICE_COLUMN, self._name(slice_index)), level_df
            )
            joined_df = joined_df.withColumn(
                IS_SPLIT_COLUMN, col(IS_SPLIT_COLUMN) | col("_marks").isNotNull()
            )
            assigned_df = (
                self._count_passed_marks(joined_df)
                .withColumn("_part", target_part)
                .withColumns(updates)
            )
        return assigned_df.select(
            *df.columns,
            self._name(slice_index).alias(SLICE_COLUMN),
            IS_SPLIT_COLUMN,
            "_is_copy",
        )

    def _name(self, slice_index: Column) -> Column:
        """Return the slice ID: the slice index offset by a hash of the group keys.

        Spark's sort prefix only covers the first sort key. If that key distinguishes groups, few
        comparisons need to read the full rows.
        """
        # Without keys the hash must still reference a column, to avoid nested loop joins.
        hash_cols = self.keys or [isnull(self.order[0])]
        return shiftright(xxhash64(*hash_cols), 1) + slice_index

    def _count_passed_marks(self, df: DataFrame) -> DataFrame:
        """Replace ``_marks`` with ``_zone``, the number of marks at or before the row.

        This is a binary search with one projection per step, which keeps it eligible for codegen.
        """
        zone = col("_zone")
        df = df.withColumns({"_position": struct(*self.order), "_zone": lit(0)})
        for bit in reversed(
            range((self.most_cuts * (3 if self.overlap else 1)).bit_length())
        ):
            is_at_or_after = col("_position") >= get("_marks", zone + (2**bit - 1))
            df = df.withColumn(
                "_zone", zone + when(is_at_or_after, 2**bit).otherwise(0)
            )
        return df.drop("_position", "_marks")


def find_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], overlap: int = 0
) -> Slicing:
    """Compute slice boundaries for the large groups in ``df`` by sampling ``keys`` and ``order``.

    The key and order columns must not be null. A nonzero ``overlap`` requires an order without
    ties, and marks at least that many rows on each side of a boundary for :meth:`Slicing.spread`.
    """
    spark = df.sparkSession
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_KEY, f"{_DEFAULT_MIN_SLICE_ROWS}"))
    stride = max(min(_SAMPLED_ROWS_PER_SLICE * (overlap + 1), min_rows), 2 * overlap)
    fraction = min(1.0, stride / min_rows)
    sample_df = df.select(*keys, *order).sample(fraction, seed=1)
    group_sizes_df = sample_df.groupBy(*keys).count()
    max_group_size, sample_size = group_sizes_df.agg(
        or_zero(F.max("count")), sum_or_zero("count")
    ).first()

    balanced_size = sample_size / (
        _SLICES_PER_PARTITION * get_shuffle_partitions(spark)
    )
    target_size = max(stride, min(balanced_size, MAX_SLICE_ROWS * fraction))
    max_parts = math.ceil(max_group_size / target_size)
    slicing = Slicing(
        keys,
        order,
        overlap,
        min(max_parts, FAN_OUT) - 1,
        math.ceil(sample_size / target_size),
    )
    if max_parts > 1:
        sample_df = materialize(sample_df, "slice-sample")
        for _ in range(math.ceil(math.log(max_parts, FAN_OUT))):
            level_df = materialize(
                _compute_slice_boundaries(sample_df, slicing, target_size, stride),
                "cuts",
            )
            slicing = replace(slicing, levels=(*slicing.levels, level_df))
    return slicing


def _compute_slice_boundaries(
    sample_df: DataFrame, slicing: Slicing, target_size: float, stride: int
) -> DataFrame:
    """Compute the next level of boundaries for slices with more than ``target_size`` sampled rows.

    Each such slice is downsampled to ``stride`` rows per new part and split every ``stride`` rows.
    The sample is a subset of the input, so an overlap of N sampled rows spans at least N input rows.
    """
    slice_keys = [SLICE_COLUMN, *slicing.keys]
    overlap = slicing.overlap
    size = col("_size")
    sliced_df = slicing.assign(sample_df)
    oversized_df = (
        sliced_df.groupBy(slice_keys)
        .agg(count("*").alias("_size"))
        .filter(size > target_size)
    )
    fraction = stride * least(size / target_size, lit(slicing.most_cuts + 1)) / size
    last_index = least(F.size("_sorted") - overlap - 1, lit(stride * slicing.most_cuts))

    def get_boundary_marks(index: Column) -> Column:
        offsets = (-overlap, 0, overlap) if overlap else (0,)
        return array(*(get("_sorted", index + offset) for offset in offsets))

    marks = flatten(
        transform(sequence(lit(stride), last_index, lit(stride)), get_boundary_marks)
    )
    return (
        sliced_df.join(materialize(oversized_df, "large-slices"), slice_keys)
        .filter(rand(seed=_SUBSAMPLING_SEED * (len(slicing.levels) + 1)) < fraction)
        .groupBy(slice_keys)
        .agg(sort_array(collect_list(struct(*slicing.order))).alias("_sorted"))
        .filter(last_index >= stride)
        .select(*slice_keys, marks.alias("_marks"))
    )
