"""Skew-resistant self-joins on a bucket key that avoid materializing the pairs.

A *tile* is a bounded set of rows compared pairwise by one task. A normal bucket is a single tile. A
hot bucket is split by hash into *strips*, and each pair of strips forms a tile, so every pair of
rows in the bucket is still compared exactly once.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    xxhash64,
)

from tapeworks.llm.arrays import find_run_offsets
from tapeworks.sources.scratch import materialize


def partition_into_tiles(entries: DataFrame, strip_rows: int) -> DataFrame:
    """Repartition ``entries`` (``bucket``, ``node``, ...) so each tile's rows are contiguous.

    Adds ``tile`` and ``side``. In a single-strip tile, ``side`` is 0 and all pairs should be
    compared. Otherwise, rows with side -1 sort first and should be compared with rows with side 1.
    """
    hot_buckets = entries.groupBy("bucket").agg(
        ceil(count("*") / strip_rows).alias("strips")
    )
    hot_buckets = materialize(hot_buckets.filter("strips > 1"), "crowded-buckets")
    strip_count = coalesce("strips", lit(1))
    strip = pmod(xxhash64("node"), strip_count)
    other_strip = col("partner")
    return (
        entries.join(hot_buckets, "bucket", "left")
        .withColumn("partner", explode(sequence(lit(0), strip_count - 1)))
        .select(
            *entries.columns,
            (
                least(strip, other_strip) * strip_count + greatest(strip, other_strip)
            ).alias("tile"),
            signum(strip - other_strip).cast("byte").alias("side"),
        )
        .repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile", "side")
    )


def align_batches_to_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch a partition on tile boundaries and yield each batch with its tile offsets."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        offsets = find_run_offsets(rows["bucket"].to_numpy(), rows["tile"].to_numpy())[
            :-1
        ]
        if len(offsets) > 1:
            yield rows.slice(0, offsets[-1]), offsets
            rows = rows.slice(offsets[-1])
        pending = rows
    if pending:
        yield pending, np.array([0, pending.num_rows])
