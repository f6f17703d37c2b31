"""Pack documents into training sequences using best-fit bin packing with conflict constraints.

A document is split only if it exceeds the sequence length. Each sequence holds at most one piece
per duplicate cluster, so the model cannot copy from its own context, and a limited number of pieces
per source, so sequences stay diverse.

Pieces are hash-partitioned into shards of bounded size, and each shard is packed independently.
This spreads skewed sources, clusters and duplicate rows evenly, so every shard is representative of
the whole corpus.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from tapeworks.llm.rows import text_or_empty
from tapeworks.llm.tokenizer.codec import ID_BYTES
from tapeworks.llm.tokenizer.counts import count_tokens
from tapeworks.llm.tokenizer.vocabulary import Vocabulary
from tapeworks.sources.scratch import materialize

CAPACITY = 2048
MAX_PER_SOURCE = 2
SHARD_PIECES = 4096

_BIN_BITS = 32
_PACKING_ORDER = [
    ("n_tokens", "descending"),
    *((column, "ascending") for column in ("doc_id", "piece", "source", "cluster")),
]


def pack_documents(
    docs: DataFrame,
    capacity: int = CAPACITY,
    max_per_source: int = MAX_PER_SOURCE,
    shard_pieces: int = SHARD_PIECES,
) -> DataFrame:
    """Pack all tokens of ``docs`` (``doc_id``, ``n_tokens``, ``source``, ``cluster``) into bins.

    Returns those columns with one row per document ``piece``. A piece covers ``n_tokens`` tokens
    starting at ``first_token`` in the document, and is placed at ``bin_offset`` in bin ``bin_id``.

    A null source or cluster never conflicts. A document with a null, zero or negative length
    becomes one empty piece. Duplicate rows are each packed. Ties are broken by id, so the result
    does not depend on how the input is partitioned or batched.
    """
    if min(capacity, max_per_source, shard_pieces) < 1:
        raise ValueError("capacity, max_per_source and shard_pieces must be at least 1")
    length = greatest(col("n_tokens").cast("long"), lit(0))
    start_offsets = sequence(lit(0), greatest(length - 1, lit(0)), lit(capacity))
    pieces = (
        docs.select("doc_id", "source", "cluster", "n_tokens")
        .select("*", posexplode(start_offsets).alias("piece", "first_token"))
        .withColumn("n_tokens", least(length - col("first_token"), lit(capacity)))
    )
    pieces = materialize(pieces, "pieces")
    num_shards = max(1, math.ceil(pieces.count() / shard_pieces))
    schema = pieces.select("*").schema.add("bin_id", "long").add("bin_offset", "long")

    def pack_shard(shard: pa.Table) -> pa.Table:
        sorted_shard = shard.sort_by(_PACKING_ORDER)
        rows = sorted_shard.take(
            np.repeat(np.arange(len(sorted_shard)), sorted_shard["copies"].to_numpy())
        )
        items = zip(
            rows["n_tokens"].to_pylist(),
            _encode_bitmasks(rows["source"]),
            _encode_bitmasks(rows["cluster"]),
        )
        bins, offsets = choose_best_packing(list(items), capacity, max_per_source)
        base_bin_id = rows["shard"][0].as_py() << _BIN_BITS
        return (
            rows.drop_columns(["shard", "copies"])
            .append_column("bin_id", pa.array(base_bin_id + bins))
            .append_column("bin_offset", pa.array(offsets))
        )

    return (
        _assign_shards(pieces, num_shards)
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
    )


def prepare_packing_items(
    docs: DataFrame, vocabulary: Vocabulary, cluster: Column | None = None
) -> DataFrame:
    """Build the input to :func:`pack_documents` from ``docs`` (``doc_id``, ``source``, ``text``).

    By default, identical texts are clustered by hash; a collision only keeps two texts in separate
    bins. Pass a column of near-duplicate group ids as ``cluster`` to separate those too.
    """
    cluster = xxhash64(text_or_empty()) if cluster is None else cluster
    return count_tokens(
        docs, vocabulary, ("doc_id", "source", cluster.alias("cluster"))
    )


def build_packed_sequences(pieces: DataFrame, encoded: DataFrame) -> DataFrame:
    """Build each bin's ``token_ids`` and the ``piece_starts`` that mark attention boundaries.

    ``pieces`` comes from :func:`pack_documents`. ``encoded`` has one row of ``token_ids`` per
    ``doc_id``, encoded with the same vocabulary that was used to count the tokens.
    """
    start, length = (
        col(col_name) * ID_BYTES for col_name in ("first_token", "n_tokens")
    )
    token_slice = struct(
        "bin_offset", substring("token_ids", start + 1, length).alias("ids")
    )
    return (
        pieces.filter("n_tokens > 0")
        .join(encoded.select("doc_id", "token_ids"), "doc_id")
        .groupBy("bin_id")
        .agg(sort_array(collect_list(token_slice)).alias("parts"))
        .select(
            "bin_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "token_ids"
            ),
            col("parts.bin_offset").alias("piece_starts"),
        )
    )


def choose_best_packing(
    items: Sequence[tuple[int, int, int]], capacity: int, max_per_source: int
) -> np.ndarray:
    """Run :func:`pack_best_fit` in two orders and return the bins and offsets of the better one.

    In input order, the last pieces of a skewed source or cluster can conflict with every open bin
    and create new bins that stay underfilled. The second order packs the group that needs the most
    bins first, so the remaining items can fill them.
    """
    source_counts, cluster_counts = (
        Counter(item[field] for item in items if item[field]) for field in (1, 2)
    )
    bins_needed = np.array(
        [
            max(source_counts[source] / max_per_source, cluster_counts[cluster])
            for _, source, cluster in items
        ]
    )

    def pack_in_order(order: np.ndarray) -> np.ndarray:
        layout = np.empty((len(items), 2), np.int64)
        layout[order] = list(
            pack_best_fit((items[index] for index in order), capacity, max_per_source)
        )
        return layout.T

    orders = np.arange(len(items)), np.argsort(
        bins_needed < bins_needed.max(), kind="stable"
    )
    return min(map(pack_in_order, orders), key=lambda layout: layout[0].max())


def pack_best_fit(
    items: Iterable[tuple[int, int, int]], capacity: int, max_per_source: int
) -> Iterator[tuple[int, int]]:
    """Yield the bin id and offset for each ``(size, source_bit, cluster_bit)`` item.

    Open bins are sorted by remaining capacity and track two bitmasks: the sources that have reached
    their limit, and the clusters already present. The search starts at the tightest bin that fits
    the item and scans forward until it finds one with no conflict in either mask.
    """
    open_bins: list[tuple[int, int, int, int]] = []
    bin_source_counts: Counter[tuple[int, int]] = Counter()
    num_bins = 0
    for size, source_bit, cluster_bit in items:
        for index in range(bisect_left(open_bins, (size,)), len(open_bins)):
            remaining, bin_id, source_mask, cluster_mask = open_bins[index]
            if not (source_mask & source_bit or cluster_mask & cluster_bit):
                del open_bins[index]
                break
        else:
            remaining = capacity
            bin_id = num_bins
            source_mask = 0
            cluster_mask = 0
            num_bins += 1
        yield bin_id, capacity - remaining

        bin_source_counts[bin_id, source_bit] += 1
        if bin_source_counts[bin_id, source_bit] == max_per_source:
            source_mask |= source_bit
        insort(
            open_bins,
            (remaining - size, bin_id, source_mask, cluster_mask | cluster_bit),
        )


def _assign_shards(pieces: DataFrame, num_shards: int) -> DataFrame:
    """Return one row per distinct piece and assigned ``shard``, with its number of ``copies``.

    Identical rows would all hash to the same shard, so they are counted and distributed round-robin
    starting from that shard.
    """
    shard_offset = col("turn")
    copies = col("copies")
    return (
        pieces.groupBy(*pieces.columns)
        .agg(count("*").alias("copies"))
        .withColumn(
            "turn", explode(sequence(lit(0), least(copies, lit(num_shards)) - 1))
        )
        .select(
            *pieces.columns,
            (
                (pmod(xxhash64(*pieces.columns), lit(num_shards)) + shard_offset)
                % num_shards
            ).alias("shard"),
            ceil((copies - shard_offset) / num_shards).alias("copies"),
        )
    )


def _encode_bitmasks(values: pa.ChunkedArray) -> list[int]:
    """Encode each distinct value in the shard as a one-hot bitmask, and null as 0."""
    codes = values.combine_chunks().dictionary_encode().indices.to_pylist()
    return [0 if code is None else 1 << code for code in codes]
