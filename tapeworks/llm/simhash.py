"""Near-duplicate text detection using SimHash with pigeonhole blocking.

If two fingerprints are within Hamming distance ``k`` and are split into ``b`` blocks, at least
``b - k`` blocks match exactly. Joining on every combination of ``b - k`` blocks therefore finds all
such pairs (Manku, Jain and Das Sarma, 2007). Larger corpora use more blocks, which gives longer
join keys and keeps buckets small. The block count does not affect the result.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, xxhash64

from tapeworks.llm.arrays import (
    blocks,
    lengths_to_offsets,
    find_run_offsets,
    sum_segments,
)
from tapeworks.llm.components import SpanningForest, label_components
from tapeworks.llm.rows import (
    filter_and_deduplicate,
    row_key,
    materialize_text_pass,
    text_or_empty,
)
from tapeworks.llm.tiles import partition_into_tiles, align_batches_to_tiles
from tapeworks.sources.scratch import materialize

BITS = 64
SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
STRIP_ROWS = 4096
_BUCKET_ROWS = 256

# A word list uses many times the memory of its source text, so tokenize in chunks.
_CHUNK_PATTERN = re.compile(rb".{1,65536}\S*", re.DOTALL)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    strip_rows: int = STRIP_ROWS,
) -> DataFrame:
    """Cluster ``docs`` (``doc_id``, ``text``) into connected components of similar fingerprints.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (a signed 64-bit integer), a
    ``component`` label, ``component_id`` (the component's smallest ID) and the row's ``key``.

    A text with no words has fingerprint zero and is matched normally. Matching depends only on
    text, not on IDs; ``component_id`` is null only if every ID in the component is null.
    """
    fingerprints = materialize_text_pass(
        compute_simhashes(docs, shingle_words), "simhashes"
    )
    nodes = fingerprints.groupBy(col("fingerprint").alias("node"))
    nodes = materialize(
        nodes.agg(F.min("doc_id").alias("first_id")), "distinct-simhashes"
    )
    block_count = choose_block_count(nodes.count(), max_distance)
    labels = label_components(
        nodes, find_similarity_edges(nodes, max_distance, block_count, strip_rows)
    )
    return fingerprints.join(
        labels.withColumnRenamed("node", "fingerprint"), "fingerprint"
    ).select("doc_id", "fingerprint", "component", "component_id", "key")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per cluster, keeping the smallest ``doc_id``."""
    clusters = find_near_duplicates(docs, shingle_words, max_distance)
    canonical = clusters.filter("doc_id <=> component_id").groupBy("component")
    canonical = canonical.agg(F.min("key").alias("key"), lit(True).alias("kept"))
    return filter_and_deduplicate(
        docs, clusters.select("key").join(canonical, "key", "left").fillna(False)
    )


def compute_simhashes(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return ``doc_id``, ``key`` and the SimHash ``fingerprint`` for each row.

    Text is lowercased (A-Z only) and split on ASCII whitespace. A bit is set if it is set in the
    XXH64 hash of more than half the shingles. A text shorter than a shingle forms a single shingle.
    """
    texts = docs.select(
        "doc_id", row_key().alias("key"), text_or_empty().cast("binary").alias("text")
    )
    return texts.mapInArrow(
        partial(_simhash_batches, shingle_words=shingle_words),
        texts.drop("text").schema.add("fingerprint", "long"),
    )


def find_similarity_edges(
    nodes: DataFrame, max_distance: int, block_count: int, strip_rows: int = STRIP_ROWS
) -> DataFrame:
    """Return edges (``node``, ``other``) that connect similar fingerprints.

    The edges form the same connected components as the full set of pairs within ``max_distance``.
    """
    bucket_keys = [
        xxhash64(lit(mask), col("node").bitwiseAND(mask))
        for mask in _build_key_masks(block_count, max_distance)
    ]
    entries = nodes.select(explode(array(*bucket_keys)).alias("bucket"), "node")
    return partition_into_tiles(entries, strip_rows).mapInArrow(
        partial(_verify_tiles, max_distance=max_distance), "node long, other long"
    )


def choose_block_count(fingerprint_count: int, max_distance: int) -> int:
    """Return the smallest block count with keys long enough to keep random collisions rare."""
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    for count in range(max_distance + 1, BITS):
        if fingerprint_count <= _BUCKET_ROWS * 2 ** (
            BITS * (count - max_distance) / count
        ):
            return count
    return BITS


def _build_key_masks(block_count: int, max_distance: int) -> list[int]:
    offsets = [BITS * block // block_count for block in range(block_count + 1)]
    block_masks = [(1 << high) - (1 << low) for low, high in zip(offsets, offsets[1:])]
    key_masks = [
        sum(subset) for subset in combinations(block_masks, block_count - max_distance)
    ]
    return np.array(key_masks, np.uint64).view(np.int64).tolist()


def _simhash_batches(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        hashes = [
            _shingle_hashes(text, shingle_words) for text in block["text"].to_pylist()
        ]
        shingle_counts = np.array([len(text_hashes) for text_hashes in hashes])
        offsets = lengths_to_offsets(shingle_counts)
        byte_planes = np.concatenate(hashes).view(np.uint8).reshape(-1, 8).T.copy()
        majority = np.zeros((8, block.num_rows), np.uint8)
        for bit in range(8):
            bit_counts = sum_segments(byte_planes >> bit & 1, offsets, np.int32)
            majority[bit_counts > shingle_counts // 2] |= 1 << bit
        fingerprints = majority.T.copy().view("<i8").ravel()
        yield block.drop_columns("text").append_column(
            "fingerprint", pa.array(fingerprints)
        )


def _shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    hashes = _hash_shingles(
        chain.from_iterable(_iter_shingles_by_chunk(text, shingle_words))
    )
    if not len(hashes) and (words := text.lower().split()):
        return _hash_shingles([words])
    return hashes


def _iter_shingles_by_chunk(
    text: bytes, shingle_words: int
) -> Iterator[Iterable[Sequence[bytes]]]:
    words = []
    for chunk in _CHUNK_PATTERN.finditer(text):
        overlap = words[max(0, len(words) - shingle_words + 1) :]
        words = overlap + chunk[0].lower().split()
        yield zip(*(words[offset:] for offset in range(shingle_words)))


def _hash_shingles(shingles: Iterable[Sequence[bytes]]) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each tile's pairs in vectorized passes and yield a spanning forest of the matches."""
    for batch, tile_offsets in align_batches_to_tiles(batches):
        nodes = batch["node"].to_numpy()
        sides = batch["side"].to_numpy()
        fingerprints = nodes.view(np.uint64)
        forest = SpanningForest(nodes)
        tile_ends = np.repeat(tile_offsets[1:], np.diff(tile_offsets))
        strip_offsets = find_run_offsets(tile_ends, sides)
        strip_ends = np.repeat(strip_offsets[1:], np.diff(strip_offsets))

        left = np.flatnonzero(sides <= 0)
        right = np.where(sides[left] == 0, left + 1, strip_ends[left])
        while (in_tile := right < tile_ends[left]).any():
            left, right = left[in_tile], right[in_tile]
            is_match = (
                np.bitwise_count(fingerprints[left] ^ fingerprints[right])
                <= max_distance
            )
            forest.link(left[is_match], right[is_match])
            right += 1

        roots = forest.roots()
        yield pa.record_batch({"node": nodes, "other": roots}).filter(nodes != roots)
