"""Find near-duplicate embeddings: join on spherical-cap filters, then verify cosine similarity.

Identical vectors are deduplicated before the search and weighted by their count. Distinct vectors
are bucketed by the filters they pass. Each passes dozens, so only its compact sketch is shuffled
at first. The full vector is sent only to buckets that contain a candidate match.

A pair is counted only in its first shared filter. Tasks can therefore emit link counts and a
spanning forest without ever materializing the list of pairs.
"""

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    expr,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
)

from tapeworks.llm import sign_sketches
from tapeworks.llm.cap_filters import CapFilters, normalize_rows
from tapeworks.llm.components import SpanningForest, label_components
from tapeworks.llm.tiles import partition_into_tiles, align_batches_to_tiles
from tapeworks.sources.scratch import materialize

MIN_COSINE = 0.9
MISS_RATE = 0.001
BUCKET_ROWS = 256
STRIP_ROWS = 1024

# Extra false negatives allowed from sketch screening, as a fraction of the filters' miss rate.
_SKETCH_MISS_FRACTION = 0.05

_DECODE_ROWS = 2048
_FILTER_BITS = 44
_FILTER_BATCH_SIZE = 1024


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    miss_rate: float = MISS_RATE,
    bucket_rows: int = BUCKET_ROWS,
    strip_rows: int = STRIP_ROWS,
) -> DataFrame:
    """Link ``vectors`` (``vec_id``, ``embedding``) whose similarity is at least ``min_cosine``.

    Returns one row per input row: ``vec_id``, ``n_links``, ``component_id`` (the smallest ID in
    its connected component) and ``kept``. Pairs below ``min_cosine`` are never linked. The false
    negative rate is at most about ``miss_rate`` at the threshold, and far lower above it. Caps
    narrow as the table grows, so that about ``bucket_rows`` unrelated vectors pass each filter.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked.
    Neither are vectors of different dimensions. Repeated rows are linked like any other duplicates.
    """
    rows = vectors.select("vec_id", "embedding")
    is_valid = _is_finite_nonzero(col("embedding"))
    nodes = rows.filter(is_valid).groupBy("embedding")
    nodes = nodes.agg(F.min("vec_id").alias("first_id"), F.count("*").alias("weight"))
    nodes = materialize(
        nodes.withColumn("node", monotonically_increasing_id()), "vectors"
    )

    dimension_counts = (
        nodes.groupBy(size("embedding")).count().filter("count > 1").collect()
    )
    filters = {
        dimension: CapFilters.design(
            dimension, bucket_rows / count, min_cosine, miss_rate
        )
        for dimension, count in dimension_counts
    }
    max_distance = sign_sketches.compute_hamming_threshold(
        min_cosine, miss_rate * _SKETCH_MISS_FRACTION
    )
    candidates = _find_candidate_filters(nodes, filters, max_distance, strip_rows)
    edges = partition_into_tiles(
        _explode_buckets(nodes.join(candidates, "node")), strip_rows
    ).mapInArrow(
        partial(_verify_tiles, min_cosine=min_cosine),
        "node long, other long, partners long",
    )
    edges = materialize(edges, "vector-links")

    match_counts = edges.groupBy("node").agg(F.sum("partners").alias("partners"))
    n_links = col("weight") - 1 + coalesce("partners", lit(0))
    results = nodes.join(label_components(nodes, edges), "node").join(
        match_counts, "node", "left"
    )
    results = results.select("embedding", n_links.alias("n_links"), "component_id")
    valid_rows = rows.filter(is_valid).join(
        materialize(results, "vector-groups"), "embedding"
    )
    invalid_rows = rows.filter(~is_valid).select("vec_id", lit(0), "vec_id")
    all_rows = valid_rows.select("vec_id", "n_links", "component_id").union(
        invalid_rows
    )
    return all_rows.withColumn("kept", expr("vec_id <=> component_id"))


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return coalesce(is_finite & exists(vector, lambda x: x != 0), lit(False))


def _find_candidate_filters(
    nodes: DataFrame,
    filters: Mapping[int, CapFilters],
    max_distance: int,
    strip_rows: int,
) -> DataFrame:
    """Return the ``filters`` that each ``node`` shares with a candidate match."""
    decoded = nodes.select("node", "embedding").mapInArrow(
        partial(_assign_filters, filters=filters),
        "node long, sketch binary, filters array<long>",
    )
    bucket = explode("filters").alias("bucket")
    entries = materialize(decoded, "filters").select("node", "sketch", bucket)
    return (
        partition_into_tiles(entries, strip_rows)
        .mapInArrow(
            partial(_screen_tiles, max_distance=max_distance), "node long, bucket long"
        )
        .groupBy("node")
        .agg(sort_array(collect_set("bucket")).alias("filters"))
    )


def _explode_buckets(candidates: DataFrame) -> DataFrame:
    """Explode ``filters`` to one row per vector and ``bucket``, listing its ``earlier`` filters."""
    return (
        materialize(candidates.drop("first_id"), "candidates")
        .select("*", posexplode("filters").alias("place", "bucket"))
        .withColumn("earlier", F.slice("filters", 1, col("place")))
        .drop("filters", "place")
    )


def _assign_filters(
    batches: Iterator[pa.RecordBatch], filters: Mapping[int, CapFilters]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dimensions = batch["embedding"].value_lengths().to_numpy()
        for family_id, (dimension, cap_filters) in enumerate(sorted(filters.items())):
            dimension_batch = batch.filter(dimensions == dimension)
            for start in range(0, dimension_batch.num_rows, _DECODE_ROWS):
                rows = dimension_batch.slice(start, _DECODE_ROWS)
                unit_vectors = _to_unit_vectors(rows["embedding"])
                filter_ids, offsets = cap_filters.passed(unit_vectors)
                buckets = pa.ListArray.from_arrays(
                    offsets, filter_ids | family_id << _FILTER_BITS
                )
                sketches = sign_sketches.compute_sketches(unit_vectors)
                yield pa.record_batch(
                    {"node": rows["node"], "sketch": sketches, "filters": buckets}
                )


def _to_unit_vectors(embeddings: pa.ListArray) -> np.ndarray:
    return normalize_rows(embeddings.flatten().to_numpy().reshape(len(embeddings), -1))


def _screen_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Keep rows whose sketch is within Hamming distance ``max_distance`` of another in its tile."""
    for rows, offsets in align_batches_to_tiles(batches):
        tiles = (
            rows["sketch"][start:end] for start, end in zip(offsets[:-1], offsets[1:])
        )
        match_counts = [
            (sign_sketches.pairwise_hamming_distances(tile) <= max_distance).sum(axis=1)
            for tile in tiles
        ]
        yield rows.select(["node", "bucket"]).filter(np.concatenate(match_counts) > 1)


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    for rows, offsets in align_batches_to_tiles(batches):
        nodes = rows["node"].to_numpy()
        weights = rows["weight"].to_numpy()
        forest = SpanningForest(nodes)
        match_counts = np.zeros(rows.num_rows, np.int64)
        for start, end in zip(offsets[:-1], offsets[1:]):
            left, right = (
                _find_new_pairs(rows.slice(start, end - start), min_cosine) + start
            )
            np.add.at(match_counts, left, weights[right])
            np.add.at(match_counts, right, weights[left])
            forest.link(left, right)
        edges = pa.record_batch(
            {"node": nodes, "other": forest.roots(), "partners": match_counts}
        )
        yield edges.filter(match_counts > 0)


def _find_new_pairs(tile: pa.RecordBatch, min_cosine: float) -> np.ndarray:
    """Return the row indices of near-duplicate pairs in ``tile`` that share no earlier filter."""
    unit_vectors = _to_unit_vectors(tile["embedding"])
    split = np.count_nonzero(tile["side"].to_numpy() < 0)
    if tile["side"][0].as_py() == 0:
        pairs = np.array(np.nonzero(unit_vectors @ unit_vectors.T >= min_cosine))
        pairs = pairs[:, pairs[0] < pairs[1]]
    else:
        pairs = np.array(
            np.nonzero(unit_vectors[:split] @ unit_vectors[split:].T >= min_cosine)
        )
        pairs[1] += split
    return pairs[:, ~_lists_overlap(tile["earlier"], pairs)] if pairs.size else pairs


def _lists_overlap(lists: pa.ListArray, pairs: np.ndarray) -> np.ndarray:
    """Return whether the lists of each pair of rows have a value in common."""
    is_paired = np.bincount(pairs.ravel(), minlength=len(lists)) > 0
    left, right = (np.cumsum(is_paired) - 1)[pairs]
    lists = lists.filter(is_paired)
    rows = pc.list_parent_indices(lists).to_numpy()
    values, columns = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    has_overlap = np.zeros(len(left), bool)
    for start in range(0, len(values), _FILTER_BATCH_SIZE):
        width = min(_FILTER_BATCH_SIZE, len(values) - start)
        in_batch = (columns >= start) & (columns < start + width)
        membership = np.zeros((len(lists), width), np.float32)
        membership[rows[in_batch], columns[in_batch] - start] = 1
        has_overlap |= (membership @ membership.T)[left, right] > 0
    return has_overlap
