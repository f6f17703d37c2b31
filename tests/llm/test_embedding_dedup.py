"""Tests for near-duplicate embedding detection and spherical-cap filters."""

import math
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tapeworks.llm.cap_filters import CapFilters, normalize_rows
from tapeworks.llm.embedding_dedup import find_near_duplicate_vectors
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.samples import find_connected_components, with_conflicting_columns


def table(spark, ids, vectors):
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
    }
    return with_conflicting_columns(
        spark.createDataFrame(pa.table(columns)).coalesce(2)
    )


def rotate_vectors(unit_vectors, cosine, rng):
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_list_decoding_matches_brute_force_filter_search():
    filters = CapFilters(dimension=24, blocks=3, words=6, height=0.4, codes=1)
    unit_vectors = normalize_rows(np.random.default_rng(1).standard_normal((50, 24)))
    basis = filters.word_scores(np.eye(24), 0)
    directions = np.array(
        [
            basis[[0, 1, 2], :, words].sum(axis=0)
            for words in product(range(6), repeat=3)
        ]
    )
    assert np.linalg.norm(directions, axis=1) == pytest.approx(1)
    expected = np.nonzero(unit_vectors @ directions.T >= 0.4)
    assert len(expected[0]) > 50 and np.array_equal(
        filters.decode(unit_vectors, 0), expected
    )


@pytest.mark.parametrize("pass_rate", [1e-2, 1e-6])
def test_filter_recall_at_threshold_for_axis_aligned_vectors(pass_rate):
    filters = CapFilters.design(64, pass_rate, cosine=0.9, miss_rate=0.001)
    axis_vectors = np.tile(np.eye(64), (8, 1))
    rotated_vectors = rotate_vectors(axis_vectors, 0.9, np.random.default_rng(2))
    filter_lists = [
        np.split(filter_ids, offsets[1:-1])
        for filter_ids, offsets in map(filters.passed, (axis_vectors, rotated_vectors))
    ]
    assert (
        np.mean([len(np.intersect1d(*pair)) > 0 for pair in zip(*filter_lists)]) >= 0.99
    )


def test_neighbor_counts_and_components_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centers = normalize_rows(rng.standard_normal((600, 32)))
    neighbors = rotate_vectors(centers[:40], 0.94, rng)
    vector_batches = [
        centers,
        3 * neighbors,
        rotate_vectors(neighbors, 0.94, rng),
        rotate_vectors(centers[40:80], 0.899, rng),
        rotate_vectors(np.tile(centers[80], (150, 1)), 0.99, rng),
        np.tile(centers[0], (300, 1)),
    ]
    vectors = rng.permutation(np.vstack(vector_batches))
    adjacency = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9
    components = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, adjacency[n].sum() - 1, min(component), n == min(component))
        for n, component in components.items()
    ]
    vectors_df = table(spark, range(len(vectors)), vectors.tolist())
    assert (
        collect_sorted_rows(
            find_near_duplicate_vectors(vectors_df, bucket_rows=20, strip_rows=40)
        )
        == expected
    )


def test_zero_and_invalid_vectors_have_no_neighbors(spark):
    invalid_vectors = 2 * [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    valid_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, -0.0]),
        (None, [1e300, 1.0]),
        (21, [1e-300, 0.0]),
        (22, [1.0]),
    ]
    vectors_df = table(spark, *zip(*enumerate(invalid_vectors), *valid_rows))
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 22)]
    expected += [(vec_id, 3, 20, vec_id == 20) for vec_id in (20, 20, 21, None)]
    assert_same_rows(
        collect_sorted_rows(find_near_duplicate_vectors(vectors_df)), expected
    )
