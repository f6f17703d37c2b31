"""Tests for best-fit bin packing with source and cluster constraints."""

from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import pytest

from tapeworks.llm.packing import (
    pack_best_fit,
    build_packed_sequences,
    pack_documents,
    choose_best_packing,
)
from tapeworks.llm.tokenizer.codec import decode_documents, encode_documents
from tapeworks.llm.tokenizer.vocabulary import load_vocabulary
from tapeworks.session import session_settings
from tests.builders import make_df
from tests.comparison import collect_sorted_rows
from tests.llm.samples import documents, with_conflicting_columns

ITEMS_SCHEMA = "doc_id bigint, n_tokens bigint, source string, cluster bigint"


def brute_force_best_fit(items, capacity, max_per_source):
    bins = []
    for item in items:
        size, source_mask, cluster_mask = item
        candidates = [
            (-sum(other[0] for other in bin_items), bin_index)
            for bin_index, bin_items in enumerate(bins)
            if sum(other[0] for other in bin_items) + size <= capacity
            and sum(bool(other[1] & source_mask) for other in bin_items)
            < max_per_source
            and not any(other[2] & cluster_mask for other in bin_items)
        ]
        negated_load, bin_index = min(candidates, default=(0, len(bins)))
        bins += [[]] * (bin_index == len(bins))
        bins[bin_index].append(item)
        yield bin_index, -negated_load


@pytest.mark.parametrize("max_per_source", [1, 2])
def test_best_fit_with_conflicts_matches_brute_force(max_per_source):
    rng = Random(9)
    items = [
        (rng.randint(0, 20), rng.choice([0, 1, 1, 2, 4]), 1 << rng.randint(0, 9) >> 1)
        for _ in range(400)
    ]
    assert list(pack_best_fit(items, 20, max_per_source)) == list(
        brute_force_best_fit(items, 20, max_per_source)
    )


def test_packs_hot_source_first_only_if_it_reduces_bin_count():
    hot_item, other_item = (4, 1, 0), (5, 0, 0)
    bins, offsets = choose_best_packing(
        [other_item, other_item, hot_item, hot_item], 10, max_per_source=1
    )
    assert bins.tolist() == [0, 1, 0, 1] and offsets.tolist() == [4, 4, 0, 0]

    larger_item = (6, 0, 0)
    bins, offsets = choose_best_packing(
        [larger_item, larger_item, hot_item, hot_item], 10, max_per_source=2
    )
    assert bins.tolist() == [0, 1, 0, 1] and offsets.tolist() == [0, 0, 6, 6]


def check_packing_invariants(pieces, rows, capacity, max_per_source):
    """Assert that each token is packed once and all bin constraints hold. Return bin utilization."""
    expected = Counter(
        (doc_id, first_token, min(capacity, length - first_token))
        for doc_id, length in ((row[0], max(row[1] or 0, 0)) for row in rows)
        for first_token in range(0, max(length, 1), capacity)
    )
    assert (
        Counter((row.doc_id, row.first_token, row.n_tokens) for row in pieces)
        == expected
    )
    bins = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.bin_offset, piece.n_tokens)):
        bins[piece.bin_id].append(piece)
    for bin_pieces in bins.values():
        *offsets, end = accumulate((piece.n_tokens for piece in bin_pieces), initial=0)
        assert [piece.bin_offset for piece in bin_pieces] == offsets and end <= capacity
        for column, limit in {"source": max_per_source, "cluster": 1}.items():
            counts = Counter(
                piece[column] for piece in bin_pieces if piece[column] is not None
            )
            assert max(counts.values(), default=0) <= limit
    return sum(piece.n_tokens for piece in pieces) / capacity / len(bins)


def test_skewed_and_edge_case_rows_pack_efficiently_regardless_of_partitioning(spark):
    rng = Random(10)
    sources = ["hot"] * 4 + [None, *"abcdefg"]
    rows = [
        (n, rng.randint(1, 130), rng.choice(sources), n % 900 or None)
        for n in range(3000)
    ]
    rows += [
        (-1, None, None, None),
        (-2, 0, "hot", 1),
        (-3, -5, "a", 1),
        (-4, 100_000, "a", 1),
    ]
    rows += [
        (None, 7, "b", 2),
        (None, 7, "b", 2),
        (-5, 100, None, None),
        (-5, 200, None, None),
    ]
    docs_df = with_conflicting_columns(make_df(spark, ITEMS_SCHEMA, rows))
    packed_df = pack_documents(docs_df, capacity=100, shard_pieces=1000)
    assert check_packing_invariants(packed_df.collect(), rows, 100, 2) > 0.98
    assert collect_sorted_rows(
        pack_documents(docs_df.repartition(3), 100, shard_pieces=1000)
    ) == collect_sorted_rows(packed_df)


def test_duplicate_rows_respect_per_source_limit(spark):
    rows = [(None, 10, "hot", None)] * 500
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        pieces = pack_documents(
            make_df(spark, ITEMS_SCHEMA, rows), 100, max_per_source=5
        ).collect()
    assert check_packing_invariants(pieces, rows, 100, 5) == 0.5


def test_heavily_duplicated_row_is_distributed_evenly_across_shards(spark):
    rng = Random(11)
    rows = [(n, rng.randint(1, 60), None, n) for n in range(2000)] + [
        (7, 40, "hot", -1)
    ] * 1003
    docs_df = make_df(spark, ITEMS_SCHEMA, rows)
    packed_df = pack_documents(docs_df, capacity=100, shard_pieces=301)
    pieces = packed_df.collect()
    assert check_packing_invariants(pieces, rows, 100, 2) > 0.9
    shard_counts = Counter(
        piece.bin_id >> 32 for piece in pieces if piece.source == "hot"
    )
    assert sorted(shard_counts.values()) == [100] * 7 + [101] * 3

    expected = collect_sorted_rows(packed_df)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        assert (
            collect_sorted_rows(pack_documents(docs_df, capacity=100, shard_pieces=301))
            == expected
        )


def test_packed_sequences_decode_to_expected_text(spark):
    vocabulary = load_vocabulary()
    docs_df = documents(spark, enumerate(["one two three four five", "a b c", None]))
    encoded_df = encode_documents(docs_df, vocabulary)
    pieces_df = pack_documents(
        encoded_df.selectExpr("*", "doc_id AS source", "doc_id AS cluster"), 4
    )
    sequences_df = decode_documents(
        build_packed_sequences(pieces_df, encoded_df), vocabulary
    )
    expected = [(b"a b c five", [0, 3]), (b"one two three four", [0])]
    assert (
        collect_sorted_rows(sequences_df.select("decoded", "piece_starts")) == expected
    )
