"""Tests for SimHash near-deduplication, bucket tiling and connected components."""

import re
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from tapeworks.llm import simhash
from tapeworks.llm.components import connected_components
from tapeworks.llm.tiles import partition_into_tiles
from tapeworks.session import session_settings
from tests.builders import make_df
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    find_connected_components,
    generate_text,
    with_conflicting_columns,
)


def plain_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[n : n + 4]).encode(), 42) for n in starts
    ]
    hash_counts = Counter(hashes)
    bit_counts = [
        sum(n for value, n in hash_counts.items() if value >> bit & 1)
        for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def group_by_hamming_distance(fingerprints, max_distance=4):
    pairs = combinations(set(fingerprints), 2)
    return find_connected_components(
        fingerprints,
        ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance),
    )


def generate_near_duplicates(rng):
    words = generate_text(rng, 400).split()
    for _ in range(8):
        words[rng.randrange(400)] = "changed"
        yield " ".join(words)


def test_shingles_span_long_words_and_whitespace_runs(spark):
    word, gap = "É" * 40_000, "\n" * 140_000
    texts = [
        f"a {word} b {word} c d",
        f"a b{gap}c{gap}d e",
        f"a{gap}B",
        f"a b c d{gap}",
        gap,
    ]
    texts += [f"{'x' * length} b c d e" for length in range(65_533, 65_538)]
    fingerprints_df = simhash.compute_simhashes(
        documents(spark, enumerate(texts))
    ).select("doc_id", "fingerprint")
    assert [fp % 2**64 for _, fp in collect_sorted_rows(fingerprints_df)] == list(
        map(plain_simhash, texts)
    )


def test_duplicate_groups_match_brute_force_comparison(spark):
    rng = Random(2)
    texts = [text for _ in range(5) for text in generate_near_duplicates(rng)]
    texts += ["SAID\x0b\rTwice", "said\xa0twice", "É a b c d", "é a b c d", "a\x1cb"]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    fingerprints = [plain_simhash(text) for _, text in rows]
    groups = group_by_hamming_distance(fingerprints)
    assert max(map(len, groups.values())) > 2

    def get_min_doc_id(fp):
        ids = [
            row[0]
            for row, other_fp in zip(rows, fingerprints)
            if other_fp in groups[fp]
        ]
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    docs = with_conflicting_columns(documents(spark, rows))
    actual = collect_sorted_rows(
        simhash.find_near_duplicates(docs).select(
            "doc_id", "fingerprint", "component_id"
        )
    )
    expected = [(row[0], fp, get_min_doc_id(fp)) for row, fp in zip(rows, fingerprints)]
    assert_same_rows(
        [(doc_id, fp % 2**64, component_id) for doc_id, fp, component_id in actual],
        expected,
    )

    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected_ids = [
        (get_min_doc_id(fp),) for fp in {min(group) for group in groups.values()}
    ]
    assert_same_rows(
        collect_sorted_rows(deduplicated_df.select("doc_id")), expected_ids
    )


@pytest.mark.parametrize(
    ("distance", "blocks", "strip_rows"), [(4, 5, 4096), (4, 7, 5), (1, 2, 9)]
)
def test_similarity_edges_yield_exact_groups_for_any_block_count_and_strip_size(
    spark, distance, blocks, strip_rows
):
    rng, fingerprints = Random(3), set()
    for _ in range(10):
        value = rng.getrandbits(64)
        for _ in range(30):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            fingerprints.add(value)
    signed = np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    nodes = make_df(spark, "node bigint", zip(signed))
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        edges = simhash.find_similarity_edges(
            nodes, distance, blocks, strip_rows
        ).collect()
    assert find_connected_components(signed, edges) == group_by_hamming_distance(
        signed, distance
    )


def test_block_count_grows_with_corpus_size():
    assert [
        simhash.choose_block_count(10**power, 4) for power in (0, 6, 8, 10, 12)
    ] == [5, 5, 6, 7, 8]


def test_skewed_bucket_splits_into_small_tiles_covering_each_pair_once(spark):
    entries = spark.range(200).selectExpr("0L AS bucket", "id AS node")
    tiles = defaultdict(list)
    for row in partition_into_tiles(entries, 20).collect():
        tiles[row.tile].append(row)
    assert max(map(len, tiles.values())) < 70
    pairs = (pair for rows in tiles.values() for pair in combinations(rows, 2))
    candidate_pairs = [
        sorted((a.node, b.node)) for a, b in pairs if a.side + b.side == 0
    ]
    assert sorted(candidate_pairs) == [
        list(pair) for pair in combinations(range(200), 2)
    ]


def test_chain_and_star_graphs_each_form_one_component(spark):
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(300, n) for n in range(100, 200)]
        + [(500, 500)]
    )
    members = defaultdict(set)
    for node, component_id in collect_sorted_rows(
        connected_components(make_df(spark, "node bigint, other bigint", edges))
    ):
        members[component_id].add(node)
    assert sorted(members.values(), key=min) == [
        set(range(41)),
        {300, *range(100, 200)},
    ]
