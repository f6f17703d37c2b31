"""Tests for exact deduplication."""

from random import Random

import pytest
from pyspark.sql.functions import lit

from tapeworks.llm.exact_dedup import (
    BASE,
    MODULUS,
    drop_exact_duplicates,
    find_exact_duplicates,
    compute_fingerprints,
)
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    with_conflicting_columns,
)

REPORT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def brute_force_exact_dedup(rows):
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        yield doc_id, keep_id, len(group_ids), doc_id == keep_id


def test_groups_edge_case_rows_by_exact_text(spark):
    near_duplicates = ["Said twice", "said twice ", "said twice\0", "é", "e\u0301"]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([LONG_TEXT, LONG_TEXT[:-1] + "?", *near_duplicates]),
    ]
    report_df = find_exact_duplicates(with_conflicting_columns(documents(spark, rows)))
    assert_same_rows(
        collect_sorted_rows(report_df.select(*REPORT_COLUMNS)),
        list(brute_force_exact_dedup(rows)),
    )


@pytest.mark.parametrize("chunk_bytes", [1, 7, 1000])
def test_chunk_hashes_combine_into_full_text_fingerprint(spark, chunk_bytes):
    text = "chunks may end inside 😀 or é" * 3
    expected = (
        sum(byte * BASE**position for position, byte in enumerate(text.encode()))
        % MODULUS
    )
    fingerprints_df = compute_fingerprints(
        documents(spark, [(1, text)] * 3), chunk_bytes
    )
    assert collect_sorted_rows(fingerprints_df.select("fingerprint", "repeats")) == [
        (expected, 3)
    ]


@pytest.mark.parametrize(
    "sizes", [{"chunk_bytes": 0}, {"chunk_bytes": 1 << 25}, {"modulus": 1 << 63}]
)
def test_rejects_out_of_range_chunk_size_and_modulus(spark, sizes):
    with pytest.raises(ValueError, match="must be from"):
        compute_fingerprints(documents(spark, [(1, "text")]), **sizes)


def test_fingerprint_collisions_do_not_merge_distinct_documents(spark):
    rng = Random(1)
    rows = [(i % 280, "".join(rng.choices("ab", k=7))) for i in range(300)]
    report_df = find_exact_duplicates(documents(spark, rows), chunk_bytes=2, modulus=5)
    assert_same_rows(
        collect_sorted_rows(report_df.select(*REPORT_COLUMNS)),
        list(brute_force_exact_dedup(rows)),
    )


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    deduped_df = drop_exact_duplicates(
        docs_df.union(docs_df.withColumn("key", lit("another")))
    )
    assert deduped_df.columns == docs_df.columns
    expected = [(doc_id, "another") for doc_id in (None, -5, -5, -4, -3, -1)]
    assert collect_sorted_rows(deduped_df.select("doc_id", "key")) == expected
