"""Tests for lookup joins that exceed the broadcast threshold."""

import pytest

from tapeworks.llm import lookups
from tapeworks.llm.exact_dedup import drop_exact_duplicates
from tests.comparison import collect_sorted_rows
from tests.llm.samples import EDGE_CASE_ROWS, documents


@pytest.fixture(autouse=True)
def many_ids(monkeypatch):
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", 0)


@pytest.fixture
def tables(spark):
    docs_df = spark.range(5000, numPartitions=2).selectExpr(
        "nullif(id, 7) AS doc_id", "'a' AS text"
    )
    return docs_df, spark.range(0, 9000, 3, 2).selectExpr(
        "int(nullif(id, 3)) AS doc_id"
    )


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_shuffled_lookup_join_matches_plain_join(tables, capsys, how):
    docs_df, ids_df = tables
    joined_df = lookups.join_lookup(docs_df, ids_df, "doc_id", how)
    joined_df.explain()
    assert "ShuffledHashJoin" in capsys.readouterr().out
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        docs_df.join(ids_df, "doc_id", how)
    )


def test_bloom_filter_has_few_false_positives(tables):
    candidate_count = (
        lookups._with_bloom_filter_flag(*tables, "doc_id", 3000)
        .filter("_may_match")
        .count()
    )
    assert 1666 <= candidate_count < 1720


def test_drops_exact_duplicates_above_broadcast_threshold(spark):
    deduped_df = drop_exact_duplicates(documents(spark, EDGE_CASE_ROWS * 2))
    assert [row[0] for row in collect_sorted_rows(deduped_df)] == [
        None,
        -5,
        -5,
        -4,
        -3,
        -1,
    ]
