"""End-to-end tests for the corpus jobs and pipeline. The injected texts are synthetic."""

from random import Random

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tapeworks.llm import jobs
from tapeworks.plans.statements import get_job_sql
from tests.builders import make_arrow_table
from tests.comparison import assert_same_table, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint, key string"
)

ALL_EDGE_CASE_IDS = [None, None, -5, -5, -5, -4, -3, -2, -1]
EXPECTED_EDGE_CASE_IDS = {
    "quality": ALL_EDGE_CASE_IDS,
    "exact_dedup": [None, -5, -5, -4, -3, -1],
    "simhash_dedup": [None, -5, -5, -4, -3],
    "pii": ALL_EDGE_CASE_IDS,
    "packing": ALL_EDGE_CASE_IDS,
}


def test_exact_dedup_job_matches_reference_sql(spark, capture):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{capture}/documents.parquet").create_view("documents")
        expected = connection.sql(get_job_sql(jobs.exact_copies)).to_arrow_table()
    assert_same_table(jobs.exact_copies(spark, capture), expected)


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        jobs.bpe_round_trip,
        jobs.embedding_groups,
        jobs.toxicity_scores,
    ],
)
def test_empty_corpus_returns_empty_result(spark, capture, tmp_path, job):
    """The pipeline case covers empty input for the other six document operators."""
    for table in ("documents", "labels", "embeddings"):
        schema = pq.read_schema(f"{capture}/{table}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{table}.parquet")
    assert job(spark, str(tmp_path)).collect() == []


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rng = Random(11)
    texts = dict(enumerate(generate_text(rng, 400) for _ in range(40)))
    texts |= {40: texts[0].upper(), 41: texts[1], 42: f"{texts[2]} anda"}
    texts[3] += " anda@example.org"
    edge_cases = [
        *(row for row in EDGE_CASE_ROWS if row[0] != -4),
        (4, texts[4]),
        (None, generate_text(rng, 400)),
    ]
    rows = [
        (doc_id, text, None, None, 0, "extra")
        for doc_id, text in [*texts.items(), *edge_cases]
    ]
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, rows), tmp_path / "documents.parquet"
    )
    labels = [(doc_id, 1) for doc_id in range(10, 40)] + [(40, 0), (5, None)]
    pq.write_table(
        make_arrow_table("doc_id bigint, quality int", labels),
        tmp_path / "labels.parquet",
    )

    packed_df = corpus_pipeline.run(spark, str(tmp_path), out=str(tmp_path))
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}") for name, _ in corpus_pipeline.STAGES
    ]
    assert all(
        df.columns == make_arrow_table(DOCUMENTS_SCHEMA, []).column_names
        for df in stage_dfs[:-1]
    )
    ids = [
        [row[0] for row in collect_sorted_rows(df.select("doc_id"))] for df in stage_dfs
    ]
    assert ids[0] == [None, 0, 1, 2, 3, 4, *range(4, 40), 41, 42]
    assert ids[1] == [None, 0, *range(2, 40), 41, 42]
    assert ids[2] == ids[3] == ids[4] == ids[1][:-1]
    assert stage_dfs[3].filter("doc_id = 3").first().text.endswith(" [EMAIL]")
    assert (
        packed_df.filter("n_tokens > 400 AND bin_offset + n_tokens <= 2048").count()
        == 41
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, stage):
    pq.write_table(
        make_arrow_table("doc_id bigint, quality int", []), tmp_path / "labels.parquet"
    )
    null_columns = (
        "string(null) AS lang",
        "string(null) AS source",
        "bigint(null) AS n_chars",
    )
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS).selectExpr("*", *null_columns)
    )
    result_df = stage(spark, docs_df, str(tmp_path))
    if name == "packing":
        result_df = result_df.filter("piece = 0")
    else:
        assert result_df.dtypes == docs_df.dtypes
    assert [
        row[0] for row in collect_sorted_rows(result_df.select("doc_id"))
    ] == EXPECTED_EDGE_CASE_IDS[name]
