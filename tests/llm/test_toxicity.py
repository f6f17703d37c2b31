"""Tests for the toxicity model. The insults and group names are synthetic."""

from random import Random

import numpy as np
import pytest

from tapeworks.llm import jobs
from tapeworks.llm.corpus import Corpus
from tapeworks.llm.factorization import FactorizationMachine, SparseRows
from tapeworks.llm.toxicity import fit_toxicity, score_toxicity
from tests.builders import make_df
from tests.comparison import collect_sorted_rows
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_factorization_machine_sums_all_pairwise_interactions():
    rng = np.random.default_rng(1)
    model = FactorizationMachine(6, rank=3)
    model.bias[:], model.weights[:] = 0.5, rng.normal(size=6)
    model.factors[:] = rng.normal(size=(6, 3))
    dense = rng.normal(size=(4, 6)) * (rng.random((4, 6)) < [[0.8], [0], [0.5], [1]])
    row_offsets = np.append(0, np.count_nonzero(dense, axis=1).cumsum())
    interactions = np.triu(model.factors @ model.factors.T, 1)
    expected = (
        0.5
        + dense @ model.weights
        + np.einsum("ri,ij,rj->r", dense, interactions, dense)
    )
    rows = SparseRows(dense.nonzero()[1], dense[dense != 0], row_offsets)
    assert model.log_odds(rows) == pytest.approx(expected, abs=1e-5)


def test_learns_interactions_that_linear_model_misses(spark):
    """Each insult is toxic for only one group, so no single word predicts the label."""
    rng, texts, labels = Random(7), [], []
    for _ in range(2400):
        insult, group = rng.randrange(2), rng.randrange(2)
        words = (
            generate_text(rng, 3),
            ("grub", "snik")[insult],
            generate_text(rng, 2),
            ("zorb", "quil")[group],
        )
        texts.append(" ".join(words))
        labels.append(int(insult == group))
    docs = documents(spark, enumerate(texts))
    train_labels_df = make_df(spark, LABELS_SCHEMA, enumerate(labels[:2000]))

    def compute_held_out_accuracy(rank):
        scores = collect_sorted_rows(
            score_toxicity(docs, fit_toxicity(docs, train_labels_df, rank))
        )[2000:]
        return np.mean([(score >= 0.5) == labels[doc_id] for doc_id, score in scores])

    assert compute_held_out_accuracy(rank=8) > 0.95
    assert compute_held_out_accuracy(rank=0) < 0.65


def test_scores_edge_cases_and_detects_toxicity_in_long_text(spark):
    rng = Random(8)
    rows = [
        (n, generate_text(rng) + " Grubs! snik" * (n % 10 == 0)) for n in range(600)
    ]
    labels = [(n, int(n % 10 == 0)) for n in range(600)] + [
        (0, 0),
        (None, 1),
        (-1, None),
        (-2, 0),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, *EDGE_CASE_ROWS, (600, f"{LONG_TEXT} grubby SNIK")])
    )
    model = fit_toxicity(
        docs,
        with_conflicting_columns(make_df(spark, LABELS_SCHEMA, labels)),
        sample_terms=60_000,
    )
    scores = collect_sorted_rows(score_toxicity(docs, model))
    assert len(scores) == 601 + len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert [doc_id for doc_id, score in scores if score >= 0.3] == list(
        range(0, 601, 10)
    )


def test_predicts_held_out_labels_without_leakage(spark, capture, monkeypatch):
    labels_df = Corpus(spark, capture).labels()
    true_labels = dict(collect_sorted_rows(labels_df.select("doc_id", "toxic")))
    scored = collect_sorted_rows(jobs.toxicity_scores(spark, capture))
    held_out = [
        (true_labels[n], predicted)
        for n, is_held_out, _, predicted in scored
        if is_held_out and n in true_labels
    ]
    true_positives = held_out.count((1, 1))
    errors = sum(label != predicted for label, predicted in held_out)
    assert 2 * true_positives / (2 * true_positives + errors) > 0.7

    flipped_df = labels_df.selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic) AS toxic"
    )
    monkeypatch.setattr(Corpus, "labels", lambda _: flipped_df)
    assert collect_sorted_rows(jobs.toxicity_scores(spark, capture)) == scored
