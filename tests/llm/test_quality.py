"""Tests for the Kneser-Ney model and quality filter. Low-quality samples are synthetic."""

import math
from collections import Counter, defaultdict
from functools import cache
from random import Random

import pytest

from tapeworks.llm.kneser_ney import AGAIN, END, START, KneserNey, estimate_discounts
from tapeworks.llm.quality import classify_quality
from tests.builders import make_df
from tests.comparison import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

NGRAM_ORDER = 4


def extract_reference_ngrams(text):
    words = (text or "").encode().split(b" ")
    separators = [
        AGAIN if words[n] == words[n + 1] else ord(" ") for n in range(len(words) - 2)
    ]
    separators = [*separators, ord(" "), END][-len(words) :]
    symbols = bytes([START] * (NGRAM_ORDER - 1)) + b"".join(
        word + bytes([sep]) for word, sep in zip(words, separators)
    )
    return [
        symbols[start : start + NGRAM_ORDER]
        for start in range(len(symbols) - NGRAM_ORDER + 1)
    ]


def build_reference_model(texts):
    """Return a pure-Python probability function using the standard Kneser-Ney recursion."""
    counts = Counter(
        ngram for text in texts for ngram in extract_reference_ngrams(text)
    )
    counts_by_context = defaultdict(dict)
    discounts = {}
    for order in range(NGRAM_ORDER, 0, -1):
        for ngram, count in counts.items():
            counts_by_context[ngram[:-1]][ngram[-1]] = count
        counts_of_counts = Counter(counts.values())
        discounts[order] = 0, *estimate_discounts(
            *(counts_of_counts[freq] for freq in (1, 2, 3, 4))
        )
        counts = Counter(ngram[1:] for ngram in counts)

    @cache
    def probability(ngram):
        if not ngram:
            return 1 / 256
        symbol_counts = counts_by_context[ngram[:-1]]
        discount = discounts[len(ngram)]
        if not symbol_counts:
            return probability(ngram[1:])
        count = symbol_counts.get(ngram[-1], 0)
        backoff_mass = sum(discount[min(freq, 3)] for freq in symbol_counts.values())
        return (
            count - discount[min(count, 3)] + backoff_mass * probability(ngram[1:])
        ) / sum(symbol_counts.values())

    return probability


@pytest.fixture(scope="module")
def trusted():
    rng = Random(4)
    return [generate_text(rng, 25) for _ in range(12)] + [
        "",
        "x",
        "so so so far  apart",
    ]


@pytest.fixture(scope="module")
def model(spark, trusted):
    return KneserNey.fit(documents(spark, enumerate(trusted)), NGRAM_ORDER)


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts(100, 50, 20, 10) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        estimate_discounts(3, 0, 1, 1)
        == estimate_discounts(1, 1, 50, 1)
        == (0.5, 1.0, 1.5)
    )


def test_perplexities_match_reference_model(spark, trusted, model):
    texts = (
        [text for _, text in EDGE_CASE_ROWS]
        + trusted
        + ["so so so so ", "so ", generate_text(Random(5))]
    )
    probability = build_reference_model(trusted)

    def compute_perplexity(ngrams):
        return math.exp(
            -sum(math.log(probability(ngram)) for ngram in ngrams) / len(ngrams)
        )

    actual = collect_sorted_rows(
        model.perplexities(documents(spark, enumerate(texts)), broadcast_terms=100)
    )
    expected = [compute_perplexity(extract_reference_ngrams(text)) for text in texts]
    assert [row[1] for row in actual] == pytest.approx(expected, rel=1e-6)


def test_probabilities_sum_to_one_for_each_context(spark, model):
    contexts = [
        int.from_bytes(context)
        for context in (b"ber", b"?an", b"???", bytes([START] * 3))
    ]
    ngrams = [
        (context, context * 256 + symbol)
        for context in contexts
        for symbol in range(256)
    ]
    scored_df = model.probabilities(
        make_df(spark, "before bigint, term bigint", ngrams)
    )
    assert [
        row[1]
        for row in collect_sorted_rows(scored_df.groupBy("before").sum("probability"))
    ] == pytest.approx([1] * 4)


def test_rejects_low_quality_documents_using_per_language_thresholds(spark):
    rng = Random(6)
    syllables_by_lang = {
        "plain": "an ber co da",
        "varied": "k z r t i o u e w y p s",
        None: "an ber co da",
    }
    clean = [
        (lang, generate_text(rng, syllables=syllables))
        for lang, syllables in 80 * list(syllables_by_lang.items())
    ]
    text = generate_text(rng, syllables=syllables_by_lang["plain"])
    low_quality = [
        text.upper(),
        text.replace(" ", "### "),
        "anber " * 60,
        generate_text(rng, 60, syllables_by_lang["varied"]),
    ]
    unlabelled = [("new", generate_text(rng, syllables="qu xi vo")) for _ in range(5)]
    rows = [
        (n, *row)
        for n, row in enumerate(
            [*clean, *unlabelled, *(("plain", sample) for sample in low_quality)]
        )
    ]
    rows += [(doc_id, "plain", edge_case) for doc_id, edge_case in EDGE_CASE_ROWS]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id bigint, lang string, text string", rows)
    )
    trusted_ids = make_df(spark, "doc_id bigint", zip([*range(180), 0, None]))

    decisions = classify_quality(docs.coalesce(2), trusted_ids).collect()
    assert len(decisions) == len(rows)
    assert {row.doc_id for row in decisions if row.kept} == set(range(245))
    thresholds = {row.lang: row.max_perplexity for row in decisions}
    assert thresholds["varied"] > 3 * thresholds["plain"]
