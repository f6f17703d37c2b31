"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tapeworks.llm.factorization import sigmoid
from tapeworks.llm.pii.boosting import BoostedTrees
from tapeworks.llm.pii.detector import (
    Detector,
    fit_platt_scaling,
    find_min_cost_threshold,
    redact_documents,
)
from tapeworks.llm.pii.examples import generate_annotated_sentences
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.samples import EDGE_CASE_ROWS, documents, with_conflicting_columns


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    weighted_digits = (
        digit * (1 + position % 2)
        for position, digit in enumerate(reversed(extract_digits(value)))
    )
    return (
        13 <= len(extract_digits(value)) <= 19
        and sum(sum(divmod(weighted_digit, 10)) for weighted_digit in weighted_digits)
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}

EXPECTED_REDACTIONS = {
    "😀 write to ann@example.org.\ufeff or 10.0.0.1\ufeff!": "😀 write to [EMAIL].\ufeff or [IP]\ufeff!",
    "+1 4111 1111 1111 1111": "+1 [CARD]",
    "both +4222222222222 at once": "both [PHONE] at once",
    "Please call (212) 555-0187 today": "Please call [PHONE] today",
    "phone 2125550187 but order 2125550188": "phone [PHONE] but order 2125550188",
    "She was born on 12/03/1984.": "She was born on [BIRTH_DATE].",
    "mail ann [at] example [dot] org now": "mail [EMAIL] now",
    "IBAN: DE89 3704 0044 0532 0130 00, thanks": "IBAN: [IBAN], thanks",
    'token = "9f14a7029c8514dfe98aba92898d323168e199da"': 'token = "[SECRET]"',
}
NON_PII_TEXTS = [
    "commit 9f14a7029c8514dfe98aba92898d323168e199da",
    "It was published on 12/03/1984 at 10:30:15 under the License, Version 2.0.",
    "Author: Somebody. Keywords: markets. Secretary: Another",
    "Note: something else entirely, for 1 250 000 people at 300.1.2.3",
]


@pytest.fixture(scope="module")
def detector(spark):
    return Detector.default(spark)


def detect_high_confidence_spans(detector, docs_df):
    detections = docs_df.select("doc_id", detector.spans(col("text"))).collect()
    return [
        sorted(span[:3] for span in spans if span.certain)
        for _, spans in sorted(detections)
    ]


def test_high_confidence_spans_match_reference_rules(spark, detector):
    rng = Random(1)
    fragments = [
        *"a.@+-_ (é😀\n",
        "1.2",
        "255",
        "256.",
        "007",
        "b@c.d",
        "4111 1111 1111 1111",
        "+49 30 1234",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f+g@h.i",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "0000001.2.3.4",
        "1.2.3.4, " * 600,
    ]
    expected = [
        sorted(
            (kind, *match.span())
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        )
        for text in texts
    ]
    assert {span[0] for spans in expected for span in spans} == set(REFERENCE_RULES)
    assert (
        detect_high_confidence_spans(detector, documents(spark, enumerate(texts)))
        == expected
    )


def test_long_repetitive_inputs_avoid_overflow_and_quadratic_time(spark, detector):
    long_inputs = [
        "7" * 200_000,
        "a" * 200_000,
        "a@" + "b." * 100_000,
        "+1" + " " * 200_000,
        "a-" * 100_000,
    ]
    spans = detect_high_confidence_spans(
        detector, documents(spark, enumerate(f"{text}, x@y.z" for text in long_inputs))
    )
    assert [len(doc_spans) for doc_spans in spans] == [1, 1, 2, 1, 1]


def test_redaction_depends_on_context(spark, detector, capsys):
    rows = [*EDGE_CASE_ROWS, *enumerate([*EXPECTED_REDACTIONS, *NON_PII_TEXTS])]
    docs_df = with_conflicting_columns(documents(spark, rows)).withColumn(
        "n_chars", lit(0)
    )
    redacted_df = redact_documents(docs_df, detector)
    assert redacted_df.dtypes == docs_df.dtypes
    expected_texts = [
        (doc_id, EXPECTED_REDACTIONS.get(text, text)) for doc_id, text in rows
    ]
    expected = [
        (doc_id, text, None if text is None else len(text))
        for doc_id, text in expected_texts
    ]
    assert_same_rows(
        collect_sorted_rows(redacted_df.select("doc_id", "text", "n_chars")), expected
    )
    redacted_df.explain()
    assert not re.search("Exchange|Python|InArrow|Pandas", capsys.readouterr().out)


def test_detected_spans_match_annotations_on_held_out_sentences(spark, detector):
    sentences_df = generate_annotated_sentences(spark, 600, seed=1).select(
        "spans", detector.spans(col("text"))
    )
    is_correct = [
        [span[:3] for span in predicted] == annotated
        for annotated, predicted in sentences_df.collect()
    ]
    assert np.mean(is_correct) > 0.95


def test_boosted_trees_learn_interaction_and_spark_margins_match_numpy(spark):
    features = np.random.default_rng(2).integers(0, 100, (500, 3))
    labels = (features[:, 0] > 30) != (features[:, 1] > 50)
    trees = BoostedTrees.fit(features[:400], labels[:400], rounds=20, depth=3)
    assert np.mean((trees.margins(features[400:]) > 0) == labels[400:]) > 0.95
    features_df = spark.createDataFrame(pa.table({"vector": features.tolist()}))
    margins = [
        row[0] for row in features_df.select(trees.margin(col("vector"))).collect()
    ]
    assert margins == pytest.approx(trees.margins(features))


def test_platt_scaling_recovers_parameters_and_false_negative_cost_lowers_threshold():
    rng = np.random.default_rng(3)
    margins = rng.normal(0, 4, 20_000)
    probabilities = sigmoid(0.5 * margins - 1)
    labels = rng.random(len(margins)) < probabilities
    assert fit_platt_scaling(margins, labels) == pytest.approx((0.5, -1), abs=0.05)
    thresholds = [
        find_min_cost_threshold(probabilities, labels, cost) for cost in (1, 9)
    ]
    assert thresholds == pytest.approx([0.5, 0.1], abs=0.06)
