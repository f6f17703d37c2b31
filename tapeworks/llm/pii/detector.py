"""Classify candidate PII spans with a calibrated model and redact the detected spans."""

from codecs import BOM_UTF32_BE
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    create_map,
    decode,
    element_at,
    encode,
    exists,
    exp,
    explode,
    greatest,
    length,
    lit,
    make_valid_utf8,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tapeworks.llm.factorization import sigmoid
from tapeworks.llm.pii.boosting import BoostedTrees
from tapeworks.llm.pii.candidates import PII_TYPES, generate_candidates
from tapeworks.llm.pii.examples import generate_annotated_sentences
from tapeworks.llm.pii.features import feature_vector
from tapeworks.llm.pii.lists import bind_once, prefix_scan

MAX_CANDIDATES = 200_000

# Cost of a false negative (leaked PII) relative to a false positive (unnecessary redaction).
LEAK_COST = 2.0

_CALIBRATION_SPLIT_MODULUS = 4


@dataclass(frozen=True)
class Detector:
    """Boosted-tree PII classifier with Platt scaling and a decision threshold per PII type."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        annotated_df: DataFrame,
        leak_cost: float = LEAK_COST,
        max_candidates: int = MAX_CANDIDATES,
    ) -> "Detector":
        """Train on rows of ``text`` and ground-truth ``spans`` (``kind``, ``start``, ``end``).

        Samples up to ``max_candidates`` candidates by hash. Candidates from a quarter of the texts
        are held out of tree training and used for calibration and threshold selection.
        """
        candidate = col("candidate")
        is_positive = exists(
            "spans", lambda span: _normalize_span(span) == _normalize_span(candidate)
        )
        sample = (
            annotated_df.select(
                "text",
                "spans",
                explode(generate_candidates(col("text"))).alias("candidate"),
            )
            .filter(~candidate["certain"])
            .select(
                feature_vector(candidate),
                coalesce(is_positive, lit(False)),
                candidate["kind"],
                xxhash64("text") % _CALIBRATION_SPLIT_MODULUS == 0,
                xxhash64(candidate).alias("draw"),
            )
            .orderBy("draw")
            .limit(max_candidates)
            .collect()
        )
        if len({row[1] for row in sample}) < 2:
            raise ValueError(
                "the annotated texts must give both true and false candidates"
            )
        vectors, labels, kinds, is_holdout, _ = map(np.array, zip(*sample))

        trees = BoostedTrees.fit(vectors[~is_holdout], labels[~is_holdout])
        margins, labels, kinds = (
            trees.margins(vectors[is_holdout]),
            labels[is_holdout],
            kinds[is_holdout],
        )
        slope, intercept = fit_platt_scaling(margins, labels)
        probs = sigmoid(slope * margins + intercept)
        thresholds = {
            kind: find_min_cost_threshold(
                probs[kinds == kind], labels[kinds == kind], leak_cost
            )
            for kind in PII_TYPES
        }
        return cls(trees, slope, intercept, thresholds)

    @classmethod
    def default(cls, spark: SparkSession) -> "Detector":
        """Return a detector trained on the built-in synthetic sentences."""
        return cls.fit(generate_annotated_sentences(spark))

    def spans(self, text: Column) -> Column:
        """Return the PII spans in ``text``, sorted by start. Null or empty text has no spans.

        Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, a
        ``probability`` and a ``certain`` flag. Spans flagged ``certain`` are always kept, even if
        they overlap. Any other span is kept if it meets the threshold for its type and is not
        contained in an earlier span.
        """
        thresholds = create_map(*map(lit, chain(*self.thresholds.items())))

        def score_candidate(candidate: Column) -> Column:
            log_odds = (
                self.slope * self.trees.margin(feature_vector(candidate))
                + self.intercept
            )
            prob = when(candidate["certain"], 1.0).otherwise(1 / (1 + exp(-log_odds)))
            fields = (
                candidate[name].alias(name)
                for name in ("kind", "start", "end", "certain")
            )
            return struct(*fields, prob.alias("probability"))

        def add_sort_keys(span: Column) -> Column:
            sort_keys = (
                span["start"],
                -span["end"],
                ~span["certain"],
                -span["probability"],
            )
            return struct(*sort_keys, span.alias("span"))

        def drop_nested_spans(spans: Column) -> Column:
            def null_if_nested(span: Column, prev_max_end: Column) -> Column:
                return when(span["certain"] | (span["end"] > prev_max_end), span)

            return array_compact(
                zip_with(spans, _running_max_end(spans), null_if_nested)
            )

        detected = F.filter(
            transform(generate_candidates(text), score_candidate),
            lambda span: span["probability"] >= thresholds[span["kind"]],
        )
        return bind_once(
            sort_array(transform(detected, add_sort_keys))["span"], drop_nested_spans
        )


def redact_documents(docs: DataFrame, detector: Detector) -> DataFrame:
    """Redact PII in the ``text`` column of ``docs``.

    No rows are dropped, and detection depends only on each row's text. Null text remains null. The
    ``n_chars`` column, if present, is updated to the redacted length.
    """
    text = col("text")
    redacted = docs.withColumn("text", redact(text, detector.spans(text)))
    if "n_chars" in docs.columns:
        return redacted.withColumn(
            "n_chars", length(text).cast(docs.schema["n_chars"].dataType)
        )
    return redacted


def redact(text: Column, spans: Column) -> Column:
    """Replace ``spans``, which must be sorted by start, with tags such as ``[EMAIL]``.

    Overlapping spans share one tag. The text is sliced as UTF-32, whose fixed width allows
    constant-time indexing by code point.
    """

    def replace_spans(spans: Column, utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = substring(utf32, 4 * start + 1, 4 * (end - start))
            # The decoder strips a leading BOM, so prepend one to preserve any BOM in the text.
            return decode(concat(lit(BOM_UTF32_BE), segment), "UTF-32")

        def render_prefix_and_tag(span: Column, index: Column) -> Column:
            tag = concat(lit("["), upper(span["kind"]), lit("]"))
            prefix = slice_text(max_ends[index], span["start"])
            return when(span["start"] >= max_ends[index], concat(prefix, tag))

        suffix = slice_text(element_at(max_ends, -1), shiftright(length(utf32), 2))
        return concat(array_join(transform(spans, render_prefix_and_tag), ""), suffix)

    def apply_redaction(spans: Column) -> Column:
        utf32 = encode(make_valid_utf8(text), "UTF-32")
        inputs = struct(utf32.alias("wide"), _running_max_end(spans).alias("covered"))
        redacted = bind_once(
            inputs, lambda bound: replace_spans(spans, bound["wide"], bound["covered"])
        )
        return when(size(spans) > 0, redacted).otherwise(text)

    return bind_once(spans, apply_redaction)


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression of ``labels`` on ``margins`` and return its slope and intercept.

    Targets are smoothed away from 0 and 1 so the fit stays finite when the classes are separable.
    """
    positives = np.count_nonzero(labels)
    targets = np.where(
        labels, 1 - 1 / (positives + 2), 1 / (len(labels) - positives + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    for _ in range(100):
        probs = sigmoid(design @ coefs)
        hessian = design.T @ (design * (probs * (1 - probs))[:, None])
        coefs += np.linalg.solve(hessian + np.eye(2), design.T @ (targets - probs))
    return float(coefs[0]), float(coefs[1])


def find_min_cost_threshold(
    probs: np.ndarray, labels: np.ndarray, leak_cost: float
) -> float:
    """Return the lowest-cost threshold, breaking ties by distance to the Bayes-optimal one."""
    bayes_threshold = 1 / (1 + leak_cost)

    def cost(threshold: float) -> tuple[float, float]:
        predictions = probs >= threshold
        error_cost = leak_cost * np.sum(labels & ~predictions) + np.sum(
            ~labels & predictions
        )
        return error_cost, abs(threshold - bayes_threshold)

    return min([bayes_threshold, *(step / 20 for step in range(1, 20))], key=cost)


def _normalize_span(span: Column) -> Column:
    return struct(span["kind"], span["start"].cast("long"), span["end"].cast("long"))


def _running_max_end(spans: Column) -> Column:
    """Return the maximum ``end`` of the spans preceding each span, then the overall maximum."""
    return array_prepend(prefix_scan(spans["end"], greatest), 0)
