"""Score texts for toxicity with a factorization machine over hashed terms.

A linear model cannot capture that a harsh word and a group name are harmless separately but toxic
together; the factorization machine's pairwise interactions can. A text's terms are its distinct
lowercase words and their prefixes, which let inflections of a word share features. A prefix shared
by several words in the same text adds one extra term.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, xxhash64

from tapeworks.llm.arrays import (
    to_binary_array,
    blocks,
    lengths_to_offsets,
    flatten_bytes,
    offsets_to_segment_ids,
)
from tapeworks.llm.characters import LETTER, NUMBER, classify_bytes, character_classes
from tapeworks.llm.factorization import RANK, FactorizationMachine, SparseRows, sigmoid
from tapeworks.llm.lookups import join_lookup
from tapeworks.llm.rows import valid_utf8_text
from tapeworks.sources.scratch import materialize

HASH_BITS = 19
PREFIX_LENGTHS = (3, 4, 5, 6)
SAMPLE_TERMS = 4_000_000

_NUM_BUCKETS = 1 << HASH_BITS
_SAMPLING_RANGE = 1 << 40

# With this many terms, class differences of up to this many standard deviations occur by chance.
_SIGNIFICANCE_Z_SCORE = 2.5


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine and the ``salience`` weight of each hashed term."""

    salience: np.ndarray
    machine: FactorizationMachine

    def features(self, terms: pa.ListArray) -> SparseRows:
        """Build each text's features: an L2-normalized term vector plus per-term salience.

        This keeps a long text from diluting an insult or accumulating noise from its other words.
        """
        buckets = terms.flatten().to_numpy()
        lengths = terms.value_lengths().to_numpy()
        base_weights = np.repeat(lengths.astype(np.float32) ** -0.5, lengths)
        return SparseRows(
            buckets, self.salience[buckets] + base_weights, lengths_to_offsets(lengths)
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rank: int = RANK,
    sample_terms: int = SAMPLE_TERMS,
) -> ToxicityModel:
    """Fit a model on the ``docs`` whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Term counts use all labelled texts. The factorization machine is fitted on a stratified sample
    of whole texts, capped at roughly ``sample_terms`` terms, half per class. An id with conflicting
    labels counts as toxic, and null ids and labels are ignored. With no labels, every score is 0.5.
    """
    doc_labels = labels.filter("toxic IN (0, 1)").groupBy("doc_id")
    doc_labels = materialize(
        doc_labels.agg(F.max("toxic").cast("int").alias("label")), "toxic-labels"
    )
    examples = (
        join_lookup(
            docs.select("doc_id", valid_utf8_text().alias("text")), doc_labels, "doc_id"
        )
        .select(
            "label",
            pmod(xxhash64("doc_id", "text"), _SAMPLING_RANGE).alias("draw"),
            "text",
        )
        .mapInArrow(
            partial(_with_terms, classes=character_classes()),
            "label int, draw long, terms array<int>",
        )
    )
    examples = materialize(examples, "toxicity-examples")

    term_counts = examples.select("label", explode("terms").alias("term")).groupBy(
        "label", "term"
    )
    term_counts = term_counts.count().toArrow()
    counts = np.zeros((2, _NUM_BUCKETS))
    counts[term_counts["label"], term_counts["term"]] = term_counts["count"]
    model = ToxicityModel(
        _compute_salience(counts), FactorizationMachine(_NUM_BUCKETS, rank)
    )

    sample_fractions = np.minimum(
        1, sample_terms / 2 / np.maximum(1, counts.sum(axis=1))
    )
    is_sampled = (
        col("draw") < lit((sample_fractions * _SAMPLING_RANGE).tolist())[col("label")]
    )
    sample = examples.filter(is_sampled).toArrow().sort_by("draw")
    model.machine.fit(
        model.features(sample["terms"].combine_chunks()), sample["label"].to_numpy()
    )
    # Correct the log-odds shift caused by downsampling the classes at different rates.
    model.machine.bias += np.log(sample_fractions[0] / sample_fractions[1])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its ``text`` is toxic.

    Null or empty text is scored as a text with no words. Scores depend only on the text, so
    identical texts get identical scores.
    """
    texts = docs.select("doc_id", valid_utf8_text().alias("text"))
    return texts.mapInArrow(
        partial(_with_scores, model=model, classes=character_classes()),
        texts.drop("text").schema.add("score", "double"),
    )


def hash_terms(texts: pa.Array, classes: np.ndarray) -> pa.ListArray:
    """Return each text's distinct term buckets, always including bucket 0 so no list is empty."""
    words, text_indices = _tokenize_words(texts, classes)
    text_word_keys, _ = _count_values(text_indices << 32 | words.indices.to_numpy())
    buckets = _hash_words_to_buckets(words.dictionary)[:, text_word_keys & 0xFFFF_FFFF]

    # Each key packs a text index into the high bits and a bucket into the low bits.
    keys, counts = _count_values(
        ((text_word_keys >> 32) * _NUM_BUCKETS + buckets)[buckets > 0]
    )
    start_keys = np.arange(len(texts) + 1) * _NUM_BUCKETS
    keys, _ = _count_values(
        np.concatenate([start_keys[:-1], keys, keys[counts > 1] ^ (_NUM_BUCKETS - 1)])
    )
    return pa.ListArray.from_arrays(
        keys.searchsorted(start_keys), (keys % _NUM_BUCKETS).astype(np.int32)
    )


def _tokenize_words(
    texts: pa.Array, classes: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the lowercase alphanumeric words and the index of the text each one came from."""
    data, text_offsets = flatten_bytes(pc.utf8_lower(texts))
    byte_classes = classify_bytes(data, classes)
    in_word = (byte_classes == LETTER) | (byte_classes == NUMBER)
    is_boundary = np.diff(in_word, prepend=False, append=False)
    is_boundary[text_offsets] = True
    run_offsets = np.flatnonzero(is_boundary)
    is_word = in_word[run_offsets[:-1]]
    words = to_binary_array(data, run_offsets).filter(is_word).view(pa.string())
    return (
        words.dictionary_encode(),
        offsets_to_segment_ids(run_offsets.searchsorted(text_offsets))[is_word],
    )


def _hash_words_to_buckets(words: pa.StringArray) -> np.ndarray:
    """Return one row of buckets for whole words and one per prefix length (0 if no such prefix)."""

    def hash_strings(strings: pa.StringArray) -> np.ndarray:
        encoded = strings.dictionary_encode()
        hashes = map(
            xxhash.xxh32_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(hashes, np.int64)[encoded.indices.to_numpy()] % _NUM_BUCKETS

    word_buckets = hash_strings(words)
    prefix_buckets = np.array(
        [hash_strings(pc.utf8_slice_codeunits(words, 0, n)) for n in PREFIX_LENGTHS]
    )
    return np.vstack(
        [word_buckets, np.where(prefix_buckets == word_buckets, 0, prefix_buckets)]
    )


def _count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(values, return_counts=True)


def _compute_salience(counts: np.ndarray) -> np.ndarray:
    """Score how far each term's counts differ between classes beyond chance, using the G-test."""
    totals = counts.sum(axis=1, keepdims=True)
    expected = counts.sum(axis=0) * totals / max(1, totals.sum())
    ratios = np.divide(counts, expected, out=np.ones_like(counts), where=counts > 0)
    z_scores = np.sqrt(np.maximum(0, 2 * (counts * np.log(ratios)).sum(axis=0)))
    return np.log1p(np.maximum(0, z_scores - _SIGNIFICANCE_Z_SCORE)).astype(np.float32)


def _with_terms(
    batches: Iterator[pa.RecordBatch], classes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        yield block.drop_columns("text").append_column(
            "terms", hash_terms(block["text"], classes)
        )


def _with_scores(
    batches: Iterator[pa.RecordBatch], model: ToxicityModel, classes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for block in _with_terms(batches, classes):
        scores = sigmoid(model.machine.log_odds(model.features(block["terms"])))
        yield block.drop_columns("terms").append_column("score", pa.array(scores))
