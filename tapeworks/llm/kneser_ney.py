"""A table-backed interpolated modified Kneser-Ney language model (Chen and Goodman, 1998).

Symbols are UTF-8 bytes, so the model needs no word list or whitespace tokenization and has no
out-of-vocabulary symbols. Each n-gram is packed into a big-endian integer. Counts are not pruned:
the table grows with the trusted corpus and is only accessed through joins.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    exp,
    explode,
    lit,
    log,
    map_from_entries,
    octet_length,
    sequence,
    shiftright,
    size,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import LongType

from tapeworks.llm.arrays import to_binary_array, flatten_bytes
from tapeworks.llm.rows import valid_utf8_text, materialize_text_pass
from tapeworks.llm.term_sums import (
    MAX_BROADCAST_TERMS,
    TermSplitter,
    sum_term_values,
    compute_term_frequencies,
)
from tapeworks.sources.scratch import materialize

ORDER = 5
SYMBOLS = 256

# Sentinel bytes that never occur in UTF-8. AGAIN replaces the space between repeated words;
# otherwise a short context would give degenerate, repetitive text a low perplexity.
START, END, AGAIN = 0xFD, 0xFE, 0xFF

# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Surprisal is summed in fixed point so that results do not depend on summation order.
_UNITS_PER_NAT = 1 << 24


@dataclass(frozen=True)
class KneserNey:
    """A fitted model: n-gram counts (one row per ``order`` and ``context``) and discounts."""

    order: int
    contexts: DataFrame
    discounts: dict[int, tuple[float, float, float]]

    @classmethod
    def fit(cls, trusted_docs: DataFrame, order: int = ORDER) -> "KneserNey":
        """Fit the model on the ``text`` column. Empty input yields a uniform distribution.

        The highest order uses raw counts. Lower orders use continuation counts: the number of
        distinct symbols that precede the n-gram.
        """
        if not 2 <= order <= 7:
            raise ValueError("order must be from 2 to 7")
        raw_counts = compute_term_frequencies(
            trusted_docs.select(valid_utf8_text().alias("text")), ngrams(order)
        )
        raw_counts = materialize_text_pass(raw_counts, "trusted-ngrams")
        continuation_counts = (
            raw_counts.select(
                "term", explode(sequence(lit(1), lit(order - 1))).alias("order")
            )
            .select("order", _ngram_suffix(col("order") + 1).alias("term"))
            .distinct()
            .groupBy("order", _ngram_suffix(col("order")).alias("term"))
            .agg(F.count("*").alias("frequency"))
        )
        counts = continuation_counts.unionByName(
            raw_counts.withColumn("order", lit(order))
        )
        entry = struct(col("term") % SYMBOLS, "frequency")
        contexts = counts.groupBy("order", shiftright("term", 8).alias("context")).agg(
            map_from_entries(collect_list(entry)).alias("counts"),
            F.sum("frequency").alias("total"),
            *(
                count_if(col("frequency") == freq).alias(f"n{freq}")
                for freq in (1, 2, 3, 4)
            ),
        )
        contexts = materialize(contexts, "language-model")
        counts_of_counts = (
            contexts.groupBy("order").sum("n1", "n2", "n3", "n4").collect()
        )
        return cls(
            order,
            contexts,
            {row[0]: estimate_discounts(*row[1:]) for row in counts_of_counts},
        )

    def probabilities(self, terms: DataFrame) -> DataFrame:
        """Add the conditional ``probability`` of each ``term``'s last symbol given its context.

        One join per order looks up the context counts and interpolates with the next lower order.
        """
        scored = terms.withColumn("probability", lit(1 / SYMBOLS))
        for order, discounts in sorted(self.discounts.items()):
            counts = self.contexts.filter(col("order") == order)
            if order <= 2:
                # Small enough to broadcast: at most 256 contexts with at most 256 counts each.
                counts = broadcast(counts)
            scored = (
                scored.withColumn("context", shiftright(_ngram_suffix(lit(order)), 8))
                .join(counts, "context", "left")
                .select(
                    *terms.columns,
                    _interpolated_probability(*discounts).alias("probability"),
                )
            )
        return scored

    def perplexities(
        self,
        docs: DataFrame,
        passthrough_cols: tuple[str | Column, ...] = ("doc_id",),
        broadcast_terms: int = MAX_BROADCAST_TERMS,
    ) -> DataFrame:
        """Return ``passthrough_cols`` and the per-symbol ``perplexity`` of each row's ``text``.

        Each distinct n-gram in the corpus goes through the count joins once. The end-of-text marker
        counts as a symbol, so an empty or null text is scored on that marker alone.
        """
        splitter = ngrams(self.order)
        texts = docs.select(
            struct(*passthrough_cols).alias("carried"), valid_utf8_text().alias("text")
        )
        texts = texts.withColumn("symbols", octet_length("text") + 1)
        surprisal = F.round(-log("probability") * _UNITS_PER_NAT).cast("long")
        term_scores = self.probabilities(compute_term_frequencies(texts, splitter))
        term_scores = term_scores.select("term", "frequency", surprisal.alias("value"))
        surprisal_sums = sum_term_values(texts, splitter, term_scores, broadcast_terms)
        perplexity = exp(col("total") / _UNITS_PER_NAT / col("symbols"))
        return surprisal_sums.select("carried.*", perplexity.alias("perplexity"))


def estimate_discounts(
    n1: int, n2: int, n3: int, n4: int
) -> tuple[float, float, float]:
    """Estimate the three discounts from the number of n-grams with counts of 1 to 4."""
    if not (n1 and n2 and n3 and n4):
        return FALLBACK_DISCOUNTS
    scale = n1 / (n1 + 2 * n2)
    discounts = (
        1 - 2 * scale * n2 / n1,
        2 - 3 * scale * n3 / n2,
        3 - 4 * scale * n4 / n3,
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def ngrams(order: int) -> TermSplitter:
    """Return a splitter that emits the n-gram ending at each byte and at the end-of-text marker."""
    return TermSplitter(partial(_split_ngrams, order=order), LongType())


def _ngram_suffix(length: Column) -> Column:
    return col("term") % F.pow(lit(SYMBOLS), length).cast("long")


def _interpolated_probability(d1: float, d2: float, d3_plus: float) -> Column:
    """Return the discounted probability plus the lower-order one, weighted by the backoff mass."""
    count = try_element_at("counts", col("term") % SYMBOLS)
    discounted_count = count - when(count == 1, d1).when(count == 2, d2).otherwise(
        d3_plus
    )
    n1 = col("n1")
    n2 = col("n2")
    backoff_prob = col("probability")
    backoff_mass = d1 * n1 + d2 * n2 + d3_plus * (size("counts") - n1 - n2)
    return coalesce(
        (coalesce(discounted_count, lit(0)) + backoff_mass * backoff_prob)
        / col("total"),
        backoff_prob,
    )


def _split_ngrams(texts: pa.Array, order: int) -> tuple[pa.Array, np.ndarray]:
    data, offsets = flatten_bytes(texts)
    symbols = np.insert(_mark_repeats(data, offsets), offsets[1:], END)
    offsets = offsets + np.arange(len(offsets))
    # Read the 8-byte window ending at each symbol as an integer and keep the last `order` bytes.
    padded = np.concatenate([np.zeros(7, np.uint8), symbols])
    terms = np.ndarray(len(symbols), ">i8", padded, strides=1) & (SYMBOLS**order - 1)
    for prefix_len in range(1, order):
        prefix_ends = offsets[:-1][np.diff(offsets) >= prefix_len] + prefix_len - 1
        start_padding = int.from_bytes(
            bytes([START] * (order - prefix_len)) + bytes(prefix_len)
        )
        terms[prefix_ends] = terms[prefix_ends] % SYMBOLS**prefix_len + start_padding
    return pa.array(terms), offsets


def _mark_repeats(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Replace the space between two identical, space-terminated words in a text with AGAIN."""
    is_boundary = np.append(True, data == ord(" "))
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = to_binary_array(data, word_offsets)
    repeat_starts = word_offsets[1:-1][
        pc.equal(words[1:], words[:-1]).to_numpy(zero_copy_only=False)
    ]
    marked = data.copy()
    marked[repeat_starts[~np.isin(repeat_starts, offsets)] - 1] = AGAIN
    return marked
