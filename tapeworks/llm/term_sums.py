"""Compute a value once per distinct term in a corpus, then sum the values per document.

Term frequencies are heavily skewed, so joining on the term would send a large fraction of all rows
to a few tasks. To avoid this, the join is split: a bounded set of the most frequent terms is
broadcast and joined map-side, while all remaining terms use a shuffle join. The split point does
not affect the sums.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
)
from pyspark.sql.types import ArrayType, DataType, LongType, StructType

from tapeworks.llm.arrays import (
    blocks,
    lengths_to_offsets,
    find_run_offsets,
    offsets_to_segment_ids,
    sum_segments,
)
from tapeworks.llm.rows import materialize_text_pass

MAX_BROADCAST_TERMS = 1 << 19
_BROADCAST_TERM_BYTES = 32
_TERM_BATCH_SIZE = 1 << 18
_BANDS_PER_DOUBLING = 8


@dataclass(frozen=True)
class TermSplitter:
    """A tokenization strategy. ``split`` returns a flat array of terms and per-text offsets."""

    split: Callable[[pa.Array], tuple[pa.Array, np.ndarray]]
    type: DataType


def compute_term_frequencies(texts: DataFrame, terms: TermSplitter) -> DataFrame:
    """Return each distinct ``term`` in the ``text`` column with its corpus ``frequency``."""
    schema = StructType().add("term", terms.type).add("frequency", "long")
    counts = texts.select("text").mapInArrow(partial(_count_terms, terms=terms), schema)
    return counts.groupBy("term").agg(F.sum("frequency").alias("frequency"))


def sum_term_values(
    texts: DataFrame,
    terms: TermSplitter,
    term_values: DataFrame,
    max_broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Replace the ``text`` column with ``total``, the sum of the values of all its terms.

    ``term_values`` must have a ``frequency`` and integer ``value`` for each ``term`` in the texts.
    """
    term_values = materialize_text_pass(term_values, "term-values")
    common = texts.sparkSession.sparkContext.broadcast(
        _collect_frequent_terms(term_values, max_broadcast_terms)
    )
    schema = texts.drop("text").schema.add("common_total", "long")
    schema = schema.add("term", ArrayType(terms.type)).add(
        "times", ArrayType(LongType())
    )
    partial_sums = texts.mapInArrow(
        partial(_sum_common_terms, terms=terms, common=common), schema
    )
    partial_sums = materialize_text_pass(
        partial_sums.withColumn("row", monotonically_increasing_id()), "rare-terms"
    )

    rare_sums = (
        partial_sums.select("row", inline(arrays_zip("term", "times")))
        .join(term_values, "term")
        .groupBy("row")
        .agg(F.sum(col("times") * col("value")).alias("rare_total"))
    )
    total = col("common_total") + coalesce("rare_total", lit(0))
    return partial_sums.join(rare_sums, "row", "left").select(
        *texts.drop("text").columns, total.alias("total")
    )


def _collect_frequent_terms(term_values: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` short, repeated terms in whole frequency bands, highest first."""
    is_short = octet_length(col("term").cast("string")) <= _BROADCAST_TERM_BYTES
    band = floor(log2("frequency") * _BANDS_PER_DOUBLING)
    eligible = term_values.where(is_short & (col("frequency") > 1)).withColumn(
        "band", band
    )
    selected_bands = []
    for band_id, band_size in sorted(
        eligible.groupBy("band").count().collect(), reverse=True
    ):
        limit -= band_size
        if limit >= 0:
            selected_bands.append(band_id)
    is_selected = col("band") >= min(selected_bands) if selected_bands else lit(False)
    return (
        eligible.where(is_selected).select("term", "value").toArrow().combine_chunks()
    )


def _count_terms(
    batches: Iterator[pa.RecordBatch], terms: TermSplitter
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        flat_terms, _ = terms.split(block["text"])
        yield pa.record_batch(
            flat_terms.value_counts().flatten(), ["term", "frequency"]
        )


def _sum_common_terms(
    batches: Iterator[pa.RecordBatch], terms: TermSplitter, common: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Sum the broadcast term values for each text and list its remaining terms with counts."""
    term_index = None
    for block in blocks(batches):
        if term_index is None:
            term_index = pd.Index(common.value["term"].to_numpy())
            # Terms missing from the index get position -1, which maps to the appended zero.
            values = np.append(common.value["value"].to_numpy(), 0)
        totals = np.zeros(block.num_rows, np.int64)
        rare_lengths = np.zeros(block.num_rows, np.int64)
        rare_terms, rare_term_counts = [], []
        for distinct_terms, text_ids, term_ids, counts in _count_terms_per_text(
            *terms.split(block["text"])
        ):
            positions = term_index.get_indexer(
                distinct_terms.to_numpy(zero_copy_only=False)
            )
            offsets = np.searchsorted(text_ids, np.arange(block.num_rows + 1))
            totals += sum_segments(values[positions][term_ids] * counts, offsets)
            rare_indices = np.flatnonzero((positions < 0)[term_ids])
            rare_lengths += np.bincount(
                text_ids[rare_indices], minlength=block.num_rows
            )
            rare_terms.append(distinct_terms.take(term_ids[rare_indices]))
            rare_term_counts.append(counts[rare_indices])
        to_list_array = partial(
            pa.ListArray.from_arrays, lengths_to_offsets(rare_lengths)
        )
        yield (
            block.append_column("common_total", pa.array(totals))
            .append_column("term", to_list_array(pa.concat_arrays(rare_terms)))
            .append_column("times", to_list_array(np.concatenate(rare_term_counts)))
            .drop_columns("text")
        )


def _count_terms_per_text(
    flat_terms: pa.Array, offsets: np.ndarray
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (distinct terms, text IDs, term IDs, counts) per batch, sorted by text and term ID."""
    for start in range(0, max(len(flat_terms), 1), _TERM_BATCH_SIZE):
        encoded = flat_terms.slice(start, _TERM_BATCH_SIZE).dictionary_encode()
        pairs = (
            offsets_to_segment_ids(np.clip(offsets - start, 0, len(encoded))) << 32
            | encoded.indices.to_numpy()
        )
        pairs.sort()
        run_offsets = find_run_offsets(pairs)
        pairs = pairs[run_offsets[:-1]]
        yield encoded.dictionary, pairs >> 32, pairs & 0xFFFF_FFFF, np.diff(run_offsets)
