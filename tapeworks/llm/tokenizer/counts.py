"""Count the tokens in documents without encoding them."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, octet_length, struct

from tapeworks.llm.arrays import blocks
from tapeworks.llm.rows import valid_utf8_text
from tapeworks.llm.term_sums import (
    MAX_BROADCAST_TERMS,
    sum_term_values,
    compute_term_frequencies,
)
from tapeworks.llm.tokenizer.pretokens import build_pretokenizer
from tapeworks.llm.tokenizer.replay import MergeReplay
from tapeworks.llm.tokenizer.vocabulary import Vocabulary

_REPLAY_BYTES = 2 << 20


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    passthrough_cols: tuple[str | Column, ...] = ("doc_id",),
    broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Return ``passthrough_cols`` plus ``n_bytes`` and ``n_tokens`` for each row's ``text``.

    The token count of each distinct pre-token in the corpus is computed once. These counts are
    joined to each document's pre-token frequencies and summed, so per-document token ids are never
    materialized.

    Null or empty text has zero tokens, and each special token counts as one. Rows are counted
    independently, even if they share an id.
    """
    pretokenizer = build_pretokenizer(vocabulary.specials)
    texts = docs.select(
        struct(*passthrough_cols).alias("carried"), valid_utf8_text().alias("text")
    )
    texts = texts.withColumn("n_bytes", octet_length("text").cast("long"))
    term_token_counts = compute_term_frequencies(texts, pretokenizer).mapInArrow(
        partial(_count_pieces, vocabulary=vocabulary),
        "term binary, frequency long, value long",
    )
    doc_totals = sum_term_values(
        texts, pretokenizer, term_token_counts, broadcast_terms
    )
    return doc_totals.select("carried.*", "n_bytes", col("total").alias("n_tokens"))


def _count_pieces(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    for block in blocks(_coalesce_batches(batches), "term", _REPLAY_BYTES):
        counts = MergeReplay(block["term"], vocabulary).piece_counts()
        yield block.append_column("value", pa.array(counts))


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches to amortize the fixed per-merge cost of ``MergeReplay``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        if buffer and buffered_bytes + batch["term"].nbytes > _REPLAY_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
        buffer.append(batch)
        buffered_bytes += batch["term"].nbytes
    if buffer:
        yield pa.concat_batches(buffer)
