"""Encode documents to token IDs by replaying BPE merges in bulk, and decode token IDs to bytes.

Each task collects the distinct words from thousands of documents, applies the merges to all of them
at once, and assembles each document's token IDs from the result. No shuffle is required.

Token IDs are stored in a binary column as little-endian unsigned 32-bit integers, the format that
training data loaders memory-map: ``numpy.frombuffer(token_ids, "<u4")``.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from tapeworks.llm.arrays import (
    blocks,
    concat_segments,
    lengths_to_offsets,
    flatten_bytes,
)
from tapeworks.llm.rows import valid_utf8_text
from tapeworks.llm.term_sums import TermSplitter
from tapeworks.llm.tokenizer.pretokens import build_pretokenizer
from tapeworks.llm.tokenizer.replay import MergeReplay
from tapeworks.llm.tokenizer.vocabulary import Vocabulary

REPLAY_BYTES = 12 << 20
ID_BYTES = 4


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, replay_bytes: int = REPLAY_BYTES
) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``) into ``doc_id``, ``token_ids`` and ``n_tokens``.

    Merges are applied to up to ``replay_bytes`` of text at a time, which bounds task memory without
    affecting the result. Null or empty text produces no tokens. Rows are encoded independently,
    regardless of ``doc_id``.
    """
    texts = docs.select("doc_id", valid_utf8_text().alias("text"))
    encode = partial(
        _encode_batches,
        vocabulary=vocabulary,
        words=build_pretokenizer(vocabulary.specials),
        limit=replay_bytes,
    )
    encoded = texts.mapInArrow(
        encode, texts.drop("text").schema.add("token_ids", "binary")
    )
    return encoded.withColumn(
        "n_tokens", (octet_length("token_ids") / ID_BYTES).cast("long")
    )


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, replacing it if present.

    The output is binary because a truncated sequence may end mid-character. Null ``token_ids``
    decode to empty bytes. An out-of-vocabulary ID raises an error, since it means the data was
    encoded with a different vocabulary.
    """
    encoded = encoded.drop("decoded")
    schema = encoded.select("*").schema.add("decoded", "binary")
    return encoded.mapInArrow(
        partial(_decode_batches, tokens=vocabulary.tokens), schema
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    words: TermSplitter,
    limit: int,
) -> Iterator[pa.RecordBatch]:
    for replay_batch in blocks(batches, limit=limit):
        chunks = list(blocks([replay_batch]))
        word_arrays, text_offsets = zip(
            *(words.split(chunk["text"]) for chunk in chunks)
        )
        dict_encoded = (
            pa.chunked_array(word_arrays).dictionary_encode().combine_chunks()
        )
        word_token_ids = MergeReplay(dict_encoded.dictionary, vocabulary).packed_ids()
        starts = lengths_to_offsets(
            np.array([len(word_array) for word_array in word_arrays])
        )
        for chunk, start, offsets in zip(chunks, starts, text_offsets):
            token_ids = concat_segments(
                word_token_ids.take(dict_encoded.indices.slice(start, offsets[-1])),
                offsets,
            )
            yield chunk.drop_columns("text").append_column("token_ids", token_ids)


def _decode_batches(
    batches: Iterator[pa.RecordBatch], tokens: pa.Array
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "token_ids"):
        data, offsets = flatten_bytes(block["token_ids"])
        if (offsets % ID_BYTES).any():
            raise ValueError("token_ids must hold whole 32-bit integers")
        token_bytes = tokens.take(data.view("<u4"))
        if token_bytes.null_count:
            raise IndexError("a token id is not in the vocabulary")
        yield block.append_column(
            "decoded", concat_segments(token_bytes, offsets // ID_BYTES)
        )
