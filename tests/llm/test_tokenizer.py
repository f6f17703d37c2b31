"""Tests for encoding, decoding and token counts against tiktoken and Hugging Face tokenizers."""

import base64
import hashlib
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings, strategies
from pyspark.errors import PythonException
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tapeworks.llm import jobs
from tapeworks.llm.tokenizer.codec import decode_documents, encode_documents
from tapeworks.llm.tokenizer.counts import count_tokens
from tapeworks.llm.tokenizer.pretokens import SPLIT_PATTERN, build_pretokenizer
from tapeworks.llm.tokenizer.replay import MergeReplay
from tapeworks.llm.tokenizer.vocabulary import (
    TOKENIZER_DIR_ENV_VAR,
    Vocabulary,
    load_vocabulary,
)
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.samples import EDGE_CASE_ROWS, documents, with_conflicting_columns

RANKS = "byte_bpe_multi_50k.tiktoken"
JSON = "byte_bpe_50k.json"
SPECIAL_TOKEN = "<|endoftext|>"
TEXTS = [
    "I'm sure they'll've DON'T ''s  'd\n'd",
    "a" * 3001 + " " * 500 + "!" * 999 + "ab" * 700,
    "汉字 かな ١٢٣ ½ 👩\u200d👩\u200d👧\u00a0\u2003x\x1c\x85\0\ufeff\r\n\r\n  end  ",
    f"{SPECIAL_TOKEN}{SPECIAL_TOKEN} before  {SPECIAL_TOKEN}'s after <|endoftext| <{SPECIAL_TOKEN}>",
]
ROWS = [*EDGE_CASE_ROWS, *enumerate(TEXTS)]


@pytest.fixture(scope="module")
def library_ids():
    lines = Path(os.environ[TOKENIZER_DIR_ENV_VAR], RANKS).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], JSON)
    )
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(
        strategies.text("'' \n\u00a0\u2003strevmldé1٢!😀", max_size=12), max_size=4
    )
)
def test_pretokens_match_split_pattern(texts):
    pretokens, offsets = build_pretokenizer().split(pa.array(texts, pa.string()))
    actual = pa.ListArray.from_arrays(offsets, pretokens.cast(pa.string())).to_pylist()
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


def test_merges_apply_in_rank_order_left_to_right_within_words():
    ids = {bytes([byte]): byte for byte in range(256)} | {
        b"bc": 256,
        b"ab": 257,
        b"aa": 258,
        b"aaaa": 259,
    }
    merges = [(b"b", b"c"), (b"a", b"b"), (b"a", b"a"), (b"aa", b"aa")]
    words = pa.array([b"abc", b"aaaaaaa", b"a", b"b", b"aab"])
    packed = MergeReplay(words, Vocabulary(ids, merges)).packed_ids().to_pylist()
    encoded = [np.frombuffer(word, "<u4").tolist() for word in packed]
    assert encoded == [[97, 256], [259, 258, 97], [97], [98], [97, 257]]
    with pytest.raises(ValueError, match="before the one that makes its parts"):
        Vocabulary(ids, merges[::-1])


@pytest.mark.parametrize("replay_bytes", [10, 1 << 24])
def test_token_ids_match_tiktoken_and_round_trip(spark, library_ids, replay_bytes):
    vocabulary = load_vocabulary(RANKS)
    encoded_df = encode_documents(
        with_conflicting_columns(documents(spark, ROWS)), vocabulary, replay_bytes
    )
    expected = [
        (n, ids := library_ids(text), len(ids) // 4, (text or "").encode())
        for n, text in ROWS
    ]
    assert_same_rows(
        collect_sorted_rows(decode_documents(encoded_df, vocabulary)), expected
    )


def test_replaces_invalid_utf8_and_rejects_unknown_token_ids(spark):
    vocabulary = load_vocabulary(RANKS)
    invalid_utf8_df = spark.range(1).selectExpr(
        "id AS doc_id", "string(X'61FF') AS text"
    )
    encoded_df = encode_documents(invalid_utf8_df, vocabulary)
    assert (
        decode_documents(encoded_df, vocabulary).first().decoded == "a\ufffd".encode()
    )
    with pytest.raises(PythonException, match="IndexError"):
        decode_documents(
            invalid_utf8_df.select(lit(b"\0\0\1\0").alias("token_ids")), vocabulary
        ).collect()


@pytest.mark.parametrize("broadcast_terms", [0, 10_000])
def test_token_counts_match_hugging_face_for_any_broadcast_limit(
    spark, library_count, broadcast_terms
):
    docs = with_conflicting_columns(documents(spark, ROWS))
    counts = count_tokens(
        docs, load_vocabulary(JSON), ("doc_id", "total"), broadcast_terms
    )
    expected = [
        (n, "extra", len((text or "").encode()), library_count(text))
        for n, text in ROWS
    ]
    assert_same_rows(collect_sorted_rows(counts), expected)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_rejects_unsupported_tokenizers(name):
    with pytest.raises(ValueError, match="byte-level|neither"):
        load_vocabulary(name)


def test_round_trip_and_token_count_jobs_on_full_corpus(
    spark, capture, library_ids, library_count
):
    def compute_count_and_digests(text):
        ids = library_ids(text)
        return (
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    rows = collect_sorted_rows(
        pq.read_table(f"{capture}/documents.parquet", columns=["doc_id", "text"])
    )
    assert collect_sorted_rows(jobs.bpe_round_trip(spark, capture)) == [
        (n, *compute_count_and_digests(text)) for n, text in rows
    ]
    expected_counts = [
        (n, len(text.encode()), count := library_count(text), count > 512)
        for n, text in rows
    ]
    assert collect_sorted_rows(jobs.token_counts(spark, capture)) == expected_counts
