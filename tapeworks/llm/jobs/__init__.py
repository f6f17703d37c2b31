"""Jobs that run each operator on a corpus folder, called with ``(spark, folder)``.

Each job returns a report with a row for every input row. Outputs that are as large as the input,
such as token ids or redacted text, are reported as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tapeworks.llm.corpus import Corpus
from tapeworks.llm.embedding_dedup import find_near_duplicate_vectors
from tapeworks.llm.exact_dedup import find_exact_duplicates
from tapeworks.llm.packing import pack_documents, prepare_packing_items
from tapeworks.llm.pii.candidates import GENERATORS, PII_TYPES
from tapeworks.llm.pii.detector import Detector
from tapeworks.llm.quality import classify_quality
from tapeworks.llm.rows import row_key, text_or_empty
from tapeworks.llm.simhash import find_near_duplicates
from tapeworks.llm.tokenizer.codec import decode_documents, encode_documents
from tapeworks.llm.tokenizer.counts import count_tokens
from tapeworks.llm.tokenizer.vocabulary import DEFAULT_TOKENIZER, load_vocabulary
from tapeworks.llm.toxicity import fit_toxicity, score_toxicity


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with identical text, marking the largest id in each group as kept."""
    docs = Corpus(spark, folder).documents()
    digests = docs.select(
        row_key().alias("key"), sha2(text_or_empty(), 256).alias("text_sha256")
    )
    groups = find_exact_duplicates(docs).join(digests.distinct(), "key")
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def bpe_round_trip(
    spark: SparkSession,
    folder: str,
    tokenizer: str = "byte_bpe_multi_50k.tiktoken",
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    vocabulary = load_vocabulary(tokenizer, tokenizer_folder)
    encoded = encode_documents(Corpus(spark, folder).documents(), vocabulary)
    return decode_documents(encoded, vocabulary).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def perplexity_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document against the trusted documents and flag whether to keep it."""
    corpus = Corpus(spark, folder)
    return classify_quality(corpus.documents(), corpus.trusted_ids()).drop("key")


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components at cosine similarity >= 0.9, keeping the smallest id in each."""
    return find_near_duplicate_vectors(Corpus(spark, folder).embeddings())


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of those marked ``certain``."""
    detected_spans = Detector.default(spark).spans(col("text"))
    doc_spans = (
        Corpus(spark, folder)
        .documents()
        .select("doc_id", detected_spans.alias("found"))
    )
    certain_spans = F.filter("found", lambda span: span["certain"])

    def count_spans(pii_type: str) -> Column:
        matching_spans = F.filter(certain_spans, lambda span: span["kind"] == pii_type)
        return size(matching_spans).cast("long").alias(f"n_{pii_type}")

    return doc_spans.select(
        "doc_id",
        *(count_spans(generator.kind) for generator in GENERATORS if generator.check),
        sha2(_format_spans(certain_spans), 256).alias("base_sha256"),
        _format_spans(col("found")).alias("spans"),
    )


def token_counts(
    spark: SparkSession,
    folder: str,
    limit: int = 512,
    tokenizer: str = DEFAULT_TOKENIZER,
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document, flagging those with more than ``limit`` tokens."""
    vocabulary = load_vocabulary(tokenizer, tokenizer_folder)
    counts = count_tokens(Corpus(spark, folder).documents(), vocabulary)
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def toxicity_scores(
    spark: SparkSession, folder: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document for toxicity, holding out a quarter of the labels for evaluation."""
    corpus = Corpus(spark, folder)
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = fit_toxicity(corpus.documents(), corpus.labels().filter(~held_out))
    return score_toxicity(corpus.documents(), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of up to 2,048 tokens."""
    return pack_documents(
        prepare_packing_items(Corpus(spark, folder).documents(), load_vocabulary())
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents into connected components at SimHash Hamming distance <= 4."""
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    groups = find_near_duplicates(Corpus(spark, folder).documents())
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, sorted by kind, then start."""

    def to_sortable_entry(span: Column) -> Column:
        formatted = concat_ws(":", span["kind"], span["start"], span["end"])
        rank = array_position(lit(list(PII_TYPES)), span["kind"])
        return struct(rank, span["start"], formatted.alias("written"))

    return array_join(sort_array(transform(spans, to_sortable_entry))["written"], ",")
