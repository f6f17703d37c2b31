"""Five-stage pipeline that turns raw documents into a packed training sequence layout.

Each stage takes ``(spark, docs, folder)`` and processes the full output of the previous stage. All
stages except the last preserve the document schema and pass extra columns through unchanged,
regardless of their names. Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tapeworks.llm.corpus import Corpus
from tapeworks.llm.exact_dedup import drop_exact_duplicates
from tapeworks.llm.packing import pack_documents, prepare_packing_items
from tapeworks.llm.pii.detector import Detector, redact_documents
from tapeworks.llm.quality import drop_low_quality
from tapeworks.llm.simhash import drop_near_duplicates
from tapeworks.llm.tokenizer.vocabulary import load_vocabulary
from tapeworks.sources.scratch import create_scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose perplexity far exceeds that of trusted documents in the same language.

    Null text is scored as empty, and a null language forms its own group. Documents exactly at the
    threshold are kept, and duplicate rows are kept or dropped together. If ``docs`` contains no
    trusted documents, nothing is dropped.
    """
    return drop_low_quality(docs, Corpus(spark, folder).trusted_ids())


def remove_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the largest id.

    Null and empty texts are treated as equal. Non-null ids take precedence over null ids, and
    duplicate rows collapse to one.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id per connected component of SimHash matches.

    Texts with no words form a single cluster. Non-null ids take precedence over null ids, and
    duplicate rows collapse to one.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Replace PII and secrets with placeholders such as ``[EMAIL]``, and update ``n_chars``.

    All rows are preserved, including duplicates and rows with a null id. Null text stays null.
    """
    return redact_documents(docs, Detector.default(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack document tokens into training sequences, returning one row per document chunk.

    Null or empty text yields one zero-token chunk, and a null source never causes a conflict.
    Duplicate rows are all packed, each into a different sequence.
    """
    return pack_documents(prepare_packing_items(docs, load_vocabulary()))


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_copies),
    ("simhash_dedup", remove_near_copies),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir`` and return the final stage's output.

    Each output is written to a directory named after its stage and read back. This truncates the
    lineage, so losing an executor never recomputes an earlier stage. The directories are created
    under ``out``, which defaults to a scratch directory.
    """
    out = out or create_scratch_folder(spark, "pipeline")
    docs = Corpus(spark, sf_dir).documents()
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
