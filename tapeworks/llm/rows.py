"""Helpers for reading document text and for filtering and deduplicating rows by key."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from tapeworks.llm.lookups import join_lookup
from tapeworks.session import session_settings
from tapeworks.sources.scratch import materialize

# Each Arrow batch sent to Python has several off-heap copies, at 64 MB each by default.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def text_or_empty() -> Column:
    """Return the raw ``text`` column, with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def valid_utf8_text() -> Column:
    """Return :func:`text_or_empty` with invalid UTF-8 sequences replaced by U+FFFD."""
    return make_valid_utf8(text_or_empty())


def row_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same ``doc_id``."""
    return struct(col("doc_id"), xxhash64(text_or_empty()).alias("variant"))


def materialize_text_pass(df: DataFrame, purpose: str) -> DataFrame:
    """:func:`materialize` a DataFrame that processes text in Python, using small Arrow batches."""
    with session_settings(df.sparkSession, _SMALL_ARROW_BATCH_CONF):
        return materialize(df, purpose)


def drop_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose :func:`row_key` is in the ``key`` column of ``keys``."""
    return join_lookup(
        _wrap_with_row_key(docs), keys.select("key"), "key", "left_anti"
    ).select("row.*")


def filter_and_deduplicate(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per ``key`` flagged ``kept``. ``decisions`` must cover every row.

    Among rows with the same ID and text, keep the one whose other columns sort first as JSON. Only
    duplicate rows are sorted, and each task emits just one row per key.
    """
    key_stats = decisions.groupBy("key").agg(
        bool_or("kept").alias("kept"), count("*").alias("rows")
    )
    affected_keys = materialize(
        key_stats.filter("NOT kept OR rows > 1"), "dropped-or-repeated"
    )
    unaffected_docs = drop_rows_by_key(docs, affected_keys)
    duplicate_keys = affected_keys.filter("kept").select("key")
    if duplicate_keys.isEmpty():
        return unaffected_docs
    window = Window.partitionBy("key").orderBy(to_json(col("row").dropFields("text")))
    duplicates = join_lookup(
        _wrap_with_row_key(docs), duplicate_keys, "key", "left_semi"
    )
    deduplicated = duplicates.withColumn("place", row_number().over(window)).filter(
        "place = 1"
    )
    return unaffected_docs.union(deduplicated.select("row.*"))


def _wrap_with_row_key(docs: DataFrame) -> DataFrame:
    """Wrap each row in a struct to avoid name collisions with temporary columns."""
    return docs.select(row_key().alias("key"), struct("*").alias("row"))
