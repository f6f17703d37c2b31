"""Exact deduplication using composable polynomial fingerprints.

The fingerprint of bytes ``b`` is ``sum(b[i] * BASE**i) mod modulus``, so a concatenation hashes to
``f(left) + BASE**len(left) * f(right)``. The chunks of a large text can therefore be hashed in
separate tasks, shifted by their byte offsets, and summed.

Matching fingerprints only identify candidate duplicates. Candidates are then verified chunk by
chunk, so a hash collision adds work but never drops a distinct document.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
)

from tapeworks.llm.arrays import flatten_bytes
from tapeworks.llm.lookups import join_lookup
from tapeworks.llm.rows import (
    filter_and_deduplicate,
    row_key,
    materialize_text_pass,
    text_or_empty,
)
from tapeworks.sources.scratch import materialize

CHUNK_BYTES = 1 << 16
MODULUS = 2**61 - 1
BASE = 0x1234_5678_9ABC_DEF1
_HALF_BITS = 31

# Limit the chunk size so the sum of byte * half-power products cannot overflow int64.
MAX_CHUNK_BYTES = 1 << (63 - 8 - _HALF_BITS)


def find_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, modulus: int = MODULUS
) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) that have byte-identical text.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the largest id in its group),
    ``group_size``, ``kept``, ``fingerprint`` and the row's ``key``.

    Null and empty texts form one group. Non-null ids take precedence over null ids. Fully
    duplicated rows each count toward ``group_size`` and have the same ``kept`` value.
    """
    texts = _select_text_bytes(docs)
    fingerprints = materialize_text_pass(
        compute_fingerprints(docs, chunk_bytes, modulus), "fingerprints"
    )
    members = fingerprints.withColumn("group", struct("n_bytes", "fingerprint"))
    groups = _find_candidate_groups(members)

    candidates = members.join(groups, "group", "left_semi").select("key", "group")
    chunks = _explode_chunks(
        join_lookup(texts, materialize(candidates, "suspects"), "key"), chunk_bytes
    )
    mismatches = materialize(_find_mismatched_chunks(chunks), "disputed-chunks")
    if not mismatches.isEmpty():
        members = _resolve_hash_collisions(
            members, chunks.join(mismatches, ["group", "place"], "left_semi")
        )
        groups = _find_candidate_groups(members)

    keep_id = coalesce("keep_id", "key.doc_id")
    return (
        members.join(groups, "group", "left")
        .withColumn("repeat", explode(sequence(lit(1), "repeats")))
        .select(
            "key.doc_id",
            keep_id.alias("keep_id"),
            coalesce("group_size", "repeats").alias("group_size"),
            keep_id.eqNullSafe(col("key.doc_id")).alias("kept"),
            "fingerprint",
            "key",
        )
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` to one row per text, keeping the row with the largest ``doc_id``."""
    return filter_and_deduplicate(docs, find_exact_duplicates(docs))


def compute_fingerprints(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, modulus: int = MODULUS
) -> DataFrame:
    """Return ``n_bytes``, ``fingerprint`` and the row count (``repeats``) for each row ``key``.

    The fingerprint does not depend on ``chunk_bytes``. Single-chunk texts are hashed without a
    shuffle; the chunks of longer texts are repartitioned across the cluster first.
    """
    if not 1 <= chunk_bytes <= MAX_CHUNK_BYTES:
        raise ValueError(f"chunk_bytes must be from 1 to {MAX_CHUNK_BYTES}")
    if not 2 <= modulus <= MODULUS:
        raise ValueError(f"modulus must be from 2 to {MODULUS}")
    texts = _select_text_bytes(docs)
    is_long = col("n_bytes") > chunk_bytes
    long_text_chunks = _explode_chunks(texts.filter(is_long), chunk_bytes).repartition(
        "key", "place"
    )
    chunks = _explode_chunks(texts.filter(~is_long), chunk_bytes).unionByName(
        long_text_chunks
    )
    chunk_hashes = chunks.mapInArrow(
        partial(
            _hash_chunks,
            powers=_compute_base_powers(chunk_bytes, modulus),
            modulus=modulus,
        ),
        chunks.drop("chunk").schema.add("shifted", "long"),
    )
    hash_sums = chunk_hashes.groupBy("key", "n_bytes").agg(
        F.sum(col("shifted").cast("decimal(28, 0)")).alias("total"),
        count_if(col("place") == 0).alias("repeats"),
    )
    sum_per_copy = (col("total") / col("repeats")).cast("decimal(38, 0)")
    fingerprint = (sum_per_copy % modulus).cast("long")
    return hash_sums.select(
        "key", "n_bytes", fingerprint.alias("fingerprint"), "repeats"
    )


def _select_text_bytes(docs: DataFrame) -> DataFrame:
    return docs.select(
        row_key().alias("key"),
        octet_length(text_or_empty()).alias("n_bytes"),
        text_or_empty().cast("binary").alias("data"),
    )


def _explode_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode ``data`` into ``chunk`` rows indexed by ``place``. An empty text yields one row."""
    starts = sequence(lit(1), greatest("n_bytes", lit(1)), lit(chunk_bytes))
    chunks = transform(starts, lambda start: substring("data", start, chunk_bytes))
    return texts.select("*", posexplode(chunks).alias("place", "chunk")).drop("data")


def _compute_base_powers(count: int, modulus: int) -> np.ndarray:
    """Return ``count`` modular powers of ``BASE`` as high and low halves, to avoid overflow."""
    powers = accumulate(
        repeat(BASE), lambda power, base: power * base % modulus, initial=1
    )
    return np.stack(np.divmod(np.fromiter(powers, np.int64, count), 1 << _HALF_BITS))


def _hash_chunks(
    batches: Iterator[pa.RecordBatch], powers: np.ndarray, modulus: int
) -> Iterator[pa.RecordBatch]:
    chunk_shift = pow(BASE, powers.shape[1], modulus)
    for batch in batches:
        data, offsets = flatten_bytes(batch["chunk"])
        shifted_hashes = []
        for start, end, chunk_index in zip(
            offsets[:-1], offsets[1:], batch["place"].to_pylist()
        ):
            high, low = (powers[:, : end - start] @ data[start:end]).tolist()
            chunk_hash = (high << _HALF_BITS) + low
            shifted_hashes.append(
                chunk_hash * pow(chunk_shift, chunk_index, modulus) % modulus
            )
        yield batch.drop_columns("chunk").append_column(
            "shifted", pa.array(shifted_hashes, pa.int64())
        )


def _find_candidate_groups(members: DataFrame) -> DataFrame:
    """Return groups with multiple rows, materialized so that joins can split skewed groups."""
    groups = members.groupBy("group").agg(
        F.max("key.doc_id").alias("keep_id"), F.sum("repeats").alias("group_size")
    )
    return materialize(groups.filter("group_size > 1"), "copy-groups")


def _find_mismatched_chunks(chunks: DataFrame) -> DataFrame:
    """Return the chunk positions at which the members of a group differ.

    Chunks are all equal if their min equals their max. Partial aggregation keeps only those two
    values in each task, which keeps the shuffle small even for heavily duplicated texts.
    """
    return (
        chunks.groupBy("group", "place")
        .agg((F.min("chunk") != F.max("chunk")).alias("differs"))
        .filter("differs")
        .select("group", "place")
    )


def _resolve_hash_collisions(
    members: DataFrame, mismatched_chunks: DataFrame
) -> DataFrame:
    """Split each ``group`` by its members' chunk contents in ``mismatched_chunks``."""
    mismatched_chunks = materialize(mismatched_chunks, "colliding-chunks")
    join_keys = ["group", "place", "chunk"]
    variants = mismatched_chunks.select(join_keys).distinct()
    variants = variants.withColumn("wording", monotonically_increasing_id())
    variants_by_key = (
        mismatched_chunks.join(materialize(variants, "wordings"), join_keys)
        .groupBy("key")
        .agg(sort_array(collect_set("wording")).alias("wordings"))
    )
    refined = members.join(variants_by_key, "key", "left")
    refined = refined.withColumn("group", struct("group", "wordings")).drop("wordings")
    return materialize(refined, "refined-groups")
