"""Filter low-quality text by perplexity under a language model trained on trusted text.

Some languages are harder to predict than others, so each has its own threshold, derived from
held-out trusted documents. A quantile over the whole corpus would instead reject a fixed fraction
of documents regardless of corpus quality.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    floor,
    lit,
    log,
    pmod,
    struct,
    try_divide,
    when,
)

from tapeworks.llm.kneser_ney import ORDER, KneserNey
from tapeworks.llm.lookups import join_lookup
from tapeworks.llm.rows import row_key, drop_rows_by_key
from tapeworks.sources.scratch import materialize

QUANTILE = 0.95
TOLERANCE = 1.5
HOLDOUT_MODULUS = 5

# Quantiles are estimated from a log-perplexity histogram. Each bin spans 0.1% in perplexity.
_BINS_PER_NAT = 1000


def classify_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    order: int = ORDER,
    quantile: float = QUANTILE,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Score each row of ``docs`` (``doc_id``, ``text``, ``lang``) and flag whether to keep it.

    The model is trained on documents whose ``doc_id`` is in ``trusted_ids``, with 20% of the texts
    held out. Each language's threshold is ``tolerance`` times the ``quantile`` of its holdout
    perplexities. Returns ``doc_id``, ``lang``, ``perplexity``, ``max_perplexity``, ``kept`` and the
    row's ``key``.

    A language with no holdout data uses the median over all its documents in place of that
    quantile. Null is treated as a separate language. The threshold is inclusive. Empty texts are
    scored normally and rejected unless they are common in the trusted set. If there is no trusted
    text, all rows are kept.
    """
    trusted_ids = materialize(trusted_ids.select("doc_id").distinct(), "trusted-ids")
    # Split by text hash so duplicates cannot leak between the training and holdout sets.
    is_holdout = pmod(row_key()["variant"], lit(HOLDOUT_MODULUS)) == 0
    trusted_docs = join_lookup(
        docs.select("doc_id", "text"), trusted_ids, "doc_id", "left_semi"
    )
    model = KneserNey.fit(trusted_docs.filter(~is_holdout), order)

    passthrough_cols = (
        "doc_id",
        struct("lang").alias("language"),
        row_key().alias("key"),
    )
    scores = (
        model.perplexities(docs, (*passthrough_cols, is_holdout.alias("held_out")))
        .join(trusted_ids.withColumn("trusted", lit(True)), "doc_id", "left")
        .withColumn("yardstick", col("held_out") & col("trusted").isNotNull())
    )
    scores = materialize(scores, "perplexities")
    threshold = col("usual_perplexity") * tolerance
    return scores.join(
        materialize(_compute_perplexity_quantiles(scores, quantile), "limits"),
        "language",
    ).select(
        "doc_id",
        "language.lang",
        "perplexity",
        threshold.alias("max_perplexity"),
        (col("perplexity") <= threshold).alias("kept"),
        "key",
    )


def drop_low_quality(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`classify_quality` rejects.

    Rows with the same ID and text are kept or dropped together.
    """
    rejected_keys = classify_quality(docs, trusted_ids).filter("NOT kept").select("key")
    return drop_rows_by_key(docs, materialize(rejected_keys, "rejected"))


def _compute_perplexity_quantiles(scores: DataFrame, quantile: float) -> DataFrame:
    """Compute the baseline perplexity (``usual_perplexity``) for each language.

    The window functions run over a few thousand histogram bins rather than individual rows.
    """
    bin_index = (floor(log("perplexity") * _BINS_PER_NAT) + 1).alias("step")
    histogram = scores.groupBy("language", bin_index).agg(
        count_if("yardstick").alias("yardsticks"), count("*").alias("rows")
    )
    window = Window.partitionBy("language")
    cdf_cols = {
        name: try_divide(
            F.sum(name).over(window.orderBy("step")), F.sum(name).over(window)
        )
        for name in ("yardsticks", "rows")
    }
    quantile_bin = coalesce(
        F.min(when(col("yardsticks") >= quantile, col("step"))),
        F.min(when(col("rows") >= 0.5, col("step"))),
    )
    by_language = histogram.withColumns(cdf_cols).groupBy("language")
    return by_language.agg(exp(quantile_bin / _BINS_PER_NAT).alias("usual_perplexity"))
