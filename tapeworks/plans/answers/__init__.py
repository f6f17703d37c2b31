"""The six API queries, their response formats, and the end-to-end pipeline from raw frames."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tapeworks.market import HOURLY, MINUTELY, WATCHLIST
from tapeworks.operators import bars, documents, prices, questions
from tapeworks.plans.defaults import AS_OF, LEADING_SYMBOL, RECENT_MINUTES, SYMBOLS
from tapeworks.sources.capture import Capture
from tapeworks.sources.scratch import create_scratch_folder
from tapeworks.warehouse import Warehouse


def hourly_trade_counts(
    spark: SparkSession, folder: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return trade counts per symbol and hour over six hours, excluding the previous hour."""
    return questions.hourly_trade_counts(Capture(spark, folder).bars(HOURLY), as_of)


def hourly_volume(
    spark: SparkSession, folder: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return volume per symbol and hour over six hours, excluding the previous hour."""
    return questions.hourly_volume(Capture(spark, folder).bars(HOURLY), as_of)


def hourly_stats(
    spark: SparkSession, folder: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return trade count and volume per symbol and hour over the last twelve complete hours."""
    return questions.hourly_stats(Capture(spark, folder).bars(HOURLY), as_of)


def recent_trade_count(
    spark: SparkSession,
    folder: str,
    *,
    symbols: Sequence[str] = SYMBOLS,
    minutes: int = RECENT_MINUTES,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Count trades for each of ``symbols`` in a ``minutes`` lookback, excluding the last minute."""
    minute_bars = Capture(spark, folder).bars(MINUTELY)
    return questions.recent_trade_count(minute_bars, symbols, minutes, as_of)


def top_symbols(
    spark: SparkSession, folder: str, *, top_n: int = 10, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the ``top_n`` symbols by volume over the last sixty complete minutes."""
    return questions.top_symbols(Capture(spark, folder).bars(MINUTELY), top_n, as_of)


def current_price(
    spark: SparkSession, folder: str, *, symbols: Sequence[str] = SYMBOLS
) -> DataFrame:
    """Return the last traded Buy and Sell prices for each of ``symbols``."""
    return questions.current_price(
        prices.parse_cache_entries(Capture(spark, folder).price_cache()), symbols
    )


def price_board(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot the price store into one row per symbol with its Buy and Sell prices."""
    entries = prices.parse_cache_entries(Capture(spark, folder).price_cache())
    return prices.pivot_sides(prices.split_cache_keys(entries))


def hourly_series_by_symbol(
    spark: SparkSession, folder: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Collect the twelve-hour stats into a time-ordered array of bars per symbol."""
    return bars.collect_series_by_symbol(
        hourly_stats(spark, folder, as_of=as_of), HOURLY
    )


def render_answer_documents(
    spark: SparkSession,
    folder: str,
    *,
    minutes: int = RECENT_MINUTES,
    top_n: int = 10,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Render JSON documents for each symbol's series and trade count, and the top-N ranking."""
    minute_bars = Capture(spark, folder).bars(MINUTELY)
    counts = questions.count_all_recent_trades(minute_bars, minutes, as_of)
    ranking = documents.render_ranking_document(
        top_symbols(spark, folder, top_n=top_n, as_of=as_of)
    )

    def tag_documents(document_type: str, df: DataFrame) -> DataFrame:
        subject = col("symbol").alias("subject")
        return df.select(lit(document_type).alias("shape"), subject, "document")

    return (
        tag_documents(
            "series",
            documents.render_series_documents(hourly_stats(spark, folder, as_of=as_of)),
        )
        .union(tag_documents("count", documents.render_row_documents(counts)))
        .union(tag_documents("ranking", ranking.withColumn("symbol", lit("top"))))
    )


def feed_to_answers(
    spark: SparkSession,
    folder: str,
    *,
    watchlist: Sequence[str] = WATCHLIST,
    symbol: str = LEADING_SYMBOL,
    minutes: int = RECENT_MINUTES,
    top_n: int = 3,
    as_of: datetime = AS_OF,
    out: str | None = None,
) -> DataFrame:
    """Run the end-to-end pipeline on the feed, then run all six queries on its output tables."""
    warehouse = Warehouse(spark, out or create_scratch_folder(spark, "warehouse"))
    warehouse.run(Capture(spark, folder).frame_stream(), watchlist)
    return warehouse.answers(symbol, minutes, top_n, as_of)
