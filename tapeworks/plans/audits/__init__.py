"""Audits of the feed, the trade log, the bar stores and the price store."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tapeworks.analytics import feed_audit, lateness, log_audit, store_audit
from tapeworks.market import ONE_DAY, HOURLY, ONE_MINUTE, MINUTELY
from tapeworks.models import unusual_bars
from tapeworks.operators.prices import parse_cache_entries
from tapeworks.plans.defaults import AS_OF
from tapeworks.sources.capture import Capture


def reconcile_minute_hour_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Find hours where minute and hour bars differ, e.g. due to late trades or lost writes."""
    capture = Capture(spark, folder)
    return store_audit.reconcile_bars(capture.bars(MINUTELY), capture.bars(HOURLY))


def bar_gaps(spark: SparkSession, folder: str, *, minutes: int = 60) -> DataFrame:
    """Find long gaps in each symbol's minute bars as candidates for a backfill."""
    return store_audit.bar_gaps(
        Capture(spark, folder).bars(MINUTELY), minutes * ONE_MINUTE
    )


def log_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find offset ranges missing from the captured trade log."""
    return log_audit.log_offset_gaps(Capture(spark, folder).trade_log().read())


def log_partition_load(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the hourly load per log partition, including invalid and late record counts."""
    return log_audit.log_partition_load(Capture(spark, folder).trade_log().read())


def redelivered_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how much of each hour bar comes from redelivered log records."""
    return log_audit.redelivered_volume(Capture(spark, folder).trade_log().read())


def audit_price_cache(
    spark: SparkSession, folder: str, *, as_of: datetime = AS_OF, dormant_days: int = 7
) -> DataFrame:
    """Flag price store entries that are unrecognized, unparseable, invalid or stale."""
    capture = Capture(spark, folder)
    prices = parse_cache_entries(capture.price_cache())
    return store_audit.audit_price_store(
        prices, capture.bars(HOURLY), as_of, dormant_days * ONE_DAY
    )


def late_trade_audit(
    spark: SparkSession, folder: str, *, delays: Sequence[int] = lateness.DELAYS
) -> DataFrame:
    """Count the late trades that the bar streams would drop at each watermark delay."""
    return lateness.late_trade_audit(Capture(spark, folder).trades(), delays)


def bar_closing_lag(
    spark: SparkSession, folder: str, *, delays: Sequence[int] = lateness.DELAYS
) -> DataFrame:
    """Compute the lag from each bar's end until it would be queryable, per watermark delay."""
    return lateness.bar_closing_lag(Capture(spark, folder).trades(), delays)


def feed_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly percentiles of trade latency from the exchange to the feed reader."""
    return feed_audit.feed_latency(Capture(spark, folder).trades())


def feed_connections(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each reader's connections and the downtime before each reconnect."""
    return feed_audit.feed_connections(Capture(spark, folder).frames())


def feed_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the feed's trade fields, with their types and first-seen times."""
    return feed_audit.feed_field_profile(Capture(spark, folder).frames())


def misspelled_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Find misspelled symbols and the trades missing from the correct bars as a result."""
    return feed_audit.misspelled_symbols(Capture(spark, folder).trades())


def flag_bad_ticks(
    spark: SparkSession, folder: str, *, tolerance: float = 0.1
) -> DataFrame:
    """Flag trades whose price is an outlier relative to neighboring trades."""
    return feed_audit.flag_bad_ticks(
        Capture(spark, folder).trades(), tolerance=tolerance
    )


def score_unusual_bars(
    spark: SparkSession, folder: str, *, threshold: float = 5.0
) -> DataFrame:
    """Score each minute for anomalies in count, volume, sides and prices, relative to its symbol."""
    return unusual_bars.score_unusual_bars(Capture(spark, folder).trades(), threshold)
