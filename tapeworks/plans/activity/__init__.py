"""Reports and models of trading activity over time."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tapeworks.analytics import activity, sketches
from tapeworks.market import HOURLY, MINUTELY
from tapeworks.models import forecast, hour_clusters
from tapeworks.plans.defaults import TRAIN_UNTIL
from tapeworks.sources.capture import Capture


def rolling_hour_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's trailing one-hour trade count and volume at every minute bar."""
    return activity.compute_rolling_activity(Capture(spark, folder).bars(MINUTELY))


def activity_spikes(spark: SparkSession, folder: str, *, factor: int = 5) -> DataFrame:
    """Find minutes in which a symbol's trade rate spikes to ``factor`` times its trailing-day rate."""
    return activity.activity_spikes(
        Capture(spark, folder).bars(MINUTELY), factor=factor
    )


def hourly_leaderboard(
    spark: SparkSession, folder: str, *, top_n: int = 10
) -> DataFrame:
    """Return each hour's top symbols by volume, with their rank in the previous hour."""
    return activity.hourly_leaderboard(Capture(spark, folder).bars(HOURLY), top_n)


def market_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate trade count and volume by symbol, day and hour, and for the whole market."""
    return activity.market_totals(Capture(spark, folder).bars(HOURLY))


def resample_bars(
    spark: SparkSession, folder: str, *, minutes: Sequence[int] = (5, 15, 240, 1440)
) -> DataFrame:
    """Resample the stored minute bars to each interval in ``minutes``."""
    return activity.resample_bars(Capture(spark, folder).bars(MINUTELY), minutes)


def intraday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distribution of each symbol's trading activity by hour of day."""
    return activity.intraday_profile(Capture(spark, folder).bars(HOURLY))


def approx_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail quantiles of trade size per symbol."""
    return sketches.compute_size_quantiles(Capture(spark, folder).trades())


def approx_market_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct symbol and price level counts over the trailing day, for every hour."""
    return sketches.estimate_market_breadth(Capture(spark, folder).trades())


def approx_common_trade_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent (symbol, size) pairs, an indicator of automated trading."""
    return sketches.find_frequent_trade_sizes(Capture(spark, folder).trades())


def forecast_hourly_trades(
    spark: SparkSession, folder: str, *, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Train on hour bars before ``train_until`` and forecast each later bar's trade count."""
    return forecast.forecast_hourly_trades(
        Capture(spark, folder).bars(HOURLY), train_until
    )


def cluster_symbols_by_hours(
    spark: SparkSession, folder: str, *, clusters: int = 4
) -> DataFrame:
    """Cluster symbols by the hours of the day in which they trade."""
    return hour_clusters.cluster_symbols_by_hours(
        Capture(spark, folder).bars(HOURLY), clusters
    )
