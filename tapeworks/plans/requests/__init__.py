"""Validate logged API requests, compute their responses in batch, and report API usage."""

from pyspark.sql import DataFrame, SparkSession

from tapeworks.analytics import api_usage
from tapeworks.market import HOURLY, ONE_MINUTE, MINUTELY
from tapeworks.operators import requests
from tapeworks.sources.capture import Capture


def validate_api_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the HTTP status and queried time range of each request."""
    return requests.validate_requests(Capture(spark, folder).requests())


def answer_trade_count_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Count trades for each last-N-minutes request, using its symbol, window and request time."""
    capture = Capture(spark, folder)
    return requests.answer_trade_counts(capture.requests(), capture.bars(MINUTELY))


def answer_top_symbol_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Rank symbols for each top-N request over the hour before its request time."""
    capture = Capture(spark, folder)
    return requests.answer_top_symbols(capture.requests(), capture.bars(MINUTELY))


def answer_price_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct point-in-time prices for each current-price request from the trade archive."""
    capture = Capture(spark, folder)
    return requests.answer_prices(capture.requests(), capture.trades())


def answer_hourly_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the three cacheable hourly responses for each hour in which they were requested."""
    capture = Capture(spark, folder)
    return requests.answer_hourly(capture.requests(), capture.bars(HOURLY))


def hourly_api_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize hourly requests, rejections, peak rate and potential cache savings per endpoint."""
    return api_usage.summarize_api_usage(Capture(spark, folder).requests())


def served_price_age(
    spark: SparkSession, folder: str, *, stale_minutes: int = 60
) -> DataFrame:
    """Report the age and stale count of prices served to current-price requests, per symbol."""
    capture = Capture(spark, folder)
    return api_usage.served_price_age(
        capture.requests(), capture.trades(), stale_minutes * ONE_MINUTE
    )
