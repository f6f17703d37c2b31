"""Market structure jobs: per-symbol order flow and co-movement across symbols."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tapeworks.analytics import co_movement, order_flow
from tapeworks.models import factors, trade_side
from tapeworks.plans.defaults import LEADING_SYMBOL, TRAIN_UNTIL
from tapeworks.sources.capture import Capture


def order_flow_imbalance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the hourly and cumulative imbalance of buy and sell volume per symbol."""
    return order_flow.order_flow_imbalance(Capture(spark, folder).trades())


def volume_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each symbol's daily volume by price level."""
    return order_flow.volume_profile(Capture(spark, folder).trades())


def large_orders(
    spark: SparkSession, folder: str, *, percentile: int = 99
) -> DataFrame:
    """Reconstruct taker orders from their fills, and return the largest per symbol."""
    return order_flow.large_orders(Capture(spark, folder).trades(), percentile)


def round_trip_volume(
    spark: SparkSession, folder: str, *, seconds: int = 60
) -> DataFrame:
    """Compute each symbol's daily volume that reverses a recent trade, a sign of wash trading."""
    return order_flow.round_trip_volume(
        Capture(spark, folder).trades(), timedelta(seconds=seconds)
    )


def fit_price_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the price impact of order flow imbalance for each symbol."""
    return order_flow.fit_price_impact(Capture(spark, folder).trades())


def infer_trade_side(
    spark: SparkSession, folder: str, *, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Train a Buy/Sell classifier on trades before ``train_until``, and label later trades."""
    return trade_side.infer_trade_side(Capture(spark, folder).trades(), train_until)


def market_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an hourly market price index, with counts of advancing and declining symbols."""
    return co_movement.compute_market_index(Capture(spark, folder).trades())


def return_correlations(
    spark: SparkSession, folder: str, *, top_n: int = 100
) -> DataFrame:
    """Compute the correlations of hourly returns among the ``top_n`` most traded symbols."""
    return co_movement.return_correlations(Capture(spark, folder).trades(), top_n)


def benchmark_betas(
    spark: SparkSession, folder: str, *, benchmark: str = LEADING_SYMBOL
) -> DataFrame:
    """Compute each symbol's beta to ``benchmark`` from hourly returns."""
    return co_movement.benchmark_betas(Capture(spark, folder).trades(), benchmark)


def co_movement_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster all symbols by the correlation of their price movements."""
    return co_movement.co_movement_groups(Capture(spark, folder).trades())


def market_return_factors(
    spark: SparkSession, folder: str, *, num_factors: int = 3
) -> DataFrame:
    """Compute the main common factors of hourly returns and each symbol's exposure to them."""
    return factors.market_return_factors(Capture(spark, folder).trades(), num_factors)
