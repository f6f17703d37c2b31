"""Validate logged API requests and compute their point-in-time responses in batch.

A request may be logged more than once; rows with the same ``request_id`` are duplicates.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    create_map,
    explode,
    lit,
    nullif,
    when,
)

from tapeworks.functions.aggregates import or_zero, sum_or_zero
from tapeworks.functions.times import floor_hour, period_number, add_periods, time_range
from tapeworks.market import BUY, ONE_HOUR, ONE_MINUTE, SELL
from tapeworks.operators import questions
from tapeworks.operators.prices import filter_price_updates
from tapeworks.operators.rankings import compute_trailing_hour_rankings
from tapeworks.skew.as_of import as_of_join
from tapeworks.skew.windows import last_non_null, running_sum
from tapeworks.sources.scratch import materialize

# Endpoint paths for the six API queries.
HOURLY_COUNTS = "/transactions/last_6_hours"
HOURLY_VOLUME = "/volume/last_6_hours"
HOURLY_STATS = "/aggregated_stats/last_12_hours"
RECENT_TRADES = "/trades/last_n_minutes"
TOP_SYMBOLS = "/top_cryptos_last_hour"
CURRENT_PRICE = "/current_price"
PATHS = (
    HOURLY_COUNTS,
    HOURLY_VOLUME,
    HOURLY_STATS,
    RECENT_TRADES,
    TOP_SYMBOLS,
    CURRENT_PRICE,
)

HTTP_OK = 200
HTTP_NOT_FOUND = 404
HTTP_UNPROCESSABLE_ENTITY = 422


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Parse ``n_minutes`` and ``top_n``, and add each request's ``status`` and time range."""
    endpoint = col("endpoint")
    requested_at = col("requested_at")
    has_symbol = col("symbol").isNotNull()
    has_required_params = (
        when(endpoint.isin(HOURLY_COUNTS, HOURLY_VOLUME, HOURLY_STATS), True)
        .when(endpoint == RECENT_TRADES, has_symbol & col("n_minutes").isNotNull())
        .when(endpoint == TOP_SYMBOLS, col("top_n").isNotNull())
        .when(endpoint == CURRENT_PRICE, has_symbol)
    )
    status = (
        when(has_required_params, HTTP_OK)
        .when(~has_required_params, HTTP_UNPROCESSABLE_ENTITY)
        .otherwise(HTTP_NOT_FOUND)
    )
    ranges = {
        HOURLY_COUNTS: questions.six_hour_lookback(requested_at),
        HOURLY_VOLUME: questions.six_hour_lookback(requested_at),
        HOURLY_STATS: questions.twelve_hour_lookback(requested_at),
        RECENT_TRADES: questions.n_minute_lookback(requested_at, col("n_minutes")),
        TOP_SYMBOLS: questions.one_hour_lookback(requested_at),
    }

    def get_range_bound(index: int) -> Column:
        endpoint_bounds = (
            when(endpoint == path, bounds[index]) for path, bounds in ranges.items()
        )
        return when(has_required_params, coalesce(*endpoint_bounds))

    int_params = {
        name: _parse_positive_int(col(name)) for name in ("n_minutes", "top_n")
    }
    return requests.withColumns(int_params).withColumns(
        {
            "status": status,
            "range_start": get_range_bound(0),
            "range_end": get_range_bound(1),
        }
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return each request's ``status`` and time range ``[range_start, range_end)``, if any."""
    resolved = resolve_requests(requests)
    return resolved.select(
        "request_id", "status", "range_start", "range_end"
    ).distinct()


def answer_trade_counts(requests: DataFrame, minute_bars: DataFrame) -> DataFrame:
    """Return ``num_trades`` for each valid last-N-minutes request.

    The count is the difference between the symbol's running totals at the two range bounds, so
    the cost is independent of the lookback length.
    """
    valid_requests = _filter_valid_requests(
        requests, RECENT_TRADES, "symbol", "n_minutes", "range_start", "range_end"
    )
    signed_bounds = explode(create_map(lit(-1), "range_start", lit(1), "range_end"))
    bars = minute_bars.select(
        "symbol",
        add_periods("minute_start", timedelta.resolution).alias("begun_by"),
        or_zero("num_transactions").alias("trades"),
    )
    running_totals = as_of_join(
        valid_requests.select(
            "request_id", "symbol", "n_minutes", signed_bounds.alias("sign", "end")
        ),
        bars,
        keys=["symbol"],
        probe_order=("end", "request_id"),
        history_order=("begun_by", "trades"),
        trades_before=running_sum(col("trades")),
    )
    return running_totals.groupBy("request_id", "symbol", "n_minutes").agg(
        sum_or_zero(col("sign") * col("trades_before")).alias("num_trades")
    )


def answer_prices(requests: DataFrame, trades: DataFrame) -> DataFrame:
    """Return the Buy and Sell prices as of each valid current-price request."""
    return join_latest_price_updates(requests, trades, "price").drop("requested_at")


def join_latest_price_updates(
    requests: DataFrame, trades: DataFrame, column: str
) -> DataFrame:
    """As-of join each valid current-price request to the latest Buy and Sell price updates.

    The matched trades' ``column`` values are returned as ``buy_<column>`` and ``sell_<column>``.
    """
    side, value = col("side"), col(column)
    return as_of_join(
        _filter_valid_requests(requests, CURRENT_PRICE, "symbol", "requested_at"),
        filter_price_updates(trades.filter(side.isin(BUY, SELL))).withColumn(
            "is_buy", side == BUY
        ),
        keys=["symbol"],
        probe_order=("requested_at", "request_id"),
        history_order=("received_at", "seq"),
        **{
            f"buy_{column}": last_non_null(when(col("is_buy"), value)),
            f"sell_{column}": last_non_null(when(~col("is_buy"), value)),
        },
    )


def answer_hourly(requests: DataFrame, hour_bars: DataFrame) -> DataFrame:
    """Return one response per hourly endpoint and request hour, with its ``num_requests``."""
    endpoint = col("endpoint")
    requested_hours = (
        resolve_requests(
            requests.filter(endpoint.isin(HOURLY_COUNTS, HOURLY_VOLUME, HOURLY_STATS))
        )
        .withColumn("request_hour", floor_hour("requested_at"))
        .groupBy("endpoint", "request_hour", "range_start", "range_end")
        .agg(count_distinct("request_id").alias("num_requests"))
        .withColumn(
            "hour_start", explode(time_range("range_start", "range_end", ONE_HOUR))
        )
    )
    return hour_bars.join(
        materialize(requested_hours, "hours-asked"), "hour_start"
    ).select(
        "endpoint",
        "request_hour",
        "symbol",
        "hour_start",
        when(endpoint != HOURLY_VOLUME, col("num_transactions")).alias(
            "num_transactions"
        ),
        when(endpoint != HOURLY_COUNTS, col("total_volume")).alias("total_volume"),
        "num_requests",
    )


def answer_top_symbols(requests: DataFrame, minute_bars: DataFrame) -> DataFrame:
    """Return the volume ranking for each valid top-N request.

    Requests in the same minute share one ranking, computed up to their largest N.
    """
    valid_requests = _filter_valid_requests(
        requests, TOP_SYMBOLS, "top_n", "range_end"
    ).select(
        "request_id", "top_n", period_number("range_end", ONE_MINUTE).alias("minute")
    )
    distinct_queries = materialize(
        valid_requests.select("minute", "top_n").distinct(), "minutes-asked"
    )
    rank_limits = distinct_queries.groupBy("minute").agg(F.max("top_n").alias("depth"))
    rankings = compute_trailing_hour_rankings(minute_bars, rank_limits)
    responses = rankings.join(distinct_queries, "minute").filter("volume_rank <= top_n")
    return valid_requests.join(responses, ["minute", "top_n"]).select(
        "request_id", "volume_rank", "symbol", "total_volume"
    )


def _filter_valid_requests(requests: DataFrame, path: str, *columns: str) -> DataFrame:
    """Return ``request_id`` and ``columns`` for the valid requests to ``path``, deduplicated."""
    resolved = resolve_requests(requests.filter(col("endpoint") == path))
    return (
        resolved.filter(col("status") == HTTP_OK)
        .select("request_id", *columns)
        .distinct()
    )


def _parse_positive_int(text: Column) -> Column:
    """Parse one to seven ASCII digits as a positive integer; return null for anything else."""
    return nullif(when(text.rlike(r"\A[0-9]{1,7}\z"), text.try_cast("int")), lit(0))
