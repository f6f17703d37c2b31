"""API usage and response freshness metrics."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    least,
    struct,
    when,
)

from tapeworks.functions.times import (
    floor_hour,
    to_micros,
    micros_between,
    period_number,
)
from tapeworks.market import ONE_HOUR
from tapeworks.operators.requests import (
    CURRENT_PRICE,
    HTTP_OK,
    PATHS,
    RECENT_TRADES,
    TOP_SYMBOLS,
    join_latest_price_updates,
    resolve_requests,
)

# Catch-all label for paths other than the six known endpoints.
OTHER_PATHS = "other"


def summarize_api_usage(requests: DataFrame) -> DataFrame:
    """Compute total calls, rejected calls and peak calls per second for each endpoint and hour.

    ``num_answers`` counts the distinct queries among accepted calls. The rest would have been cache
    hits if range responses were cached by range and prices were cached for one second.
    """
    endpoint = col("endpoint")
    is_accepted = col("status") == HTTP_OK
    epoch_second = period_number("requested_at", timedelta(seconds=1))
    cache_key = struct(
        "range_start",
        "range_end",
        when(endpoint.isin(RECENT_TRADES, CURRENT_PRICE), col("symbol")),
        when(endpoint == TOP_SYMBOLS, col("top_n")),
        when(endpoint == CURRENT_PRICE, epoch_second),
    )
    calls = (
        resolve_requests(requests)
        .select(
            "request_id",
            when(endpoint.isin(*PATHS), endpoint)
            .otherwise(OTHER_PATHS)
            .alias("endpoint"),
            floor_hour("requested_at").alias("hour_start"),
            epoch_second.alias("second"),
            when(is_accepted, cache_key).alias("question"),
        )
        .distinct()
    )
    group_cols = ["endpoint", "hour_start"]
    call_counts = (
        calls.groupBy(*group_cols, "second")
        .agg(count("*").alias("calls"), count("question").alias("accepted"))
        .groupBy(*group_cols)
        .agg(
            F.sum("calls").alias("num_calls"),
            F.sum(col("calls") - col("accepted")).alias("num_rejected"),
            F.max("calls").alias("peak_per_second"),
        )
    )
    distinct_query_counts = calls.groupBy(*group_cols).agg(
        count_distinct("question").alias("num_answers")
    )
    return call_counts.join(distinct_query_counts, group_cols)


def served_price_age(
    requests: DataFrame, trades: DataFrame, stale_after: timedelta = ONE_HOUR
) -> DataFrame:
    """Summarize the age of the prices served for each requested symbol.

    Responses carry no price timestamps. A response's age is that of the older of its buy and sell
    prices, and it counts as incomplete if either is missing.
    """
    age = col("age")
    buy_received_at = col("buy_received_at")
    sell_received_at = col("sell_received_at")
    oldest_update_at = when(
        buy_received_at.isNotNull() & sell_received_at.isNotNull(),
        least(buy_received_at, sell_received_at),
    )
    return (
        join_latest_price_updates(requests, trades, "received_at")
        .withColumn("age", micros_between(oldest_update_at, "requested_at"))
        .groupBy("symbol")
        .agg(
            count("*").alias("num_calls"),
            count_if(age.isNull()).alias("num_incomplete"),
            count_if(age > to_micros(stale_after)).alias("num_stale"),
            avg(age).alias("mean_age_us"),
            F.max(age).alias("max_age_us"),
        )
    )
