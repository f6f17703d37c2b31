"""Feed health audits: latency, reconnects, schema drift, misspelled symbols and bad ticks."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    col,
    explode,
    lag,
    max_by,
    min_by,
    schema_of_variant,
    size,
    sort_array,
    struct,
    translate,
    trim,
    try_variant_get,
    upper,
    when,
)

from tapeworks.functions.aggregates import sum_or_zero
from tapeworks.functions.messages import (
    CORRUPT_RECORD_COLUMN,
    prevent_inlining,
    is_json_object,
    read_json,
)
from tapeworks.functions.prices import is_outside_band
from tapeworks.functions.times import floor_hour, to_micros, micros_between
from tapeworks.market import BAR_METRICS, ONE_MINUTE, TRADE_ORDER
from tapeworks.operators.bars import trade_metric_aggregates
from tapeworks.operators.frames import TRADE
from tapeworks.operators.trades import drop_incomplete_trades, filter_priced_trades
from tapeworks.skew.quantiles import percentile, rank_histogram
from tapeworks.skew.windows import (
    last_non_null,
    running_min,
    with_bounded_window_columns,
    with_running_aggregates,
)
from tapeworks.sources.scratch import materialize

# The visible ASCII characters, and their full-width forms in the same order.
_PRINTABLE_ASCII = "".join(map(chr, range(0x21, 0x7F)))
_FULL_WIDTH = "".join(map(chr, range(0xFF01, 0xFF5F)))


def feed_latency(trades: DataFrame, late_after: timedelta = ONE_MINUTE) -> DataFrame:
    """Compute exact feed latency percentiles, in microseconds, for each arrival hour.

    ``num_early`` counts trades with negative latency, and ``num_late`` those above ``late_after``.
    """
    latency, count = col("latency"), col("count")
    histogram = (
        trades.filter(col("made_at").isNotNull())
        .groupBy(
            floor_hour("received_at").alias("hour_start"),
            micros_between("made_at", "received_at").alias("latency"),
        )
        .count()
    )
    return (
        rank_histogram(histogram, ["hour_start"], "latency", "count")
        .groupBy("hour_start")
        .agg(
            F.sum(count).alias("num_trades"),
            sum_or_zero(when(latency < 0, count)).alias("num_early"),
            sum_or_zero(when(latency > to_micros(late_after), count)).alias("num_late"),
            percentile("latency", 50).alias("p50_us"),
            percentile("latency", 99).alias("p99_us"),
            F.max(latency).alias("max_us"),
        )
    )


def feed_connections(frames: DataFrame) -> DataFrame:
    """Sessionize each reader's frames into connections and summarize each connection.

    A connection starts at the reader's first frame and at every greeting frame. ``blind_us`` is the
    gap since the last frame of the previous connection.
    """
    greeting_seq = when(_is_greeting(col("payload")), col("frame_seq")).alias(
        "greeting_seq"
    )
    sessionized = with_running_aggregates(
        frames.select("reader_id", "frame_seq", "received_at", greeting_seq),
        keys=["reader_id"],
        order=["frame_seq"],
        connection=last_non_null(col("greeting_seq")),
        previous_at=last_non_null(col("received_at")).before(),
    )
    return (
        sessionized.groupBy("reader_id", "connection")
        .agg(
            F.min("frame_seq").alias("first_frame_seq"),
            min_by("received_at", "frame_seq").alias("opened_at"),
            max_by("received_at", "frame_seq").alias("closed_at"),
            F.count("*").alias("num_frames"),
            min_by(micros_between("previous_at", "received_at"), "frame_seq").alias(
                "blind_us"
            ),
        )
        .drop("connection")
    )


def _is_greeting(payload: Column) -> Column:
    """Check whether a frame has an ``info`` key. A substring prefilter avoids needless parsing."""
    may_contain_key = payload.contains("info") | payload.contains("\\u")
    has_key = read_json(payload, "info string")["info"].isNotNull()
    return may_contain_key & has_key & is_json_object(payload)


def feed_field_profile(frames: DataFrame) -> DataFrame:
    """Profile trade message fields by name and JSON type, with counts and first/last seen times."""
    frame = read_json(
        col("payload"),
        f"table string, data array<variant>, {CORRUPT_RECORD_COLUMN} string",
    )
    spark_type = schema_of_variant("value")
    json_type = (
        when(spark_type == "STRING", "string")
        .when(spark_type == "BOOLEAN", "boolean")
        .when(spark_type == "VOID", "null")
        .when(spark_type.startswith("OBJECT"), "object")
        .when(spark_type.startswith("ARRAY"), "array")
        .otherwise("number")
    )
    fields = try_variant_get("element", "$", "map<string, variant>")
    return (
        frames.select("received_at", prevent_inlining(frame).alias("frame"))
        .filter(
            (col("frame.table") == TRADE) & col("frame")[CORRUPT_RECORD_COLUMN].isNull()
        )
        .select("received_at", explode("frame.data").alias("element"))
        .select("received_at", explode(fields).alias("field_name", "value"))
        .groupBy("field_name", json_type.alias("json_type"))
        .agg(
            F.count("*").alias("num_messages"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def misspelled_symbols(trades: DataFrame) -> DataFrame:
    """Find symbols that differ from a more traded symbol only in case, padding or character width.

    Symbols are matched exactly everywhere else, so each variant gets its own bars and prices, which
    are missing from the canonical ``usual_symbol``.
    """
    half_width_symbol = translate("symbol", _FULL_WIDTH, _PRINTABLE_ASCII)
    symbol_stats = (
        drop_incomplete_trades(trades)
        .groupBy("symbol")
        .agg(*trade_metric_aggregates())
        .withColumns(
            {
                "plain": upper(trim(half_width_symbol)),
                "rarity": -col("num_transactions"),
            }
        )
    )
    ranked = with_running_aggregates(
        materialize(symbol_stats, "spellings"),
        keys=["plain"],
        order=["rarity", "symbol"],
        usual=running_min(struct("rarity", "symbol")).before(),
    )
    return ranked.filter(col("usual").isNotNull()).select(
        "symbol", col("usual.symbol").alias("usual_symbol"), *BAR_METRICS
    )


def flag_bad_ticks(
    trades: DataFrame,
    window_radius: int = 5,
    tolerance: float = 0.1,
    min_trades: int = 5,
) -> DataFrame:
    """Return trades whose price deviates from a centered rolling median by more than ``tolerance``.

    The window covers the trade and ``window_radius`` trades on each side, and must contain at least
    ``min_trades`` trades. For an even count, the median is the lower of the two middle prices.
    """

    def window_price_columns(window: WindowSpec) -> dict[str, Column]:
        prices = (
            lag("price", offset).over(window)
            for offset in range(-window_radius, window_radius + 1)
        )
        return {"around": array(*prices)}

    priced_trades = filter_priced_trades(trades).select(
        "seq", "symbol", "made_at", "price"
    )
    price = col("price")
    sorted_prices = col("ordered")
    # The median lies between the min and max, so this rules out nearly all trades without sorting.
    is_candidate = is_outside_band(
        price / array_min("around"), tolerance
    ) | is_outside_band(price / array_max("around"), tolerance)
    return (
        with_bounded_window_columns(
            priced_trades, ["symbol"], TRADE_ORDER, window_radius, window_price_columns
        )
        .filter(is_candidate)
        .withColumn("ordered", prevent_inlining(sort_array(array_compact("around"))))
        .withColumn(
            "median_price", sorted_prices[((size(sorted_prices) - 1) / 2).cast("int")]
        )
        .withColumn("price_ratio", price / col("median_price"))
        .filter(
            (size(sorted_prices) >= min_trades)
            & is_outside_band(col("price_ratio"), tolerance)
        )
        .drop("around", "ordered")
    )
