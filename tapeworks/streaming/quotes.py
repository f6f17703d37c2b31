"""Match each streaming trade to the prevailing quote at its event time.

Trades are buffered because their quotes may arrive late. Spark's stream-stream join would pair each
trade with every recent quote and send a hot symbol through one task. Instead, each micro-batch runs
a skew-resistant as-of join, and a small state table holds pending trades and unexpired quotes.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    posexplode_outer,
    struct,
    timestamp_millis,
    transform,
    unix_millis,
    when,
)

from tapeworks.functions.messages import is_json_object, parse_trade_time, read_json
from tapeworks.functions.prices import BASIS_POINTS, is_real_price
from tapeworks.functions.times import add_periods
from tapeworks.market import BUY, ONE_MINUTE, SELL
from tapeworks.operators.frames import extract_data_objects, extract_feed_trades
from tapeworks.skew.as_of import as_of_join
from tapeworks.skew.windows import last_non_null
from tapeworks.sources.folders import append_once
from tapeworks.sources.scratch import cached
from tapeworks.sources.tables import Layout, ParquetTable
from tapeworks.sources.trade_log import FRAME_POSITION_COLUMNS
from tapeworks.streaming.group import Batch, StreamGroup

_QUOTE_SCHEMA = "timestamp string, symbol string, bid double, ask double"
_TRADE_SCHEMA = "frame_seq bigint, pos int, symbol string, side string, made_at timestamp, price double"
MATCHES_SCHEMA = f"{_TRADE_SCHEMA}, quoted_at timestamp, bid double, ask double, effective_spread_bps double"

# Holds both trades, which have a price, and quotes, which have a bid and an ask.
PENDING_LAYOUT = Layout(
    f"{_TRADE_SCHEMA}, bid double, ask double", key=FRAME_POSITION_COLUMNS
)


def start_quote_matching(
    streams: StreamGroup,
    frames: DataFrame,
    pending: ParquetTable,
    path: str,
    wait: timedelta = ONE_MINUTE,
    max_age: timedelta = 5 * ONE_MINUTE,
) -> None:
    """Append each trade with its quote to the folder ``path`` once the watermark passes it.

    The watermark is the latest event time of any trade or quote, minus ``wait``. A trade that
    arrives behind the watermark is written immediately, and its quote may already be evicted.
    """

    def process_batch(batch_frames: DataFrame, batch: Batch) -> None:
        is_taker = col("side").isin(BUY, SELL) & is_real_price(col("price"))
        trades_and_frames = extract_feed_trades(batch_frames, keep_others=True)
        new_events = extract_feed_quotes(
            trades_and_frames.filter(is_taker | col("payload").isNotNull()),
            keep_trades=True,
        )
        # Deduplicate because, after a failure, the pending table may already include this batch.
        events = _deduplicate_after_shuffle(
            PENDING_LAYOUT.conform(new_events).union(
                PENDING_LAYOUT.conform(pending.read())
            )
        )
        with cached(events):
            max_event_time_ms = events.agg(F.max(unix_millis("made_at"))).first()[0]
            if max_event_time_ms is None:
                return
            watermark = add_periods(timestamp_millis(lit(max_event_time_ms)), -wait)
            made_at = col("made_at")
            is_quote = col("bid").isNotNull()
            ready_trades = events.filter(~is_quote & (made_at < watermark))
            append_once(
                match_quotes(ready_trades, events.filter(is_quote), max_age),
                path,
                batch.name,
            )
            retention_cutoff = when(
                is_quote, add_periods(watermark, -max_age)
            ).otherwise(watermark)
            pending.replace_days(events.filter(made_at >= retention_cutoff))

    streams.for_each_batch("quote_matching", frames, process_batch)


def extract_feed_quotes(frames: DataFrame, keep_trades: bool = False) -> DataFrame:
    """Extract the feed position, ``symbol``, ``made_at``, ``bid`` and ``ask`` of each valid quote.

    With ``keep_trades``, the input also contains trade rows from :func:`extract_feed_trades`,
    which are passed through.
    """
    payload = col("payload")
    quote = col("_quote")
    bid = col("bid")
    ask = col("ask")
    is_quote_frame = read_json(payload, "table string")["table"] == "quote"
    raw_quotes = when(
        is_quote_frame & is_json_object(payload), extract_data_objects(payload)
    )
    quotes = transform(
        raw_quotes, lambda raw_quote: read_json(raw_quote, _QUOTE_SCHEMA)
    )
    fields = {
        "pos": col("_pos"),
        **{name: quote[name] for name in ("symbol", "bid", "ask")},
        "made_at": parse_trade_time(quote["timestamp"]),
    }
    is_valid = is_real_price(bid) & is_real_price(ask) & (bid <= ask)
    if keep_trades:
        fields |= {
            name: coalesce(name, fields[name]) for name in ("pos", "symbol", "made_at")
        }
        fields |= {name: col(name) for name in ("side", "price")}
        is_valid |= col("price").isNotNull()
    return (
        frames.select("*", posexplode_outer(quotes).alias("_pos", "_quote"))
        .select("frame_seq", *(field.alias(name) for name, field in fields.items()))
        .dropna(subset=["made_at", "symbol"])
        .filter(is_valid)
    )


def match_quotes(trades: DataFrame, quotes: DataFrame, max_age: timedelta) -> DataFrame:
    """As-of join each trade to its latest quote within ``max_age`` and add the effective spread.

    The effective spread is twice the distance from the mid price, in basis points, signed by the
    taker's side.
    """
    position = struct(*FRAME_POSITION_COLUMNS).alias("place")
    quote_struct = struct(col("made_at").alias("quoted_at"), "bid", "ask").alias(
        "offer"
    )
    trade_columns = (*FRAME_POSITION_COLUMNS, "symbol", "side", "made_at", "price")
    matched = as_of_join(
        trades.select(*trade_columns, position),
        quotes.select("symbol", "made_at", position, quote_struct),
        keys=["symbol"],
        probe_order=("made_at", "place"),
        history_order=("made_at", "place"),
        quote=last_non_null(col("offer")),
    )
    is_fresh = col("quote.quoted_at") >= add_periods("made_at", -max_age)
    mid_price = (col("quote.bid") + col("quote.ask")) / 2
    spread = 2 * BASIS_POINTS * (col("price") - mid_price) / mid_price
    effective_spread = (
        when(col("side") == BUY, spread)
        .otherwise(-spread)
        .alias("effective_spread_bps")
    )
    matched = matched.withColumn("quote", when(is_fresh, col("quote")))
    return matched.select(*trade_columns, "quote.*", effective_spread)


def _deduplicate_after_shuffle(df: DataFrame) -> DataFrame:
    """Drop duplicate rows after the shuffle, avoiding map-side partial aggregation.

    Duplicates are rare, so ``distinct`` would make each parsing task buffer all its rows needlessly.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*df.columns).orderBy(*FRAME_POSITION_COLUMNS)
    )
    ranked = df.repartition(*FRAME_POSITION_COLUMNS).withColumn("_rank", row_number)
    return ranked.filter(col("_rank") == 1).drop("_rank")
