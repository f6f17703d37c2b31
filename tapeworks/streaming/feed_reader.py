"""Ingest raw feed frames into the trade log and update the latest prices."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exists, when

from tapeworks.market import WATCHLIST
from tapeworks.operators.frames import (
    decode_frames,
    frames_to_records,
    should_quarantine,
)
from tapeworks.operators.prices import get_latest_feed_prices
from tapeworks.operators.trades import filter_symbols
from tapeworks.sources.folders import append_once
from tapeworks.sources.scratch import cached
from tapeworks.sources.tables import KeyedTable
from tapeworks.sources.trade_log import TradeLog
from tapeworks.streaming.group import Batch, StreamGroup

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeedTargets:
    """The feed reader's output sinks. ``quarantine`` is the directory for malformed frames."""

    log: TradeLog
    prices: KeyedTable | None
    quarantine: str


def start_feed_reader(
    streams: StreamGroup,
    frames: DataFrame,
    targets: FeedTargets,
    watchlist: Sequence[str] | None = WATCHLIST,
) -> None:
    """Publish watchlist trades from the ``frames`` stream and upsert their latest prices.

    Trades with missing fields or wrong types are published as received, since validation and repair
    are left to the log's consumers. If ``watchlist`` is ``None``, every message is published.
    """
    if watchlist is None:
        matches_watchlist = col("messages").isNotNull()
    else:
        matches_watchlist = exists(
            "messages", lambda message: message["symbol"].isin(*watchlist)
        )
    filtered_df = (
        decode_frames(frames, keep_written=True)
        .filter(should_quarantine() | matches_watchlist)
        .withColumn("payload", when(should_quarantine(), col("payload")))
    )
    streams.for_each_batch(
        "feed_reader",
        filtered_df,
        lambda df, batch: _write_batch(df, batch, targets, watchlist),
    )


def _write_batch(
    decoded_df: DataFrame,
    batch: Batch,
    targets: FeedTargets,
    watchlist: Sequence[str] | None,
) -> None:
    """Write a micro-batch of frames to all three sinks, caching it so it is parsed only once.

    Each write is safe to retry, so a batch that fails between writes can simply be rerun.
    """
    with cached(decoded_df):
        records = frames_to_records(decoded_df)
        if watchlist is not None:
            records = filter_symbols(records, watchlist)
        targets.log.append(records, batch.name)
        if targets.prices:
            targets.prices.upsert(get_latest_feed_prices(records))
        malformed_df = decoded_df.filter(should_quarantine()).drop("messages")
        if num_malformed := malformed_df.count():
            append_once(malformed_df, targets.quarantine, batch.name)
            logger.warning(
                "%d broken frames set aside in %s", num_malformed, targets.quarantine
            )
