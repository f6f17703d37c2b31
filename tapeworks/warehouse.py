"""Manage the trade log, both bar tables and the price store under a single root folder."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tapeworks.functions.times import as_utc, floor_minute, timestamp_literal
from tapeworks.market import BAR_METRICS, GRAINS, HOURLY, MINUTELY, WATCHLIST, Grain
from tapeworks.operators import documents, questions, requests
from tapeworks.sources import layouts
from tapeworks.sources.tables import KeyedTable, ParquetTable
from tapeworks.sources.trade_log import FRAME_POSITION_COLUMNS, FileLog, TradeLog
from tapeworks.streaming.aggregator import start_bar_streams
from tapeworks.streaming.feed_reader import FeedTargets, start_feed_reader
from tapeworks.streaming.group import StreamGroup


class Warehouse:
    """The tables and checkpoints under ``folder``, created if they do not exist.

    Jobs process the available data and return; with ``trigger_interval`` they run at that interval
    until stopped. Pass ``log``, ``bars`` or ``prices`` to use other stores instead of files.
    ``delays`` sets the watermark delay for each grain and defaults to one bar length.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        log: TradeLog | None = None,
        bars: Mapping[Grain, KeyedTable] | None = None,
        delays: Mapping[Grain, timedelta] | None = None,
        prices: KeyedTable | None = None,
    ):
        self.delays = delays
        self.log = log or FileLog.create(
            spark, f"{folder}/trade_log", FRAME_POSITION_COLUMNS
        )
        self.bars = bars or {
            grain: ParquetTable(
                spark, f"{folder}/{grain.name}_bars", layouts.bars(grain)
            )
            for grain in GRAINS
        }
        self.prices = prices or ParquetTable(
            spark, f"{folder}/prices", layouts.PRICE_CACHE_LAYOUT
        )
        self.broken_frames = f"{folder}/broken_frames"
        self.checkpoints = f"{folder}/checkpoints"

    def ingest(
        self,
        frames: DataFrame,
        watchlist: Sequence[str] = WATCHLIST,
        trigger_interval: timedelta | None = None,
    ) -> None:
        """Run the feed reader, ingesting the ``frames`` stream into the trade log and price store."""
        with StreamGroup(self.checkpoints, trigger_interval) as streams:
            start_feed_reader(streams, frames, self._feed_targets(), watchlist)

    def aggregate(self, trigger_interval: timedelta | None = None) -> None:
        """Aggregate the trade log into both bar tables concurrently.

        A backlog processed in a single batch is decoded once for both. With multiple batches, shared
        decoding could combine two batches for a grain, changing which trades it drops as late.
        """
        is_single_batch = (
            trigger_interval is None
            and isinstance(self.log, FileLog)
            and not self.log.files_per_batch
        )
        decode_once = is_single_batch and len(self.bars) > 1
        with StreamGroup(self.checkpoints, trigger_interval) as streams:
            start_bar_streams(streams, self.log, self.bars, self.delays, decode_once)

    def run(
        self,
        frames: DataFrame,
        watchlist: Sequence[str] = WATCHLIST,
        trigger_interval: timedelta | None = None,
    ) -> None:
        """Run ingestion and aggregation sequentially, or concurrently if ``trigger_interval`` is set."""
        if trigger_interval is None:
            self.ingest(frames, watchlist)
            self.aggregate()
            return
        with StreamGroup(self.checkpoints, trigger_interval) as streams:
            start_feed_reader(streams, frames, self._feed_targets(), watchlist)
            start_bar_streams(streams, self.log, self.bars, self.delays)

    def compact(self) -> None:
        """Compact the Parquet tables. Call only when no stream is writing; streams auto-compact."""
        for table in self._parquet_tables():
            table.compact()

    def superseded_folders(self) -> list[str]:
        """List the table folders that new readers no longer need. Safe to call while streams run."""
        return [
            path
            for table in self._parquet_tables()
            for path in table.superseded_versions() + table.superseded_commits()
        ]

    def respond(
        self,
        path: str,
        symbol: str | None = None,
        minutes: int | None = None,
        top_n: int | None = None,
        as_of: datetime | None = None,
    ) -> DataFrame:
        """Return the JSON ``document`` for endpoint ``path``; hourly endpoints return one per symbol.

        Raises ValueError if the path is unknown or a required argument is missing or invalid.
        """
        hourly_queries = {
            requests.HOURLY_COUNTS: questions.hourly_trade_counts,
            requests.HOURLY_VOLUME: questions.hourly_volume,
            requests.HOURLY_STATS: questions.hourly_stats,
        }
        if path in hourly_queries:
            rendered = documents.render_series_documents(
                hourly_queries[path](self.bars[HOURLY].read(), as_of)
            )
        elif path == requests.RECENT_TRADES:
            trade_count = questions.recent_trade_count(
                self.bars[MINUTELY].read(), symbol, minutes, as_of
            )
            rendered = documents.render_row_documents(trade_count)
        elif path == requests.TOP_SYMBOLS:
            ranking = questions.top_symbols(self.bars[MINUTELY].read(), top_n, as_of)
            rendered = documents.render_ranking_document(ranking)
        elif path == requests.CURRENT_PRICE:
            rendered = documents.render_row_documents(
                questions.current_price(self.prices.read(), symbol)
            )
        else:
            raise ValueError(f"no question has the path {path!r}")
        return rendered.select("document")

    def answers(
        self, symbol: str, minutes: int, top_n: int, as_of: datetime | None = None
    ) -> DataFrame:
        """Union the results of all six queries, labelled by ``answer``, with nulls in unused columns.

        ``period_start`` is a bar's hour, the start of a lookback window, or the minute of ``as_of``.
        """
        as_of = as_utc(as_of)
        query_time = timestamp_literal(as_of)
        hour_start = col(HOURLY.start)
        hour_bars = self.bars[HOURLY].read()
        minute_bars = self.bars[MINUTELY].read()
        trade_count = questions.recent_trade_count(minute_bars, symbol, minutes, as_of)
        recent_count = trade_count.withColumnRenamed("num_trades", "num_transactions")
        results = {
            "counts": (questions.hourly_trade_counts(hour_bars, as_of), hour_start),
            "volume": (questions.hourly_volume(hour_bars, as_of), hour_start),
            "stats": (questions.hourly_stats(hour_bars, as_of), hour_start),
            "recent": (
                recent_count,
                questions.n_minute_lookback(query_time, minutes)[0],
            ),
            "top": (
                questions.top_symbols(minute_bars, top_n, as_of),
                questions.one_hour_lookback(query_time)[0],
            ),
            "price": (
                questions.current_price(self.prices.read(), symbol),
                floor_minute(query_time),
            ),
        }
        labelled_results = [
            df.withColumns({"answer": lit(name), "period_start": start})
            for name, (df, start) in results.items()
        ]
        combined_results = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), labelled_results
        )
        price_columns = ("buy_price", "sell_price")
        return combined_results.select(
            "answer", "symbol", "period_start", *BAR_METRICS, *price_columns
        )

    def _feed_targets(self) -> FeedTargets:
        return FeedTargets(self.log, self.prices, self.broken_frames)

    def _parquet_tables(self) -> list[ParquetTable]:
        tables = (*self.bars.values(), self.prices)
        return [table for table in tables if isinstance(table, ParquetTable)]
