"""Track the latest prices in a stream of archived trades and alert on price jumps."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lag, lit, raise_error, when

from tapeworks.functions.prices import is_outside_band, is_real_price
from tapeworks.operators.prices import get_latest_prices, filter_price_updates
from tapeworks.skew.windows import with_bounded_window_columns
from tapeworks.sources.folders import append_once
from tapeworks.sources.tables import KeyedTable
from tapeworks.streaming.group import Batch, StreamGroup

ALERTS_SCHEMA = (
    "seq bigint, symbol string, side string, price double, previous_price double,"
    " price_ratio double"
)


def start_latest_prices(
    streams: StreamGroup, trades: DataFrame, table: KeyedTable
) -> None:
    """Upsert each batch's latest prices. The table keeps the higher seq, so order doesn't matter."""
    streams.for_each_batch(
        "latest_prices",
        trades,
        lambda batch_df, _: table.upsert(get_latest_prices(batch_df)),
    )


def start_price_alerts(
    streams: StreamGroup,
    trades: DataFrame,
    last_prices: KeyedTable,
    path: str,
    tolerance: float = 0.01,
) -> None:
    """Append price alerts to the folder ``path``. Batches of ``trades`` must arrive in seq order.

    A batch with an update that precedes a stored price fails the stream before writing anything,
    since it would invalidate alerts that were already emitted.

    A stateful operator would send all trades for a hot symbol through one task. Instead, each
    micro-batch uses a skew-resistant batch window, and ``last_prices`` holds state between batches.
    """

    def process_batch(updates: DataFrame, batch: Batch) -> None:
        # Write alerts first: they cannot be recomputed once the stored prices are overwritten.
        append_once(
            detect_price_jumps(updates, last_prices.read(), tolerance), path, batch.name
        )
        last_prices.upsert(get_latest_prices(updates))

    updates = filter_price_updates(trades).filter(is_real_price(col("price")))
    streams.for_each_batch(
        "price_alerts", updates.select("seq", "symbol", "side", "price"), process_batch
    )


def detect_price_jumps(
    updates: DataFrame, last_prices: DataFrame, tolerance: float
) -> DataFrame:
    """Return the ``updates`` whose relative change from the previous price exceeds ``tolerance``."""
    columns = ("seq", "symbol", "side", "price")
    combined_prices = updates.select(*columns, lit(True).alias("is_new")).unionByName(
        last_prices.select(*columns, lit(False).alias("is_new"))
    )
    with_previous_price = with_bounded_window_columns(
        combined_prices,
        keys=["symbol", "side"],
        order=["seq", "is_new"],
        reach=1,
        columns=lambda window: {"previous_price": lag("price").over(window)},
    )
    # A stored price sorts first for its symbol and side, unless an update arrived out of order.
    error_message = concat(lit("trades came out of seq order, after seq "), col("seq"))
    is_update = when(col("is_new"), True).when(
        col("previous_price").isNotNull(), raise_error(error_message)
    )
    return (
        with_previous_price.withColumn(
            "price_ratio", col("price") / col("previous_price")
        )
        .filter(when(is_update, is_outside_band(col("price_ratio"), tolerance)))
        .drop("is_new")
    )
