"""Schemas, keys and partitioning for the keyed output tables."""

from tapeworks.market import Grain
from tapeworks.sources.tables import Layout

_METRICS_SCHEMA = "num_transactions bigint, total_volume bigint"


def bars(grain: Grain) -> Layout:
    """Return the bar table layout: trade count and volume per symbol and minute or hour."""
    return Layout(
        f"symbol string, {grain.start} timestamp, {_METRICS_SCHEMA}",
        key=("symbol", grain.start),
        dated_by=grain.start,
    )


# Mixed-granularity bars: recent minute bars, plus longer bars rolled up from older ones.
BAR_HISTORY_LAYOUT = Layout(
    f"symbol string, bar_start timestamp, bar_minutes int, {_METRICS_SCHEMA}",
    key=("symbol", "bar_start"),
    dated_by="bar_start",
)

# Latest prices from the feed. Entries imported from another store have no source frame.
PRICE_CACHE_LAYOUT = Layout(
    "cache_key string, price double, frame_seq bigint, pos int",
    key=("cache_key",),
    precedence=("frame_seq", "pos"),
)

# Latest prices derived from the trade archive.
LATEST_PRICES_LAYOUT = Layout(
    "symbol string, side string, cache_key string, price double, seq bigint",
    key=("symbol", "side"),
    precedence=("seq",),
)
