"""Shared market definitions: the watchlist, trade sides and bar intervals."""

from dataclasses import dataclass
from datetime import timedelta

# The symbols the feed reader subscribes to by default.
WATCHLIST = ("ETHUSD", "ADAUSD", "DOGEUSD", "SOLUSD")

# Taker side values, as sent by the exchange.
BUY = "Buy"
SELL = "Sell"

TRADE_FIELDS = ("made_at", "symbol", "side", "size", "price")

# Fills of the same order share a timestamp, so the arrival sequence breaks ties.
TRADE_ORDER = ("made_at", "seq")

BAR_METRICS = ("num_transactions", "total_volume")

ONE_MINUTE = timedelta(minutes=1)
ONE_HOUR = timedelta(hours=1)
ONE_DAY = timedelta(days=1)


@dataclass(frozen=True)
class Grain:
    """The time granularity of a bar table."""

    name: str
    length: timedelta

    @property
    def start(self) -> str:
        """The name of the bar start timestamp column."""
        return f"{self.name}_start"


MINUTELY = Grain("minute", ONE_MINUTE)
HOURLY = Grain("hour", ONE_HOUR)
GRAINS = (MINUTELY, HOURLY)
