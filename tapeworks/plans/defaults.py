"""Default job parameters, chosen for a capture covering 27 to 30 January 2024."""

from datetime import UTC, datetime, timedelta

from tapeworks.market import WATCHLIST

CAPTURE_START = datetime(2024, 1, 27, 12, tzinfo=UTC)
CAPTURE_END = datetime(2024, 1, 30, 12, tzinfo=UTC)

# Query time and parameters. The last symbol exercises the unknown-symbol case.
AS_OF = datetime(2024, 1, 30, 11, 30, 45, tzinfo=UTC)
SYMBOLS = (*WATCHLIST, "NOSUCHUSD")
LEADING_SYMBOL = "ETHUSD"
RECENT_MINUTES = 120

# Models train on data before this cutoff and score data after it.
TRAIN_UNTIL = datetime(2024, 1, 29, 12, tzinfo=UTC)

# Minute bars before this cutoff are downsampled.
DOWNSAMPLE_BEFORE = datetime(2024, 1, 23, tzinfo=UTC)

# Cutoffs that split a trade log replay into batches.
RESTART_AT = datetime(2024, 1, 29, tzinfo=UTC)
DELIVERY_CUTOFFS = tuple(CAPTURE_START + timedelta(hours=12 * n) for n in range(1, 6))
