"""Generate a small capture covering the edge cases that the table schemas allow.

All data is synthetic, including the deliberately corrupted messages.
"""

import json
import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tapeworks.market import (
    ONE_DAY,
    ONE_HOUR,
    HOURLY,
    ONE_MINUTE,
    MINUTELY,
    WATCHLIST,
    Grain,
)
from tapeworks.operators.requests import PATHS
from tapeworks.plans.defaults import AS_OF, CAPTURE_END, CAPTURE_START
from tapeworks.sources import layouts
from tapeworks.sources.capture import (
    CACHE_ENTRIES_SCHEMA,
    REQUESTS_SCHEMA,
    TRADES_SCHEMA,
)
from tapeworks.sources.frames import FRAMES_SCHEMA
from tests.builders import RECORDS_SCHEMA, make_arrow_table, make_trade_frame

SCHEMAS = {
    "trades": TRADES_SCHEMA,
    "trade_log": RECORDS_SCHEMA,
    "feed_frames": FRAMES_SCHEMA,
    "minute_aggregates": layouts.bars(MINUTELY).schema,
    "hour_aggregates": layouts.bars(HOURLY).schema,
    "price_cache": CACHE_ENTRIES_SCHEMA,
    "api_requests": REQUESTS_SCHEMA,
}

_VALID_SYMBOLS = (*WATCHLIST, "AB_USD", "AB")
_DIRTY_SYMBOLS = ("", "ethusd", " ETHUSD", "ＥＴＨＵＳＤ", "É", "😀", 'Q"\\', "L" * 300)
_MAX_TRADE_SIZE = 2**31 - 1
_SKEWED_TIMESTAMP = CAPTURE_END - 2 * ONE_HOUR

_EDGE_CASE_VALUES = {
    "made_at": (None,),
    "symbol": (None,),
    "side": (None, "", "buy", "Buy_Sell"),
    "size": (None, 0, -3, _MAX_TRADE_SIZE),
    "price": (None, 0.0, -1.5, math.nan, math.inf, -math.inf, 750.0),
}
_EDGE_CASE_FORMATS = {
    "timestamp": (
        "",
        "soon",
        "2024-02-30T00:00:00Z",
        "2024-01-29 07:00:00+05:45",
        1706500000000,
    ),
    "size": ("7", 7.0, 7.5, True, 10**20, [1]),
    "price": ("2.5", "n/a", {"last": 1}, False),
    "extra": (None, {"size": 1}, [], "info"),
}
_EDGE_CASE_PAYLOADS = (None, "", " ", "pong", "[1, 2]", "7", "null", "{}", '{"table":')
_EDGE_CASE_FRAMES = (
    '{"info": "welcome"}',
    '{"info": null}',
    '{"table": null, "data": []}',
    '{"table": "Trade", "data": []}',
    '{"table": "quote", "data": [{"symbol": "ETHUSD"}]}',
    '{"table": "trade"}',
    '{"table": "trade", "data": {}}',
    '{"table": "trade", "data": "[]"}',
    '{\n"data": [],\n"table": "trade"}',
)


def write_edge_case_capture(folder: Path) -> None:
    """Write all seven tables to ``folder`` as Parquet, with rows in random order."""
    rng = Random(7)
    tables = {
        "trades": [
            (3 * index, *trade.values())
            for index, trade in enumerate(_generate_trades(rng, 3000))
        ],
        "trade_log": _generate_records(rng),
        "feed_frames": _generate_frames(rng),
        "minute_aggregates": _generate_bars(rng, MINUTELY),
        "hour_aggregates": _generate_bars(rng, HOURLY),
        "price_cache": _generate_cache_entries(rng),
        "api_requests": _generate_requests(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            make_arrow_table(SCHEMAS[name], rows), folder / f"{name}.parquet"
        )


def _random_symbol(rng: Random) -> str:
    return rng.choice(
        rng.choices([["ETHUSD"], _VALID_SYMBOLS, _DIRTY_SYMBOLS], [4, 5, 1])[0]
    )


def _random_timestamp(rng: Random) -> datetime:
    """Pick a uniformly random time, one on or just before a quarter hour, or the skewed timestamp."""
    duration = CAPTURE_END - CAPTURE_START
    quarter_hour = 15 * ONE_MINUTE
    boundary = CAPTURE_START + rng.randint(1, duration // quarter_hour) * quarter_hour
    candidates = (
        CAPTURE_START + rng.random() * duration,
        boundary,
        boundary - timedelta.resolution,
    )
    return rng.choices([*candidates, _SKEWED_TIMESTAMP], [10, 3, 2, 5])[0]


def _generate_trades(rng: Random, count: int) -> list[dict]:
    """Generate trades in arrival order, with prices following a shared random walk."""
    trades, market_price = [], 100.0
    for received_at in sorted(_random_timestamp(rng) for _ in range(count)):
        market_price *= math.exp(rng.gauss(0, 0.004))
        delay = rng.choices([0, -1, 60, 61, 4000, 90_000], [40, 1, 1, 1, 1, 1])[0]
        trade = {
            "received_at": received_at,
            "made_at": received_at - timedelta(seconds=delay),
            "symbol": _random_symbol(rng),
            "side": rng.choice(["Buy", "Sell"]),
            "size": rng.choice([1, 1, 10, 500, rng.randint(1, 9000)]),
            "price": round(market_price * rng.uniform(0.997, 1.003), 1),
        }
        if rng.random() < 0.08:
            field = rng.choice(list(_EDGE_CASE_VALUES))
            trade[field] = rng.choice(_EDGE_CASE_VALUES[field])
        is_duplicate = trades and rng.random() < 0.05
        trades.append(
            {**trades[-1], "received_at": received_at} if is_duplicate else trade
        )
    return trades


def _generate_message(rng: Random, trade: dict) -> dict:
    fields = {name: trade[name] for name in ("symbol", "side", "size", "price")}
    fields["timestamp"] = trade["made_at"] and trade["made_at"].isoformat()
    if trade["price"] is not None and not math.isfinite(trade["price"]):
        fields["price"] = json.dumps(trade["price"])
    if rng.random() < 0.08:
        field = rng.choice(list(_EDGE_CASE_FORMATS))
        fields[field] = rng.choice(_EDGE_CASE_FORMATS[field])
    if rng.random() < 0.02:
        del fields[rng.choice(list(fields))]
    return fields


def _maybe_corrupt(rng: Random, text: str) -> str | None:
    truncated = text[: rng.randrange(len(text))]
    return rng.choices([text, truncated, rng.choice(_EDGE_CASE_PAYLOADS)], [40, 1, 2])[
        0
    ]


def _generate_records(rng: Random) -> list[tuple]:
    rows, offsets = [], [2**40, 5, 0]
    for trade in _generate_trades(rng, 1500):
        partition = rng.choice([0, 0, 0, 1, 2])
        offsets[partition] += rng.choices([1, 2, 1000], [30, 1, 1])[0]
        text = _maybe_corrupt(
            rng, json.dumps(_generate_message(rng, trade), ensure_ascii=False)
        )
        payload = None if text is None else text.encode()
        if payload and rng.random() < 0.01:
            payload = payload.replace(b"USD", b"\xff")
        rows.append((partition, offsets[partition], trade["received_at"], payload))
    return rows


def _generate_frames(rng: Random) -> list[tuple]:
    rows, elements = [], []
    for index, trade in enumerate(_generate_trades(rng, 1500)):
        match_id = rng.choice([f"m{index}", f"m{index - 1}", "same", None])
        elements.append({**_generate_message(rng, trade), "match_id": match_id})
        if rng.random() < 0.03:
            elements.append(rng.choice([7, None, [], json.dumps(elements[-1])]))
        if rng.random() < 0.5:
            payload = _maybe_corrupt(rng, make_trade_frame(*elements))
            payloads = rng.choices(
                [[payload], [payload, payload], [payload, *_EDGE_CASE_FRAMES]],
                [40, 3, 1],
            )[0]
            reader_id, elements = rng.choice([1, 1, 2]), []
            rows += [(reader_id, trade["received_at"], payload) for payload in payloads]
    return [(2 * index, *row) for index, row in enumerate(rows)]


def _generate_bars(rng: Random, grain: Grain) -> list[tuple]:
    bars = {}
    for _ in range(1500):
        lookback = rng.choice([3 * ONE_HOUR, 3 * ONE_DAY, 14 * ONE_DAY])
        start = CAPTURE_END - rng.randint(1, lookback // grain.length) * grain.length
        count = rng.choices([None, 0, 1, rng.randint(1, 9), 400], [1, 1, 10, 10, 1])[0]
        bars[_random_symbol(rng), start] = (
            count,
            rng.choice([*_EDGE_CASE_VALUES["size"], 5, 5, 60]),
        )
    return [(*key, *metrics) for key, metrics in bars.items()]


def _generate_cache_entries(rng: Random) -> list[tuple]:
    values = ("101.5", " 7 ", "0", "-2", "1e-5", "+.5", "NaN", "-Infinity", "", "soon")
    suffixes = ("_Buy", "_Sell", "_buy", "")
    keys = [
        symbol + suffix
        for symbol in (*_VALID_SYMBOLS, *_DIRTY_SYMBOLS, "OLD")
        for suffix in suffixes
    ]
    return [(key, rng.choice(values)) for key in keys if rng.random() < 0.85]


def _generate_requests(rng: Random) -> list[tuple]:
    count_params = (
        "1",
        "2",
        "003",
        "60",
        "9999999",
        "10000000",
        "0",
        "-1",
        " 5",
        "٣",
        "",
        None,
    )
    rows = [
        (
            request_id,
            rng.choice(
                [_random_timestamp(rng), AS_OF - rng.randrange(120) * ONE_MINUTE]
            ),
            rng.choice([*PATHS, *PATHS[3:], "/", "/Current_Price"]),
            rng.choices([_random_symbol(rng), "UNLISTED", None], [10, 1, 1])[0],
            rng.choice(count_params),
            rng.choice(count_params),
        )
        for request_id in range(900)
    ]
    return rows + rng.sample(rows, 40)
