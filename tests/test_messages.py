"""Tests for decoding, validating, repairing and encoding trade messages.

Malformed messages are synthetic.
"""

import json
import math

import pytest

from tapeworks.market import TRADE_FIELDS
from tapeworks.operators import trades
from tests.builders import make_trade_archive, utc_time, message, make_log_records
from tests.comparison import assert_same_rows, collect_sorted_rows


def get_rejection_reasons(spark, payloads) -> list[str | None]:
    """Return the rejection reason for each payload, or None if it is valid."""
    rejected_df = trades.get_rejected_records(make_log_records(spark, payloads))
    reason_by_offset = dict(rejected_df.select("log_offset", "reason").collect())
    return [reason_by_offset.get(offset) for offset in range(len(payloads))]


def test_non_null_edge_case_values_are_valid(spark):
    payloads = [
        message("12:00:00.123", price=2300, note={"size": "ignored"}),
        message("12:00:00", size=-2, side="Other", price=0),
        message("12:00:00", size=2**31 - 1, symbol="", price="NaN"),
        message("12:00:00", size=0, price="-Infinity"),
    ]
    assert_same_rows(
        collect_sorted_rows(
            trades.extract_valid_trades(make_log_records(spark, payloads)).select(
                *TRADE_FIELDS
            )
        ),
        [
            (utc_time("12:00:00.123"), "ETHUSD", "Buy", 1, 2300.0),
            (utc_time("12:00"), "ETHUSD", "Other", -2, 0.0),
            (utc_time("12:00"), "", "Buy", 2**31 - 1, math.nan),
            (utc_time("12:00"), "ETHUSD", "Buy", 0, -math.inf),
        ],
    )


def test_supported_timestamp_formats_parse_to_utc(spark):
    timestamps = [
        "2024-01-02T12:00:00Z",
        "2024-01-02T12:00:00.000000",
        "2024-01-02 12:00:00",
        "2024-01-02T14:00:00+02:00",
        "2024-01-02 06:30:00.0-05:30",
    ]
    payloads = [message("", timestamp=text) for text in timestamps]
    decoded_df = trades.extract_valid_trades(make_log_records(spark, payloads))
    assert collect_sorted_rows(decoded_df.select("made_at")) == [
        (utc_time("12:00"),)
    ] * len(timestamps)


@pytest.mark.parametrize(
    ("field", "values"),
    [
        (
            "timestamp",
            [
                "not a time",
                "",
                "2024",
                "2024-01-02",
                "2023-02-29T00:00:00Z",
                1704196800,
            ],
        ),
        ("symbol", [None]),
        ("side", [None]),
        ("size", [1.5, 1.0, "1", True, [1], 2**31, 10**20]),
        ("price", ["2.5", "", "nan", "+INF", True, {"last": 1}]),
    ],
)
def test_rejection_reason_lists_only_the_invalid_field(spark, field, values):
    payloads = [{**message("12:00:00"), field: value} for value in values]
    assert get_rejection_reasons(spark, payloads) == [field] * len(values)


def test_rejection_reason_lists_all_invalid_fields_in_schema_order(spark):
    payloads = ['{"Price": 1, "size": 1, "symbol": "A"}', "{}", message("12:00:00")]
    expected = ["timestamp,side,price", "timestamp,symbol,side,size,price", None]
    assert get_rejection_reasons(spark, payloads) == expected


def test_malformed_or_non_object_json_is_rejected_as_unreadable(spark):
    text = json.dumps(message("12:00:00", note="last"))
    truncated = [text[:length] for length in range(len(text))]
    invalid_utf8 = text.encode().replace(b"ETH", b"\xff")
    payloads = [
        *truncated,
        invalid_utf8,
        None,
        "not json",
        "7",
        "null",
        f"[{text}]",
        json.dumps(text),
    ]
    assert set(get_rejection_reasons(spark, payloads)) == {"unreadable"}
    assert trades.extract_valid_trades(make_log_records(spark, payloads)).isEmpty()


def test_repair_coerces_only_unambiguous_values(spark):
    repairable = [
        message("12:00:00", size="3"),
        message("12:00:00", size=3, price="1e2"),
        *(message("", size=3, timestamp=1704196800 * 1000**n) for n in range(3)),
    ]
    unrepairable = [
        message("12:00:00", size=3.5),
        message("12:00:00", price="n/a"),
        message(""),
        "{",
    ]
    unrepairable += [
        message("12:00:00", size=size) for size in (3.0, "3.0", "03", " 3", f"{2**31}")
    ]
    unrepairable += [
        message("12:00:00", price=price) for price in ("1e999", "+1", ".5")
    ]
    unrepairable += [
        message("", timestamp=ts) for ts in ("1704196800", 17041968000, -170419680)
    ]
    repaired_df = trades.repair_records(
        trades.get_rejected_records(make_log_records(spark, repairable + unrepairable))
    )
    assert repaired_df.count() == len(repairable)
    decoded_df = trades.extract_valid_trades(repaired_df).select(*TRADE_FIELDS)
    assert collect_sorted_rows(decoded_df) == [
        (utc_time("12:00"), "ETHUSD", "Buy", 3, 100.0)
    ] * len(repairable)


def test_encode_decode_round_trip_is_lossless(spark):
    texts = ["ETHUSD", "", 'a"b\\c', "line\nbreak", "\x00", "ＥＴＨ😀", "null", None]
    prices = [
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
        -0.0,
        math.nan,
        math.inf,
        -math.inf,
        None,
    ]
    timestamps = [
        utc_time("23:59:59.999999"),
        utc_time("00:00"),
        None,
        utc_time("12:00:00.000001"),
    ] * 2
    sizes = [-(2**31), 2**31 - 1, 0, None] * 2
    archive_df = make_trade_archive(
        spark, zip(timestamps, texts, reversed(texts), sizes, prices, strict=True)
    )
    encoded_df = trades.archive_to_records(archive_df)
    decoded_df = trades.normalize_trades(trades.decode_trades(encoded_df))

    columns = ("seq", *TRADE_FIELDS)
    assert repr(collect_sorted_rows(decoded_df.select(*columns))) == repr(
        collect_sorted_rows(archive_df.select(*columns))
    )
    for (payload,) in collect_sorted_rows(encoded_df.select("payload")):
        assert b"\n" not in payload
        assert list(json.loads(payload)) == [
            "timestamp",
            "symbol",
            "side",
            "size",
            "price",
            "seq",
        ]
