"""Decode, validate, repair and encode trade messages."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    regexp_extract,
    rpad,
    timestamp_micros,
    when,
)

from tapeworks.functions.messages import (
    MESSAGE_FIELDS,
    MESSAGE_SCHEMA,
    prevent_inlining,
    is_infinite,
    is_json_object,
    build_message_json,
    parse_trade_time,
    decode_payload,
    read_json,
    strict_price,
    serialize_message,
    extract_json_values,
)
from tapeworks.functions.prices import is_real_price
from tapeworks.market import BUY, SELL, TRADE_FIELDS, WATCHLIST

_QUOTED_NUMBER_PATTERN = r'\A"(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)"\z'
_EPOCH_TIME_PATTERN = r"\A(?:\d{10}|\d{13}|\d{16})\z"


def project_trade_fields(df: DataFrame) -> DataFrame:
    """Flatten the ``message`` struct into the five trade fields, dropping its other fields."""
    message = col("message")
    fields = {name: message[name] for name in MESSAGE_FIELDS}
    return df.withColumns({**fields, "size": message["size"].cast("bigint")}).drop(
        "message"
    )


def decode_trades(records: DataFrame) -> DataFrame:
    """Parse each record's ``payload`` into the five message fields; invalid fields are null."""
    text = decode_payload(col("payload"))
    parsed = records.withColumn(
        "message", prevent_inlining(read_json(text, MESSAGE_SCHEMA))
    )
    return project_trade_fields(parsed).withColumn(
        "price", strict_price(col("price"), text)
    )


def normalize_trades(messages: DataFrame) -> DataFrame:
    """Replace the ``timestamp`` string with the event time ``made_at``, null if unparseable."""
    parsed = prevent_inlining(parse_trade_time(col("timestamp"))).alias("made_at")
    return messages.select(
        *(parsed if name == "timestamp" else name for name in messages.columns)
    )


def is_complete() -> Column:
    """Return a predicate that checks that all five trade fields are non-null."""
    return reduce(and_, (col(name).isNotNull() for name in TRADE_FIELDS))


def drop_incomplete_trades(
    trades: DataFrame, keep_condition: Column | bool = False
) -> DataFrame:
    """Drop rows with a null trade field, unless they match ``keep_condition``.

    All complete trades count in bars, even with negative sizes, NaN prices or unknown sides.
    """
    return trades.filter(is_complete() | keep_condition)


def extract_valid_trades(records: DataFrame) -> DataFrame:
    """Decode log ``records`` into complete trades, keeping their non-payload columns."""
    return drop_incomplete_trades(normalize_trades(decode_trades(records))).drop(
        "payload"
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the original ``records`` that :func:`extract_valid_trades` drops, with a ``reason``.

    The reason is ``unreadable`` or a list of the invalid fields, such as ``side,price``.
    """
    invalid_fields = (
        when(col(column).isNull(), field)
        for column, field in zip(TRADE_FIELDS, MESSAGE_FIELDS, strict=True)
    )
    is_parseable = is_json_object(decode_payload(col("payload")))
    reason = when(is_parseable, concat_ws(",", *invalid_fields)).otherwise("unreadable")
    decoded = normalize_trades(decode_trades(records))
    return decoded.filter(~is_complete()).select(
        *records.columns, reason.alias("reason")
    )


def repair_records(rejected: DataFrame) -> DataFrame:
    """Repair formatting errors in ``rejected`` records and return those that become valid.

    A size or price that is a quoted finite JSON number is unquoted. An unquoted timestamp of 10, 13
    or 16 digits is parsed as epoch seconds, milliseconds or microseconds. No values are imputed:
    records that are still invalid after these fixes stay rejected.
    """
    timestamp, symbol, side, size, price = (
        col("_values")[i] for i in range(len(MESSAGE_FIELDS))
    )

    def unquote_number(value: Column) -> Column:
        number = regexp_extract(value, _QUOTED_NUMBER_PATTERN, 1)
        return when(~is_infinite(number.try_cast("double")), number).otherwise(value)

    normalized_json = build_message_json(
        array(timestamp, symbol, side, unquote_number(size), unquote_number(price))
    )
    epoch_micros = when(
        timestamp.rlike(_EPOCH_TIME_PATTERN),
        rpad(timestamp, 16, "0").try_cast("bigint"),
    )
    raw_values = prevent_inlining(extract_json_values(decode_payload(col("payload"))))
    rewritten = (
        rejected.filter(is_json_object(decode_payload(col("payload"))))
        .withColumn("_values", raw_values)
        .withColumn("payload", normalized_json.cast("binary"))
    )
    made_at = coalesce("made_at", timestamp_micros(epoch_micros))
    repaired = normalize_trades(decode_trades(rewritten)).withColumn("made_at", made_at)
    complete_trades = drop_incomplete_trades(repaired).drop("_values")
    return encode_trades(complete_trades.withColumnRenamed("made_at", "timestamp"))


def encode_trades(messages: DataFrame, extra_fields: Sequence[str] = ()) -> DataFrame:
    """Replace the five message fields with a ``payload`` that also includes ``extra_fields``."""
    payload = serialize_message(*MESSAGE_FIELDS, *extra_fields)
    return messages.withColumn("payload", payload).drop(*MESSAGE_FIELDS)


def archive_to_records(trades: DataFrame) -> DataFrame:
    """Losslessly encode archived ``trades`` as log records, including invalid trades."""
    messages = trades.withColumnsRenamed(
        {"made_at": "timestamp", "received_at": "logged_at"}
    )
    return encode_trades(messages, extra_fields=["seq"])


def filter_symbols(df: DataFrame, symbols: Sequence[str] = WATCHLIST) -> DataFrame:
    """Return the rows whose symbol exactly matches one of ``symbols``."""
    return df.filter(col("symbol").isin(*symbols))


def is_priced() -> Column:
    """Return a predicate for trades with a time, symbol, positive size and finite positive price."""
    has_time_and_symbol = col("made_at").isNotNull() & col("symbol").isNotNull()
    return has_time_and_symbol & (col("size") > 0) & is_real_price(col("price"))


def filter_priced_trades(trades: DataFrame) -> DataFrame:
    """Return the complete trades whose size and price are valid for price statistics."""
    return trades.filter(is_priced() & col("side").isNotNull())


def filter_buy_sell_trades(trades: DataFrame) -> DataFrame:
    """Return the priced trades whose side is exactly Buy or Sell."""
    return trades.filter(is_priced() & col("side").isin(BUY, SELL))
