"""Parse the exchange's text frames and extract their trade messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    exists,
    lit,
    posexplode_outer,
    schema_of_variant,
    struct,
    transform,
    when,
    zip_with,
)

from tapeworks.functions.aggregates import or_zero
from tapeworks.functions.messages import (
    MESSAGE_FIELDS,
    MESSAGE_SCHEMA,
    CORRUPT_RECORD_COLUMN,
    prevent_inlining,
    is_infinite,
    is_json_object,
    build_message_json,
    parse_trade_time,
    read_json,
    strict_price,
    serialize_message,
    extract_json_values,
)
from tapeworks.market import TRADE_FIELDS
from tapeworks.operators.trades import (
    drop_incomplete_trades,
    normalize_trades,
    project_trade_fields,
)

# Frame kinds. A trade frame has "trade" as its table and an array as its data.
TRADE = "trade"
CONTROL = "control"
OTHER_TABLE = "other_table"
BAD_DATA = "bad_data"
MALFORMED = "malformed"

# Messages in a frame may also include the exchange's trade ID.
_FEED_MESSAGE = f"{MESSAGE_SCHEMA}, match_id string"

# Typed parsing coerces any JSON value in a string field. Matching values may have been coerced.
_MAYBE_NON_STRING_PATTERN = r"\A(?:[\[{]|(?:true|false|[-+.\deE]++)\z)"


def decode_frames(frames: DataFrame, keep_written: bool = False) -> DataFrame:
    """Add each frame's ``kind`` and, for a trade frame, its ``messages``.

    ``messages`` has one entry per element of the frame's data, with null for non-object elements.
    Nearly all frames need only one typed parse. Spark discards the whole array when one element
    has the wrong type, so a frame with any invalid or suspect value is reparsed element by element.

    Typed fields lose values of the wrong type. With ``keep_written``, affected messages are parsed
    again to preserve their raw values in ``as_written``, which :func:`frames_to_records` requires.
    """
    payload = col("payload")
    typed = col("_typed")
    frame = col("_frame")
    schema = f"table string, data array<struct<{_FEED_MESSAGE}>>, {CORRUPT_RECORD_COLUMN} string"
    needs_reparse = exists(typed["data"], _needs_reparse).eqNullSafe(True)
    parsed_cleanly = (
        typed.isNotNull() & typed[CORRUPT_RECORD_COLUMN].isNull() & ~needs_reparse
    )
    data = typed["data"]
    if keep_written:
        null_string = lit(None).cast("string")
        data = transform(
            data, lambda message: message.withField("as_written", null_string)
        )
    content = when(
        parsed_cleanly, struct(typed["table"].alias("table"), data.alias("data"))
    ).when(is_json_object(payload), _parse_by_element(payload, keep_written))
    kind = (
        when(frame.isNull(), MALFORMED)
        .when(frame["table"].isNull(), CONTROL)
        .when(frame["table"] != TRADE, OTHER_TABLE)
        .when(frame["data"].isNull(), BAD_DATA)
        .otherwise(TRADE)
    )
    messages = when(frame["table"] == TRADE, frame["data"])
    return (
        frames.withColumn("_typed", prevent_inlining(read_json(payload, schema)))
        .withColumn("_frame", prevent_inlining(content))
        .select(*frames.columns, kind.alias("kind"), messages.alias("messages"))
    )


def extract_data_objects(payload: Column) -> Column:
    """Return the JSON text of each data element in a well-formed frame, or null for non-objects."""

    def object_or_null(text: Column, element: Column) -> Column:
        # As text, a string containing JSON looks like an object; only the variant type differs.
        is_string = schema_of_variant(element).eqNullSafe("STRING")
        return when(text.startswith("{") & ~is_string, text)

    texts = read_json(payload, "data array<string>")["data"]
    variants = coalesce(read_json(payload, "data array<variant>")["data"], array())
    return zip_with(texts, variants, object_or_null)


def _needs_reparse(message: Column) -> Column:
    """Return whether typed parsing may have accepted a value that violates the message format."""
    is_suspect = is_infinite(message["price"])
    for field in ("timestamp", "symbol", "side"):
        is_suspect |= message[field].rlike(_MAYBE_NON_STRING_PATTERN)
    return is_suspect


def _parse_by_element(payload: Column, keep_written: bool) -> Column:
    """Return a well-formed frame's ``table`` and ``data``, parsing each element separately."""

    def parse_element(text: Column) -> Column:
        return struct(
            read_json(text, _FEED_MESSAGE).alias("message"), text.alias("text")
        )

    def finalize_message(element: Column) -> Column:
        message = element["message"]
        text = element["text"]
        validated = message.withField("price", strict_price(message["price"], text))
        if not keep_written:
            return validated
        # This covers nulls in the other four fields too: _needs_reparse is never false for them.
        is_lossless = message["size"].isNotNull() & _needs_reparse(message).eqNullSafe(
            False
        )
        raw_json = when(~is_lossless, build_message_json(extract_json_values(text)))
        return validated.withField("as_written", raw_json)

    return struct(
        read_json(payload, "table string")["table"].alias("table"),
        transform(
            transform(extract_data_objects(payload), parse_element), finalize_message
        ).alias("data"),
    )


def should_quarantine() -> Column:
    """Return whether a decoded frame may have lost trades and should be quarantined."""
    return col("kind").isin(MALFORMED, BAD_DATA)


def filter_trade_frames(
    decoded: DataFrame, retain_if: Column | bool = False
) -> DataFrame:
    """Filter ``decoded`` to trade frames and any other frames matching ``retain_if``."""
    return decoded.filter((col("kind") == TRADE) | retain_if)


def explode_trades(
    decoded: DataFrame, extra_cols: Sequence[str] = (), retain_if: Column | bool = False
) -> DataFrame:
    """Return one row per trade message, with ``frame_seq``, ``pos``, ``match_id`` and its fields.

    ``pos`` is the message's 0-based index among all elements of the frame's data. Frame columns
    in ``extra_cols`` are passed through. A frame without messages is retained as one row with null
    fields if it matches ``retain_if``, a predicate on those columns.
    """
    messages = _explode_messages(decoded, extra_cols, retain_if)
    return project_trade_fields(
        messages.withColumn("match_id", col("message.match_id"))
    )


def frames_to_records(decoded: DataFrame) -> DataFrame:
    """Convert each message of a trade frame to a log record that includes its typed fields.

    ``payload`` preserves the five values as received, including those of the wrong type, so the
    frames must be decoded with ``keep_written``.
    """
    fields = (col("message")[name].alias(name) for name in MESSAGE_FIELDS)
    payload = coalesce(
        col("message.as_written").cast("binary"), serialize_message(*fields)
    )
    messages = _explode_messages(decoded, ["received_at"]).withColumn(
        "payload", payload
    )
    return project_trade_fields(messages.withColumnRenamed("received_at", "logged_at"))


def _explode_messages(
    decoded: DataFrame, extra_cols: Sequence[str], retain_if: Column | bool = False
) -> DataFrame:
    elements = filter_trade_frames(decoded, retain_if).select(
        "frame_seq", *extra_cols, posexplode_outer("messages").alias("pos", "message")
    )
    return elements.filter(col("message").isNotNull() | retain_if)


def extract_feed_trades(frames: DataFrame, keep_others: bool = False) -> DataFrame:
    """Extract the complete trades from raw ``frames``, including duplicates.

    With ``keep_others``, frames for other tables are retained as rows with only ``frame_seq`` and
    ``payload``, so callers that also need them avoid a second scan of the feed.
    """
    decoded = decode_frames(frames)
    extra_cols = []
    retain_if = False
    if keep_others:
        payload = col("payload")
        decoded = decoded.withColumn(
            "payload", when(col("kind") == OTHER_TABLE, payload)
        )
        extra_cols = ["payload"]
        retain_if = payload.isNotNull()
    return drop_incomplete_trades(
        normalize_trades(explode_trades(decoded, extra_cols, retain_if)), retain_if
    )


def count_messages(decoded: DataFrame) -> DataFrame:
    """Replace ``messages`` with ``num_elements`` and ``num_valid``, the count of complete trades."""

    def is_valid(message: Column) -> Column:
        valid = parse_trade_time(message["timestamp"]).isNotNull()
        for field in MESSAGE_FIELDS:
            valid &= message[field].isNotNull()
        return valid

    counts = {
        "num_elements": array_size("messages"),
        "num_valid": array_size(F.filter("messages", is_valid)),
    }
    bigint_counts = {
        name: or_zero(count).cast("bigint") for name, count in counts.items()
    }
    return decoded.withColumns(bigint_counts).drop("messages")


def deduplicate_by_match_id(trades: DataFrame) -> DataFrame:
    """Deduplicate feed trades by ``match_id``, keeping the first arrival and adding ``num_copies``.

    Distinct trades can match on all five fields, so trades without an ID are never deduplicated.
    """
    fallback_key = when(col("match_id").isNull(), struct("frame_seq", "pos"))
    record = struct("frame_seq", "pos", "match_id", *TRADE_FIELDS)
    return (
        trades.groupBy("match_id", fallback_key)
        .agg(F.min(record).alias("first"), F.count("*").alias("num_copies"))
        .select("first.*", "num_copies")
    )
