"""Parse and serialize the JSON trade messages used in feed frames and the trade log.

Missing, null or malformed fields are parsed as null. Invalid input never raises an error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    explode,
    from_json,
    get_json_object,
    lit,
    schema_of_variant,
    struct,
    to_json,
    transform,
    try_validate_utf8,
    when,
    zip_with,
)

# Trade message schema. Size is limited to 32 bits so that no message can overflow a 64-bit sum.
MESSAGE_SCHEMA = "timestamp string, symbol string, side string, size int, price double"
MESSAGE_FIELDS = ("timestamp", "symbol", "side", "size", "price")

# When included in a schema, this column holds the raw input if any part of it fails to parse.
CORRUPT_RECORD_COLUMN = "_unparsed"

_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}

_DATETIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d:\d\d)"

# Spark's JSON reader parses these strings as infinity, but the message format does not allow them.
_NONSTANDARD_INFINITIES = ("+INF", "-INF", "+Infinity")


def read_json(text: Column, schema: str) -> Column:
    """Parse ``text`` into a struct of ``schema``, keeping every field that has the right type."""
    return from_json(text, schema, _READ_OPTIONS)


def prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` in a generator so that the optimizer cannot inline it.

    Predicate pushdown copies a projected expression into every filter, which would parse a
    message once per field tested. Spark cannot push a filter through a generator.
    """
    return explode(array(value))


def is_json_object(text: Column) -> Column:
    """Return whether ``text`` is a well-formed JSON object. The result is never null."""
    is_valid = read_json(text, f"{CORRUPT_RECORD_COLUMN} string")[
        CORRUPT_RECORD_COLUMN
    ].isNull()
    return text.isNotNull() & text.rlike(r"\A\s*\{") & is_valid


def decode_payload(payload: Column) -> Column:
    """Decode ``payload`` to a string, returning null if it is not valid UTF-8."""
    return try_validate_utf8(payload.cast("string"))


def is_infinite(number: Column) -> Column:
    """Return whether ``number`` is positive or negative infinity."""
    return F.abs(number) == float("inf")


def strict_price(price: Column, text: Column) -> Column:
    """Return ``price``, or null if the message ``text`` encodes it as a nonstandard infinity."""
    nonstandard = is_infinite(price) & get_json_object(text, "$.price").isin(
        *_NONSTANDARD_INFINITIES
    )
    return when(nonstandard, None).otherwise(price)


def parse_trade_time(text: Column) -> Column:
    """Parse an ISO timestamp, assuming UTC if it has no offset. Return null for any other input.

    The format is validated first because a plain cast also accepts ``2024`` or ``12:30``.
    """
    with_offset = when(
        text.rlike(rf"{_DATETIME_PATTERN}{_UTC_OFFSET_PATTERN}\z"), text
    ).when(text.rlike(rf"{_DATETIME_PATTERN}\z"), concat(text, lit("Z")))
    return with_offset.try_cast("timestamp")


def serialize_message(*fields: Column | str) -> Column:
    """Serialize ``fields`` as one line of UTF-8 JSON, keeping nulls and microsecond precision."""
    return to_json(struct(*fields), _WRITE_OPTIONS).cast("binary")


def extract_json_values(text: Column) -> Column:
    """Extract the five fields of the message ``text`` as JSON literals, in schema order.

    Strings stay quoted and numbers stay unquoted, regardless of the field's expected type. Missing
    values become ``null``.
    """

    def parse_fields_as(data_type: str) -> Column:
        parsed = array(
            read_json(text, ", ".join(f"{name} {data_type}" for name in MESSAGE_FIELDS))
        )
        return transform(parsed, lambda row: array(*map(row.getField, MESSAGE_FIELDS)))[
            0
        ]

    def to_json_literal(raw: Column, variant: Column) -> Column:
        # Only a variant distinguishes strings from numbers, but it would rewrite 3.0 as 3.
        quoted = when(schema_of_variant(variant) == "STRING", to_json(variant))
        return coalesce(quoted, raw, lit("null"))

    return zip_with(
        parse_fields_as("string"), parse_fields_as("variant"), to_json_literal
    )


def build_message_json(values: Column) -> Column:
    """Build a JSON message from the output of :func:`extract_json_values`."""
    keys = lit([f'"{name}":' for name in MESSAGE_FIELDS])
    entries = zip_with(keys, values, lambda key, value: concat(key, value))
    return concat(lit("{"), array_join(entries, ","), lit("}"))
