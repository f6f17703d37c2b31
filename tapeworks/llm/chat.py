"""Rebuild conversations from their event logs, and render them as training text.

An event has a ``conv_id``, a ``turn``, a sequence number ``seq``, a ``kind``, a ``role`` and a
``text``. A ``message`` event starts a new message in its turn. The other kinds modify the most
recent message in that turn:

- ``delta`` appends its text, as in a streamed response;
- ``edit`` replaces the text;
- ``regenerate`` discards the response so far, and starts a new one with its text;
- ``delete`` removes the message, unless a later edit or regeneration restores it.

The log is partitioned by conversation and split into parts with a bounded number of turns, so a
very long conversation is spread over many tasks instead of causing skew. Sorting, aggregation and
rendering share a single shuffle and use only built-in Spark functions.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    first,
    floor,
    lag,
    length,
    lit,
    min_by,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

MESSAGE, DELTA, EDIT, REGENERATE, DELETE = KINDS = (
    "message",
    "delta",
    "edit",
    "regenerate",
    "delete",
)
TURNS_PER_PART = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Template for a turn: ``opening``, role, ``separator``, text, ``closing`` and a newline.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the ``<``
    of each marker. This prevents content from injecting a fake turn, and is reversed by removing
    the escape characters.
    """

    opening: str = "<turn>"
    separator: str = "<says>"
    closing: str = "</turn>"

    def __post_init__(self):
        valid_markers = {
            marker for marker in self.markers if re.fullmatch(r"<[^<>\\]+>", marker)
        }
        if len(valid_markers) < len(self.markers):
            raise ValueError(
                "markers must differ, and each be one <name> without a backslash"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        """The opening, separator and closing markers."""
        return self.opening, self.separator, self.closing

    def escape(self, text: Column) -> Column:
        """Escape backslashes and template markers in ``text``."""
        text = replace(text, lit("\\"), lit("\\\\"))
        for marker in self.markers:
            text = replace(text, lit(marker), lit(f"<\\{marker[1:]}"))
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape` to recover the original text."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse rendered text into an array of (``role``, ``text``) structs, one per turn."""

        def parse_turn(turn: Column) -> Column:
            body = substring_index(turn, self.closing, 1)
            return struct(
                self.unescape(substring_index(body, self.separator, 1)).alias("role"),
                self.unescape(substring_index(body, self.separator, -1)).alias("text"),
            )

        turns = split(formatted, re.escape(self.opening))
        return transform(F.filter(turns, lambda _, index: index > 0), parse_turn)


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: tuple[str, ...] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Apply :func:`reconstruct_messages` to ``events`` and render the messages with ``template``.

    Returns one row per ``conv_id`` and ``part`` with ``n_turns``, the ``formatted`` text and
    ``loss_spans``. Each span holds the ``start`` and exclusive ``end`` offsets, in code points, of
    a message text from one of the ``trained_roles``. To get a full conversation, concatenate its
    rows in ``part`` order, nulls last.
    """
    prefix = concat(
        lit(template.opening), template.escape(col("role")), lit(template.separator)
    )
    suffix = f"{template.closing}\n"
    part_window = Window.partitionBy("conv_id", "part").orderBy("turn", "message")
    end = F.sum(length("rendered")).over(part_window) - len(suffix)
    turns_df = (
        reconstruct_messages(events, turns_per_part)
        .withColumn("text", template.escape(col("text")))
        .withColumn("rendered", concat(prefix, "text", lit(suffix)))
        .withColumn(
            "span", struct((end - length("text")).alias("start"), end.alias("end"))
        )
    )
    loss_span = when(col("role").isin(*trained_roles), col("span"))
    return turns_df.groupBy("conv_id", "part").agg(
        count("*").alias("n_turns"),
        _concat_in_order("rendered", "turn", "message").alias("formatted"),
        sort_array(collect_list(loss_span)).alias("loss_spans"),
    )


def reconstruct_messages(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Replay ``events`` and return the final state of each message that is not deleted.

    The output columns are ``conv_id``, ``part``, ``turn``, ``message`` (its number within the
    turn), ``role`` and ``text``.

    Events are applied in ``seq`` order, nulls first, with ties broken by kind, role and text.
    Redelivered events are deduplicated; without a ``seq``, redelivery cannot be detected and all
    copies are kept. Events with a null or unknown kind are ignored. Events before a turn's first
    ``message`` event form a separate message. Each message takes the first non-empty role among
    its events. Null roles and texts become empty strings, and a null ``turn`` or ``conv_id`` forms
    its own group.
    """
    kind = col("kind")
    normalized_df = events.filter(kind.isin(*KINDS)).select(
        "conv_id",
        floor(col("turn") / turns_per_part).alias("part"),
        "turn",
        "seq",
        "kind",
        array_position(lit(list(KINDS)), kind).alias("precedence"),
        coalesce("role", lit("")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    turn_window = Window.partitionBy("conv_id", "part", "turn")
    replay_window = turn_window.orderBy("seq", "precedence", "role", "text")
    event = struct("seq", "kind", "role", "text")
    is_duplicate = col("seq").isNotNull() & event.eqNullSafe(
        lag(event).over(replay_window)
    )
    deduplicated_df = (
        normalized_df.repartition("conv_id", "part")
        .withColumns(
            {"step": row_number().over(replay_window), "redelivered": is_duplicate}
        )
        .filter(~col("redelivered"))
        .withColumn(
            "message", count_if(kind == MESSAGE).over(turn_window.orderBy("step"))
        )
    )

    message_window = Window.partitionBy("conv_id", "part", "turn", "message")
    step = col("step")
    effective_events_df = deduplicated_df.withColumns(
        {
            "restart": F.max(when(kind != DELTA, step).otherwise(0)).over(
                message_window
            ),
            "role": min_by("role", when(col("role") != "", step)).over(message_window),
        }
    ).filter("step >= restart")
    return (
        effective_events_df.groupBy("conv_id", "part", "turn", "message")
        .agg(
            coalesce(first("role"), lit("")).alias("role"),
            _concat_in_order("text", "step").alias("text"),
            bool_or(kind == DELETE).alias("deleted"),
        )
        .filter(~col("deleted"))
        .drop("deleted")
    )


def messages_to_events(messages: DataFrame) -> DataFrame:
    """Convert each complete message (``conv_id``, ``turn``, ``role``, ``text``) to one event."""
    event_cols = lit(None).cast("long").alias("seq"), lit(MESSAGE).alias("kind")
    return messages.select("conv_id", "turn", *event_cols, "role", "text")


def extract_loss_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the training target: the text within ``loss_spans``, concatenated and unescaped."""

    def extract_span(span: Column) -> Column:
        return substring(formatted, span["start"] + 1, span["end"] - span["start"])

    return template.unescape(array_join(transform(loss_spans, extract_span), ""))


def _concat_in_order(text_col: str, *order: str) -> Column:
    return array_join(sort_array(collect_list(struct(*order, text_col)))[text_col], "")
