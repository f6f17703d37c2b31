"""Tests for conversation reconstruction and formatting. All chat turns are synthetic."""

from random import Random

import pytest
from pyspark.sql.functions import col

from tapeworks.llm import chat
from tapeworks.llm.chat import DELETE, DELTA, EDIT, MESSAGE, REGENERATE, ChatTemplate
from tests.builders import make_df
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.samples import LONG_TEXT, with_conflicting_columns

EVENTS_SCHEMA = (
    "conv_id bigint, turn bigint, seq bigint, kind string, role string, text string"
)
MESSAGES_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_reconstructs_final_messages_from_out_of_order_events(spark):
    history = [
        (0, MESSAGE, "user", "Helo"),
        (1, MESSAGE, "assistant", None),
        (1, DELTA, None, "Go "),
        (1, DELTA, None, "away"),
        (0, EDIT, None, "Hello"),
        (1, REGENERATE, None, ""),
        (1, DELTA, None, "Hi"),
        (1, DELTA, None, "!"),
        (1, DELTA, None, "!"),
        (2, MESSAGE, "user", "oops"),
        (2, DELETE, None, None),
        (2, DELTA, None, "too late"),
        (3, "typing", "user", "..."),
        (3, None, "user", "..."),
    ]
    events = [(7, turn, seq, *rest) for seq, (turn, *rest) in enumerate(history)]
    events = Random(1).sample(events + events[6:8], k=len(events) + 2)
    (row,) = chat.format_conversations(
        with_conflicting_columns(make_df(spark, EVENTS_SCHEMA, events))
    ).collect()
    assert (
        row.formatted
        == "<turn>user<says>Hello</turn>\n<turn>assistant<says>Hi!!</turn>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["Hi!!"]


def test_reconstruction_matches_python_reference_on_random_logs(spark):
    rng, messages_by_turn = Random(2), {}
    kinds = [*chat.KINDS, DELTA, DELTA]
    events = [
        (
            rng.choice([1, None]),
            rng.choice([None, *range(30)]),
            seq,
            rng.choice(kinds),
            "r",
            f"{seq} ",
        )
        for seq in range(600)
    ]
    for *turn_key, _, kind, _, text in events:
        messages = messages_by_turn.setdefault(tuple(turn_key), [])
        if kind == MESSAGE or not messages:
            messages.append("")
        if kind != DELTA:
            messages[-1] = None if kind == DELETE else text
        elif messages[-1] is not None:
            messages[-1] += text
    expected = [
        (*turn_key, text)
        for turn_key, texts in messages_by_turn.items()
        for text in texts
        if text is not None
    ]
    messages_df = chat.reconstruct_messages(
        make_df(spark, EVENTS_SCHEMA, events), turns_per_part=4
    )
    assert_same_rows(
        collect_sorted_rows(messages_df.select("conv_id", "turn", "text")), expected
    )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "<|sep|>", "<|end|>")]
)
def test_arbitrary_text_round_trips_without_turn_injection(spark, template):
    rng = Random(3)
    fragments = [
        *template.markers,
        *(marker[1:] for marker in template.markers),
        "<",
        "\\",
        "\n",
        "$1",
        "😀",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(90)]
    roles = ["user", "assistant", None, template.closing]
    turns = [(rng.choice(roles), text) for text in texts]
    turns += [("assistant", None), ("assistant", LONG_TEXT)]
    messages_df = make_df(
        spark,
        MESSAGES_SCHEMA,
        [(1, turn_index, *turn) for turn_index, turn in enumerate(turns)],
    )
    formatted_col = col("formatted")
    formatted_df = chat.format_conversations(
        chat.messages_to_events(messages_df), template, turns_per_part=10
    ).select(
        "part",
        formatted_col,
        template.parse(formatted_col).alias("turns"),
        chat.extract_loss_text(formatted_col, col("loss_spans"), template).alias(
            "loss"
        ),
    )
    actual = sorted(formatted_df.collect())
    assert len(actual) == 10
    assert [turn for row in actual for turn in row.turns] == [
        (r or "", t or "") for r, t in turns
    ]
    assert "".join(row.loss for row in actual) == "".join(
        t or "" for r, t in turns if r == "assistant"
    )
    full_text = "".join(row.formatted for row in actual)
    assert [full_text.count(marker) for marker in template.markers] == [len(turns)] * 3


def test_formatting_preserves_all_messages_with_single_shuffle(spark, capsys):
    rows = [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (1, None, "user", "c"),
    ]
    formatted_df = chat.format_conversations(
        chat.messages_to_events(make_df(spark, MESSAGES_SCHEMA, rows))
    )
    texts_df = formatted_df.select(
        "part", ChatTemplate().parse(col("formatted"))["text"]
    )
    assert collect_sorted_rows(texts_df) == [(None, ["c"]), (0, ["a", "b", "b"])]
    formatted_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_handles_empty_log_and_rejects_invalid_template(spark):
    assert chat.format_conversations(make_df(spark, EVENTS_SCHEMA, [])).collect() == []
    with pytest.raises(ValueError, match="markers"):
        ChatTemplate(opening="###")
