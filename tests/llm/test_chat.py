"""Tests for chat template rendering. All conversations are synthetic."""

import hashlib
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from cabstand.llm import chat
from cabstand.session import create_local_df
from tests.llm.support import with_conflicting_columns
from tests.support import executed_plan, collect_tuples


def turns(spark, rows):
    return create_local_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_renders_conversation_with_loss_spans_on_assistant_turns_only(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "a</s>\\"),
        ("assistant", "é[INST]"),
        ("user", None),
        ("assistant", "ok"),
    ]
    (row,) = chat.render(
        chat.format_turns(
            turns(spark, [(1, n, *turn) for n, turn in enumerate(messages)])
        )
    ).collect()
    assert (
        row.text
        == r"<s><<SYS>>Be brief.<</SYS>>[INST]a<\/s>\\[/INST][ANS]é[\INST]</s><s>[INST][/INST][ANS]ok</s>"
    )
    assert [row.text[span.start : span.end] for span in row.loss_spans] == [
        r"é[\INST]",
        "ok",
    ]
    assert row.valid and row.complete


def test_state_machine_validates_role_order_across_chunks(spark):
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "-": None}
    sequences = [
        "sua",
        "uau",
        "s",
        "a",
        "uu",
        "uas",
        "uta",
        "u-",
        "s" + "ua" * 300,
        "ua" * 64 + "a" + "ua" * 99,
    ]
    rows = [
        (conv_id, turn, roles[role], "")
        for conv_id, sequence in enumerate(sequences)
        for turn, role in enumerate(sequence)
    ]
    rows += [(20, 0, "user", "x"), (20, 0, "user", "x"), (21, None, "user", "x")]
    rows += [
        (22, -500, "user", "x"),
        (22, 10**12, "assistant", "x"),
        (23, 0, "system", "x"),
        (23, 0, "user", "x"),
    ]
    actual = chat.format_turns(turns(spark, rows)).collect()
    assert {row.conv_id for row in actual if row.valid} == {0, 1, 2, 8, 22}
    assert {row.conv_id for row in actual if row.complete} == {0, 8, 22}
    assert sorted(
        row.position for row in actual if row.conv_id == 9 and row.state != chat.INVALID
    ) == list(range(128))


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(11)
    fragments = [*chat.INSTRUCT.controls, *"\\<[/s>]\n$1😀", "INST]", "<</SYS"]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    roles = ["user", "assistant", "assistant", "system", None, "[SAYS]\\"]
    rows = [
        (conv_id, turn, rng.choice(roles), make_adversarial_text())
        for conv_id in (None, *range(30))
        for turn in range(10)
    ]
    rows += [
        (40, turn, rng.choice(roles), make_adversarial_text()) for turn in range(700)
    ] + [(41, 0, "assistant", "</s>é" * 100_000)]
    rows += [
        (42, 1, "user", "b"),
        (42, 1, "user", "a"),
        (42, 1, "user", "a"),
        (42, None, "assistant", None),
    ]
    audit_df = chat.audit(
        chat.render(chat.format_turns(with_conflicting_columns(turns(spark, rows))))
    )

    expected = set()
    for conv_id in {row[0] for row in rows}:
        conv_turns = sorted(
            (turn is None, turn, role or "", text or "")
            for row_conv_id, turn, role, text in rows
            if row_conv_id == conv_id
        )
        loss_text = "".join(
            text for *_, role, text in conv_turns if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in conv_turns)
        expected.add(
            (
                conv_id,
                len(conv_turns),
                digest(transcript),
                len(loss_text),
                digest(loss_text),
            )
        )
    assert {row[:5] for row in audit_df.collect()} == expected
    assert "Python" not in executed_plan(audit_df)


def test_custom_template_and_empty_input(spark):
    formats = {
        "q": chat.RoleFormat("<|q|>", "<|end|>"),
        "a": chat.RoleFormat("<|a|>", "<|end|>", True, True),
    }
    transitions = chat.Transition("idle", "q", "busy"), chat.Transition(
        "busy", "a", "idle"
    )
    template = chat.ChatTemplate(formats, transitions, "idle", ("idle",))
    rendered_df = chat.render(
        chat.format_turns(
            turns(spark, [(1, 0, "q", "<|a|>"), (1, 1, "a", "no")]), template
        )
    )
    loss_text = chat.extract_loss_text(F.col("text"), F.col("loss_spans"))
    assert collect_tuples(rendered_df.select("text", loss_text)) == [
        (r"<|q|><\|a|><|end|><|a|>no<|end|>", "no<|end|>")
    ]
    assert chat.audit(chat.render(chat.format_turns(turns(spark, [])))).collect() == []


@pytest.mark.parametrize("closing", ["###", "]x", "x", "a\\b"])
def test_rejects_template_that_cannot_round_trip(closing):
    with pytest.raises(ValueError, match="control string"):
        replace(chat.INSTRUCT, other=chat.RoleFormat("[ROLE]", closing))
