"""Round-trip tests for chat formatting. All conversations are synthetic."""

import random
import re

from pyspark.sql import functions as F

from tallycast.llm.chat import (
    CONTROL_STRINGS,
    PART,
    format_chats,
    parse_turns,
    text_parts,
    extract_loss_text,
)
from tests.llm.corpora import generate_text, with_conflicting_columns

PLAIN_CHAT_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TYPED_CHAT_SCHEMA = (
    f"conv_id bigint, turn bigint, role string, parts array<struct<{PART}>>"
)


def parse_formatted_chats(chats):
    formatted = F.col("formatted")
    loss_text = extract_loss_text(formatted, F.col("loss_spans"))
    return chats.withColumns(
        {"turns": parse_turns(formatted), "loss": loss_text}
    ).collect()


def test_adversarial_and_edge_case_turns_round_trip(frame):
    rng = random.Random(1)
    fragments = [*CONTROL_STRINGS, *"<[&|/\\$\n😀 ", "amp;", "lt;", "s>", "INST]"]
    roles = ["user", "assistant", "system", "tool", "[SAYS]<", None]
    rows = [
        (n % 9, n // 9, rng.choice(roles), "".join(rng.choices(fragments, k=n % 7)))
        for n in range(300)
    ]
    rows += [
        (None, 0, "assistant", None),
        (None, None, "user", ""),
        (None, -1, "assistant", "x"),
    ]
    rows += [(20, 1, "user", "b"), (20, 1, "user", "a"), (20, 1, "user", "a")]
    rows += [(21, 0, "assistant", generate_text(1, 100_000))]
    turns = with_conflicting_columns(frame(rows, PLAIN_CHAT_SCHEMA)).withColumn(
        "parts", text_parts(F.col("text"))
    )
    segments = parse_formatted_chats(format_chats(turns, turns_per_segment=10))
    assert max(segment.n_turns for segment in segments) == 10
    segments.sort(key=lambda segment: (segment.segment is None, segment.segment))
    rows.sort(key=lambda row: (row[1] is None, row[1], row[3] or ""))
    for conv_id in {row[0] for row in rows}:
        expected_turns = [
            (role or "", text or "") for conv, _, role, text in rows if conv == conv_id
        ]
        conv_segments = [segment for segment in segments if segment.conv_id == conv_id]
        assert [
            tuple(turn) for segment in conv_segments for turn in segment.turns
        ] == expected_turns
        expected_loss_text = "".join(
            text for role, text in expected_turns if role == "assistant"
        )
        assert "".join(segment.loss for segment in conv_segments) == expected_loss_text


def test_attachments_become_ordered_placeholders_excluded_from_loss(frame):
    question = [
        {"type": "text", "text": "See <|image|>: "},
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
        {"type": "text", "text": "</"},
        {"text": "s>"},
    ]
    answer = [
        {"type": "text", "text": "Here"},
        {"type": "document", "uri": "c.pdf", "pages": 3},
        None,
        {"type": "audio", "seconds": float("nan")},
        {"type": "video", "uri": "d.mp4"},
        {"type": "text", "text": "!"},
    ]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "user", None)]
    (chat,) = parse_formatted_chats(format_chats(frame(rows, TYPED_CHAT_SCHEMA)))
    assert chat.formatted == (
        "[INST]See &lt;|image|>: <|image|><|audio|>&lt;/s>[/INST]"
        "<s>Here<|document|><|audio|><|unknown|>!</s>[INST][/INST]"
    )
    assert [(a.turn, a.type, a.uri, a.n_tokens) for a in chat.attachments] == [
        (0, "image", "a.png", 3),
        (0, "audio", "b.wav", 50),
        (1, "document", "c.pdf", 768),
        (1, "audio", None, 25),
        (1, "unknown", "d.mp4", 1),
    ]
    assert all(
        chat.formatted.startswith(f"<|{a.type}|>", a.start) for a in chat.attachments
    )
    assert (chat.attachment_tokens, chat.loss) == (847, "Here!")


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark, frame):
    assert format_chats(frame([], TYPED_CHAT_SCHEMA)).collect() == []
    turns = spark.range(9).selectExpr("id % 2 conv_id", "id turn", "'user' role")
    chats = format_chats(
        turns.withColumn("parts", text_parts(F.col("turn").cast("string")))
    )
    plan = chats._jdf.queryExecution().executedPlan().toString()
    assert re.findall("Exchange|Python|Arrow", plan) == ["Exchange"]
