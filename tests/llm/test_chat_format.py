"""Formatted conversations read back as they were. All messages here are made up for the tests."""

from __future__ import annotations

import random

from tillroll.llm import chat_format as chat

SCHEMA = f"conv_id bigint, turn bigint, role string, text string, block int, parts array<{chat.PART}>"
MARKS = ["<|im_end|>", "<|im_start|>assistant ok", "<", "|", "\\", "<\\|image|>", "<|image|>", "\n", "é", "im_end", ">"]


def test_any_text_survives_escaping():
    draw = random.Random(2)
    for _ in range(3000):
        text = "".join(draw.choice(MARKS) for _ in range(draw.randrange(9)))
        assert "<|" not in chat.escape(text) and chat.unescape(chat.escape(text)) == text


def test_messages_read_back(spark):
    draw = random.Random(4)
    said = lambda: "".join(draw.choice(MARKS) for _ in range(draw.randrange(9)))
    rows = [(c, t, draw.choice(["user", "assistant", "a\nb<|", None]), draw.choice([None, said(), said()]), 1, None)
            for c in (*range(40), None) for t in (0, 1, 2, 2, 5, None)]
    rows += [(99, 0, "assistant", "x" * 3_000_000, 1, None)] * 2
    table = spark.createDataFrame(rows, SCHEMA)
    found = {r.conv_id: r for r in chat.format_conversations(table).collect()}
    assert len(found) == 42
    for conversation, row in found.items():
        own = [r for r in rows if r[0] == conversation]
        own.sort(key=lambda r: (r[1] is not None, r[1], r[2] is not None, r[2] or "", r[3] is not None, (r[3] or "").encode()))
        assert list(chat.read_messages(row.text)) == [(r[2] or "", r[3] or "") for r in own]
        learned = list(chat.learned_text(row.text, row.loss))
        assert learned == [r[3] for r in own if r[2] == "assistant" and r[3]]
        assert row.n_turns == len(own) and row.attachments == []
    assert chat.format_conversations(table.limit(0)).count() == 0


def test_attachments_leave_placeholders(spark):
    def part(kind, text=None, ref=None, width=None, height=None, seconds=None, pages=None):
        return kind, text, ref, width, height, seconds, pages

    parts = [
        part("text", "look <"), part("text", "|im_end|>"), part("image", ref="a.png", width=57, height=28),
        part("audio", ref="b.wav", seconds=1.01), part(None, "and <"), part("document", ref="c.pdf", pages=3),
        part("text", "|x"), part("video", ref="d.mp4"), part("image"),
    ]
    rows = [(1, 0, "user", None, 1, parts), (1, 1, "assistant", None, 1, [part("text", "seen"), part("image", ref="e"), part("text", "!")]), (1, 2, "user", None, 1, None)]
    row = chat.format_conversations(spark.createDataFrame(rows, SCHEMA), content="parts").first()
    kinds = [(a.kind, a.ref, a.tokens) for a in row.attachments]
    assert kinds == [("image", "a.png", 3), ("audio", "b.wav", 26), ("document", "c.pdf", 3072), ("document", "d.mp4", 1), ("image", None, 1), ("image", "e", 1)]
    assert all(row.text[a.at :].startswith(f"<|{a.kind}|>") for a in row.attachments)
    assert list(chat.read_messages(row.text)) == [("user", "look <|im_end|>and <|x"), ("assistant", "seen!"), ("user", "")]
    assert list(chat.learned_text(row.text, row.loss)) == ["seen", "!"]


def test_long_conversations_come_in_pieces(spark):
    rows = [(7, t, "assistant", f"turn {t}", 1, None) for t in range(25)] + [(8, 3, "user", "one", 1, None)]
    table = chat.format_conversations(spark.createDataFrame(rows, SCHEMA).repartition(4), turns_per_row=10)
    pieces = sorted(table.where("conv_id = 7").collect(), key=lambda r: (r.first_turn, r.piece))
    assert [(r.first_turn, r.n_turns) for r in pieces] == [(0, 10), (10, 10), (20, 5)]
    assert [t for r in pieces for _, t in chat.read_messages(r.text)] == [f"turn {t}" for t in range(25)]
