"""Formatting conversations as training text, with attachments and a loss mask.

A message's content is a list of typed parts: text, image, audio or document. A visitor walks the
parts in order. Text is written out; an attachment leaves one placeholder in the text and is
recorded with its reference, its place and the number of tokens it takes once it is expanded.

The template marks every message as ``<|im_start|>role``, a line break, the content and
``<|im_end|>`` with a line break. Whoever writes ``<|im_end|>`` in a message must not end it, so
control marks inside texts are escaped: one backslash is put between ``<`` and ``|``, behind those
that are there already. Taking one away gives back exactly the text.

The loss mask holds the places of what the assistant wrote, without marks and placeholders.

Messages are shuffled once, by conversation, and stream through a task in order, so a task holds
one row of output at a time. A conversation is one row. Only a very long one comes in pieces of
``turns_per_row`` turns, which lie in different tasks.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
TURNS_PER_ROW = 10_000
CHARS_PER_ROW = 50_000_000
ROWS_AT_ONCE = 200
PART = "struct<kind: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"
FORMATTED = (
    "first_turn bigint, piece bigint, n_turns bigint, text string, loss array<struct<start: bigint, end: bigint>>, "
    "attachments array<struct<kind: string, ref: string, at: bigint, tokens: bigint>>"
)
ARROW_FIELDS = [
    *[pa.field(name, pa.int64()) for name in ("first_turn", "piece", "n_turns")],
    pa.field("text", pa.string()),
    pa.field("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    pa.field("attachments", pa.list_(pa.struct([("kind", pa.string()), ("ref", pa.string()), ("at", pa.int64()), ("tokens", pa.int64())]))),
]

_escape = re.compile(r"<(\\*)\|").sub
_unescape = re.compile(r"<\\(\\*)\|").sub
_message = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL).finditer
_between_placeholders = re.compile(r"<\|(?:image|audio|document)\|>").split


def escape(text: str) -> str:
    """``text`` without control marks."""
    return _escape(r"<\\\1|", text)


def unescape(text: str) -> str:
    """What :func:`escape` was given."""
    return _unescape(r"<\1|", text)


@dataclass(frozen=True)
class Expansion:
    """How many tokens attachments take: image patches, audio frames and document pages."""

    patch_pixels: int = 28
    frames_per_second: float = 25.0
    tokens_per_page: int = 1024


@dataclass
class Transcript:
    """Visits messages and their parts, and writes them out as one text."""

    expansion: Expansion = Expansion()
    chunks: list[str] = field(default_factory=list)
    length: int = 0
    turns: int = 0
    loss: list[dict] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.chunks.append(text)
        self.length += len(text)

    def message(self, role: str | None, parts: list[dict | None] | None) -> None:
        """One message; NULL roles, contents and parts are empty."""
        self.write(f"{START}{escape(json.dumps(role or '', ensure_ascii=False)[1:-1])}\n")
        texts: list[str] = []  # neighbouring texts are one text, so that no mark forms between them
        for part in [*(p for p in parts or [] if p), None]:
            if part and part["kind"] in (None, "text"):
                texts.append(part["text"] or "")
                continue
            self.visit_text("".join(texts), role == LEARNED_ROLE)
            texts.clear()
            if part:
                getattr(self, f"visit_{part['kind']}", self.visit_document)(part)
        self.write(f"{END}\n")
        self.turns += 1

    def visit_text(self, text: str, learned: bool) -> None:
        start = self.length
        self.write(escape(text))
        if learned and text:
            self.loss.append({"start": start, "end": self.length})

    def visit_image(self, part: dict) -> None:
        patches = [math.ceil((part[side] or 0) / self.expansion.patch_pixels) for side in ("width", "height")]
        self.attach("image", part, patches[0] * patches[1])

    def visit_audio(self, part: dict) -> None:
        self.attach("audio", part, math.ceil((part["seconds"] or 0) * self.expansion.frames_per_second))

    def visit_document(self, part: dict) -> None:
        self.attach("document", part, (part["pages"] or 0) * self.expansion.tokens_per_page)

    def attach(self, kind: str, part: dict, tokens: int) -> None:
        """Leave a placeholder; an attachment of unknown size takes one token."""
        self.attachments.append({"kind": kind, "ref": part["ref"], "at": self.length, "tokens": max(tokens, 1)})
        self.write(f"<|{kind}|>")


def read_messages(text: str) -> Iterator[tuple[str, str]]:
    """Role and text of every message of a formatted text; placeholders are left out."""
    for found in _message(text):
        yield json.loads(f'"{unescape(found[1])}"'), "".join(map(unescape, _between_placeholders(found[2])))


def learned_text(text: str, loss: list[dict]) -> Iterator[str]:
    """What the loss mask of a formatted text covers."""
    return (unescape(text[span["start"] : span["end"]]) for span in loss)


def text_part(text: Column) -> Column:
    """A content of one text part."""
    return F.array(F.named_struct(F.lit("kind"), F.lit("text"), F.lit("text"), text, *[
        value for name, kind in (("ref", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))
        for value in (F.lit(name), F.lit(None).cast(kind))
    ]))


def format_conversations(
    messages: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    content: str = "text",
    expansion: Expansion = Expansion(),
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """One row per conversation (in ``conversation``) with its formatted ``text``.

    ``content`` is a text column or an array of parts (:data:`PART`); parts of an unknown kind count
    as documents. Further columns: ``first_turn`` and ``piece``, which order the rows of a
    conversation that needs several; ``n_turns``; ``loss`` (start and end of what is learned, in
    characters of ``text``); ``attachments`` (kind, ref, place in ``text``, tokens).

    Messages go by ``turn``, counted from 0, those without one first. Messages of one turn, repeated rows included, all stay, by
    role and content. Messages without a conversation id are one conversation. An empty table
    gives no rows, and other columns of ``messages`` are ignored.
    """
    is_text = isinstance(messages.schema[content].dataType, StringType)
    rows = messages.select(
        F.col(conversation).alias("conversation"),
        F.col(turn).cast("bigint").alias("turn"),
        F.expr(f"coalesce(cast(`{turn}` as bigint) div {turns_per_row}, 0)").alias("block"),
        F.col(role).alias("role"),
        (text_part(F.col(content)) if is_text else F.col(content)).cast(f"array<{PART}>").alias("parts"),
    )
    result = f"conversation {rows.schema['conversation'].dataType.simpleString()}, {FORMATTED}"

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, first, piece, out = None, None, 0, Transcript(expansion)
        done: list[dict] = []
        fields: list[pa.Field] = []

        def finish() -> None:
            done.append({
                "conversation": key[0], "first_turn": first, "piece": piece, "n_turns": out.turns,
                "text": "".join(out.chunks), "loss": out.loss, "attachments": out.attachments,
            })

        def taken() -> pa.RecordBatch:
            rows = pa.RecordBatch.from_pylist(done, pa.schema(fields))
            done.clear()
            return rows

        for batch in batches:
            fields = [batch.schema.field("conversation"), *ARROW_FIELDS]
            for message in batch.to_pylist():
                at = message["conversation"], message["block"]
                if out.turns and (at != key or out.length > CHARS_PER_ROW):
                    finish()
                    piece = piece + 1 if at == key else 0
                    out = Transcript(expansion)
                if not out.turns:
                    key, first = at, message["turn"]
                out.message(message["role"], message["parts"])
                if len(done) >= ROWS_AT_ONCE or done and len(done[-1]["text"]) > CHARS_PER_ROW:
                    yield taken()
        if out.turns:
            finish()
        if done:
            yield taken()

    pieces = rows.repartition("conversation", "block").sortWithinPartitions("conversation", "block", "turn", "role", "parts").mapInArrow(formatted, result)
    return pieces.withColumnRenamed("conversation", conversation)
