"""Byte-level BPE encoding and decoding with a public rank file.

A text is cut by the tokenizer's split pattern and each piece is encoded on its own, with
the very tokens that merging pairs by rank would leave. Instead of merging, the encoder
walks from left to right:

* an Aho-Corasick automaton over the vocabulary, with bytes written as Latin-1
  characters, finds at every position the tokens that start there, longest first;
* a token may follow the one before it only if merging the two tokens' bytes alone gives back
  exactly these two. The answer is remembered for each pair;
* where no token fits, the walk steps back and takes a shorter one. The tokens up to a
  position are the only ones that merging can leave there, so a position that once led
  nowhere never does better, and the time is linear in the length of the piece.

Pieces repeat a lot, so their ids are remembered too. Both memories have a fixed size and start
afresh when they are full.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import pairwise
from struct import pack

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import keeps_columns, replacing

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED_PIECES = 200_000
REMEMBERED_PAIRS = 300_000
ROWS_AT_ONCE = 200  # results leave a task in parts of so many rows
REMEMBERED_CHARS = 32  # longer pieces hardly repeat


def read_ranks(path: str) -> bytes:
    """The rank file at ``path``, a few hundred kilobytes that travel with the job."""
    with open(path, "rb") as file:
        return file.read()


class ByteBpe:
    """Encoder and decoder for the vocabulary of one rank file."""

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.lengths = {rank: len(token) for rank, token in self.tokens.items()}
        self.split = regex.compile(PATTERN).findall
        self.pairs: dict[int, bool] = {}
        self.pieces: dict[str, bytes] = {}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Finds all tokens in a text of Latin-1 characters; decoding does without it."""
        found = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            found.add_word(token.decode("latin-1"), rank)
        found.make_automaton()
        return found

    def merge(self, piece: bytes) -> list[int]:
        """Ids left by merging the adjacent pair of lowest rank until none is left (short inputs only)."""
        rank, never = self.ranks.get, 1 << 62
        parts = [piece[i : i + 1] for i in range(len(piece))]
        ranks = [rank(a + b, never) for a, b in pairwise(parts)]
        while ranks and (lowest := min(ranks)) < never:
            at = ranks.index(lowest)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank(parts[at - 1] + parts[at], never)
            if at < len(ranks):
                ranks[at] = rank(parts[at] + parts[at + 1], never)
        return [self.ranks[p] for p in parts]

    def fits(self, left: int, right: int) -> bool:
        """Whether ``right`` can follow ``left``; a left of -1 asks if ``right`` can stand at all."""
        if len(self.pairs) >= REMEMBERED_PAIRS:
            self.pairs.clear()
        ids = [right] if left < 0 else [left, right]
        fits = self.pairs[left << 32 | right] = self.merge(b"".join(self.tokens[i] for i in ids)) == ids
        return fits

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one piece of the split pattern."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        lengths = self.lengths
        starts: list[list[int]] = [[] for _ in piece]
        for end, rank in self.automaton.iter(piece.decode("latin-1")):
            starts[end + 1 - lengths[rank]].append(rank)  # shorter tokens end earlier, so the longest is last
        ids: list[int] = []
        known = self.pairs.get
        at, dead = 0, bytearray(len(piece) + 1)
        while at < len(piece):
            last = ids[-1] if ids else -1
            options = starts[at]
            while options:
                rank = options[-1]
                if not dead[at + lengths[rank]]:
                    fits = known(last << 32 | rank)
                    if fits or fits is None and self.fits(last, rank):
                        break
                options.pop()
            if options:
                ids.append(rank)
                at += lengths[rank]
            else:
                dead[at] = 1
                at -= lengths[ids.pop()]
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        pieces, found = self.pieces, []
        for piece in self.split(text):
            packed = pieces.get(piece)
            if packed is None:
                ids = self.encode_piece(piece.encode("utf-8"))
                packed = pack(f"<{len(ids)}I", *ids)
                if len(piece) <= REMEMBERED_CHARS:
                    if len(pieces) >= REMEMBERED_PIECES:
                        pieces.clear()
                    pieces[piece] = packed
            found.append(packed)
        return b"".join(found)

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


@lru_cache(maxsize=2)
def model(rank_file: bytes) -> ByteBpe:
    """The tokenizer of a rank file, built once in each Python process."""
    return ByteBpe(rank_file)


@keeps_columns
def encode_texts(documents: DataFrame, rank_file: bytes, text_col: str = "text", verify: bool = False) -> DataFrame:
    """``documents`` with ``token_ids`` and ``n_tokens``; NULL and empty texts have no ids.

    ``token_ids`` holds the ids as little-endian unsigned 32-bit integers, the packed form in
    which training data is stored. Special tokens in a text are ordinary text. With ``verify``
    the ids are decoded at once and ``exact`` says whether they give back the text. Columns
    that already have the added names are replaced.
    """

    @F.pandas_udf("token_ids binary, exact boolean")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = model(rank_file)
        for texts in batches:
            for at in range(0, len(texts), ROWS_AT_ONCE):
                part = [t or "" for t in texts[at : at + ROWS_AT_ONCE]]
                ids = [bpe.encode(t) for t in part]
                exact = [bpe.decode(i) == t.encode("utf-8") for i, t in zip(ids, part, strict=True)] if verify else None
                yield pd.DataFrame({"token_ids": ids, "exact": exact}).astype({"exact": "boolean"})

    added = ["token_ids", "exact"] if verify else ["token_ids"]
    found = replacing(documents.withColumn("_encoded", encoded(F.col(text_col))), *added, "n_tokens")
    return found.select("*", *[F.col(f"_encoded.{c}").alias(c) for c in added]).drop("_encoded").withColumn(
        "n_tokens", F.expr("cast(octet_length(token_ids) div 4 as bigint)")
    )


@keeps_columns
def decode_ids(encoded: DataFrame, rank_file: bytes, ids_col: str = "token_ids", to: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes its packed ids stand for in the column ``to`` (NULL ids: none)."""

    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decode = model(rank_file).decode
        for packed in batches:
            for at in range(0, len(packed), ROWS_AT_ONCE):
                yield pd.Series([decode(p or b"") for p in packed[at : at + ROWS_AT_ONCE]], dtype=object)

    return replacing(encoded, to).withColumn(to, decoded(F.col(ids_col)))
