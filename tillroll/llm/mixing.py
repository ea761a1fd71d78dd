"""Mixing sources to target weights, in blocks of words.

The documents of a source are laid end to end and cut into blocks of ``block_words`` words.
A source's target says how many of its blocks the mix takes. The mix is written in shards:
for each source a multinomial draw says how many of its blocks each shard gets, and so which
slots of the source's sequence the shard owns. A pseudorandom permutation of the source's
block numbers (a new one whenever all its blocks are used up) maps slots to blocks, and a
join on the block number finds the words. Everything follows from the seed, so reruns agree.

A permutation needs no list of the blocks, so a source may be of any size; the documents'
places in their source come from :mod:`tillroll.llm.running`, not from one task per source.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import checkpoint_root
from tillroll.llm.columns import WORD, count_words, keeps_columns, same
from tillroll.llm.running import with_running_total
from tillroll.operators.ids import with_dense_ids

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST = 2.0
BLOCK_WORDS = 128
SHARD_BLOCKS = 65_536


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """``sizes`` (source, source_size) with ``source_no`` and ``target``.

    Sources in order of code point, NULL last, get ``weights`` in turn and share ``share``
    times the total size by weight. No target exceeds ``most`` times its source's size; what
    is over is shared again by weight. ``share`` is at most ``most``.
    """
    numbered = with_dense_ids(sizes.withColumn("_null", F.col("source").isNull()), ["_null", "source"], "source_no", 0)
    weight = F.element_at(F.lit(list(weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    weighed = numbered.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(most))).checkpoint()
    total = share * (weighed.agg(F.sum("source_size")).first()[0] or 0)
    level, capped = 0.0, -1
    while True:  # each round caps at least one more source or ends; a few do in practice
        over = F.col("weight") * F.lit(level) >= F.col("cap")
        n, fixed, free = weighed.agg(
            F.count_if(over), F.sum(F.when(over, F.col("cap"))), F.sum(F.when(~over, F.col("weight")))
        ).first()
        if n == capped or not free:
            break
        capped, level = n, (total - (fixed or 0.0)) / free
    return weighed.withColumn("target", F.least("cap", F.col("weight") * F.lit(level))).drop("_null", "weight", "cap")


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """A pseudorandom permutation of 0 to ``size`` - 1 at the places ``index``.

    A four-round Feistel network permutes the next larger power of four; places that fall
    outside are permuted again until they don't.
    """
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> np.uint64(half), x & mask
        for turn in range(4):
            mixed = (right + np.uint64((key * 0x9E3779B97F4A7C15 + turn * 0xD1B54A32D192ED03) % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & mask)
        return (left << np.uint64(half)) | right

    out = once(index.astype("u8"))
    while (outside := out >= size).any():
        out[outside] = once(out[outside])
    return out.astype("i8")


def draw_slots(targets: DataFrame, block_words: int, shard_blocks: int, seed: int) -> DataFrame:
    """(source_no, shard, block, epoch): one row for every block that the mix takes."""
    blocks = F.ceil(F.col("source_size") / block_words)
    plan = targets.where("source_size > 0").select(
        "source_no", blocks.alias("blocks"), F.round(F.col("target") / F.col("source_size") * blocks).cast("bigint").alias("slots")
    )
    shards = int((plan.agg(F.sum("slots")).first()[0] or 0) // shard_blocks + 1)

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for source, blocks, slots in batch.itertuples(index=False):
                draw = np.random.default_rng([seed, source]).multinomial(slots, np.full(shards, 1 / shards))
                ends = draw.cumsum()
                yield pd.DataFrame({"source_no": source, "blocks": blocks, "shard": range(shards), "from_slot": ends - draw, "to_slot": ends})

    def slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for source, blocks, shard, start, end in batch.itertuples(index=False):
                epoch, place = np.divmod(np.arange(start, end), blocks)
                for e in np.unique(epoch):
                    key = zlib.crc32(f"{seed}/{source}/{e}".encode())
                    yield pd.DataFrame({
                        "source_no": source, "shard": shard, "block": permuted(place[epoch == e], blocks, key), "epoch": e,
                    })

    drawn = plan.mapInPandas(counts, "source_no bigint, blocks bigint, shard int, from_slot bigint, to_slot bigint")
    return drawn.repartition("source_no", "shard").mapInPandas(slots, "source_no bigint, shard int, block bigint, epoch int")


def mix(
    documents: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    share: float = SHARE,
    most: float = MOST,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 7,
) -> tuple[DataFrame, DataFrame]:
    """The mix of ``documents`` (doc_id, text, source): its documents and its pieces.

    The first table has a row per document row: doc_id, text_hash, source, size (words),
    source_size, target, source_no and start (its first word's place in the source). The
    second says what the mix is made of: source_no, start, shard, epoch, from_word and n_words,
    a row for every run of a document's words inside a block that was drawn. A block drawn in two
    epochs is there twice. Documents without words have no pieces.
    """
    checkpoint_root(documents.sparkSession)
    rows = documents.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.col("source").cast("string").alias("source"), count_words(F.col("text")).alias("size")
    ).checkpoint()
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most).checkpoint()
    facts = targets.select(F.col("source").alias("_source"), "source_no", "source_size", "target")
    placed = rows.join(facts, same(F.col("source"), F.col("_source"))).drop("_source").checkpoint()
    placed = with_running_total(placed, "source_no", ["doc_id", "text_hash"], "size", "start").checkpoint()

    first, last = F.expr(f"start div {block_words}"), F.expr(f"(start + size - 1) div {block_words}")
    spans = placed.where("size > 0").select("source_no", "start", "size", F.explode(F.sequence(first, last)).alias("block"))
    begin = F.greatest("start", F.col("block") * block_words)
    end = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
    # The drawn blocks grow with the corpus though they come from a few sources, so they are never broadcast.
    drawn = draw_slots(targets, block_words, shard_blocks, seed).hint("merge")
    pieces = spans.join(drawn, ["source_no", "block"]).select(
        "source_no", "start", "shard", "epoch", (begin - F.col("start")).alias("from_word"), (end - begin).alias("n_words")
    )
    return placed, pieces


def taken_words(placed: DataFrame, pieces: DataFrame) -> DataFrame:
    """``placed`` with ``taken``: how many of a document's words the mix holds, repeats counted."""
    taken = pieces.groupBy("source_no", "start").agg(F.sum("n_words").alias("_taken"))
    words = placed.where("size > 0").join(taken, ["source_no", "start"], "left")
    rest = placed.where("size = 0").withColumn("_taken", F.lit(0).cast("bigint")).select(*words.columns)
    return words.unionByName(rest).withColumn("taken", F.coalesce("_taken", F.lit(0)).cast("bigint")).drop("_taken")


def words_at(text: str, runs: list[tuple[int, int]]) -> str:
    """The runs (first word, number of words) of ``text``, each as written, one per line."""
    spans = [m.span() for m in re.finditer(WORD, text)]
    return "\n".join(text[spans[first][0] : spans[first + n - 1][1]] for first, n in runs)


@keeps_columns
def mixed_texts(documents: DataFrame, **settings) -> DataFrame:
    """``documents`` as the mix holds them: a row for each document and epoch, with the words taken.

    A document taken whole keeps its text as it is; of one taken in part only the runs of
    words taken stay, and one taken twice has two rows. Columns stay, n_chars follows the
    text. Documents without words go. Rows that repeat an id and text all take what one of
    them takes. For ``settings`` see :func:`mix`.
    """

    @F.pandas_udf("string")
    def chosen_words(texts: pd.Series, runs: pd.Series) -> pd.Series:
        merged = []
        for text, parts in zip(texts, runs, strict=True):
            if parts is not None:
                joined: list[list[int]] = []
                for part in parts:
                    if joined and sum(joined[-1]) == part["from_word"]:
                        joined[-1][1] += part["n_words"]
                    else:
                        joined.append([part["from_word"], part["n_words"]])
                text = words_at(text, joined)
            merged.append(text)
        return pd.Series(merged, dtype=object)

    placed, pieces = mix(documents, **settings)
    runs = pieces.groupBy("source_no", "start", "epoch").agg(
        F.sort_array(F.collect_list(F.struct("from_word", "n_words"))).alias("_runs"), F.sum("n_words").alias("_taken")
    )
    taken = placed.where("size > 0").join(runs, ["source_no", "start"]).select(
        F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"), "epoch",
        F.when(F.col("_taken") < F.col("size"), F.col("_runs")).alias("_runs"),
    )
    joined = documents.join(
        taken.dropDuplicates(["_doc", "_hash", "epoch"]),
        same(documents["doc_id"], F.col("_doc")) & (F.xxhash64(documents["text"]) == F.col("_hash")),
    )
    # Texts taken whole, most of them, stay out of Python.
    text = F.when(F.col("_runs").isNull(), F.col("text")).otherwise(
        chosen_words(F.when(F.col("_runs").isNotNull(), F.col("text")), F.col("_runs"))
    )
    mixed = joined.withColumn("text", text)
    if "n_chars" in documents.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return mixed.select(*[f"`{c}`" for c in documents.columns])
