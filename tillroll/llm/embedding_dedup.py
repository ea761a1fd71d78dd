"""Linking near-duplicate embeddings, exactly, by a subspace pigeonhole join.

Two unit vectors have a cosine of at least ``c`` if their squared distance is at most 2 - 2c.
All vectors are turned by one random rotation, which spreads their differences evenly, and
split into blocks of about ``BLOCK_DIMS`` dimensions. If a pair is within the whole budget, it
is within a block's share of it in one block at least. So each block is range-joined under its
share: vectors are binned by their first coordinate in the block, as wide as the share allows,
and meet those of the same and the neighbouring bins. What passes the block is checked over
all dimensions in double precision.

Links may lie between any two vectors, so every two chunks of up to ``CHUNK_VECTORS`` vectors meet in a
task. Chunks are stored once, and tasks read the two that they compare: the work grows with the square
of the vectors, what is written only with their number. A pair may pass several blocks; only the first
counts it. Tasks report how many links a vector has and who is connected, never pairs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import checkpoint_root
from tillroll.operators.components import connected_components

COSINE = 0.9
BLOCK_DIMS = 16
CHUNK_VECTORS = 8192
MIN_CHUNKS = 8
_SLICE = 512
_PAIRS = 100_000


@lru_cache(maxsize=8)
def rotation(dims: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every process."""
    q, r = np.linalg.qr(np.random.default_rng(dims).normal(size=(dims, dims)))
    return q * np.sign(np.diag(r))


def blocks_of(dims: int) -> list[slice]:
    """The blocks that a vector of ``dims`` dimensions is split into."""
    n = max(1, round(dims / BLOCK_DIMS))
    edges = [dims * k // n for k in range(n + 1)]
    return [slice(a, b) for a, b in zip(edges, edges[1:], strict=False)]


def budgets(dims: int, cosine: float) -> np.ndarray:
    """Each block's share of the squared distance, in proportion to its dimensions, and a hair more."""
    sizes = np.array([b.stop - b.start for b in blocks_of(dims)])
    return (2 - 2 * cosine) * sizes / dims + 1e-9


def unit_rows(packed: list[bytes], dims: int) -> np.ndarray:
    """Packed double-precision vectors of ``dims`` dimensions as rows of length 1."""
    rows = np.frombuffer(b"".join(packed), "<f8").reshape(-1, dims)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def merge_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``label`` after joining the groups of every ``a[k]`` and ``b[k]``; groups carry their smallest member."""
    while True:
        la, lb = label[a], label[b]
        apart = la != lb
        if not apart.any():
            return label
        parent = np.arange(len(label))
        np.minimum.at(parent, np.maximum(la, lb)[apart], np.minimum(la, lb)[apart])
        while (parent[parent] != parent).any():
            parent = parent[parent]
        label = parent[label]


def linked_pairs(units: np.ndarray, turned: np.ndarray, left: np.ndarray, right: np.ndarray, block: int, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between the rows ``left`` and ``right`` that ``block`` is the first to find, in parts."""
    blocks, limits = blocks_of(units.shape[1]), budgets(units.shape[1], cosine)
    near = turned[:, blocks[block]].astype("f4")
    norms = (near * near).sum(axis=1)
    for start in range(0, len(left), _SLICE):
        rows = left[start : start + _SLICE]
        distances = norms[rows][:, None] + norms[right] - 2 * (near[rows] @ near[right].T)
        found = np.flatnonzero(distances <= limits[block] + 1e-5)  # a first look in single precision
        for at in range(0, len(found), _PAIRS):
            i, j = np.divmod(found[at : at + _PAIRS], len(right))
            a, b = rows[i], right[j]
            keep = a != b
            for k in range(block + 1):
                # The same sums in every task, so all agree on the first block.
                within = ((turned[a, blocks[k]] - turned[b, blocks[k]]) ** 2).sum(axis=1) <= limits[k]
                keep &= within if k == block else ~within
            a, b = a[keep], b[keep]
            linked = (units[a] * units[b]).sum(axis=1) >= cosine
            yield a[linked], b[linked]


def bins(turned: np.ndarray, block: int, cosine: float) -> np.ndarray:
    """The bin of each row in ``block``; rows within its share of the distance are one bin apart at most."""
    start, limit = blocks_of(turned.shape[1])[block].start, budgets(turned.shape[1], cosine)[block]
    return np.floor(turned[:, start] / (np.sqrt(limit) + 1e-6)).astype("i4")


def meetings(left: np.ndarray, right: np.ndarray | None, cell: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Rows that meet by their bins ``cell``, and whether each of their pairs comes both ways round.

    ``right`` is None if the rows ``left`` meet each other.
    """
    others = left if right is None else right
    for at in np.unique(cell[left]):
        ours = left[cell[left] == at]
        if right is None:
            yield ours, ours, True
            yield ours, others[cell[others] == at + 1], False
        else:
            yield ours, others[np.abs(cell[others] - at) <= 1], False


def _chunks(vectors: DataFrame, chunks: int) -> DataFrame:
    """The vectors dealt evenly into ``chunks`` partitions, each a row of packed vectors for every length."""

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, rows = defaultdict(list), defaultdict(list)
        for batch in batches:
            for vec_id, vector in zip(batch["vec_id"], batch["vector"], strict=True):
                ids[len(vector)].append(vec_id)
                rows[len(vector)].append(vector.astype("<f8").tobytes())
        for dims, found in ids.items():
            yield pd.DataFrame({"dims": [dims], "ids": [np.array(found, "<i8").tobytes()], "vectors": [b"".join(rows[dims])]})

    dealt = vectors.repartition(chunks).mapInPandas(packed, "dims int, ids binary, vectors binary")
    return dealt.withColumn("chunk", F.monotonically_increasing_id()).checkpoint()


def link_vectors(vectors: DataFrame, cosine: float = COSINE, chunk_vectors: int = CHUNK_VECTORS) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors`` (vec_id, embedding).

    n_links counts the other vectors with a cosine of ``cosine`` or more, component_id is the
    smallest vec_id that links reach, and kept says whether that is the vector's own. Vectors
    that are NULL, empty or all 0, or hold a NULL or non-finite component, link with
    nothing, and neither do vectors of different lengths. Rows that repeat a vec_id are one
    vector, the smallest of theirs. A row without a vec_id has no links and isn't kept.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = rows.where(F.col("vec_id").isNotNull() & sound).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    # A few chunks even for small tables, so that all cores have work.
    chunks = _chunks(usable, max(MIN_CHUNKS, -(-rows.count() // chunk_vectors)))
    one, other = (chunks.withColumnsRenamed({c: f"{c}_{side}" for c in chunks.columns}) for side in "ab")
    # Each task of this join reads its two chunks where they are stored; nothing is shuffled or sent to all.
    met = one.join(other.hint("shuffle_replicate_nl"), F.col("chunk_a") <= F.col("chunk_b"))

    def compared(pair: dict) -> pa.RecordBatch:
        ids, packed = np.frombuffer(pair["ids_a"], "<i8"), [pair["vectors_a"]]
        left, right = np.arange(len(ids)), None
        if pair["chunk_a"] != pair["chunk_b"]:
            ids = np.concatenate((ids, np.frombuffer(pair["ids_b"], "<i8")))
            packed.append(pair["vectors_b"])
            right = np.arange(len(left), len(ids))
        units = unit_rows(packed, pair["dims_a"])
        turned = units @ rotation(units.shape[1])
        links, label = np.zeros(len(ids), "i8"), np.arange(len(ids))
        for block in range(len(blocks_of(units.shape[1]))):
            for ours, others, both_ways in meetings(left, right, bins(turned, block, cosine)):
                for a, b in linked_pairs(units, turned, ours, others, block, cosine):
                    links += np.bincount(a, minlength=len(ids))
                    if not both_ways:
                        links += np.bincount(b, minlength=len(ids))
                    label = merge_labels(label, a, b)
        some = links > 0
        return pa.RecordBatch.from_pydict({"vec_id": ids[some], "links": links[some], "root": ids[label[some]]})

    def all_compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                pair = batch.slice(k, 1).to_pylist()[0]
                if pair["dims_a"] == pair["dims_b"]:
                    yield compared(pair)

    found = met.mapInArrow(all_compared, "vec_id bigint, links bigint, root bigint").checkpoint()
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    groups = connected_components(found.select(F.col("vec_id").alias("src"), F.col("root").alias("dst")))
    return (
        rows.select("vec_id")
        .join(counts, "vec_id", "left")
        .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
            F.coalesce(F.coalesce("component", "vec_id") == F.col("vec_id"), F.lit(False)).alias("kept"),
        )
    )
