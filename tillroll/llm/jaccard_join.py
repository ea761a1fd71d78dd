"""Linking documents whose sets of word n-grams are similar, exactly.

Two sets link when ``100 * |both| >= percent * |either|``.

1. Each text becomes a set of 64-bit shingle hashes. Equal sets are one class from here on.
2. A set that links with another shares most of its lowest hashes with it. So a class lists only
   its lowest hashes, and of these only the rarest few, which still must meet. Documents that
   have no rare shingle in common with any other drop out here.
3. The others are cut into more parts than linked sets can have differences, so that one part at least
   is the same in both (:func:`part_hashes`). Classes with an equal part form a candidate group. A part
   has several shingles, so texts that only share a phrase don't chain up, however many there are.
4. Within a group only sets of neighbouring size classes are compared
   (:mod:`tillroll.llm.meetings` bounds every task).
5. A task indexes its sets by shingle, the entries of a list ordered by the shingle's position
   in its set. A probe skips the blocks of a list whose positions leave too little to share.
   Probes that are alike follow each other, so the overlaps of one are worked out from those
   of the one before: only the lists of the shingles that differ are read.
6. Only who is connected leaves a task, never the pairs; components join the tasks' findings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import checkpoint_root
from tillroll.llm.columns import keeps_columns
from tillroll.llm.meetings import chunk_pairs
from tillroll.operators.components import connected_components

WORDS = 5
PERCENT = 80
TASK_HASHES = 4_000_000  # shingles in a chunk: 32 MB
SMALL_PART = 3

_BYTE = np.random.default_rng(11).integers(0, 2**64, 256, "u8")
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_BYTE[_SPACE] = 0


def _mixed(x: np.ndarray) -> np.ndarray:
    """A bijection that spreads every bit of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the ``words``-word shingles; a shorter text is one shingle."""
    data = np.frombuffer((text or "").encode("utf-8"), np.uint8)
    inside = np.concatenate(([False], ~_SPACE[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.zeros(0, "u8")
    powers = np.multiply.accumulate(np.full(int(lengths.max()) + 1, 0x9E3779B97F4A7C15, "u8"))
    data = data[starts[0] : edges[-1]]
    starts = starts - starts[0]
    # Place of each byte in its word; white space has hash 0, so its place doesn't matter.
    place = np.arange(len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    hashes = _mixed(np.add.reduceat(_BYTE[data] * powers[np.minimum(place, len(powers) - 1)], starts) + lengths.astype("u8"))
    n = min(words, len(hashes))
    total = np.full(len(hashes) - n + 1, n, "u8")
    for k in range(n):
        total = _mixed(total + hashes[k : len(hashes) - n + 1 + k])
    return np.unique(total)


def _missing(n: str, percent: int) -> str:
    """SQL for how many of a set's ``n`` shingles a linked set can lack."""
    return f"(({100 - percent} * ({n})) div 100)"


def _listed(n: str, percent: int) -> str:
    """SQL for how many of its lowest hashes a set of ``n`` shingles lists."""
    return f"least({n}, 3 * {_missing(n, percent)} div 2 + 2)"


def _sketches(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, n, two fingerprints of the set and its lowest hashes."""

    def sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = shingle_set(text, words)
                lowest = found[: 3 * (len(found) * (100 - percent) // 100) // 2 + 2]
                rows.append((len(found), *(int(x.sum().view("i8")) for x in (found, _mixed(found + np.uint64(1)))), lowest.view("i8")))
            yield pd.DataFrame(rows, columns=["n", "f1", "f2", "lowest"]).assign(doc_id=batch["doc_id"])

    return documents.mapInPandas(sketched, "n bigint, f1 bigint, f2 bigint, lowest array<bigint>, doc_id bigint")


def size_class(n: int, percent: int) -> int:
    """Linked sets are in the same or in neighbouring size classes."""
    return int(np.floor(np.log(n) / np.log(100 / percent) + 1e-9))


def part_hashes(found: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of parts of the set ``found`` (sorted); two linked sets have one in common at least.

    Linked sets of up to ``n`` shingles differ in ``d = n * (100 - percent) / percent`` at most. Hash ranges
    cut both into ``d + 1`` parts and some to spare, so that more than ``spare`` parts are equal. Parts of fewer
    than ``SMALL_PART`` shingles say little; a set leaves them out unless it has more than ``spare`` of them.
    As the cut depends on the size, a set is cut for its own size class and for the next.
    """
    if not len(found):
        return found
    own = size_class(len(found), percent)
    sums = np.concatenate((np.zeros(1, "u8"), np.cumsum(_mixed(found))))
    hashes = []
    for target in (own, own + 1):
        largest = int((100 / percent) ** (target + 1) + 1)
        differences = largest * (100 - percent) // percent
        spare = differences // 16 + 1 if differences else 0
        parts = differences + 1 + spare
        part = ((found >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        sizes = np.bincount(part.astype("i8"), minlength=parts)
        edges = np.concatenate(([0], np.cumsum(sizes)))
        small = sizes < SMALL_PART
        used = np.flatnonzero(~small) if small.sum() <= spare else np.arange(parts)
        name = _mixed(used.astype("u8") + np.uint64((target + 1) << 32))
        hashes.append(_mixed(sums[edges[used + 1]] - sums[edges[used]] + name))
    return np.concatenate(hashes)


def rare_hashes(classes: DataFrame, percent: int) -> DataFrame:
    """(rep, hash) of the rarest hashes that classes (rep, n, lowest) list; linked classes have one in common."""
    listed = classes.select("rep", "n", F.explode("lowest").alias("hash"))
    common = listed.groupBy("hash").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    shared = listed.join(common, "hash").groupBy("rep", "n").agg(F.sort_array(F.collect_list(F.struct("sets", "hash"))).alias("shared"))
    # Hashes nobody else lists are the rarest; the shared ones fill up what is left of the prefix.
    smaller = f"(n - {_missing('n', percent)})"
    prefix = f"greatest({_missing('n', percent)}, {_listed('n', percent)} - {_listed(smaller, percent)} + {_missing(smaller, percent)}) + 1"
    meeting = shared.withColumn("left", F.expr(f"cast({prefix} - ({_listed('n', percent)} - size(shared)) as int)")).where("left > 0")
    return meeting.select("rep", F.explode(F.expr("slice(shared, 1, left)")["hash"]).alias("hash")).checkpoint()


def equal_parts(sets: DataFrame, percent: int) -> DataFrame:
    """(rep, hash) of the parts of each of ``sets`` (rep, hashes: packed and sorted); linked ones have one in common."""

    @F.pandas_udf("array<bigint>")
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([part_hashes(np.frombuffer(x, "u8"), percent).view("i8") for x in batch], dtype=object)

    return sets.select("rep", cut("hashes").alias("parts")).checkpoint().select("rep", F.explode("parts").alias("hash"))


def candidate_groups(meeting: DataFrame) -> DataFrame:
    """(rep, group) for all in ``meeting`` (rep, hash) that share a hash with another, directly or through others."""
    first = meeting.groupBy("hash").agg(F.min("rep").alias("first"), F.count(F.lit(1)).alias("sets")).where("sets > 1")
    links = meeting.join(first, "hash").select(F.col("rep").alias("src"), F.col("first").alias("dst"))
    return connected_components(links).withColumnsRenamed({"node": "rep", "component": "group"})


class Lists:
    """Inverted lists over some sets, with the position of each entry in its set."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sizes = np.array([len(s) for s in sets])
        hashes = np.concatenate(sets) if sets else np.zeros(0, "u8")
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        place = np.arange(len(hashes)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        order = np.lexsort((place, hashes))
        self.owner, place = owner[order], place[order]
        self.hashes, starts = np.unique(hashes[order], return_index=True)
        self.starts = np.append(starts, len(hashes))
        self.span = int(self.sizes.max(initial=0)) + 1
        self.entries = np.repeat(np.arange(len(self.hashes)), np.diff(self.starts)) * self.span + place
        self.percent = percent

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.hashes, hashes), max(len(self.hashes) - 1, 0))
        hit = self.hashes[at] == hashes if len(self.hashes) else np.zeros(len(hashes), bool)
        return at, hit

    def has_candidate(self, probe: np.ndarray) -> bool:
        """Whether an indexed set has a shingle early enough to reach the overlap a link takes."""
        n, percent = len(probe), self.percent
        prefix = np.arange(n * (100 - percent) // 100 + 1)
        at, hit = self._find(probe[prefix])
        # If this is the first shingle both have, all before it in either set are lost.
        lost = (n + n * 100 // percent) * (100 - percent) // (100 + percent) - prefix
        begin = self.starts[at]
        end = np.searchsorted(self.entries, at * self.span + np.minimum(lost, self.span - 1), "right")
        return bool((hit & (end > begin)).any())

    def overlaps(self, hashes: np.ndarray) -> np.ndarray:
        """How many of ``hashes`` each indexed set has."""
        at, hit = self._find(hashes)
        begin, n = self.starts[at[hit]], np.diff(self.starts)[at[hit]]
        entries = np.arange(n.sum()) + np.repeat(begin - (np.cumsum(n) - n), n)
        return np.bincount(self.owner[entries], minlength=len(self.sizes))


def connect(indexed: np.ndarray, probes: np.ndarray, sets: list[np.ndarray], label: np.ndarray, percent: int) -> None:
    """Give all sets that a link connects the same ``label``; compares ``probes`` with ``indexed``."""
    if not len(indexed) or not len(probes):
        return
    lists = Lists([sets[i] for i in indexed], percent)
    before, counts = None, None
    for i in sorted(probes, key=lambda i: tuple(sets[i][:2])):
        probe = sets[i]
        if not lists.has_candidate(probe):
            continue
        gone = new = None
        if before is not None:
            both = np.isin(probe, before, assume_unique=True)
            new = probe[~both]
            if 2 * len(new) + len(before) - len(probe) < len(probe):
                gone = before[~np.isin(before, probe, assume_unique=True)]
        counts = lists.overlaps(probe) if gone is None else counts + lists.overlaps(new) - lists.overlaps(gone)
        before = probe
        linked = indexed[100 * counts >= percent * (len(probe) + lists.sizes - counts)]
        found = np.unique(label[np.append(linked, i)])
        if len(found) > 1:
            label[np.isin(label, found)] = found[0]


def linked_components(members: DataFrame, percent: int, capacity: int = TASK_HASHES) -> DataFrame:
    """(node, component) over the linked sets of ``members`` (group, rep, hashes: packed and sorted)."""
    n = F.octet_length("hashes") / 8
    step = float(np.log(100 / percent))
    sized = members.withColumn("n", n.cast("bigint")).withColumn("class", F.floor(F.log("n") / step + 1e-9).cast("int"))
    # Linked sets differ in size by less than one class, so a set also visits the next one.
    visits = sized.withColumn("visit", F.explode(F.array(F.lit(0), F.lit(1)))).select(
        "group", (F.col("class") + F.col("visit")).alias("class"), (F.col("visit") == 0).alias("home"), "rep", "n", "hashes"
    )
    met = chunk_pairs(visits, ["group", "class"], "rep", "n", capacity)

    def compared(table: pa.Table) -> pa.Table:
        ids = table["rep"].to_numpy()
        sets = [np.frombuffer(x.as_buffer(), "u8") for x in table["hashes"]]
        home, chunk = table["home"].to_numpy(), table["chunk"].to_numpy()
        label = np.arange(len(ids))
        if table["left"][0] == table["right"][0]:
            connect(np.flatnonzero(home), np.arange(len(ids)), sets, label, percent)
        else:
            left = chunk == table["left"][0].as_py()
            connect(np.flatnonzero(home & ~left), np.flatnonzero(left), sets, label, percent)
            connect(np.flatnonzero(home & left), np.flatnonzero(~home & ~left), sets, label, percent)
        moved = label != np.arange(len(ids))
        return pa.table({"src": ids[moved], "dst": ids[label[moved]]})

    links = met.groupBy("group", "class", "left", "right").applyInArrow(compared, "src bigint, dst bigint")
    return connected_components(links)


def near_duplicates(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``documents`` (doc_id, text).

    component_id is the smallest doc_id that links reach, the document's own where it has no
    link. Words are runs without ASCII white space, A-Z in lower case. A text of fewer than ``words``
    words is one shingle; NULL and blank texts have none and link with nothing. Repeated rows
    give repeated results; a NULL doc_id takes part in nothing and has a NULL component.
    """
    checkpoint_root(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = _sketches(texts, words, percent).checkpoint()
    usable = sketches.where("n > 0 and doc_id is not null")
    classes = usable.groupBy("f1", "f2", "n").agg(F.min("doc_id").alias("rep"), F.first("lowest").alias("lowest"))

    @F.pandas_udf("binary")
    def packed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([shingle_set(t, words).tobytes() for t in batch], dtype=object)

    def sets_of(reps: DataFrame) -> DataFrame:
        return texts.join(reps, texts["doc_id"] == reps["rep"]).select(*reps.columns, packed("text").alias("hashes"))

    meeting = rare_hashes(classes, percent)
    if percent >= 2 * SMALL_PART * (100 - percent):
        shared = meeting.groupBy("hash").count().where("count > 1")
        # Most of these sets meet no other, so only their parts are stored; the few that do are made again.
        meeting = equal_parts(sets_of(meeting.join(shared, "hash", "left_semi").select("rep").distinct()), percent)
    # Below that percentage parts would have too few shingles to tell more than one rare hash.
    members = sets_of(candidate_groups(meeting))
    found = linked_components(members, percent).withColumnsRenamed({"node": "rep"})
    joined = classes.select("f1", "f2", "n", "rep").join(found, "rep", "left").select(
        "f1", "f2", "n", F.coalesce("component", "rep").alias("component_id")
    )
    return sketches.drop("lowest").join(joined, ["f1", "f2", "n"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _unlinked(documents: DataFrame, id_col: str, words: int, percent: int) -> DataFrame:
    """``documents`` without those that are linked to one of smaller ``id_col``, which no two rows share."""
    found = near_duplicates(documents.select(F.col(id_col).alias("doc_id"), "text"), words, percent)
    found = found.where("doc_id != component_id").select(F.col("doc_id").alias("_gone")).distinct()
    return documents.join(found, documents[id_col] == found["_gone"], "left_anti")


@keeps_columns
def one_of_each(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``documents`` without those that are linked to one of smaller doc_id, directly or not.

    Texts that share a doc_id are judged each by itself, and of rows that repeat both doc_id and text
    one stays. Rows with a NULL doc_id all stay.
    """
    known = documents.where("doc_id is not null")
    if not known.groupBy("doc_id").count().where("count > 1").count():
        return _unlinked(documents, "doc_id", words, percent)
    # Row numbers in the order of the ids stand in for them; they must not change between uses.
    checkpoint_root(documents.sparkSession)
    order = [F.col("doc_id"), F.xxhash64("text")]
    rows = known.dropDuplicates(["doc_id", "text"]).repartitionByRange(*order).sortWithinPartitions(*order)
    rows = rows.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    return _unlinked(rows, "_row", words, percent).drop("_row").unionByName(documents.where("doc_id is null"))
