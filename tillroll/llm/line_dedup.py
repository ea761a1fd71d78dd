"""Removing lines that other documents have already said.

A line's key is the line without ASCII white space at its ends, A-Z in lower case. A key of
at least ``min_chars`` characters that occurs in several documents stays only in the
document with the smallest id; shorter lines always stay.

How it runs:

1. Every line becomes a narrow row of a 128-bit key hash, the document and the position.
2. A sketch finds the most common hashes. Their first documents come from an aggregation and are
   broadcast: there are ``COMMON_LINES`` of them at most. So no task gets all copies of a very common line.
3. The other rows are range-partitioned by hash and sorted by hash, document and position. Inside a
   partition the first row of a hash names the document that keeps the line.
4. The decisions come back as one keep bitmap per document, not as text.

Everything is DataFrame operations. The hashes are checkpointed, as several steps read them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import checkpoint_root
from tillroll.llm.columns import WHITE, keeps_columns, lower_ascii, replacing, same

#: How many of the most common lines are handled apart. Any other is less than one in so many of all lines.
COMMON_LINES = 1000


def split_lines(text: Column) -> Column:
    """The lines of a text; NULL and the empty text are one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _hashed_lines(documents: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    lines = documents.select(
        F.col(id_col).alias("doc"),
        F.xxhash64(text_col).alias("text_hash"),
        F.posexplode(split_lines(lower_ascii(F.col(text_col)))).alias("pos", "line"),
    ).withColumn("key", F.btrim("line", F.lit(WHITE)))
    return lines.where(F.length("key") >= min_chars).select(
        F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "doc", "text_hash", "pos"
    )


def keep_bitmaps(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10) -> DataFrame:
    """One row per document that loses lines: doc, text_hash, n_dropped and ``keep``.

    ``keep`` is a bitmap over the document's lines in 64-bit words, bit ``i % 64`` of word
    ``i div 64`` set when line ``i`` stays. Words without a dropped line are left out. A
    document is told by its id and ``text_hash`` (xxhash64 of the text), so rows that
    repeat an id don't mix; a repeated row gets the same bitmap. NULL ids count as one
    document that comes after all others.
    """
    checkpoint_root(documents.sparkSession)
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashed = _hashed_lines(documents, id_col, text_col, min_chars).checkpoint()
    top = hashed.agg(F.expr(f"approx_top_k(h1, {COMMON_LINES}, {10 * COMMON_LINES})").alias("top"))
    common = F.broadcast(top.select(F.explode("top.item").alias("h1")))
    common_first = hashed.join(common, "h1").groupBy("h1", "h2").agg(F.min("doc").alias("first")).checkpoint()
    others = hashed.join(F.broadcast(common_first), ["h1", "h2"], "left_anti")
    # Partitions by range of the hash already hold whole hashes, so the window sorts them where they are.
    here = Window.partitionBy("h1", "h2").orderBy(F.col("doc").asc_nulls_last(), "pos")
    ranged = others.repartitionByRange(parts, "h1", "h2").withColumn(
        "first", F.first("doc").over(here.rowsBetween(Window.unboundedPreceding, 0))
    )
    decided = hashed.join(F.broadcast(common_first), ["h1", "h2"]).unionByName(ranged)
    dropped = decided.where(~same(F.col("doc"), F.col("first")))
    words = dropped.groupBy("doc", "text_hash", F.expr("pos div 64").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, pos % 64))").alias("bits")
    )
    return words.groupBy("doc", "text_hash").agg(
        F.sum(F.bit_count("bits")).cast("bigint").alias("n_dropped"),
        F.sort_array(F.collect_list(F.struct("word", F.bitwise_not("bits").alias("bits")))).alias("keep"),
    )


def kept_text(text: Column, keep: Column) -> Column:
    """``text`` without the lines that the bitmap ``keep`` drops (NULL: all lines stay)."""
    def whole_bitmap(words: Column) -> Column:
        def filled(word: Column, i: Column) -> Column:
            gap = word["word"] - F.when(i > 0, words[i - 1]["word"]).otherwise(F.lit(-1)) - 1
            return F.concat(F.array_repeat(F.lit(-1).cast("bigint"), gap.cast("int")), F.array(word["bits"]))

        return F.flatten(F.transform(words, filled))

    def stays(bitmap: Column, i: Column) -> Column:
        word = F.get(bitmap, F.floor(i / 64).cast("int"))
        return word.isNull() | (F.getbit(word, i % 64) == 1)

    # The lambda over a one-element array has the bitmap built once, not once a line.
    lines = F.transform(
        F.array(whole_bitmap(keep)), lambda bitmap: F.filter(split_lines(text), lambda _, i: stays(bitmap, i))
    )[0]
    return F.when(keep.isNull(), F.coalesce(text, F.lit(""))).otherwise(F.array_join(lines, "\n"))


@keeps_columns
def dedup_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10) -> DataFrame:
    """``documents`` with repeated lines removed from the text, and n_lines and n_dropped.

    n_lines counts the lines before any is dropped. Rows and all other columns stay; NULL
    texts become empty. Columns that already have the added names are replaced.
    """
    bitmaps = keep_bitmaps(documents, id_col, text_col, min_chars).select(
        F.col("doc").alias("_doc"), F.col("text_hash").alias("_hash"), F.col("n_dropped").alias("_dropped"), F.col("keep").alias("_keep")
    )
    base = replacing(documents, "n_lines", "n_dropped")
    joined = base.join(
        bitmaps, same(base[id_col], F.col("_doc")) & (F.xxhash64(base[text_col]) == F.col("_hash")), "left"
    )
    text = F.col(text_col)
    columns = [kept_text(text, F.col("_keep")).alias(c) if c == text_col else F.col(f"`{c}`") for c in base.columns]
    return joined.select(
        *columns,
        F.size(split_lines(text)).cast("bigint").alias("n_lines"),
        F.coalesce("_dropped", F.lit(0)).cast("bigint").alias("n_dropped"),
    )
