"""Grouping the spelling variants of the words of a corpus.

Two words are *near* if one inserted, deleted or replaced letter turns one into the other. A rare
word's *form* is its most frequent near word, if that is much more frequent; forms of forms lead
to the *root* of a whole group of variants.

Near words are found without comparing all words. Seen as a set of letters (a letter's second
occurrence is a member of its own), two near words differ in at most two members. So when the
alphabet is dealt into four parts, at least two parts hold the same letters in both words. Each
word gets one signature for every choice of two parts, and near words share at least one.
Anagrams share signatures too, so each signature also names the first or the last three letters:
words have at least six letters, and one edit leaves one of the two ends alone. An equi-join on the
signatures then gives the candidates, and the edit distance decides.

Texts that are NULL or hold no letters add nothing, repeated rows count again, and no documents
give no words. Everything is DataFrame operations; the joins see distinct words, never texts.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.config import checkpoint_root
from tillroll.llm.columns import lower_ascii

LETTERS = "[A-Za-zÀ-ÿ]+"
MIN_LETTERS = 6
END_LETTERS = 3  # half of MIN_LETTERS: one edit cannot touch both ends
PARTS = 4
FREQUENCY_STEP = 5


def count_words(documents: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS, min_count: int = 5) -> DataFrame:
    """(word, n): the words of at least ``min_letters`` letters that occur ``min_count`` times or more.

    A word is a run of Latin letters, A-Z in lower case.
    """
    if min_letters < MIN_LETTERS:
        raise ValueError(f"words need at least {MIN_LETTERS} letters")
    runs = documents.select(F.explode(F.regexp_extract_all(F.col(text_col), F.lit(LETTERS), F.lit(0))).alias("run"))
    long_runs = runs.where(F.char_length("run") >= min_letters)
    return long_runs.groupBy(lower_ascii(F.col("run")).alias("word")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def signatures(word: Column) -> Column:
    """Hashes of which near words share at least one."""
    letters = F.array_sort(F.split(word, ""))

    def part(k: int) -> Column:
        return F.array_join(F.filter(letters, lambda c: F.ascii(c) % PARTS == k), "")

    parts = [part(k) for k in range(PARTS)]
    ends = [F.left(word, F.lit(END_LETTERS)), F.right(word, F.lit(END_LETTERS))]
    return F.array(
        *[
            F.xxhash64(F.lit(side), end, F.lit(a), F.lit(b), parts[a], parts[b])
            for side, end in enumerate(ends)
            for a, b in combinations(range(PARTS), 2)
        ]
    )


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n) for every two near words of ``words`` (word, n), in both orders."""
    signed = words.select("word", "n", F.explode(signatures(F.col("word"))).alias("signature"))
    others = signed.select("signature", F.col("word").alias("other"), F.col("n").alias("other_n"))
    near = (
        signed.join(others, "signature")
        .where("word < other and abs(char_length(word) - char_length(other)) <= 1")
        .where(F.levenshtein("word", "other", 1) == 1)
        .select("word", "n", "other", "other_n")
        .distinct()
    )
    way = F.explode(F.array(F.struct("word", "n", "other", "other_n"), F.struct(
        F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")
    )))
    return near.select(way.alias("way")).select("way.*")


def _with_roots(links: DataFrame) -> DataFrame:
    """Add ``root``, the end of the chain of forms, to ``links`` (word, form, form_n).

    Each step of a chain multiplies the frequency, so chains are short; every join here doubles
    the steps that ``root`` has taken.
    """
    most = links.agg(F.max("form_n")).first()[0]
    longest = math.log(max(most or 1, 1), FREQUENCY_STEP)
    rooted, steps = links.withColumn("root", F.col("form")), 1
    while steps < longest:
        further = rooted.select(F.col("word").alias("root"), F.col("root").alias("next"))
        rooted = rooted.join(further, "root", "left").withColumn("root", F.coalesce("next", "root")).drop("next")
        steps *= 2
    return rooted


def group_spellings(documents: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS, min_count: int = 5) -> DataFrame:
    """Every word of :func:`count_words` with its variants: word, form, root, n, n_near, form_n.

    ``form`` is the near word of largest n (ties: the smallest by code point) if that n is at
    least five times the word's, else NULL. ``root`` follows the forms to the last one; it is the
    word itself where there is none. ``n_near`` counts the near words.
    """
    checkpoint_root(documents.sparkSession)
    words = count_words(documents, text_col, min_letters, min_count).checkpoint()
    most_frequent = F.min_by(F.struct("other", "other_n"), F.struct(-F.col("other_n"), F.col("other")))
    near = near_words(words).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), most_frequent.alias("best")).checkpoint()
    links = near.where(F.col("best.other_n") >= FREQUENCY_STEP * F.col("n")).select(
        "word", F.col("best.other").alias("form"), F.col("best.other_n").alias("form_n")
    )
    return (
        words.join(near.select("word", "n_near"), "word", "left")
        .join(_with_roots(links), "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form_n")
    )
