"""Quality rules learned as a decision list over text statistics.

Each document gets a few counts. Two fixed limits reject texts that are too short or mostly
repetition. For the rest, rules are learned from labelled documents by sequential covering:
a rule grows by the threshold that best parts poor from good documents among those it still
covers, is pruned on rows it was not grown on, and then the next rule is learned from what no
rule covers yet. The list becomes one ordered ``CASE WHEN`` expression that can be read,
edited and run on any cluster.

All work on rows is DataFrame operations; a learning step fetches one count per feature and bin.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.config import checkpoint_root
from tillroll.llm.columns import WHITE, WORD, keeps_columns, replacing

SAMPLE_ROWS = 20_000
WINDOW = 5
BINS = 40
MIN_WORDS = 10
MOST_REPEATED = 0.2
PRECISION = 0.9
MIN_COVERED = 3
MAX_CONDITIONS = 4

#: What the rules may test, from the statistics of `text_statistics`.
MEASURES = {
    "words": "double(n_words)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_char": "n_symbols / greatest(word_chars, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
}


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, also where ``use`` needs it for every element of an array."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in a run of ``window`` words that occurs twice or more in the array."""
    def runs(hashes: Column) -> Column:
        starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - (window - 1), F.lit(0)))
        return F.transform(starts, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, window)]))

    def covered(sorted_runs: Column) -> Column:
        repeats = F.filter(
            sorted_runs,
            lambda run, i: (run["h"] == F.get(sorted_runs, i - 1)["h"]).eqNullSafe(True)
            | (run["h"] == F.get(sorted_runs, i + 1)["h"]).eqNullSafe(True),
        )
        # Each start covers the words up to the next start, a whole window at most.
        return let(F.sort_array(repeats["at"]), lambda at: F.aggregate(
            F.transform(at, lambda p, i: F.least(F.lit(window), F.coalesce(F.get(at, i + 1) - p, F.lit(window)))), F.lit(0), lambda a, n: a + n
        ))

    def count(hashed: Column) -> Column:
        placed = F.transform(hashed, lambda h, i: F.struct(h.alias("h"), i.alias("at")))
        return F.when(F.size(F.array_distinct(hashed)) == F.size(hashed), F.lit(0)).otherwise(let(F.sort_array(placed), covered))

    return let(let(F.transform(words, lambda w: F.xxhash64(w)), runs), count)


def text_statistics(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``documents`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (all 0 for NULL).

    Columns that already have these names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(WHITE)) != "")
    counts = let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda words: F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("bigint").alias("n_dup_lines"),
        repeated_words(words).cast("bigint").alias("n_repeat_words"),
    ))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    counted = documents.withColumn("_counts", counts)
    return replacing(counted, *names).select("*", *[F.col(f"_counts.{n}").alias(n) for n in names]).drop("_counts")


def base_failed() -> Column:
    """Too few words, or too many of them in repeated runs."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 100 * MOST_REPEATED * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    """``measure >= limit``, or ``measure < limit`` if not ``above``."""

    measure: str
    above: bool
    limit: float

    def column(self) -> Column:
        value = F.expr(MEASURES[self.measure])
        return value >= self.limit if self.above else value < self.limit


Rule = tuple[Condition, ...]


def holds(rule: Rule) -> Column:
    """Whether all conditions of a rule hold."""
    found = F.lit(True)
    for condition in rule:
        found = found & condition.column()
    return found


def verdict(rules: list[Rule]) -> Column:
    """The decision list: false at the first rule that holds, true where none does."""
    if not rules:
        return F.lit(True)
    cases = F.when(holds(rules[0]), False)
    for rule in rules[1:]:
        cases = cases.when(holds(rule), False)
    return cases.otherwise(True)


def _best_condition(rows: DataFrame, edges: dict[str, list[float]]) -> tuple[Condition, int, int] | None:
    """The threshold with the highest information gain for ``poor`` on ``rows``, with the poor and good rows it leaves."""
    def bin_of(name: str) -> Column:
        value = F.expr(MEASURES[name])
        reached = F.filter(F.lit(edges[name]), lambda edge: value >= edge)
        return F.struct(F.lit(name).alias("measure"), F.size(reached).alias("bin"))

    binned = [bin_of(name) for name in edges if edges[name]]
    if not binned:
        return None
    counts = rows.select("poor", F.explode(F.array(*binned)).alias("at")).groupBy("at.measure", "at.bin").agg(
        F.count_if("poor").alias("poor"), F.count_if(~F.col("poor")).alias("good")
    ).collect()
    poor, good = (sum(r[c] for r in counts if r["measure"] == next(iter(edges))) for c in ("poor", "good"))
    if not poor or not good:
        return None
    best = None
    for name, limits in edges.items():
        for k, limit in enumerate(limits, 1):
            above = [sum(r[c] for r in counts if r["measure"] == name and r["bin"] >= k) for c in ("poor", "good")]
            for side, (p, g) in ((True, above), (False, (poor - above[0], good - above[1]))):
                if p >= MIN_COVERED and g < good:
                    gain = p * (log2(p / (p + g)) - log2(poor / (poor + good)))
                    if best is None or gain > best[0]:
                        best = gain, Condition(name, side, limit), p, g
    return best[1:] if best and best[0] > 0 else None


def learn_rules(labelled: DataFrame) -> list[Rule]:
    """Rules that reject poor documents, from rows with the statistics, ``doc_id`` and ``poor``.

    A rule is kept if at least ``PRECISION`` of the rows it covers are poor, among those it was
    grown on and among those it was pruned on. Without poor or without good rows there are no rules.
    """
    checkpoint_root(labelled.sparkSession)
    rows = labelled.withColumn("prune", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3)) == 0).checkpoint()
    levels = [k / BINS for k in range(1, BINS)] + [0.98, 0.99, 0.995, 1.0]
    quantiles = rows.agg(*[F.percentile(F.expr(v), F.lit(levels)).alias(n) for n, v in MEASURES.items()]).first()
    edges = {n: sorted(set(quantiles[n] or [])) for n in MEASURES}
    rules: list[Rule] = []
    while True:
        left = rows.where(verdict(rules))
        rule: Rule = ()
        while len(rule) < MAX_CONDITIONS:
            found = _best_condition(left.where(~F.col("prune") & holds(rule)), edges)
            if found is None:
                break
            rule += (found[0],)
            if found[2] == 0:
                break
        if not rule:
            return rules
        # Shorter forms of the rule, each judged on the rows kept for pruning and on the others.
        forms = [rule[:k] for k in range(1, len(rule) + 1)]
        counts = left.agg(*[
            F.count_if(holds(f) & (F.col("poor") == poor) & (F.col("prune") == prune)).alias(f"{k}{poor}{prune}")
            for k, f in enumerate(forms) for poor in (True, False) for prune in (True, False)
        ]).first()

        def worth(k: int) -> tuple[float, float]:
            p, g = counts[f"{k}TrueTrue"], counts[f"{k}FalseTrue"]
            return (p - g) / (p + g) if p + g else -1.0, -k

        k = max(range(len(forms)), key=worth)
        (p, g), (grown_p, grown_g) = ((counts[f"{k}True{s}"], counts[f"{k}False{s}"]) for s in (True, False))
        if p < PRECISION * (p + g) or not p or grown_p < PRECISION * (grown_p + grown_g):
            return rules
        rules.append(forms[k])


def fit_rules(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Learn from ``labels`` (doc_id, quality; 0 is poor) on ``documents`` (doc_id, text).

    At most ``sample_rows`` labels are used, drawn by a hash of the id. Documents that the
    fixed limits reject teach nothing.
    """
    usable = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
    sample = usable.select("doc_id", (F.col("quality") == 0).alias("poor")).orderBy(F.xxhash64("doc_id"), "poor").limit(sample_rows)
    labelled = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # a sample of fixed size
    checkpoint_root(documents.sparkSession)
    # Checkpointed before the filter, which Spark would else push below the join, to all documents.
    counted = text_statistics(labelled).drop("text").checkpoint()
    return learn_rules(counted.where(~base_failed()))


@keeps_columns
def apply_rules(documents: DataFrame, rules: list[Rule], text_col: str = "text") -> DataFrame:
    """``documents`` with the statistics, ``base_failed`` and ``kept``.

    Columns that already have the added names are replaced.
    """
    counted = text_statistics(replacing(documents, "base_failed", "kept"), text_col).withColumn("base_failed", base_failed())
    return counted.withColumn("kept", ~F.col("base_failed") & verdict(rules))
