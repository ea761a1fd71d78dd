"""Column expressions the text operators share: ASCII white space, words and letter case."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; every other character stays as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def count_words(text: Column) -> Column:
    """Number of maximal runs of characters that are not ASCII white space (NULL: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def same(left: Column, right: Column) -> Column:
    """Equality that holds between NULLs, usable as a join key."""
    return left.eqNullSafe(right)


def replacing(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without the columns that an operator is about to add under ``names``."""
    lowered = {n.lower() for n in names}
    return df.drop(*[c for c in df.columns if c.lower() in lowered])


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def keeps_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """For operators on DataFrames whose own columns begin with ``_``: input columns named so come out as they went in."""

    @wraps(operator)
    def applied(rows: DataFrame, *args, **options) -> DataFrame:
        named = [c for a in (*args, *options.values()) for c in (a if isinstance(a, list) else [a]) if isinstance(c, str)]
        held = {c: unused_name(rows, f"input{c}") for c in rows.columns if c.startswith("_") and c not in named}
        if not held:
            return operator(rows, *args, **options)
        result = operator(rows.withColumnsRenamed(held), *args, **options)
        return result.withColumnsRenamed({aside: c for c, aside in held.items()})

    return applied
