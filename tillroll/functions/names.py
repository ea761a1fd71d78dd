"""Name rules shared by the masters, the reports and the matching job.

* ``standardize_name``: strip outer U+0020 spaces, then title-case words split on U+0020.
  Tabs, no-break spaces, hyphens and apostrophes do not start a word, so ``mary-jo`` becomes
  ``Mary-jo`` and ``TV`` becomes ``Tv``.
* ``entity_key``: lower-case hex MD5 of the upper-cased, space-stripped spelling, so
  spellings that differ only in case or outer spaces share a key.
* ``loose_form``: a looser comparison form for fuzzy matching (case folding, accents
  removed, white space collapsed). Spark has no Unicode normalisation function, so this one
  runs as a vectorised pandas UDF.
"""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tillroll.functions.shipping import ship_by_value

# The UDF below runs in executor Python workers; ship its code with the task.
ship_by_value(sys.modules[__name__])


def strip_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.btrim(c, F.lit(" "))


def standardize_name(c: Column) -> Column:
    """Trimmed, title-cased spelling: the standardized name of masters and reports."""
    return F.initcap(strip_spaces(c))


def key_text(c: Column) -> Column:
    """The text an entity key hashes: the space-stripped spelling in upper case.

    Two spellings have equal keys exactly when their key texts are equal, so joins on
    the key can compare this cheaper value instead of hashing every row.
    """
    return F.upper(strip_spaces(c))


def entity_key(c: Column) -> Column:
    """32-character hex key of a spelling that ignores case and outer spaces."""
    return F.md5(key_text(c))


def has_visible_char(c: Column) -> Column:
    """True when the text holds a character that is not Unicode white space."""
    return c.rlike(r"(?U)\S")


_WHITE_RUN = re.compile(r"\s+")


def _loose(text: str | None) -> str | None:
    if text is None:
        return None
    folded = unicodedata.normalize("NFD", text.casefold())
    stripped = "".join(ch for ch in folded if unicodedata.category(ch)[0] != "M")
    return _WHITE_RUN.sub(" ", stripped).strip(" ")


def _loose_series(names: pd.Series) -> pd.Series:
    return names.map(_loose, na_action="ignore")


_LOOSE_UDF = []  # built on first use: a pandas UDF needs an active SparkContext


def loose_form(c: Column) -> Column:
    """Case-folded spelling with combining marks (Unicode category M) removed and white space runs collapsed.

    Full Unicode case folding maps ``ß`` to ``ss``; canonical decomposition then drops
    accents; every run of Unicode white space (tabs, no-break spaces) becomes one space and
    outer spaces go. Apply it to distinct spellings, not to every fact row.
    """
    if not _LOOSE_UDF:
        _LOOSE_UDF.append(pandas_udf(_loose_series, "string"))
    return _LOOSE_UDF[0](c)
