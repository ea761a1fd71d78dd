"""Strict field parsers for delivered CSV text.

Spark's own casts are lenient: they accept exponents (``1e3``), trim any white space and,
for dates, accept partial forms. Each parser below first checks the text against the
exact form the feed allows, then lets a ``try_`` cast do the conversion, so bad text
becomes NULL instead of failing the job or being misread. Surrounding U+0020 spaces are
ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.money import MONEY
from tillroll.functions.names import strip_spaces

# Accepted text forms; \z anchors at the very end, so a trailing newline does not pass.
INTEGER_FORM = r"^[+-]?[0-9]+\z"
NUMBER_FORM = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
ISO_DATE_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
GROUPED_NUMBER_FORM = r"^[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?\z"
SHORT_DATE_FORM = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
CLOCK_TIME = r"T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_bigint(c: Column) -> Column:
    """Optional sign and ASCII digits, within bigint; NULL otherwise."""
    s = strip_spaces(c)
    return F.when(s.rlike(INTEGER_FORM), s.try_cast("bigint"))


def parse_truncated_int(c: Column) -> Column:
    """A plain decimal number truncated toward zero, within int; NULL otherwise."""
    s = strip_spaces(c)
    whole = F.regexp_extract(s, r"^([+-]?[0-9]+)", 1)
    return F.when(s.rlike(NUMBER_FORM), whole.try_cast("int"))


def parse_money(c: Column) -> Column:
    """A plain decimal number rounded half up to cents, within decimal(10,2); NULL otherwise."""
    s = strip_spaces(c)
    return F.when(s.rlike(NUMBER_FORM), s.try_cast(MONEY))


def parse_iso_date(c: Column) -> Column:
    """Exactly ``yyyy-MM-dd`` naming a real calendar date; NULL otherwise."""
    s = strip_spaces(c)
    return F.when(s.rlike(ISO_DATE_FORM), F.try_to_date(s, "yyyy-MM-dd"))


def parse_grouped_money(c: Column) -> Column:
    """Like :func:`parse_money`, but commas may group thousands (``1,299.00``)."""
    s = strip_spaces(c)
    return parse_money(F.when(s.rlike(GROUPED_NUMBER_FORM), F.replace(s, F.lit(","), F.lit(""))).otherwise(s))


def parse_written_date(c: Column) -> Column:
    """``year-month-day`` or ``day/month/year`` with short days and months and a time to ignore; NULL otherwise."""
    s = F.regexp_replace(strip_spaces(c), CLOCK_TIME, "")
    s = F.regexp_replace(s, r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z", "$3-$2-$1")
    return F.when(s.rlike(SHORT_DATE_FORM), F.try_to_date(s, "yyyy-M-d"))


def is_blank_field(c: Column) -> Column:
    """True for a present field that is empty once outer spaces are removed."""
    return c.isNotNull() & (strip_spaces(c) == F.lit(""))
