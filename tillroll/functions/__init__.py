"""Column functions: name rules, field parsing and money formatting."""

from tillroll.functions.money import format_money, line_revenue, month_label, to_money
from tillroll.functions.names import (
    entity_key,
    has_visible_char,
    key_text,
    loose_form,
    standardize_name,
    strip_spaces,
)
from tillroll.functions.parsing import parse_bigint, parse_iso_date, parse_money, parse_truncated_int

__all__ = [
    "entity_key",
    "format_money",
    "has_visible_char",
    "key_text",
    "line_revenue",
    "loose_form",
    "month_label",
    "parse_bigint",
    "parse_iso_date",
    "parse_money",
    "parse_truncated_int",
    "standardize_name",
    "strip_spaces",
    "to_money",
]
