"""Column expressions for cleaning, typing and comparing raw text."""

from keybridge.functions.cleaning import (
    NUMERIC_TEXT,
    apply_converters,
    blank_to_null,
    cell_date,
    cell_number,
    cell_text,
    exact_mean,
    fold_text,
    format_regex,
    iso_date,
    lenient_date,
    match_key,
    parse_date,
    percent,
    strip_to_null,
)

__all__ = [
    "NUMERIC_TEXT",
    "apply_converters",
    "blank_to_null",
    "cell_date",
    "cell_number",
    "cell_text",
    "exact_mean",
    "fold_text",
    "format_regex",
    "iso_date",
    "lenient_date",
    "match_key",
    "parse_date",
    "percent",
    "strip_to_null",
]
