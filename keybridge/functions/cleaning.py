"""Column expressions that clean and type raw text.

Every function maps Columns to a Column and runs as a native Spark expression
(inside whole-stage code generation), except :func:`fold_text`, whose Unicode
decomposition has no built-in equivalent and runs as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: ColumnOrName) -> Column:
    """An empty string means 'no value'; other text, spaces included, is kept."""
    return F.nullif(_col(c), F.lit(""))


# Python's str.strip() also removes the information separators U+001C-U+001F,
# which Java's Unicode white-space class does not contain.
_EDGE_SPACE = r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$"


def strip_to_null(c: ColumnOrName) -> Column:
    """Strip all surrounding white space (tabs and Unicode spaces too); empty -> NULL."""
    return F.nullif(F.regexp_replace(_col(c).cast("string"), _EDGE_SPACE, ""), F.lit(""))


def match_key(c: ColumnOrName) -> Column:
    """Lower-cased text with leading and trailing spaces (U+0020) removed."""
    return F.lower(F.trim(_col(c)))


def _fold(text: str | None) -> str | None:
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text.lower())
    return "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M"))


@F.pandas_udf(StringType())
def _fold_udf(s: pd.Series) -> pd.Series:
    return s.map(_fold, na_action="ignore")


def fold_text(c: ColumnOrName, rtrim: bool = True) -> Column:
    """Case- and accent-insensitive comparison key.

    Lower-cases, decomposes canonically and drops combining marks; with
    ``rtrim`` trailing spaces (U+0020) are removed too, as a padded collation
    compares.  Leading spaces still matter.  Only texts with letters beyond
    ASCII are folded in Python.
    """
    text = _col(c)
    folded = F.coalesce(_fold_udf(F.when(text.rlike(r"[^\x00-\x7F]"), text)), F.lower(text))
    return F.regexp_replace(folded, " +$", "") if rtrim else folded


# ---------------------------------------------------------------- dates

_TOKEN = re.compile(r"yyyy|MMM|MM|M|dd|d|[^A-Za-z]+")
_TOKEN_RE = {
    "yyyy": r"\d{4}",
    "MMM": "[A-Za-z]{3}",
    "MM": r"\d{2}",
    "M": r"\d{1,2}",
    "dd": r"\d{2}",
    "d": r"\d{1,2}",
}


def format_regex(fmt: str) -> str:
    """A regular expression that a text must match fully to be in ``fmt``."""
    parts = []
    for tok in _TOKEN.findall(fmt):
        parts.append(_TOKEN_RE.get(tok) or re.escape(tok))
    return "^" + "".join(parts) + "$"


def parse_date(c: ColumnOrName, fmt: str) -> Column:
    """The date when the text is exactly a valid calendar date in ``fmt``, else NULL."""
    col = _col(c)
    return F.when(col.rlike(format_regex(fmt)), F.try_to_date(col, fmt))


def lenient_date(c: ColumnOrName, formats: Sequence[str]) -> Column:
    """The first format that parses wins; blank or unparseable text gives NULL."""
    col = blank_to_null(c)
    return F.coalesce(*[parse_date(col, f) for f in formats])


def iso_date(c: ColumnOrName) -> Column:
    """A date as ``yyyy-MM-dd`` text, NULL as the empty string."""
    return F.coalesce(F.date_format(_col(c), "yyyy-MM-dd"), F.lit(""))


# ---------------------------------------------------------------- numbers

NUMERIC_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"


def percent(part: ColumnOrName, whole: ColumnOrName, scale: int, precision: int = 10) -> Column:
    """``part * 100 / whole`` in exact decimal arithmetic, rounded half up; NULL if whole is 0."""
    p = _col(part).cast("decimal(20,0)") * F.lit(100)
    w = F.nullif(_col(whole).cast("decimal(20,0)"), F.lit(0).cast("decimal(20,0)"))
    return F.round(F.try_divide(p, w), scale).cast(f"decimal({precision},{scale})")


def exact_mean(total: ColumnOrName, count: ColumnOrName, scale: int = 4, precision: int = 18) -> Column:
    """Mean from an exact decimal sum and a count, rounded half up once; NULL for no values."""
    n = F.nullif(_col(count).cast("decimal(20,0)"), F.lit(0).cast("decimal(20,0)"))
    return F.round(F.try_divide(_col(total), n), scale).cast(f"decimal({precision},{scale})")


# ---------------------------------------------------------------- sheet cells
#
# A workbook cell arrives as struct<kind, text>: kind 'n' (number), 's' (text),
# 'd' (date-styled number, text in ISO form), 'b' (boolean), 'e' (error) or
# NULL for an empty cell.  Typing happens here, in column expressions.


def _kind(cell: Column) -> Column:
    return cell.getField("kind")


def _text(cell: Column) -> Column:
    return cell.getField("text")


def _fail(message: str, cell: Column) -> Column:
    return F.raise_error(F.concat(F.lit(message + ": "), F.coalesce(_text(cell), F.lit(""))))


def cell_number(cell: ColumnOrName, dtype: str, what: str = "numeric cell") -> Column:
    """A numeric cell as ``dtype``; blank text is NULL and other text fails the job.

    Integer types keep the integer part of a fractional number.
    """
    cell = _col(cell)
    kind, raw = _kind(cell), _text(cell)
    stripped = strip_to_null(raw)
    as_decimal = F.when(kind.isin("n", "d"), raw.cast("decimal(38,18)")).when(
        (kind == "s") & stripped.rlike(NUMERIC_TEXT), stripped.cast("decimal(38,18)")
    )
    if dtype.startswith("decimal"):
        value = F.when(kind.isin("n", "d"), raw.cast(dtype)).when(
            (kind == "s") & stripped.rlike(NUMERIC_TEXT), stripped.cast(dtype)
        )
    else:
        value = as_decimal.cast(dtype)
    bad = kind.isNotNull() & ~kind.isin("n", "d") & stripped.isNotNull() & as_decimal.isNull()
    return F.when(bad, _fail(f"text in a {what}", cell)).otherwise(value)


def cell_date(cell: ColumnOrName) -> Column:
    """A datetime cell cut to its date; text must be year-month-day once stripped, else NULL."""
    cell = _col(cell)
    kind, raw = _kind(cell), _text(cell)
    stripped = strip_to_null(raw)
    return (
        F.when(kind == "d", F.to_date(F.substring(raw, 1, 10)))
        .when(kind == "s", parse_date(stripped, "yyyy-M-d"))
        .otherwise(F.lit(None).cast("date"))
    )


def cell_text(cell: ColumnOrName) -> Column:
    """A text cell stripped of surrounding white space; empty is NULL."""
    return strip_to_null(_text(_col(cell)))


def apply_converters(df: DataFrame, converters: Mapping[str, Callable[[Column], Column]]) -> DataFrame:
    """One projection that applies a converter per output column.

    ``converters`` maps each output name to a function of the input frame's
    column of the same name (or of any Column the function closes over).
    """
    return df.select(*[fn(F.col(name)).alias(name) for name, fn in converters.items()])
