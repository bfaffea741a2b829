"""Schema conformance: type raw text by a table spec and set aside the rows that break it.

One projection computes every typed value and every violated rule, so the
typed rows and the rejects come from a single pass over the source.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keybridge.functions import blank_to_null, lenient_date
from keybridge.spec import Col, TableSpec

REASONS = "reasons"
SOURCE = "source_row"
# Column in which a CSV reader keeps the text of a record with too few or too many fields.
CORRUPT = "_corrupt_record"
MALFORMED = "malformed record"


def typed_value(raw: Column, col: Col) -> Column:
    """The typed value of one raw text column; unparseable text gives NULL."""
    if col.dtype == "string":
        return raw
    if col.dtype == "date":
        return lenient_date(raw, col.formats)
    return raw.try_cast(col.dtype)


def _raw(col: Col) -> Column:
    return blank_to_null(F.col(col.name).cast("string")) if col.in_source else F.lit(None).cast("string")


def violations(spec: TableSpec, native: frozenset[str] = frozenset()) -> Column:
    """Every violated rule, joined by '; ': NULL rules, then parse rules, then widths.

    Columns named in ``native`` already arrive with their declared type and
    cannot fail to parse.
    """
    rules: list[Column] = []
    for c in spec.columns:
        if not c.nullable and c.in_source:
            value = F.col(c.name) if c.name in native else _raw(c)
            rules.append(F.when(value.isNull(), F.lit(f"{c.name} null")))
    for c in spec.columns:
        if c.strict and c.in_source and c.dtype != "string" and c.name not in native:
            raw = _raw(c)
            rules.append(F.when(raw.isNotNull() & typed_value(raw, c).isNull(), F.lit(f"{c.name} invalid")))
    for c in spec.columns:
        if c.width is not None and c.in_source:
            rules.append(F.when(F.char_length(_raw(c)) > F.lit(c.width), F.lit(f"{c.name} too long")))
    if not rules:
        return F.lit("")
    return F.concat_ws("; ", *rules)


def typed_columns(spec: TableSpec, native: frozenset[str] = frozenset()) -> list[Column]:
    out = []
    for c in spec.columns:
        if c.name in native:
            value = F.col(c.name)
        elif c.in_source:
            value = typed_value(_raw(c), c)
        else:
            value = F.lit(c.default)
        out.append(value.cast(c.dtype).alias(c.name))
    return out


@dataclass
class Conformed:
    """Typed rows plus rejects, both views of one tagged frame."""

    tagged: DataFrame
    spec: TableSpec

    @property
    def rows(self) -> DataFrame:
        return self.tagged.where(F.col(REASONS) == "").select(*self.spec.names)

    @property
    def rejects(self) -> DataFrame:
        """Rejected rows as their source text, with the rules they break."""
        return self.tagged.where(F.col(REASONS) != "").select(f"{SOURCE}.*", REASONS)


def conform(raw: DataFrame, spec: TableSpec) -> Conformed:
    """Cast a raw all-text frame to ``spec``; each row gets the list of rules it breaks.

    Empty strings are NULL.  Columns the source lacks take their default.  The
    result is lazy; a writer stores rows and rejects in one pass through
    :func:`keybridge.sources.tables.write_conformed`.
    """
    types = dict(raw.dtypes)
    # Source columns already stored with their declared non-text type are used as they are.
    native = frozenset(
        c.name for c in spec.columns
        if c.in_source and c.dtype != "string" and types.get(c.name) == c.dtype
    )
    source_cols = [F.col(n).cast("string").alias(n) for n in spec.source_names]
    reasons = violations(spec, native)
    if CORRUPT in raw.columns:
        # A record whose field count is wrong cannot be bound by position: reject it whole.
        source_cols.append(F.col(CORRUPT))
        reasons = F.concat_ws("; ", F.when(F.col(CORRUPT).isNotNull(), F.lit(MALFORMED)), F.nullif(reasons, F.lit("")))
    source = F.struct(*source_cols)
    tagged = raw.select(*typed_columns(spec, native), reasons.alias(REASONS), source.alias(SOURCE))
    tagged = tagged.withColumn(SOURCE, F.when(F.col(REASONS) != "", F.col(SOURCE)))
    return Conformed(tagged, spec)
