"""Key operations: crosswalk translation, orphans, anti joins, key sets and text matching.

All are equi-joins.  The optimizer picks broadcast or shuffle joins from the
sizes it sees at run time (adaptive execution).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keybridge.functions import fold_text, match_key


def translate_keys(src: DataFrame, bridge: DataFrame, on: str, to: str) -> DataFrame:
    """Replace key system ``on`` by ``to`` through a bridge.

    Every bridge row with an equal key yields a row, so a key repeated in the
    bridge multiplies rows (fan-out); rows without a bridge entry drop out.
    """
    return src.join(bridge.select(on, to), on, "inner")


def unmatched(src: DataFrame, bridge: DataFrame, on: str) -> DataFrame:
    """Rows of ``src`` whose key has no bridge entry (NOT EXISTS); repeats kept."""
    return src.join(bridge.select(on), on, "left_anti").select(*src.columns)


def unmatched_outer(src: DataFrame, bridge: DataFrame, on: str) -> DataFrame:
    """The same rows as :func:`unmatched`, found with a left outer join and a NULL test."""
    probe = bridge.select(F.col(on).alias("_kb_probe")).where(F.col("_kb_probe").isNotNull())
    joined = src.join(probe, src[on] == probe["_kb_probe"], "left")
    return joined.where(F.col("_kb_probe").isNull()).drop("_kb_probe")


def orphans(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str) -> DataFrame:
    """Child rows whose foreign key has no parent; a NULL key is an orphan too."""
    keys = parent.select(F.col(parent_col).alias("_kb_parent"))
    return child.join(keys, child[child_col] == keys["_kb_parent"], "left_anti")


def shared_keys(a: DataFrame, b: DataFrame, on: str) -> DataFrame:
    """Distinct non-NULL keys of ``a`` that ``b`` also has."""
    keys = a.select(on).where(F.col(on).isNotNull()).distinct()
    return keys.join(b.select(on), on, "left_semi")


def missing_keys(a: DataFrame, b: DataFrame, on: str) -> DataFrame:
    """Distinct keys of ``a`` that ``b`` lacks."""
    keys = a.select(on).where(F.col(on).isNotNull()).distinct()
    return keys.join(b.select(on), on, "left_anti")


def text_key(c: Column | str, mode: str) -> Column:
    """Comparison key of a text for ``mode``.

    ``collated``: ignores case, accents and trailing spaces, not leading ones.
    ``normalized``: lower-cased with leading and trailing spaces removed.
    """
    if mode == "collated":
        return fold_text(c, rtrim=True)
    if mode == "normalized":
        return match_key(c)
    raise ValueError(f"unknown text match mode {mode!r}")


def match_text(
    left: DataFrame, right: DataFrame, left_col: str, right_col: str, mode: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Pairs of rows whose texts are equal under ``mode``; NULL texts never match."""
    lk = left.withColumn("_kb_key", text_key(left_col, mode)).where(F.col("_kb_key").isNotNull())
    rk = right.withColumn("_kb_key", text_key(right_col, mode)).where(F.col("_kb_key").isNotNull())
    return lk.join(rk, "_kb_key", "inner").drop("_kb_key")
